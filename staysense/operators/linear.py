"""Margins of linear models on sparse rows, computed for whole batches of rows at a time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from staysense.schema import CLASS_LABELS

# How the type of a stored vector says that it lists its slots.
SPARSE = 0


def flat(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, slot and value of each entry of sparse or dense vectors."""
    kind, _, slots, values = vectors.flatten()
    ends = values.offsets.to_numpy()
    row = np.repeat(np.arange(len(vectors)), np.diff(ends))
    slot = np.arange(len(row)) + ends[0] - ends[row]
    slot[kind.to_numpy()[row] == SPARSE] = slots.flatten().to_numpy()
    return row, slot, values.flatten().to_numpy()


def sparse(rows: int, width: int, row: np.ndarray, slot: np.ndarray, value: np.ndarray) -> pa.StructArray:
    """Vectors of ``width`` slots from their entries, which are sorted by row and slot."""
    ends = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(ends, pa.array(a, kind)) for a, kind in ((slot, pa.int32()), (value, pa.float64()))]
    sizes = pa.array(np.full(rows, width, np.int32))
    return pa.StructArray.from_arrays([pa.array(np.full(rows, SPARSE, np.int8)), sizes, *lists], ["type", "size", "indices", "values"])


def margins(intercepts: Mapping[int, float], weights: Mapping[int, Sequence[float]], vector: str) -> Column:
    """The margins of classes 1-4 as an array, null for classes without weights.

    Each margin adds up its row's terms in the order of the slots, so equal rows have equal margins.
    The function counts as nondeterministic only so that filters on the result don't run it, and plan its inputs, twice.
    """
    by_class = {c: np.asarray(w, np.float64) for c, w in weights.items()}

    @F.arrow_udf("array<double>")
    def of_rows(vectors: pa.Array) -> pa.Array:
        row, slot, value = flat(vectors)
        n, k = len(vectors), len(CLASS_LABELS)
        out, absent = np.zeros((n, k)), np.zeros((n, k), bool)
        for i, c in enumerate(CLASS_LABELS):
            if c in by_class:
                out[:, i] = intercepts[c] + np.bincount(row, by_class[c][slot] * value, n)
            else:
                absent[:, i] = True
        return pa.ListArray.from_arrays(np.arange(0, n * k + 1, k, np.int32), pa.array(out.ravel(), mask=absent.ravel()))

    return of_rows.asNondeterministic()(vector)
