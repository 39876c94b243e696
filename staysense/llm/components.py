"""Connected components of a graph stored as a table of links.

The links are rewritten, round by round, until every node points straight at the smallest
node of its component: each node's larger neighbours are hung on its smallest neighbour,
then each node's smaller neighbours are. The number of rounds grows with the logarithm of
the longest chain, and no step gathers a component in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysense.llm.tables import stored

LINKS = "node long, parent long"


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of links ``a``-``b``, each with the smallest node it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[u], root[v])
        hooked = root.copy()
        np.minimum.at(hooked, root[u], low)
        np.minimum.at(hooked, root[v], low)
        while not np.array_equal(hooked, hooked[hooked]):
            hooked = hooked[hooked]
        if np.array_equal(hooked, root):
            return nodes, nodes[root]
        root = hooked


def _flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, parent = (np.asarray(c) for c in batch.columns)
        node, parent = smallest_reachable(node, parent)
        keep = node != parent
        yield pa.RecordBatch.from_arrays([pa.array(node[keep]), pa.array(parent[keep])], ["node", "parent"])


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent") % 1_000_003)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, parent)`` for every linked node but the smallest of each component.

    ``links`` has two long columns without nulls; self-links and repeats are harmless, and an
    empty table gives an empty result. ``parent`` is the smallest node of the component.
    """
    first, second = links.columns
    tree = stored(
        links.select(F.col(first).alias("node"), F.col(second).alias("parent")).mapInArrow(_flatten, LINKS),
        "components",
    )
    seen = _signature(tree)
    while seen[0]:
        both = tree.unionByName(tree.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        lowest = stored(
            both.groupBy("node").agg(F.least("node", F.min("parent")).alias("low")), "components"
        )
        down = stored(
            both.where("parent > node").join(lowest, "node").select(F.col("parent").alias("node"), F.col("low").alias("parent")),
            "components",
        )
        lowest = stored(down.groupBy("node").agg(F.min("parent").alias("low")), "components")
        tree = stored(
            down.join(lowest, "node")
            .select(F.col("parent").alias("node"), F.col("low").alias("parent"))
            .where("node <> parent")
            .unionByName(lowest.select("node", F.col("low").alias("parent")))
            .distinct(),
            "components",
        )
        now = _signature(tree)
        if now == seen:
            break
        seen = now
    return tree
