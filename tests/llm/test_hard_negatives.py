"""Hard negatives against a search of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staysense.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<float>, label int, lane int, row string"


def brute(rows, step):
    rows = [r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    width = max(len(r[1]) for r in rows)
    x = np.array([np.floor(256 * np.array([*r[1], *[0] * (width - len(r[1]))], np.float32).astype(float)) for r in rows]).astype(np.int64)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    found = []
    for i in np.flatnonzero(ids % step == 0):
        scores = x @ x[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            near = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:3]
            found += [(ids[i], ids[p], k, ids[j], scores[p], scores[j]) for k, j in enumerate(near, 1)]
    return sorted(tuple(map(int, r)) for r in found)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    rows = []
    for i in range(1500):
        at = int(rng.integers(12))
        vector = (centres[at] + 0.3 * rng.normal(size=16)) * rng.choice([0.02, 0.3, 1.0])
        rows.append((i, vector.tolist(), at % 5, 0, "x"))
    same = rows[40][1]
    rows += [(2000 + i, same, i % 2, 0, "") for i in range(300)]
    odd = [(3000, [0.0] * 16, 1), (3010, [1.0], 2), (3020, [], 0), (3030, None, 1), (3040, [None] * 16, 1), (3050, [float("nan")] * 16, 1), (3060, same, None), (None, same, 1), (3070, [float("inf")] * 16, 1)]
    # A row sent twice is a candidate twice.
    return [*rows, *((*r, None, None) for r in odd), rows[7]]


@pytest.mark.parametrize("page", [64, 2048])
def test_hard_negatives_equal_a_search_of_all_rows(spark, rows, monkeypatch, page):
    monkeypatch.setattr(hard, "PAGE_ROWS", page)
    monkeypatch.setattr(hard, "SAMPLE_ROWS", 100)
    vectors = hard.integer_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = hard.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == brute(rows, 10)


def test_no_rows_and_no_other_label(spark, rows):
    for some in ([], [(0, [1.0], 1, 0, ""), (1, [1.0], 1, 0, "")]):
        vectors = hard.integer_vectors(spark.createDataFrame(some, SCHEMA))
        assert hard.hard_negatives(vectors, F.col("vec_id") == 0).count() == 0


def test_ranges_leave_out_most_rows_of_clustered_vectors():
    rng = np.random.default_rng(4)
    centres = 100 * np.eye(8, 16)
    vectors = np.floor(centres[np.arange(1600) % 8] + rng.normal(size=(1600, 16)))
    page = hard.Page.of(np.stack([np.arange(1600)] * 2, axis=1), np.zeros(1600, np.int64), vectors)
    anchor = vectors[0]
    length = float(np.sqrt(anchor @ anchor))
    near = page.within_reach(anchor / length, length, 9000)
    assert set(np.flatnonzero(vectors @ anchor >= 9000)) <= set(near.tolist())
    assert len(near) < 400
    assert len(page.within_reach(anchor / length, length, 1e6)) == 0
