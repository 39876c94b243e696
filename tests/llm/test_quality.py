"""Quality scores: the trees against a plain walk, and what they learn from made-up documents."""

import numpy as np

from staysense.llm import quality

RNG = np.random.default_rng(3)
WORDS = ["".join(RNG.choice(list("abcdefghilmnoprstué"), RNG.integers(2, 9))) for _ in range(500)]


def document(good):
    words = list(RNG.choice(WORDS, RNG.integers(20, 200)))
    return " ".join(words) + "." if good else " ".join(f"{w}{m}" for w, m in zip(words, RNG.choice(["###", "%%%"], len(words))))


def walk(model, row):
    total = model.start
    for columns, limits, values in zip(model.columns, model.limits, model.values):
        node = 0
        while node < len(columns):
            node = 2 * node + (1 if row[columns[node]] <= limits[node] else 2)
        total += values[node - len(columns)]
    return 1 / (1 + np.exp(-total))


def test_all_trees_at_once_equal_a_walk_down_each():
    x = RNG.normal(size=(400, 5))
    x[:, 4] = 1.0
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.train(x, y, np.ones(len(y)), trees=30, depth=3)
    fresh = RNG.normal(size=(50, 5))
    assert np.allclose(model.scores(fresh), [walk(model, row) for row in fresh])
    assert ((model.scores(x) > 0.5) == y).mean() > 0.95


def test_training_without_rows_or_with_one_label():
    none = quality.train(np.zeros((0, 3)), np.zeros(0), np.zeros(0), trees=2)
    assert np.allclose(none.scores(np.ones((2, 3))), 0.5)
    only = quality.train(RNG.normal(size=(50, 3)), np.ones(50), np.ones(50))
    assert only.scores(RNG.normal(size=(5, 3))).min() > 0.9


def test_statistics_of_odd_texts():
    empty = [0.0] * quality.STATISTICS
    assert quality.statistics(None) == quality.statistics(b"") == quality.statistics(b" \n\t") == empty
    for text in ("x", "日本語", "x" * 1_000_000, "the the\nthe the\n\n", "\x00 !!"):
        numbers = quality.statistics(text.encode())
        assert len(numbers) == quality.STATISTICS and np.isfinite(numbers).all()
    assert quality.statistics(b"the the\nthe the\n")[8] == 0.5


def test_scores_of_documents_without_known_labels(spark):
    good = [bool(i % 4) for i in range(400)]
    rows = [(i, document(g), 0.1) for i, g in enumerate(good)] + [(400, None, None), (401, "", None), (None, document(True), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)] + [(5, None), (None, 1), (999, 0)], "doc_id long, quality int")
    scored = quality.score_documents(docs, quality.fit(docs, labels), docs.columns).select("doc.doc_id", "score").collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    unseen = {r.doc_id for r in docs.where(quality.held_out()).collect()}
    assert len(unseen) > 40
    known = [(r.score >= 0.5) == good[r.doc_id] for r in scored if r.doc_id in unseen and r.doc_id < 400]
    assert np.mean(known) > 0.97
    nothing = quality.fit(docs.limit(0), labels.limit(0))
    assert quality.score_documents(docs, nothing, ["doc_id"]).where("score = 0.5").count() == len(rows)
    assert quality.score_documents(docs.limit(0), nothing, ["doc_id"]).count() == 0
