"""Quality scores from gradient-boosted trees over document statistics.

Each text becomes a row of statistics: how long its words and lines are, how often words, word
pairs and lines repeat, and how its bytes divide among letters, capitals, digits and symbols. They
don't depend on the language. Trees are grown on histograms: every statistic is cut into at most
``BINS`` ranges once, and a split is chosen from the sums of gradients in them. All trees are
complete and of equal depth, so a trained model is three arrays, and a batch of rows goes down all
trees together.

Training uses at most ``SAMPLE_PER_CLASS`` labelled documents of each class, weighted by the share
of their class among all labels. Their statistics are taken where the documents are stored; only
those numbers reach the driver.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from staysense.llm.tables import corpus_table, with_findings

TREES, DEPTH, RATE = 120, 4, 0.15
BINS = 64
#: Added to the second derivatives of a leaf, and the least gain that is worth a split.
SHRINK, LEAST_GAIN = 1.0, 1e-3
SAMPLE_PER_CLASS = 4000
THRESHOLD = 0.3

#: Kinds of bytes, by value. Bytes beyond ASCII are parts of letters in UTF-8.
_KINDS = np.array(
    [
        [chr(b).isalpha() or b > 127 for b in range(256)],
        [65 <= b <= 90 for b in range(256)],
        [48 <= b <= 57 for b in range(256)],
        [b in b" \t\r\n\v\f" for b in range(256)],
        [b in b".,;:?!'\"()-" for b in range(256)],
        [b in b"#$%&*+/<=>@[\\]^_`{|}~" for b in range(256)],
    ],
    np.float64,
).T
_DOUBLED_MARK = re.compile(rb"([!-/:-@\[-`{-~])\1")
_WORD_WITHOUT_LETTER = re.compile(rb"(?<!\S)[!-@\[-`{-~]+(?!\S)")
_SENTENCE_END = re.compile(rb"[.!?](?!\S)")
_WORD_END = re.compile(rb"[A-Za-z\x80-\xff](?!\S)")
STATISTICS = 21


def _repeats(items: list) -> float:
    """The share of ``items`` that are further copies of others."""
    return 1 - len(set(items)) / len(items) if items else 0.0


def statistics(text: bytes | None) -> list[float]:
    """The ``STATISTICS`` numbers of one whole text; zeros if it is null or has no words."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    lengths = np.fromiter(map(len, words), np.float64, len(words))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    share = counts[counts > 0] / len(text)
    letters, capitals, digits, spaces, marks, symbols = counts @ _KINDS
    lines = [line for line in text.split(b"\n") if line.strip()]
    n = len(words)
    return [
        float(np.log1p(n)),
        float(lengths.mean()),
        float(lengths.std()),
        float(np.log(lengths.max())),
        _repeats(words),
        max(Counter(words).values()) / n,
        _repeats(list(zip(words, words[1:]))),
        n / len(lines),
        _repeats(lines),
        letters / len(text),
        capitals / max(letters, 1),
        digits / len(text),
        spaces / len(text),
        marks / len(text),
        symbols / len(text),
        float(-(share * np.log2(share)).sum()),
        float(np.delete(counts, 32).max()) / len(text),
        len(_DOUBLED_MARK.findall(text)) / n,
        len(_WORD_WITHOUT_LETTER.findall(text)) / n,
        len(_SENTENCE_END.findall(text)) / n,
        len(_WORD_END.findall(text)) / n,
    ]


class Trees:
    """Complete trees as arrays: splits by tree and inner node, values by tree and leaf.

    The children of inner node ``i`` are ``2 * i + 1``, for values up to the limit, and ``2 * i + 2``.
    """

    def __init__(self, columns: np.ndarray, limits: np.ndarray, values: np.ndarray, start: float):
        self.columns, self.limits, self.values, self.start = columns, limits, values, start

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        trees, inner = self.columns.shape
        tree, row = np.arange(trees), np.arange(len(x))[:, None]
        node = np.zeros((len(x), trees), np.int64)
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (x[row, self.columns[tree, node]] > self.limits[tree, node])
        total = self.start + self.values[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _best_splits(sums: np.ndarray, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node, the column and bin after which to split, and the gain.

    ``sums`` and ``slopes`` hold first and second derivatives by node, column and bin.
    """
    left, low = sums.cumsum(axis=2), slopes.cumsum(axis=2)
    all_sums, all_slopes = left[:, :, -1:], low[:, :, -1:]
    fit = left**2 / (low + SHRINK) + (all_sums - left) ** 2 / (all_slopes - low + SHRINK) - all_sums**2 / (all_slopes + SHRINK)
    flat = fit[:, :, :-1].reshape(len(fit), -1)
    best = flat.argmax(axis=1)
    return *np.divmod(best, sums.shape[2] - 1), flat[np.arange(len(flat)), best]


def train(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boost ``trees`` trees of ``depth`` splits on rows ``x`` with labels ``y`` of 0 and 1.

    Without rows every score is 0.5, and with one label only all scores are close to it.
    """
    n, width = x.shape
    inner = 2**depth - 1
    columns, limits, values = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    positive = float(np.clip((weight @ y + 0.5) / (weight.sum() + 1), 1e-4, 1 - 1e-4))
    start = np.log(positive / (1 - positive))
    if not n:
        return Trees(columns, limits, values, start)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for column in x.T]
    bins = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    at = np.arange(width) * BINS + bins
    total = np.full(n, start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        pull, slope = weight * (y - p), weight * p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            place = ((node - first)[:, None] * (width * BINS) + at).ravel()
            sums, slopes = (np.bincount(place, np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS) for v in (pull, slope))
            column, cut, gain = _best_splits(sums, slopes)
            for k in np.flatnonzero(gain > LEAST_GAIN):
                columns[tree, first + k], limits[tree, first + k] = column[k], edges[column[k]][cut[k]]
            node = 2 * node + 1 + (x[np.arange(n), columns[tree, node]] > limits[tree, node])
        leaf = node - inner
        values[tree] = RATE * np.bincount(leaf, pull, inner + 1) / (np.bincount(leaf, slope, inner + 1) + SHRINK)
        total += values[tree, leaf]
    return Trees(columns, limits, values, start)


def held_out() -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> Trees:
    """Train on a bounded sample of the labelled documents that are not held out."""
    usable = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    counts = dict(usable.groupBy("label").count().collect())
    by_hash = [usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class) for k in (0, 1)]
    sample = by_hash[0].unionByName(by_hash[1]).join(docs.select("doc_id", "text"), "doc_id")

    def measure(texts: list[bytes | None]) -> list[pa.Array]:
        return [pa.array([statistics(t) for t in texts], pa.list_(pa.float64()))]

    measured = with_findings(sample, ["doc_id", "label"], StructType([StructField("x", ArrayType(DoubleType()))]), measure)
    rows = sorted(measured.select("doc.doc_id", "doc.label", "x").collect())
    y = np.array([r.label for r in rows], np.float64)
    drawn = np.maximum(np.bincount(y.astype(np.int64), minlength=2), 1)
    share = np.array([counts.get(k, 0) for k in (0, 1)]) / max(1, sum(counts.values())) * len(rows) / drawn
    return train(np.array([r.x for r in rows]).reshape(-1, STATISTICS), y, share[y.astype(np.int64)])


def score_documents(docs: DataFrame, model: Trees, keep: list[str]) -> DataFrame:
    """A struct ``doc`` of the ``keep`` columns, with the ``score`` of each text.

    Null texts and texts without words all get the score of zeros in every statistic.
    """

    def find(texts: list[bytes | None]) -> list[pa.Array]:
        return [pa.array(model.scores(np.array([statistics(t) for t in texts]).reshape(-1, STATISTICS)))]

    return with_findings(docs, keep, StructType([StructField("score", DoubleType())]), find)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision of every document, learned from the labels not held out."""
    docs = corpus_table(spark, tables_dir, "documents")
    model = fit(docs, corpus_table(spark, tables_dir, "labels"))
    scored = score_documents(docs, model, ["doc_id"]).select("doc.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
