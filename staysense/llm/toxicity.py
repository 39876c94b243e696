"""Toxicity scores from subword vectors.

A word's vector is the mean of the vectors of its character n-grams, a text's vector the mean
over its words, and a linear softmax over the text vector gives the score. Vectors and softmax
are trained together. A misspelt or inflected word that training never saw shares most of its
n-grams, and so its score, with the words it resembles.

Training uses at most ``SAMPLE_PER_CLASS`` labelled documents of each class. Short snippets of
the clean ones are further clean examples, since every part of a clean text is clean. A fifth of
the sample is kept aside to turn scores into probabilities, with each class weighted by its
share among all labels. Scoring runs where the documents are stored.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from staysense.llm.tables import corpus_table, with_findings
from staysense.llm.words import words_of

NGRAMS = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 8
EPOCHS = 8
BATCH = 32
RATE = 1.0
SAMPLE_PER_CLASS = 1500
#: Snippets taken from each clean document, and their words.
SNIPPETS, SNIPPET_WORDS = 4, 8
THRESHOLD = 0.3
#: Words whose scores a task remembers.
REMEMBERED_WORDS = 500_000


def subwords(word: bytes) -> list[int]:
    """Buckets of the word itself and of its character n-grams, with its ends marked."""
    marked = f"<{word.decode(errors='replace')}>"
    grams = [marked[i : i + n] for n in NGRAMS for i in range(len(marked) - n + 1)]
    return [zlib.crc32(g.encode()) % BUCKETS for g in [marked, *grams]]


class WordScores(dict):
    """Each word's mean subword weight, worked out when first seen."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        score = self[word] = float(self.weights[subwords(word)].mean())
        return score


class ToxicityModel:
    """A trained model folded to one weight for each subword bucket, and an intercept."""

    def __init__(self, weights: np.ndarray, intercept: float):
        self.weights, self.intercept = weights, intercept

    def means(self, texts: list[bytes | None], known: WordScores) -> np.ndarray:
        words = [words_of(t) for t in texts]
        return np.array([sum(map(known.__getitem__, w)) / len(w) if w else 0.0 for w in words])

    def scores(self, texts: list[bytes | None], known: WordScores) -> np.ndarray:
        """The probability that each text is toxic; 0 for texts without words."""
        means = self.means(texts, known)
        silent = [mean == 0 and not words_of(text) for mean, text in zip(means, texts)]
        return np.where(silent, 0.0, 1 / (1 + np.exp(-np.clip(means + self.intercept, -30, 30))))


Bag = tuple[np.ndarray, np.ndarray]


def _bag(words: list[bytes], seen: dict[bytes, np.ndarray]) -> Bag:
    """The subword buckets of a text and each one's share in the text's vector."""
    counts = Counter(words)
    if not counts:
        return np.empty(0, np.int64), np.empty(0, np.float32)
    for word in counts:
        if word not in seen:
            seen[word] = np.array(subwords(word), np.int32)
    lists = [seen[word] for word in counts]
    sizes = np.array([len(x) for x in lists])
    buckets, place = np.unique(np.concatenate(lists), return_inverse=True)
    each = np.array(list(counts.values())) / (sizes * len(words))
    return buckets, np.bincount(place, np.repeat(each, sizes)).astype(np.float32)


def _fit_vectors(bags: list[Bag], y: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit subword vectors and softmax by mini-batch gradient steps; one weight for each bucket.

    Every bucket met is trained, and a step costs only the buckets of its batch. Others get weight zero.
    """
    met, place = np.unique(np.concatenate([b for b, _ in bags]), return_inverse=True)
    ends = np.cumsum([len(b) for b, _ in bags])
    bags = [(at, x) for at, (_, x) in zip(np.split(place, ends[:-1]), bags)]
    vectors = rng.uniform(-0.1, 0.1, (len(met), DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.3, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    past = [np.full(len(vectors), 1e-12, np.float32), np.full_like(softmax, 1e-12), np.full_like(bias, 1e-12)]
    for epoch in range(EPOCHS):
        order, rate = rng.permutation(len(y)), np.float32(RATE * (1 - epoch / EPOCHS))
        for start in range(0, len(order), BATCH):
            rows = order[start : start + BATCH]
            touched, column = np.unique(np.concatenate([bags[row][0] for row in rows]), return_inverse=True)
            shares = np.zeros((len(rows), len(touched)), np.float32)
            shares[np.repeat(np.arange(len(rows)), [len(bags[row][0]) for row in rows]), column] = np.concatenate([bags[row][1] for row in rows])
            text = shares @ vectors[touched]
            logits = text @ softmax + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            steps = shares.T @ (error @ softmax.T), text.T @ error, error.sum(axis=0)
            past[0][touched] += (steps[0] ** 2).mean(axis=1)
            vectors[touched] -= rate * steps[0] / np.sqrt(past[0][touched])[:, None]
            for value, step, before in ((softmax, steps[1], past[1]), (bias, steps[2], past[2])):
                before += step**2
                value -= rate / 3 * step / np.sqrt(before)
    weights = np.zeros(BUCKETS, np.float32)
    weights[met] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return weights


def _calibrate(scores: np.ndarray, y: np.ndarray, prior: float) -> tuple[float, float]:
    """Scale and intercept of the logistic curve from score to probability, by Newton steps."""
    spread = float(scores.std()) or 1.0
    x = np.stack([scores / spread, np.ones_like(scores)], axis=1)
    share = y.mean()
    weight = np.where(y == 1, prior / share, (1 - prior) / (1 - share))
    fit = np.array([1.0, np.log(prior / (1 - prior))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 0.01 * fit
        fit -= np.clip(np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope), -2, 2)
    return float(max(fit[0], 1e-3)) / spread, float(fit[1])


def train(texts: list[bytes | None], labels: list[int], positive_share: float, seed: int = 7) -> ToxicityModel:
    """Train on labelled texts; ``positive_share`` is the share of label 1 to expect.

    With fewer than ten texts of either class, the model gives every text that share.
    """
    prior = float(np.clip(positive_share, 1e-4, 1 - 1e-4))
    y = np.array(labels, np.int64)
    if min((y == 0).sum(), (y == 1).sum()) < 10:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(prior / (1 - prior))))
    rng = np.random.default_rng(seed)
    aside = np.zeros(len(y), bool)
    for label in (0, 1):
        aside[np.flatnonzero(y == label)[::5]] = True
    seen: dict[bytes, np.ndarray] = {}
    bags, known = [], []
    for text, label in ((texts[i], labels[i]) for i in np.flatnonzero(~aside)):
        words = words_of(text)
        starts = rng.integers(0, max(1, len(words) - SNIPPET_WORDS), SNIPPETS * (label == 0))
        parts = [words, *(words[s : s + SNIPPET_WORDS] for s in starts)]
        bags += [_bag(p, seen) for p in parts]
        known += [label] * len(parts)
    seen.clear()
    weights = _fit_vectors(bags, np.array(known), rng)
    model = ToxicityModel(weights, 0.0)
    scale, intercept = _calibrate(model.means([texts[i] for i in np.flatnonzero(aside)], WordScores(weights)), y[aside], prior)
    return ToxicityModel(weights * np.float32(scale), intercept)


def held_out() -> F.Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents that are not held out."""
    usable = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("label"))
    counts = dict(usable.groupBy("label").count().collect())
    by_hash = [usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class) for k in (0, 1)]
    sample = by_hash[0].unionByName(by_hash[1]).join(docs.select("doc_id", F.col("text").cast("binary").alias("text")), "doc_id")
    rows = sorted(sample.select("doc_id", "label", "text").toLocalIterator(), key=lambda r: (r[0], r[1]))
    return train([r[2] and bytes(r[2]) for r in rows], [r[1] for r in rows], counts.get(1, 0) / max(1, sum(counts.values())))


def score_documents(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """A struct ``doc`` of the ``keep`` columns, with the ``score`` of each text.

    Null texts, empty texts and others without words score 0.
    """
    known = WordScores(model.weights)

    def find(texts: list[bytes | None]) -> list[pa.Array]:
        return [pa.array(model.scores(texts, known))]

    return with_findings(docs, keep, StructType([StructField("score", DoubleType())]), find)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``."""
    return score_documents(docs, fit(docs, labels), docs.columns).where(F.col("score") < threshold).select("doc.*")


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision of every document, learned from the labels not held out."""
    docs = corpus_table(spark, tables_dir, "documents")
    model = fit(docs, corpus_table(spark, tables_dir, "labels"))
    scored = score_documents(docs, model, ["doc_id"]).select("doc.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
