"""Hard negatives for contrastive training, found by coordinate pruning.

An anchor's positives are the rows of its label with the highest inner products. Its hard negatives
are rows of other labels that score high, but clearly below the positive. Both are searches for the
best rows within a range of scores.

Vectors are sorted by length into pages. A page keeps, for each coordinate of its vectors scaled to
length one, a list of the values in order. The score that a row must reach, the anchor's length and
the page's longest vector give the least cosine that can do. With it, each of the anchor's largest
coordinates allows only a range of values in the same coordinate of a match. The rows within all
these ranges are then scored exactly. Pages that are too short for any match are skipped.

Anchors travel in blocks. A bounded sample of the table, scored first, gives each of them a score to
reach from the start, and that score rises with every page.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysense.llm.tables import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative's score, in percent of the positive's.
LEAST, MOST = 50, 95
PAGE_ROWS, BLOCK_ANCHORS = 2048, 256
#: Groups of pages that are searched side by side.
LANES = 64
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4
SAMPLE_ROWS = 4096
#: Allowed for rounding when cosines are compared; coordinate lists are stored as 32-bit numbers.
SLACK = 1e-6

PAGE = "lane int, longest double, ids binary, labels binary, vectors binary, lists binary, places binary"
BLOCK = "block string, anchors binary, goals binary"
FOUND = "anchor_row long, goal int, vec_id long, row long, score long"


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``row``, ``vec_id``, ``label``, the integer ``vector`` and its ``length``.

    Rows without an id or label, and those with a null vector or any null or non-finite component,
    are left out. Repeated rows stay, each with a ``row`` number of its own.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    good = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = good.select(F.monotonically_increasing_id().alias("row"), "vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector"))
    return stored(rows.withColumn("length", length), "hard_negatives")


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; a shorter vector is filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


def _scaled(vectors: np.ndarray) -> np.ndarray:
    lengths = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    return vectors / np.where(lengths > 0, lengths, 1)


def best_places(scores: np.ndarray, top: int) -> np.ndarray:
    """Where the ``top`` highest scores are, in order; of equal ones the first."""
    if len(scores) > top:
        least = np.partition(scores, -top)[-top]
        above = np.flatnonzero(scores > least)
        places = np.r_[above, np.flatnonzero(scores == least)[: top - len(above)]]
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((places, -scores[places]))]


class Page:
    """Vectors of similar length, in order of id, with their coordinates in order."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, longest: float, lists: np.ndarray, places: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest, self.lists, self.places = ids, labels, vectors, longest, lists, places

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Page:
        """``ids`` holds each row's id and row number."""
        order = np.lexsort((ids[:, 1], ids[:, 0]))
        vectors = vectors[order]
        units = _scaled(vectors).astype(np.float32).T
        places = np.argsort(units, axis=1, kind="stable").astype(np.uint16)
        longest = float(np.sqrt((vectors**2).sum(axis=1)).max(initial=0))
        return cls(ids[order], labels[order], vectors, longest, np.take_along_axis(units, places.astype(np.int64), axis=1), places)

    def within_reach(self, unit: np.ndarray, length: float, score: float) -> np.ndarray:
        """Rows that may reach ``score`` with the anchor of direction ``unit``, in order of id."""
        everything = np.arange(len(self.ids))
        if score <= 0:
            return everything
        if length * self.longest * (1 + SLACK) < score:
            return everything[:0]
        angle = np.arccos(min(1.0, score / (length * self.longest)))
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        own = np.arccos(np.clip(unit[focus], -1, 1))
        low, high = np.cos(np.minimum(np.pi, own + angle)) - SLACK, np.cos(np.maximum(0, own - angle)) + SLACK
        ranges = [(self.lists[f].searchsorted(a, "left"), self.lists[f].searchsorted(b, "right"), f) for f, a, b in zip(focus, low, high)]
        allowed = None
        for start, end, f in sorted(ranges, key=lambda r: r[1] - r[0]):
            if end - start < len(self.ids):
                inside = np.zeros(len(self.ids), bool)
                inside[self.places[f, start:end]] = True
                allowed = inside if allowed is None else allowed & inside
        return everything if allowed is None else np.flatnonzero(allowed)


class Search:
    """The best rows found so far for each goal of a block's anchors.

    A goal is a range of scores, both ends included, of which the ``top`` highest are wanted: among
    the rows of the anchor's label, or among all others.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, goals: np.ndarray, top: int, same_label: bool):
        self.ids, self.labels, self.vectors, self.top, self.same_label = ids, labels, vectors, top, same_label
        self.units, self.lengths = _scaled(vectors), np.sqrt((vectors**2).sum(axis=1))
        self.low, self.high = goals[:, :, 0].copy(), goals[:, :, 1]
        self.found: dict[tuple[int, int], list[tuple[float, int, int]]] = {}

    def visit(self, page: Page) -> None:
        for i in range(len(self.ids)):
            wanted = np.flatnonzero(self.low[i] <= self.high[i])
            if not len(wanted):
                continue
            near = page.within_reach(self.units[i], self.lengths[i], self.low[i, wanted].min())
            if not len(near):
                continue
            scores = page.vectors[near] @ self.vectors[i] if 4 * len(near) < len(page.ids) else (page.vectors @ self.vectors[i])[near]
            fits = (page.labels[near] == self.labels[i]) == self.same_label
            fits &= (scores >= self.low[i, wanted].min()) & (page.ids[near, 1] != self.ids[i, 1])
            near, scores = near[fits], scores[fits]
            for goal in wanted:
                inside = np.flatnonzero((scores >= self.low[i, goal]) & (scores <= self.high[i, goal]))
                if len(inside):
                    best = inside[best_places(scores[inside], self.top)]
                    rows = [(-s, *page.ids[k].tolist()) for s, k in zip(scores[best].tolist(), near[best])]
                    rows = self.found[i, goal] = sorted(self.found.get((i, goal), []) + rows)[: self.top]
                    if len(rows) == self.top:
                        self.low[i, goal] = max(self.low[i, goal], -rows[-1][0])

    def rows(self) -> pa.RecordBatch:
        rows = [(int(self.ids[i, 1]), int(goal), vec_id, row, int(-s)) for (i, goal), best in self.found.items() for s, vec_id, row in best]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["anchor_row", "goal", "vec_id", "row", "score"])


def _arrays(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.stack([batch.column(name).to_numpy() for name in ("vec_id", "row")], axis=1)
    return ids, batch.column("label").to_numpy(), _matrix(batch.column("vector"), width)


def build_pages(vectors: DataFrame, width: int) -> DataFrame:
    """The table as pages of at most ``PAGE_ROWS`` vectors of similar length, longest first."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGE_ROWS):
                page = Page.of(*_arrays(batch.slice(start, PAGE_ROWS), width))
                parts = [x.tobytes() for x in (page.ids, page.labels, page.vectors, page.lists, page.places)]
                lane = pa.array([int(page.ids[0, 1]) * 2654435761 % 2**32 * LANES >> 32], pa.int32())
                yield pa.RecordBatch.from_arrays([lane, pa.array([page.longest]), *(pa.array([p]) for p in parts)], names=["lane", "longest", "ids", "labels", "vectors", "lists", "places"])

    order = [F.desc("length"), F.col("row")]
    sorted_rows = vectors.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(sorted_rows.select("row", "vec_id", "label", "vector").mapInArrow(pack, PAGE), "hard_negatives")


def first_rows(vectors: DataFrame, width: int) -> Page:
    """A bounded sample of the table, drawn by hash, as one page."""
    rows = vectors.orderBy(F.xxhash64("row"), "row").limit(SAMPLE_ROWS).select("row", "vec_id", "label", "vector").toArrow().combine_chunks().to_batches()
    return Page.of(*_arrays(rows[0], width)) if rows else Page.of(np.zeros((0, 2), np.int64), np.zeros(0, np.int64), np.zeros((0, width)))


def best_in_ranges(anchors: DataFrame, pages: DataFrame, sample: Page, width: int, top: int, same_label: bool) -> DataFrame:
    """For each goal of each anchor the ``top`` best rows, with their ``rank`` from 1.

    ``anchors`` has the columns of the vectors and ``goals``, an array of (lowest, highest) scores.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ANCHORS):
                rows = batch.slice(start, BLOCK_ANCHORS)
                ids, labels, vectors = _arrays(rows, width)
                goals = rows.column("goals").to_pylist()
                ends = np.tile([np.inf, -np.inf], (len(goals), max(map(len, goals)), 1))
                for own, given in zip(ends, goals):
                    own[: len(given)] = given
                search = Search(ids, labels, vectors, ends, top, same_label)
                search.visit(sample)
                head = np.c_[ids, labels].tobytes() + vectors.tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([str(ids[0, 1])]), pa.array([head]), pa.array([np.stack([search.low, search.high], axis=2).tobytes()])], names=["block", "anchors", "goals"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, at = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                block, lane, anchors, goals, longest, ids, labels, vectors, lists, places = (c[row].as_py() for c in batch.columns)
                if (block, lane) != key:
                    if at:
                        yield at.rows()
                    size = len(anchors) // (8 * (3 + width))
                    head = np.frombuffer(anchors, np.int64, 3 * size).reshape(size, 3)
                    own = np.frombuffer(anchors, np.float64, offset=24 * size).reshape(size, width)
                    key, at = (block, lane), Search(head[:, :2], head[:, 2], own, np.frombuffer(goals).reshape(size, -1, 2), top, same_label)
                n = len(labels) // 8
                at.visit(Page(np.frombuffer(ids, np.int64).reshape(n, 2), np.frombuffer(labels, np.int64), np.frombuffer(vectors).reshape(n, width), longest, np.frombuffer(lists, np.float32).reshape(width, n), np.frombuffer(places, np.uint16).reshape(width, n)))
        if at:
            yield at.rows()

    blocks = stored(anchors.select("row", "vec_id", "label", "vector", "goals").repartition("row").mapInArrow(pack, BLOCK), "hard_negatives")
    lanes = F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))).alias("lane")
    # Merged, since blocks are far larger once they are copied to all lanes than Spark expects.
    visits = blocks.select("*", lanes).join(pages.withColumnRenamed("labels", "page_labels").hint("merge"), "lane").sortWithinPartitions("block", "lane", F.desc("longest"))
    met = visits.select("block", "lane", "anchors", "goals", "longest", "ids", "page_labels", "vectors", "lists", "places")
    order = Window.partitionBy("anchor_row", "goal").orderBy(F.desc("score"), "vec_id", "row")
    return met.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def hard_negatives(vectors: DataFrame, anchors: Column) -> DataFrame:
    """The hard negatives of each positive of each row of ``vectors`` for which ``anchors`` holds.

    ``vectors`` comes from ``integer_vectors``. Higher scores come first, and of equal ones the smaller
    id. A row is never its own positive. Positives without a row in range have no result. Scores are
    exact up to 2**53; shorter vectors count as filled up with zeros.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    pages, sample = build_pages(vectors, width), first_rows(vectors, width)
    chosen = vectors.where(anchors)
    any_score = F.array(F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    positives = stored(best_in_ranges(chosen.withColumn("goals", any_score), pages, sample, width, POSITIVES, True), "hard_negatives")
    ends = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: F.array(F.ceil(p["score"] * LEAST / 100), F.floor(p["score"] * MOST / 100)).cast("array<double>"))
    goals = positives.groupBy(F.col("anchor_row").alias("row")).agg(ends.alias("goals"))
    negatives = best_in_ranges(chosen.join(goals, "row"), pages, sample, width, NEGATIVES, False)
    found = negatives.select("anchor_row", (F.col("goal") + 1).alias("positive_rank"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    pairs = positives.select("anchor_row", F.col("rank").alias("positive_rank"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    names = chosen.select(F.col("row").alias("anchor_row"), F.col("vec_id").alias("anchor_id"))
    return found.join(pairs, ["anchor_row", "positive_rank"]).join(names, "anchor_row").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
