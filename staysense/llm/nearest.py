"""Exact top-k search by inner product in an M-tree.

An extra coordinate makes all vectors equally long, so that a higher inner product is a smaller
distance and the triangle inequality holds. The leaves of the tree have routing vectors drawn from the
table, more of them for a larger table; some of these are promoted to route the level above, until
few are left. Each vector goes down to a leaf and keeps its distance to the leaf's routing vector. A
leaf's vectors are stored in pages of bounded size, each of which covers a ring of such distances.

Queries travel in blocks of neighbours. A block goes down the tree with the routing vectors' own
scores as first bounds. Stored distances to the parent rule out nodes before their distances are
computed, and covering radii rule out others after. The block then meets the pages whose rings reach
into one of its bounds, nearest leaf first, and the bounds shrink as it goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysense.llm.tables import corpus_table, stored

TOP = 20
SCALE = 64
#: Rows for each leaf, as long as the routing vectors fit in ``ROUTING_BYTES``; larger leaves have more pages.
LEAF_ROWS = 2048
ROUTING_BYTES = 4 << 20
#: Nodes that one node of the level above routes to, on average.
FANOUT = 32
PAGE_ROWS = 2048
BLOCK_QUERIES = 256
#: Relative error allowed for when distances are compared.
SLACK = 1e-9

PLACED = "row long, vec_id long, vector binary, leaf int, distance double"
PAGE = "leaf int, near double, far double, rows binary, vec_ids binary, vectors binary, distances binary"
BLOCK = "block string, leaf int, gap double, low double, high double, query_rows binary, query_ids binary, queries binary"


def quantised(embeddings: DataFrame) -> DataFrame:
    """``row``, ``vec_id`` and integer ``vector``, of rows with an id and finite components only.

    Rows that share an id all stay, each with a ``row`` number of its own.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    good = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(whole, F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    return stored(good.select(F.monotonically_increasing_id().alias("row"), "vec_id", vector.alias("vector")), "nearest")


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


class Tree:
    """The routing vectors, level by level from the leaves up; each level is the first part of the one below."""

    def __init__(self, rows: np.ndarray, vectors: pa.Array, width: int, longest: float, fanout: int):
        self.rows, self.width, self.longest = rows, width, longest
        self.vectors = self.lengthened(vectors, True)
        self.sizes = [len(rows)]
        #: For each level but the highest, every node's parent and the distance to it.
        self.parents: list[np.ndarray] = []
        self.to_parent: list[np.ndarray] = []
        while self.sizes[-1] > fanout:
            below, above = self.sizes[-1], -(-self.sizes[-1] // fanout)
            gaps = distances(self.vectors[:below], self.vectors[:above])
            parent = gaps.argmin(axis=1)
            parent[:above] = np.arange(above)
            self.parents.append(parent)
            self.to_parent.append(gaps[np.arange(below), parent])
            self.sizes.append(above)

    def lengthened(self, vectors: pa.Array, of_table: bool) -> np.ndarray:
        """Rows of equal width; vectors of the table get a last coordinate that makes them equally long, queries get 0."""
        sizes = np.diff(vectors.offsets.to_numpy())
        rows = np.zeros((len(vectors), self.width + 1))
        rows[np.arange(self.width + 1) < sizes[:, None]] = vectors.flatten().to_numpy()
        if of_table:
            rows[:, -1] = np.sqrt(np.maximum(self.longest - (rows**2).sum(axis=1), 0))
        return rows

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's leaf, found by going to the nearest node of each level, and the distance to it."""
        gaps = distances(vectors, self.vectors[: self.sizes[-1]])
        node, gap = gaps.argmin(axis=1), gaps.min(axis=1)
        for parents in reversed(self.parents):
            below = np.empty_like(node)
            for parent in np.unique(node):
                mine, children = np.flatnonzero(node == parent), np.flatnonzero(parents == parent)
                gaps = distances(vectors[mine], self.vectors[children])
                below[mine], gap[mine] = children[gaps.argmin(axis=1)], gaps.min(axis=1)
            node = below
        return node, gap

    def cover(self, leaf_radii: np.ndarray) -> None:
        """Set the covering radii of all levels from those of the leaves; an empty leaf has minus infinity."""
        self.radii = [leaf_radii]
        for parents, gaps, size in zip(self.parents, self.to_parent, self.sizes[1:]):
            radii = np.full(size, -np.inf)
            np.maximum.at(radii, parents, gaps + self.radii[-1])
            self.radii.append(radii)

    def bounds(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The distance that belongs to an inner product, rounded up."""
        squares = (queries**2).sum(axis=1) + self.longest - 2 * scores
        return np.sqrt(np.maximum(squares, 0)) * (1 + SLACK) + 1e-6 * np.sqrt(self.longest + 1)

    def leaves_near(self, queries: np.ndarray, own: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leaves that may hold one of the ``top`` best of any query, the distances to them, and the bounds."""
        bounds, nodes = np.full(len(queries), np.inf), np.arange(self.sizes[-1])
        for level in reversed(range(len(self.sizes))):
            scores = np.where(self.rows[nodes] == own[:, None], -np.inf, queries @ self.vectors[nodes].T)
            if len(nodes) >= top:
                bounds = np.minimum(bounds, self.bounds(queries, np.partition(scores, -top, axis=1)[:, -top]))
            gaps = distances(queries, self.vectors[nodes])
            near = (gaps - self.radii[level][nodes] <= bounds[:, None]).any(axis=0)
            nodes, gaps = nodes[near], gaps[:, near]
            if level:
                parents, radii = self.parents[level - 1], self.radii[level - 1]
                children = np.flatnonzero(np.isin(parents, nodes))
                from_parent = gaps[:, np.searchsorted(nodes, parents[children])] - self.to_parent[level - 1][children]
                nodes = children[(np.abs(from_parent) - radii[children] <= bounds[:, None]).any(axis=0)]
        return nodes, gaps, bounds


def choose_routes(vectors: DataFrame, leaf_rows: int = LEAF_ROWS, fanout: int = FANOUT) -> Tree:
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest, width = vectors.agg(F.count("*"), F.max(square), F.max(F.size("vector"))).first()
    leaves = min(-(-count // leaf_rows), max(1, ROUTING_BYTES // (8 * (width or 0) + 8)))
    sample = vectors.orderBy(F.xxhash64("row"), "row").limit(leaves).collect()
    rows, drawn = np.array([r.row for r in sample], np.int64), pa.array([r.vector for r in sample], pa.list_(pa.float64()))
    return Tree(rows, drawn, width or 0, longest or 0.0, fanout)


def _placed(vectors: DataFrame, tree: Tree, of_table: bool) -> DataFrame:
    """Adds the ``leaf`` and the ``distance`` to its routing vector; vectors are lengthened."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = tree.lengthened(batch.column(2), of_table)
                leaf, distance = tree.place(rows)
                packed = pa.array([r.tobytes() for r in rows], pa.binary())
                columns = [batch.column(0), batch.column(1), packed, pa.array(leaf.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "vec_id", "vector", "leaf", "distance"])

    return vectors.select("row", F.col("vec_id").cast("long"), "vector").mapInArrow(run, PLACED)


def build_pages(vectors: DataFrame, tree: Tree) -> DataFrame:
    """The pages of all leaves: rows, ids, vectors and distances to the routing vector, in order of distance."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids, leaf, distance = (batch.column(i).to_numpy() for i in (0, 1, 3, 4))
            edges = np.flatnonzero(np.diff(leaf, prepend=-1, append=-1))
            pages = []
            for first, last in zip(edges[:-1], edges[1:]):
                for low in range(first, last, PAGE_ROWS):
                    page = slice(low, min(low + PAGE_ROWS, last))
                    packed = [x[page].tobytes() for x in (rows, ids)] + [b"".join(batch.column(2)[page].to_pylist()), distance[page].tobytes()]
                    pages.append([leaf[low], distance[page][0], distance[page][-1], *packed])
            if pages:
                kinds = [pa.int32(), pa.float64(), pa.float64(), *[pa.binary()] * 4]
                names = ["leaf", "near", "far", "rows", "vec_ids", "vectors", "distances"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pages), kinds)], names=names)

    order = ["leaf", "distance", "vec_id", "row"]
    placed = stored(_placed(vectors, tree, True), "nearest")
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, PAGE)


def _blocks(queries: DataFrame, tree: Tree, top: int) -> DataFrame:
    """Queries in blocks of neighbours, one row for each leaf that a block must visit."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        own, ids = rows["row"].to_numpy(np.int64), rows["vec_id"].to_numpy(np.int64)
        vectors = np.frombuffer(b"".join(rows["vector"])).reshape(len(ids), -1)
        leaves, gaps, bounds = tree.leaves_near(vectors, own, top)
        ring = {"gap": (gaps - tree.radii[0][leaves]).min(axis=0), "low": (gaps - bounds[:, None]).min(axis=0), "high": (gaps + bounds[:, None]).max(axis=0)}
        packed = {"query_rows": own.tobytes(), "query_ids": ids.tobytes(), "queries": vectors.tobytes()}
        return pd.DataFrame({"block": f"{rows['leaf'].iloc[0]}-{rows['part'].iloc[0]}", "leaf": leaves, **ring}).assign(**packed)

    placed = stored(_placed(queries, tree, False), "nearest")
    counts = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("parts"))
    dealt = placed.join(counts, "leaf").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts"))).drop("parts")
    return dealt.groupBy("leaf", "part").applyInPandas(pack, BLOCK)


class _Best:
    """The best scores so far of one block's queries."""

    def __init__(self, tree: Tree, rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, top: int):
        self.tree, self.own, self.ids, self.queries, self.top = tree, rows, ids, queries, top
        self.scores = np.full((len(ids), top), -np.inf)
        self.found = np.full((len(ids), top), np.iinfo(np.int64).max)

    def visit(self, leaf: int, rows: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, to_leaf: np.ndarray) -> None:
        bounds = self.tree.bounds(self.queries, self.scores[:, -1])
        centre = distances(self.queries, self.tree.vectors[leaf : leaf + 1])[:, 0]
        low = np.searchsorted(to_leaf, (centre - bounds).min(), "left")
        high = np.searchsorted(to_leaf, (centre + bounds).max(), "right")
        if low >= high:
            return
        ids = vec_ids[low:high]
        scores = self.queries @ vectors[low:high].T
        scores[self.own[:, None] == rows[low:high]] = -np.inf
        for row in np.flatnonzero(scores.max(axis=1) >= self.scores[:, -1]):
            least, last = self.scores[row, -1], self.found[row, -1]
            at = np.flatnonzero((scores[row] > least) | (scores[row] == least) & (ids < last))
            both = np.r_[self.scores[row], scores[row, at]], np.r_[self.found[row], ids[at]]
            order = np.lexsort((both[1], -both[0]))[: self.top]
            self.scores[row], self.found[row] = both[0][order], both[1][order]

    def results(self) -> pa.RecordBatch:
        real = np.isfinite(self.scores)
        times = real.sum(axis=1)
        columns = [np.repeat(self.own, times), np.repeat(self.ids, times), self.found[real], self.scores[real].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_row", "query_id", "vec_id", "score"])


def visits(vectors: DataFrame, queries: DataFrame, tree: Tree, top: int = TOP) -> DataFrame:
    """Each block of queries with each page that it must visit."""
    pages = stored(build_pages(vectors, tree), "nearest")
    radii = np.full(len(tree.rows), -np.inf)
    for leaf, radius in pages.groupBy("leaf").agg(F.max("far")).collect():
        radii[leaf] = radius
    tree.cover(radii)
    blocks = stored(_blocks(queries, tree, top), "nearest")
    return blocks.join(pages, "leaf").where((F.col("far") >= F.col("low")) & (F.col("near") <= F.col("high")))


def top_inner_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``top`` vectors.

    Both tables come from one call of ``quantised``. Ties go to the smaller id; a query row is never its
    own result, but other rows of the same id are, and one without other vectors has no rows. Shorter
    vectors count as filled up with zeros.
    """
    tree = choose_routes(vectors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, best = None, None
        for batch in batches:
            for at in range(batch.num_rows):
                block, leaf, own, ids, asked, rows, vec_ids, held, to_leaf = (c[at].as_py() for c in batch.columns)
                if block != name:
                    if best:
                        yield best.results()
                    name, matrix = block, np.frombuffer(asked).reshape(-1, tree.width + 1)
                    best = _Best(tree, np.frombuffer(own, np.int64), np.frombuffer(ids, np.int64), matrix, top)
                page = np.frombuffer(rows, np.int64), np.frombuffer(vec_ids, np.int64), np.frombuffer(held).reshape(-1, tree.width + 1)
                best.visit(leaf, *page, np.frombuffer(to_leaf))
        if best:
            yield best.results()

    ordered = visits(vectors, queries, tree, top).sortWithinPartitions("block", "gap", "near")
    met = ordered.select("block", "leaf", "query_rows", "query_ids", "queries", "rows", "vec_ids", "vectors", "distances")
    found = met.mapInArrow(search, "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best matches, by inner product, of every twentieth vector among all others."""
    vectors = quantised(corpus_table(spark, tables_dir, "embeddings"))
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))
