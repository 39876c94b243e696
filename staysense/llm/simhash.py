"""Near-duplicate groups by SimHash: texts whose 64-bit fingerprints differ in few bits.

A fingerprint has eight bytes, each at its own position. Four differing bits touch at most
four bytes, so linked fingerprints agree in at least four positional bytes. The inverted
index lists fingerprints under triples of positional bytes, chosen so that any four agreeing
bytes contain a listed triple; each pair met in a list has its shared bytes tallied, pairs
below the guaranteed minimum are dropped and the rest are verified bit by bit.

Equal texts share one fingerprint and enter the index once. A list with many fingerprints is
cut into blocks that are compared two at a time, and a block gives the links of a spanning
forest only, so a large group of near copies never yields all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staysense.llm.components import connected_components
from staysense.llm.tables import corpus_table, stored, with_findings

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
MIN_SHARED_BYTES = 8 - MAX_BITS
#: Fingerprints of one index list that a task compares at once.
LIST_BLOCK = 4096
#: Lists up to this length give every link; longer ones a spanning forest.
SHORT_LIST = 16


def positional_triples() -> list[tuple[int, int, int]]:
    """Triples of the eight byte positions such that any four positions contain one of them."""
    group = [0, 0, 0, 1, 1, 1, 2, 2]
    wanted = ((0, 0, 0), (1, 1, 1), (0, 0, 1), (1, 1, 2), (0, 2, 2))
    return [t for t in combinations(range(8), 3) if tuple(group[p] for p in t) in wanted]


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text; zero for a null text or one without words."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    if len(parts) <= words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[s : e - 1], SEED) for s, e in zip([0, *ends], ends[words - 1 :])]
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = np.array(hashes[start : start + 65536], np.uint64)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` of every document; ``fp`` holds the 64 bits as a signed long."""
    def find(texts: list[bytes | None]) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))]

    fields = StructType([StructField("fp", LongType())])
    return with_findings(docs, ["doc_id"], fields, find).select("doc.doc_id", "fp")


def _close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs share enough positional bytes and then differ in few enough bits."""
    differ = a ^ b
    shared = (np.ascontiguousarray(differ).view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = shared >= MIN_SHARED_BYTES
    near[near] = np.bitwise_count(differ[near]) <= MAX_BITS
    return near


def spanning_links(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all close pairs do, one for each but the first of a component."""
    left, right = [], []
    rest = np.unique(prints)
    frontier: list[np.uint64] = []
    while len(rest):
        if not frontier:
            frontier, rest = [rest[0]], rest[1:]
        at = frontier.pop()
        near = _close(rest, np.full(len(rest), at, np.uint64))
        found = rest[near]
        left.append(np.full(len(found), at, np.uint64))
        right.append(found)
        frontier.extend(found)
        rest = rest[~near]
    return np.concatenate(left or [prints[:0]]), np.concatenate(right or [prints[:0]])


def _links_of_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each run of equal (key, pair) in rows sorted by them; runs may cross batches."""
    key, pair, prints = (np.empty(0, np.int64) for _ in range(3))

    def links(key, pair, prints):
        starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (pair[1:] != pair[:-1])]) if len(key) else key
        sizes = np.diff(np.r_[starts, len(key)])
        run = np.repeat(np.arange(len(starts)), sizes)
        short = np.repeat(sizes <= SHORT_LIST, sizes)
        bits = prints.view(np.uint64)
        left, right = [], []
        for step in range(1, SHORT_LIST):
            at = np.flatnonzero((run[step:] == run[:-step]) & short[step:]) if step < len(run) else key[:0]
            if not len(at):
                break
            at = at[_close(bits[at], bits[at + step])]
            left.append(bits[at])
            right.append(bits[at + step])
        for i in np.flatnonzero(sizes > SHORT_LIST):
            a, b = spanning_links(bits[starts[i] : starts[i] + sizes[i]])
            left.append(a)
            right.append(b)
        arrays = [np.concatenate(x or [bits[:0]]).view(np.int64) for x in (left, right)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["a", "b"])

    for batch in batches:
        new = (np.asarray(c) for c in batch.columns)
        key, pair, prints = (np.concatenate([old, x]) for old, x in zip((key, pair, prints), new))
        if not len(key):
            continue
        last = int(np.argmax((key == key[-1]) & (pair == pair[-1])))
        yield links(key[:last], pair[:last], prints[:last])
        key, pair, prints = key[last:], pair[last:], prints[last:]
    yield links(key, pair, prints)


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (column ``fp``) that connect every close pair."""
    byte = lambda p: F.shiftrightunsigned("fp", 8 * p).bitwiseAND(F.lit(255))
    keys = [
        F.lit(n << 24) + F.shiftleft(byte(p), 16) + F.shiftleft(byte(q), 8) + byte(r)
        for n, (p, q, r) in enumerate(positional_triples())
    ]
    lists = prints.select(F.explode(F.array(*keys)).alias("key"), "fp")
    long_lists = stored(
        lists.groupBy("key").count().where(F.col("count") > LIST_BLOCK)
        .select("key", F.ceil(F.col("count") / LIST_BLOCK).alias("blocks")),
        "simhash",
    )
    block = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other),
    )
    dealt = lists.join(long_lists, "key", "left").select(
        "key", F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("long")))).alias("pair"), "fp"
    )
    return dealt.repartition("key", "pair").sortWithinPartitions("key", "pair").mapInArrow(_links_of_lists, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every document.

    ``component_id`` is the smallest doc_id reachable over links of at most ``MAX_BITS``
    differing bits. Null texts, empty texts and texts of white space have fingerprint zero and
    are linked like any other. Rows with a null doc_id keep their row and never name a group;
    repeated rows stay repeated. Further columns of ``docs`` are ignored.
    """
    own = stored(fingerprints(docs, words), "simhash")
    prints = stored(own.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash")
    tree = connected_components(near_links(prints))
    linked = tree.select(F.col("node").alias("fp"), "parent")
    rooted = prints.join(linked, "fp", "left").select("fp", "first_id", F.coalesce("parent", "fp").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(rooted.join(firsts, "root").select("fp", "component_id"), "simhash")
    return own.join(groups, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(corpus_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document, with all its columns, of each near-duplicate group: the one with the smallest id.

    Of repeated rows one stays. Documents without an id come last, so that a group of such keeps one too.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "simhash")
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    ids = rows.select("row", F.col("doc.doc_id").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    leaders = groups.join(ids, "row").groupBy("component_id").agg(F.min(order)["row"].alias("row"))
    return rows.join(leaders, "row", "left_semi").select("doc.*")
