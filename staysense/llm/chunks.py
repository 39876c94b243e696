"""Removing passages that repeat across or inside documents, by content-defined chunks.

A gear hash rolls over the bytes of each text, and a chunk ends where the hash has enough zero
bits. The hash sees the last ``WINDOW`` bytes only, so text inserted before a passage moves the
passage's chunks without changing them. Chunks with equal digests are copies of each other; one of
the documents that hold a chunk keeps it, where it first stands. Runs of copies of at least
``LEAST_BYTES`` are cut out everywhere else, and so a single false match of the 64-bit digests removes
nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

from staysense.llm.tables import corpus_table, stored, with_findings, without_bytes

WINDOW = 16
#: Zero bits that end a chunk: one byte in 32 does, on average.
CUT_BITS = 5
SHORTEST, LONGEST = 16, 1024
#: Shorter copied text stays, such as common phrases and licence lines.
LEAST_BYTES = 100
GEAR = np.random.default_rng(2024).integers(0, 1 << 32, 256, dtype=np.uint32)

#: ``again`` tells chunks that stand earlier in the same text too.
CHUNK = StructType(
    [
        StructField("digest", LongType()),
        StructField("start", IntegerType()),
        StructField("end", IntegerType()),
        StructField("again", BooleanType()),
    ]
)
RUNS = "array<struct<start:int,end:int,copy:boolean>>"


def cut_points(text: bytes) -> list[int]:
    """Chunk ends of a UTF-8 text, in bytes; no character is cut."""
    data = np.frombuffer(text, np.uint8)
    rolled = GEAR[data]
    step = 1
    while step < WINDOW:
        rolled[step:] += rolled[:-step] << np.uint32(step)
        step *= 2
    ends_here = (rolled >> np.uint32(WINDOW - CUT_BITS)) & np.uint32((1 << CUT_BITS) - 1) == 0
    ends_here[:-1] &= data[1:] & 0xC0 != 0x80
    ends, last = [], 0
    for mark in [*(np.flatnonzero(ends_here) + 1).tolist(), len(text)]:
        while mark - last > LONGEST:
            last += LONGEST
            while text[last] & 0xC0 == 0x80:
                last -= 1
            ends.append(last)
        if mark - last >= SHORTEST:
            ends.append(mark)
            last = mark
    if last < len(text):
        ends.append(len(text))
    return ends


def _chunks(texts: list[bytes | None]) -> list[pa.Array]:
    sizes, starts, ends, digests, again = [], [], [], [], []
    for text in texts:
        cuts = cut_points(text) if text else []
        sizes.append(len(cuts))
        first = [0, *cuts[:-1]] if cuts else []
        starts += first
        ends += cuts
        met: set[int] = set()
        for a, b in zip(first, cuts):
            digest = xxhash.xxh3_64_intdigest(text[a:b])
            digests.append(digest)
            again.append(digest in met)
            met.add(digest)
    fields = [np.array(digests, np.uint64).view(np.int64), np.array(starts, np.int32), np.array(ends, np.int32), np.array(again, bool)]
    rows = pa.StructArray.from_arrays([pa.array(x) for x in fields], names=CHUNK.names)
    return [pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), rows)]


def _joined(spans: Column) -> Column:
    """Neighbouring spans joined into runs, copies apart from kept text."""

    def add(runs: Column, s: Column) -> Column:
        last = F.try_element_at(runs, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), s["end"].alias("end"), s["copy"].alias("copy"))
        goes_on = (last["end"] == s["start"]) & (last["copy"] == s["copy"])
        kept = F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0)))
        return F.when(goes_on, F.concat(kept, F.array(longer))).otherwise(F.concat(runs, F.array(s)))

    return F.aggregate(F.array_sort(spans), F.array().cast(RUNS), add)


def repeated_runs(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``key`` and ``runs`` of the documents with at least ``least_bytes`` in one piece that also stand elsewhere.

    ``runs`` are byte ranges; ``copy`` tells those that another document, or an earlier place in this one, keeps. The key is a hash of
    id and text, so that equal rows count as one document.
    """
    keyed = docs.select(document_key().alias("key"), "text")
    found = with_findings(keyed, ["key"], StructType([StructField("chunks", ArrayType(CHUNK))]), _chunks, rows_per_batch=200)
    chunks = stored(found.select("doc.key", F.inline("chunks")), "chunks")
    owners = stored(
        chunks.groupBy("digest")
        .agg(F.min("key").alias("owner"), F.max("key").alias("last"), F.max("again").alias("inside"))
        .where("owner < last OR inside")
        .select("digest", "owner"),
        "chunks",
    )
    copy = (F.col("key") != F.col("owner")) | F.col("again")
    copies = chunks.join(owners, "digest").select("key", F.struct("start", "end", copy.alias("copy")).alias("span"))
    runs = copies.groupBy("key").agg(F.collect_set("span").alias("spans")).select("key", _joined(F.col("spans")).alias("runs"))
    return runs.select("key", F.filter("runs", lambda r: r["end"] - r["start"] >= least_bytes).alias("runs")).where(F.size("runs") > 0)


def document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def without_repeats(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """A struct ``doc`` of all columns, its text without copied passages, and the ``runs`` found.

    A text that copies others throughout becomes empty; its row stays. Null and empty texts have no
    chunks. Equal rows are treated alike.
    """
    runs = stored(repeated_runs(docs, least_bytes), "chunks").withColumnRenamed("key", "of")
    rows = docs.select(F.struct("*").alias("doc"), document_key().alias("key"))
    found = F.coalesce("runs", F.array().cast(RUNS))
    joined = rows.join(runs, F.col("key") == F.col("of"), "left").select("doc", found.alias("runs"))
    text = without_bytes(F.col("doc.text"), F.filter("runs", lambda r: r["copy"]))
    return joined.select(F.col("doc").withField("text", text).alias("doc"), "runs")


def repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and how many bytes it shares and lost."""
    kept = without_repeats(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    size = lambda runs: F.aggregate(runs, F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return kept.select(
        "doc.doc_id",
        (F.size("runs") > 0).alias("has_repeats"),
        size(F.col("runs")).alias("shared_bytes"),
        size(F.filter("runs", lambda r: r["copy"])).alias("removed_bytes"),
        "doc.text",
    )
