"""Sharding by a k-d tree: shards of near equal bytes whose documents resemble each other.

Every document is a point whose coordinates are its metadata: its language, its source and its size.
Starting from one node with all documents, each node is split along its widest coordinate at the
weighted median, so that both halves hold their part of the bytes, until the leaves reach the
target size. A median is found by narrowing an interval: the bytes of each slice of the interval
are summed in parallel, and only the slice with the median is looked at again. The driver sees
one row for each node.

Copies of a text are one point, at the first of their languages and sources, and documents with the
same coordinate are in the order of a hash of their texts. So a cut never parts a group of copies
unless the group alone is too large for the tolerance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysense.llm.tables import corpus_table, small_table, stored

#: Columns that are coordinates, beside the size; a table may lack them.
METADATA = ("lang", "source")
SHARDS = 16
#: Slices of an interval that are summed in one pass.
SLICES = 256
#: A cut may be off by this share of a shard's bytes.
TOLERANCE = 0.005
#: Bits of a key: coordinate, then text hash, then row hash. Copies of a text differ in the last only.
ROW_BITS, TEXT_BITS, PLACE_BITS = 18, 24, 20
NODES = "node:int, leaves:int, axis:int, low:bigint, high:bigint, before:double, wanted:double"
NODE_FIELDS = [field.split(":")[0] for field in NODES.split(", ")]


def points(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and one sort key for each dimension, of every document.

    A null text has no bytes and still counts one, as every document does.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    metadata = [name for name in METADATA if name in docs.columns]
    base = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in metadata],
    )
    base, same_text = stored(base, "shards"), ["text_crc32", "size"]
    if metadata:
        firsts = base.groupBy(same_text).agg(*[F.min(name).alias(name) for name in metadata])
        base = base.drop(*metadata).join(firsts, same_text)
    size_place = F.least(F.log2("size") / 40, F.lit(0.999999)) * (1 << PLACE_BITS)
    places = [*[F.pmod(F.xxhash64(name), F.lit(1 << PLACE_BITS)) for name in metadata], size_place.cast("long")]
    tail = F.shiftleft(F.pmod("text_crc32", F.lit(1 << TEXT_BITS)), ROW_BITS) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << ROW_BITS))
    keys = F.array(*[F.shiftleft(p, TEXT_BITS + ROW_BITS) + tail for p in places])
    return base.select("doc_id", "size", "text_crc32", keys.alias("keys"))


def _slice(key: Column) -> Column:
    """The slice of the interval from ``low`` to ``high`` that holds ``key``; slices keep copies together."""
    width = F.ceil((F.col("high") - F.col("low") + 1) / SLICES)
    copies = 1 << ROW_BITS
    whole = F.when(width > copies, F.ceil(width / copies) * copies)
    from_low = F.when(width > copies, F.col("low") - F.pmod("low", F.lit(copies)))
    together = F.shiftright(key, ROW_BITS) - F.shiftright(F.col("low"), ROW_BITS)
    one_group = F.shiftright(F.col("high"), ROW_BITS) == F.shiftright(F.col("low"), ROW_BITS)
    return (
        F.when(whole.isNotNull(), F.floor((key - from_low) / whole))
        .when(~one_group, together)
        .otherwise(F.floor((key - F.col("low")) / width))
        .cast("long")
    )


def _cuts(rows: DataFrame, nodes: list[tuple], tolerance: float) -> dict[int, tuple[int, int]]:
    """For each node to split, its axis and the highest key of the lower half."""
    cuts: dict[int, tuple[int, int]] = {}
    while nodes:
        table = small_table(rows.sparkSession, [dict(zip(NODE_FIELDS, n)) for n in nodes], NODES)
        slices = (
            rows.join(table, "node")
            .withColumn("key", F.get("keys", F.col("axis")))
            .where(F.col("key").between(F.col("low"), F.col("high")))
            .groupBy("node", "leaves", "axis", "before", "wanted", _slice(F.col("key")).alias("slice"))
            .agg(F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high"))
        )
        order = Window.partitionBy("node").orderBy("slice")
        summed = slices.withColumn("end", F.col("before") + F.sum("bytes").over(order)).withColumn(
            "last_high", F.lag("high").over(order)
        )
        at_median = (
            summed.where(F.col("end") >= F.col("wanted"))
            .groupBy("node")
            .agg(F.min_by(F.struct("leaves", "axis", "low", "high", "end", "bytes", "wanted", "last_high"), "slice").alias("s"))
        )
        nodes = []
        for node, s in at_median.collect():
            over, under = s.end - s.wanted, s.wanted - (s.end - s.bytes)
            if min(over, under) <= tolerance or s.low == s.high:
                below = s.last_high if s.last_high is not None else s.low - 1
                cuts[node] = (s.axis, s.high if over <= under else below)
            else:
                nodes.append((node, s.leaves, s.axis, s.low, s.high, float(s.end - s.bytes), float(s.wanted)))
    return cuts


def kd_shards(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``shard`` (from 0) of every document.

    Give the ``target_bytes`` of a shard or the number of ``shards``. Rows with null or repeated
    ids are sharded like others; an empty table gives an empty result.
    """
    rows = stored(points(docs).withColumn("node", F.lit(0)), "shards")
    total = rows.agg(F.sum("size")).first()[0] or 0
    leaves = shards or max(1, math.ceil(total / target_bytes))
    open_nodes = {0: leaves} if total else {}
    dimensions = range(1 + sum(name in docs.columns for name in METADATA))
    while any(n > 1 for n in open_nodes.values()):
        spread = [F.max(F.get("keys", F.lit(d))) - F.min(F.get("keys", F.lit(d))) for d in dimensions]
        ends = [f(F.get("keys", F.lit(d))) for d in dimensions for f in (F.min, F.max)]
        found = rows.groupBy("node").agg(F.sum("size"), F.array(*spread), F.array(*ends)).collect()
        nodes = []
        for node, size, widths, edges in found:
            if open_nodes.get(node, 1) > 1:
                axis, n = max(dimensions, key=lambda d: widths[d]), open_nodes[node]
                nodes.append((node, n, axis, edges[2 * axis], edges[2 * axis + 1], 0.0, size * (n // 2) / n))
        if not nodes:
            break
        cuts = _cuts(rows, nodes, TOLERANCE * total / leaves)
        table = small_table(
            rows.sparkSession,
            [{"node": k, "axis": axis, "cut": cut, "upper": k + open_nodes[k] // 2} for k, (axis, cut) in cuts.items()],
            "node:int, axis:int, cut:bigint, upper:int",
        )
        moved = F.when(F.get("keys", F.col("axis")) > F.col("cut"), F.col("upper")).otherwise(F.col("node"))
        rows = stored(rows.join(table, "node", "left").select("doc_id", "size", "text_crc32", "keys", moved.alias("node")), "shards")
        open_nodes = {
            child: part
            for node, n in open_nodes.items()
            for child, part in ([(node, n // 2), (node + n // 2, n - n // 2)] if node in cuts else [(node, n)])
        }
    return rows.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"))


def with_slots(sharded: DataFrame) -> DataFrame:
    """Adds ``slot``, a gapless number from 0 within each shard.

    Each shard is numbered in about as many blocks as a block has rows, so that no task sorts a
    whole shard.
    """
    counts = sharded.groupBy("shard").agg(F.ceil(F.sqrt(F.count("*"))).alias("blocks"))
    blocks = small_table(sharded.sparkSession, [r.asDict() for r in counts.collect()], "shard:int, blocks:bigint")
    dealt = sharded.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.col("blocks")))
    per_block = dealt.groupBy("shard", "block").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("block")) - F.col("count")
    offsets = per_block.select("shard", "block", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size"))
    numbered = dealt.withColumn("place", place).join(offsets, ["shard", "block"])
    return numbered.select(*sharded.columns, (F.col("before") + F.col("place") - 1).alias("slot"))


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, for shards of near equal bytes."""
    sharded = with_slots(kd_shards(corpus_table(spark, tables_dir, "documents"), shards=SHARDS))
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
