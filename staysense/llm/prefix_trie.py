"""Conversations that begin alike, as a trie with totals for each subtree.

A node of depth ``d`` stands for a distinct sequence of first ``d`` turns. Sequences are compared by
fingerprint: every turn is hashed with its position, and the hashes of a sequence are combined by
exclusive or. So a node's parent follows from its own last turn, and a long conversation can be cut
into pieces that are worked on side by side.

Subtree totals come from a rollup in bands of ``BAND`` levels. A node's values go only to its
ancestors within its band. The first nodes of the bands then form a smaller trie of their own, which
is totalled in the same way, and its completed totals go to the ancestors in the band above. A row
is thus copied at most ``BAND`` times, and the number of rounds is the logarithm, to that base, of
the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysense.llm.tables import stored

BAND = 32
#: Turns of a conversation that are worked on together, and conversation ids hashed as one string.
PIECE, ID_BITS = 1024, 12
NODE = ["depth", "u", "v"]


def running(rows: DataFrame, piece: str, order: Sequence[str], values: Sequence[str], total: Callable, add: Callable) -> DataFrame:
    """``rows`` with running totals of ``values`` over each conversation, in place of the values.

    ``piece`` numbers the parts of a conversation in their order. Totals are taken within the parts,
    and those of the parts before are added.
    """
    within = Window.partitionBy("conv_id", piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("conv_id", piece).agg(*(total(v).alias(v) for v in values))
    before = pieces.select("conv_id", piece, *(total(v).over(earlier).alias(f"{v}_before") for v in values))
    joined = rows.withColumns({v: total(v).over(within) for v in values}).join(before.where(f"{values[0]}_before is not null"), ["conv_id", piece], "left")
    return joined.select(*(F.coalesce(add(F.col(c), F.col(f"{c}_before")), c).alias(c) if c in values else c for c in rows.columns))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), the hashes ``a`` and ``b`` of role and text, and ``chars``.

    Turns are in order of ``turn``, null first; those of equal number are ordered by their hashes.
    Repeated rows are turns of their own, a null role or text counts as empty, and rows without a
    ``conv_id`` are left out.
    """
    said = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"), F.length(said[1]).cast("long").alias("chars")
    )
    order = ["turn", "a", "b", "row"]
    dealt = turns.withColumn("row", F.monotonically_increasing_id()).repartitionByRange("conv_id", *order)
    pieces = stored(dealt.select("*", F.spark_partition_id().alias("piece"), F.lit(1).cast("long").alias("position")), "trie")
    return running(pieces, "piece", order, ["position"], F.sum, lambda x, y: x + y).select("conv_id", "position", "a", "b", "chars")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node on the way of every conversation: its fingerprint ``u``, ``v`` and its last turn's share of it."""
    root = conversations.select("conv_id", *(F.lit(0).cast("long").alias(c) for c in ("depth", "last_u", "last_v", "chars")))
    shares = (F.xxhash64("position", x) for x in ("a", "b"))
    steps = turns.select("conv_id", F.col("position").cast("long").alias("depth"), *(s.alias(f"last_{x}") for s, x in zip(shares, "uv")), "chars")
    cut = root.unionByName(steps).select("*", F.col("last_u").alias("u"), F.col("last_v").alias("v"), F.floor(F.col("depth") / PIECE).alias("piece"))
    return running(cut, "piece", ["depth"], ["u", "v"], F.bit_xor, lambda x, y: x.bitwiseXOR(y)).drop("piece")


def _to_ancestors(values: DataFrame, paths: DataFrame, step: int, band: int) -> DataFrame:
    """The sums of ``values`` over the nodes below each node of their band, and over itself.

    ``values`` has a row for each node, named by ``conv_id`` and ``depth``. Nodes are ``step`` levels apart.
    """
    way = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    level = F.col("depth") - F.col("depth") % band
    lines = paths.where(F.col("depth") % step == 0).withColumn("band", level).select("conv_id", "depth", "band", F.collect_list(F.struct("u", "v")).over(way).alias("line"))
    copied = values.join(lines, ["conv_id", "depth"]).select("conv_id", "band", "leaves", "saved", F.posexplode("line").alias("place", "node"))
    return copied.groupBy((F.col("band") + F.col("place") * step).alias("depth"), "node.u", "node.v").agg(
        F.min("conv_id").alias("conv_id"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    )


def subtree_totals(values: DataFrame, paths: DataFrame, deepest: int, height: int = BAND, step: int = 1) -> DataFrame:
    """``leaves`` and ``saved`` of all nodes, summed over their subtrees."""
    band = step * height
    within = _to_ancestors(values, paths, step, band)
    if deepest < band:
        return within
    within = stored(within, "trie")
    completed = subtree_totals(within.where(F.col("depth") % band == 0), paths, deepest, height, band)
    passed_on = completed.where("depth > 0").withColumn("depth", F.col("depth") - step)
    both = within.unionByName(_to_ancestors(passed_on, paths, step, band))
    return both.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _id_hashes(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids in order, joined by commas.

    Ids are joined in strings of bounded length first. A node's strings are then hashed one after the
    other as they arrive, so that no node's ids are held together.
    """
    ends = paths.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.bit_xor("last_u").alias("u"), F.bit_xor("last_v").alias("v"))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    strings = ends.groupBy(*NODE, F.shiftright("conv_id", ID_BITS).alias("place")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key != node:
                    if node:
                        done.append([*node, sha.hexdigest()])
                    node, sha = key, hashlib.sha256(ids.encode())
                else:
                    sha.update(f",{ids}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in [*node, sha.hexdigest()]], names=[*NODE, "ends_sha256"])

    ordered = strings.repartition(*NODE).sortWithinPartitions(*NODE, "place").select(*NODE, "ids")
    return ordered.mapInArrow(digest, "depth long, u long, v long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row for each node of the trie of ``turns``, which come from ``numbered_turns``.

    A node is named by its ``depth`` and by the smallest ``conv_id`` that passes through it.
    ``n_convs`` counts all that do, ``n_leaves`` the nodes without children in its subtree, and
    ``saved_tokens`` the characters that storing each shared turn once saves there. ``conversations``
    lists the ``conv_id`` of all conversations, if some have no turns; they end at the root.
    Without conversations there are no nodes.
    """
    everyone = (turns if conversations is None else conversations).select("conv_id").distinct()
    paths = stored(_paths(turns, everyone), "trie")
    nodes = paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.max(c).alias(c) for c in ("chars", "last_u", "last_v")))
    above = {"up": F.col("depth") - 1, "up_u": F.col("u").bitwiseXOR(F.col("last_u")), "up_v": F.col("v").bitwiseXOR(F.col("last_v"))}
    nodes = stored(nodes.withColumns(above), "trie")
    children = nodes.where("depth > 0").groupBy(F.col("up").alias("depth"), F.col("up_u").alias("u"), F.col("up_v").alias("v")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    values = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(values, paths, deepest, band).select(*NODE, F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    whole = nodes.join(totals, NODE).join(_id_hashes(paths), NODE, "left")
    parents = nodes.select(F.col("depth").alias("up"), F.col("u").alias("up_u"), F.col("v").alias("up_v"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, ["up", "up_u", "up_v"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
