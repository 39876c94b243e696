"""Packing tokenised documents into rows of fixed length for training.

Documents longer than a row are cut into consecutive pieces, with no token lost. Pieces are then
placed longest first, each into the open row whose free space fits it best; a segment tree over
free spaces finds that row. Each task packs the documents it reads, a bounded number of tokens at
a time, so nothing is shuffled and memory stays bounded.

A packed row holds its ids and positions as little-endian binary, ready for ``numpy.frombuffer``:

- ``ids``: ``row_tokens`` 16- or 32-bit ids, padded with ``PAD`` at the end
- ``cu_seqlens``: cumulative lengths of the segments, from 0
- ``positions``: 32-bit position of each token, starting again at 0 in each segment and in the padding
- ``segments``: the document of each segment, and the segment's first token in that document
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from staysense.llm.tables import corpus_table
from staysense.llm.unigram import UnigramTokenizer, tokenizer_path

ROW_TOKENS = 2048
#: Tokens that a task packs together.
WINDOW_TOKENS = 1 << 21
#: Ends each document, and fills up rows.
END, PAD = 2, 0


class SpaceTree:
    """Counts open rows by free space; finds the smallest free space that is large enough."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.count = [0] * (2 * self.size)

    def add(self, space: int, change: int) -> None:
        at = space + self.size
        while at:
            self.count[at] += change
            at //= 2

    def best(self, need: int) -> int | None:
        at = need + self.size
        if self.count[at]:
            return need
        while at > 1:
            if at % 2 == 0 and self.count[at + 1]:
                at += 1
                while at < self.size:
                    at = 2 * at if self.count[2 * at] else 2 * at + 1
                return at - self.size
            at //= 2
        return None


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of piece numbers, each row of at most ``capacity`` tokens, packed best-fit decreasing."""
    tree, open_rows, rows = SpaceTree(capacity), {}, []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        space = tree.best(lengths[piece])
        if space is None:
            row, space = len(rows), capacity
            rows.append([])
        else:
            row = open_rows[space].pop()
            tree.add(space, -1)
        rows[row].append(piece)
        left = space - lengths[piece]
        if left:
            open_rows.setdefault(left, []).append(row)
            tree.add(left, 1)
    return rows


def pack_documents(docs: DataFrame, tokenizer: UnigramTokenizer, row_tokens: int = ROW_TOKENS, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """The packed rows of ``docs``; see the module's description for the columns.

    ``row_id`` is unique. A null or empty text adds nothing; a repeated document is packed again.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = np.dtype("<u2" if len(tokenizer.pieces) <= 1 << 16 else "<i4")

    def packed(ids: list[np.ndarray], names: list) -> Iterator[dict]:
        pieces = [(n, at) for n, x in enumerate(ids) for at in range(0, len(x), row_tokens)]
        for row in best_fit([min(row_tokens, len(ids[n]) - at) for n, at in pieces], row_tokens):
            parts = [ids[n][at : at + row_tokens] for n, at in (pieces[p] for p in row)]
            ends = np.cumsum([len(p) for p in parts])
            tokens = np.full(row_tokens, PAD, id_type)
            tokens[: ends[-1]] = np.concatenate(parts)
            yield {
                "ids": tokens.tobytes(),
                "cu_seqlens": [0, *ends.tolist()],
                "positions": np.concatenate([np.arange(n, dtype="<i4") for n in (*map(len, parts), row_tokens - ends[-1])]).tobytes(),
                "segments": [{"doc_id": names[n], "start": at} for n, at in (pieces[p] for p in row)],
            }

    fields = f"row_id long, ids binary, cu_seqlens array<int>, positions binary, segments array<struct<doc_id:{kind},start:int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, written = TaskContext.get().partitionId() << 40, 0
        ids: list[np.ndarray] = []
        names: list = []

        def flush(before: int) -> Iterator[pa.RecordBatch]:
            rows = list(packed(ids, names))
            for start in range(0, len(rows), 256):
                part = [{"row_id": first + before + start + k, **r} for k, r in enumerate(rows[start : start + 256])]
                yield pa.RecordBatch.from_pylist(part, schema=layout)

        layout = pa.schema(
            [
                ("row_id", pa.int64()),
                ("ids", pa.binary()),
                ("cu_seqlens", pa.list_(pa.int32())),
                ("positions", pa.binary()),
                ("segments", pa.list_(pa.struct([("doc_id", doc_arrow), ("start", pa.int32())]))),
            ]
        )
        waiting = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                for name, tokens in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1).to_pylist())):
                    if len(tokens):
                        names.append(name)
                        ids.append(np.append(tokens, END).astype(id_type))
                        waiting += len(ids[-1])
                if waiting >= window_tokens:
                    for out in flush(written):
                        written += out.num_rows
                        yield out
                    ids.clear()
                    names.clear()
                    waiting = 0
        yield from flush(written)

    doc_arrow = to_arrow_type(docs.schema["doc_id"].dataType)
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, fields)


def unpack(row) -> dict:
    """The token ids of each segment of a packed row, by ``(doc_id, first token)``."""
    ids = np.frombuffer(row["ids"], "<u2" if len(row["ids"]) < len(row["positions"]) else "<i4")
    ends = row["cu_seqlens"]
    return {(s["doc_id"], s["start"]): ids[a:b] for s, a, b in zip(row["segments"], ends, ends[1:])}


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenised and packed into rows of ``ROW_TOKENS`` tokens."""
    return pack_documents(corpus_table(spark, tables_dir, "documents"), UnigramTokenizer.load(tokenizer_path()))
