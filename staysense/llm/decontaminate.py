"""Finding benchmark passages in training documents by their word windows.

The windows of the benchmark (ten consecutive normalised words; a shorter item is one window)
form a hash set, held in sorted arrays, that is sent to the tasks. Documents are scanned where they are stored, with
no shuffle: windows made only of benchmark words are looked up by hash, and a hit is verified
against the window's own words. The hash set has a size bound; a benchmark beyond it is split
into parts that each scan the documents in turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from staysense.llm.tables import corpus_table, stored, with_findings, without_bytes
from staysense.llm.words import WORD_BYTES, words_of

WINDOW_WORDS = 10
#: Benchmark text, in bytes, whose windows are sent to the tasks at once. Its index takes up to 250 MB while it is built.
INDEX_BYTES = 8 << 20

FINDINGS = StructType(
    [
        StructField("n_words", LongType()),
        StructField("hits", ArrayType(IntegerType())),
        StructField("items", ArrayType(StringType())),
        StructField("cuts", ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))),
    ]
)
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class Vocabulary(dict):
    """Word numbers from 1; a word that the benchmark lacks is 0."""

    def __missing__(self, word: bytes) -> int:
        return 0


def hashed(ids: np.ndarray, starts: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` word numbers from each of ``starts``."""
    total = np.full(len(starts), seed, np.uint64)
    for k in range(length):
        total = (total ^ ids[starts + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def same_words(a: np.ndarray, at: np.ndarray, b: np.ndarray, bt: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` word numbers of ``a`` from ``at`` are those of ``b`` from ``bt``."""
    return np.logical_and.reduce([a[at + k] == b[bt + k] for k in range(length)])


class Windows:
    """The distinct windows of one length, as flat arrays.

    ``hashes`` is sorted; ``places`` says where the words of each window stand in the benchmark. The
    items that hold window ``i`` are ``owners[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int):
        self.length = length
        for self.seed in count():
            hashes = hashed(ids, starts, length, self.seed)
            order = np.lexsort((owners, hashes))
            hashes, places, by_window = hashes[order], starts[order], owners[order]
            repeated = np.flatnonzero(hashes[1:] == hashes[:-1])
            if same_words(ids, places[repeated], ids, places[repeated + 1], length).all():
                break  # different windows have different hashes
        new = np.r_[True, hashes[1:] != hashes[:-1]]
        entry = new | np.r_[True, by_window[1:] != by_window[:-1]]
        self.hashes, self.places, self.owners = hashes[new], places[new], by_window[entry]
        self.bounds = np.r_[np.flatnonzero(new[entry]), len(self.owners)].astype(np.int32)


class WindowIndex:
    """The set of benchmark windows, each with the items that hold it, in about 20 bytes a window."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], size: int = WINDOW_WORDS):
        self.vocabulary = Vocabulary()
        self.names: list[str | None] = []
        texts, ends = [], [0]
        for name, text in items:
            words = words_of(text)
            if words:
                texts.append(np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int32))
                ends.append(ends[-1] + len(words))
                self.names.append(name)
        self.ids = np.concatenate([*texts, np.zeros(0, np.int32)])
        first, counts = np.array(ends[:-1], np.int32), np.diff(ends)
        lengths = np.minimum(counts, size)
        self.windows = []
        for length in np.unique(lengths).tolist():
            items_here = np.flatnonzero(lengths == length).astype(np.int32)
            n = counts[items_here] - length + 1
            owners = np.repeat(items_here, n)
            within = np.arange(len(owners), dtype=np.int32) - np.repeat(np.cumsum(n) - n, n).astype(np.int32)
            self.windows.append(Windows(self.ids, first[owners] + within, owners, length))

    def scan(self, ids: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
        """``(start, end, items)`` of each window found in word numbers ``ids``, with items as places in ``names``."""
        found = []
        known = np.r_[0, np.cumsum(ids > 0)]
        for w in self.windows:
            starts = np.flatnonzero(known[w.length :] - known[: -w.length] == w.length)
            hashes = hashed(ids, starts, w.length, w.seed)
            at = np.minimum(np.searchsorted(w.hashes, hashes), len(w.hashes) - 1)
            hit = np.flatnonzero(w.hashes[at] == hashes)
            starts, at = starts[hit], at[hit]
            true = same_words(ids, starts, self.ids, w.places[at], w.length)
            for start, window in zip(starts[true].tolist(), at[true].tolist()):
                found.append((start, start + w.length, w.owners[w.bounds[window] : w.bounds[window + 1]]))
        return found


def _find(index: WindowIndex):
    def find(texts: list[bytes | None]) -> list[pa.Array]:
        words = [words_of(t) for t in texts]
        counts = np.array([len(w) for w in words], np.int64)
        first = np.cumsum(counts + 1) - counts - 1
        separated = chain.from_iterable(chain(w, (b"",)) for w in words)
        ids = np.fromiter(map(index.vocabulary.__getitem__, separated), np.int32, int(counts.sum()) + len(words))
        hits: list[list[int]] = [[] for _ in texts]
        owners: list[list[np.ndarray]] = [[] for _ in texts]
        for start, end, items in sorted(index.scan(ids), key=lambda x: x[:2]):
            doc = int(np.searchsorted(first, start, "right")) - 1
            start, end = start - int(first[doc]), end - int(first[doc])
            if hits[doc] and start <= hits[doc][-1]:
                hits[doc][-1] = max(hits[doc][-1], end)
            else:
                hits[doc] += [start, end]
            owners[doc].append(items)
        names = [{index.names[i] for i in np.unique(np.concatenate(x))} - {None} if x else () for x in owners]
        strings = pa.array([sorted(x) for x in names], pa.list_(pa.string()))
        cuts = pa.array([byte_spans(t, h) for t, h in zip(texts, hits)], SPANS)
        return [pa.array(counts), pa.array(hits, pa.list_(pa.int32())), strings, cuts]

    return find


def byte_spans(text: bytes | None, hits: list[int]) -> list[dict]:
    """The byte ranges of ``text`` that the word ranges ``hits`` cover."""
    if not hits:
        return []
    words = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))]
    return [{"start": words[a][0], "end": words[b - 1][1]} for a, b in zip(hits[::2], hits[1::2])]


def merged(hits: list[int]) -> list[int]:
    """Word ranges ``[start, end, start, end, ...]`` in order, with overlaps joined."""
    out: list[int] = []
    for start, end in sorted(zip(hits[::2], hits[1::2])):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def scan_documents(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], window_words: int = WINDOW_WORDS, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """A struct ``doc`` of the ``keep`` columns, with ``n_words``, ``hits``, ``items`` and ``cuts``.

    ``hits`` lists the word ranges covered by benchmark windows as flat starts and ends, ``cuts``
    the same ranges in bytes, ``items`` the sorted ids of the items found. A null or wordless text has no words and no
    hits. A null or wordless item is never found; one without an id marks words but has no
    name to report. Repeated documents and items change nothing for the others.
    """
    entries = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    size = entries.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-size // index_bytes))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    result = None
    for n in range(parts):
        index = WindowIndex(((r["item"], r["text"] and bytes(r["text"])) for r in entries.where(part == n).toLocalIterator()), window_words)
        if result is None:
            columns = keep if parts == 1 else list(dict.fromkeys([*docs.columns]))
            result = with_findings(docs, columns, FINDINGS, _find(index))
        else:
            result = _scan_again(stored(result, "decontaminate"), index)
    return result if parts == 1 else result.withColumn("doc", F.struct(*[F.col("doc")[c].alias(c) for c in keep]))


def _scan_again(found: DataFrame, index: WindowIndex) -> DataFrame:
    find = _find(index)

    def run(batches):
        for batch in batches:
            texts = batch.column("doc").field("text").cast(pa.binary()).to_pylist()
            _, hits, items, _ = find(texts)
            both = [merged(a + b) for a, b in zip(batch.column("hits").to_pylist(), hits.to_pylist())]
            names = zip(batch.column("items").to_pylist(), items.to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    batch.column("n_words"),
                    pa.array(both, pa.list_(pa.int32())),
                    pa.array([sorted({*a, *b}) for a, b in names], pa.list_(pa.string())),
                    pa.array([byte_spans(t, h) for t, h in zip(texts, both)], SPANS),
                ],
                names=batch.schema.names,
            )

    return found.mapInArrow(run, found.schema)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark window."""
    return scan_documents(docs, benchmark, docs.columns).where(F.size("hits") == 0).select("doc.*")


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents and columns, with the benchmark passages cut out of the texts."""
    found = scan_documents(docs, benchmark, docs.columns)
    return found.select(F.col("doc").withField("text", without_bytes(F.col("doc.text"), F.col("cuts"))).alias("doc")).select("doc.*")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words lie in benchmark windows and which items they come from."""
    found = scan_documents(
        corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"), ["doc_id"]
    )
    ends = F.transform("hits", lambda end, i: F.when(i % 2 == 0, -end).otherwise(end))
    n_hit = F.aggregate(ends, F.lit(0).cast("long"), lambda total, x: total + x)
    return found.select(
        "doc.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "items",
    )
