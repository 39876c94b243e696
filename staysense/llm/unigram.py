"""Subword encoding by the unigram model: the best-scoring split of a text into pieces.

The pieces of a SentencePiece model file stand in a double-array trie; a Viterbi pass over each
word finds the split with the highest sum of log scores. Words new to a task go through the trie
together, as columns of one array; in a long word, the pieces at all its bytes are looked up
together. What no piece covers is written as byte pieces. White space is part of the pieces (a marker at their start), so decoding gives back the
exact text. Files of merge-based models list ranks instead of log scores; a rank then counts as
Zipf's law has it, the log of one over the rank.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from staysense.llm.tables import corpus_table, with_findings

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words whose pieces a task remembers.
REMEMBERED_WORDS = 400_000
#: Bytes of words that go through the trie together.
JOINT_BYTES = 1 << 17
#: Longer words, such as texts without spaces, are split on their own and not remembered.
LONG_WORD = 256
#: Bytes of a long word whose pieces are looked up at once.
WINDOW_BYTES = 1 << 16


class DoubleArrayTrie:
    """A byte trie in two arrays: the child of ``slot`` for byte ``c`` is ``base[slot] + c``, if ``check`` agrees."""

    def __init__(self, keys: dict[bytes, int]):
        root: dict = {}
        for key, value in keys.items():
            node = root
            for c in key:
                node = node.setdefault(c, {})
            node[-1] = value
        self.base, self.check, self.value = [0], [-2], [-1]
        free, queue = 1, [(0, root)]
        for slot, node in queue:
            self.value[slot] = node.pop(-1, -1)
            if not node:
                continue
            codes = sorted(node)
            start, tries = max(free - codes[0], 0), 0
            while any(self._taken(start + c) for c in codes):
                start, tries = start + 1, tries + 1
            self._grow(start + codes[-1] + 1)
            self.base[slot] = start
            for c in codes:
                self.check[start + c] = slot
                queue.append((start + c, node[c]))
            free = start + codes[0] if tries > 64 else free
            while free < len(self.check) and self.check[free] != -1:
                free += 1
        self._grow(max(self.base) + 256)
        self.base, self.check, self.value = (np.array(x, np.int32) for x in (self.base, self.check, self.value))

    def _taken(self, slot: int) -> bool:
        return slot == 0 or slot < len(self.check) and self.check[slot] != -1

    def _grow(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            self.base += [0] * more
            self.check += [-1] * more
            self.value += [-1] * more


class UnigramTokenizer(dict):
    """Encodes and decodes texts; as a dict, it remembers the packed ids of words already split."""

    def __init__(self, pieces: list[bytes], scores: list[float], byte_ids: list[int], usable: list[bool]):
        super().__init__()
        self.pieces, self.scores, self.byte_ids = pieces, np.array(scores), np.array(byte_ids, np.int32)
        self.trie = DoubleArrayTrie({p: i for i, p in enumerate(pieces) if usable[i] and p})
        self.byte_score = min(s for s, u in zip(scores, usable) if u) - 10
        crosses = any(b" " in p.lstrip(b" ") for p, u in zip(pieces, usable) if u)
        #: No piece goes on from a word into the next one's white space, so words are split on their own.
        self.units = re.compile(rb"(?s).+" if crosses else rb" *[^ ]+| +")

    @classmethod
    def load(cls, path: str) -> UnigramTokenizer:
        """Read a SentencePiece model file; ``path`` may be a folder that holds ``MODEL_FILE``."""
        path = os.path.join(path, MODEL_FILE) if os.path.isdir(path) else path
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        texts = [model.id_to_piece(i) for i in ids]
        scores = [model.get_score(i) for i in ids]
        usable = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids]
        if all(s == int(s) for s in scores):
            share = sum(1 / n for n in range(1, len(scores) + 1))
            scores = [-float(np.log((1 - s) * share)) for s in scores]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        pieces = [bytes([byte_ids.index(i)]) if model.is_byte(i) else t.replace(MARKER, " ").encode() for i, t in zip(ids, texts)]
        return cls(pieces, scores, byte_ids, usable)

    def __reduce__(self):
        return _rebuilt, (self.__dict__,)

    def split(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of the best split of each word; a space stands for the marker."""
        trie, n, sizes = self.trie, len(words), np.array([len(w) for w in words])
        longest = int(sizes.max())
        text = np.frombuffer(b"".join(w.ljust(longest, b"\0") for w in words), np.uint8).reshape(n, longest).T.astype(np.int32)
        best = np.full((longest + 1, n), -np.inf)
        best[0] = 0
        origin, piece = np.zeros((2, longest + 1, n), np.int32)
        for start in range(longest):
            reach = best[start] + self.byte_score
            better = np.flatnonzero(reach > best[start + 1])
            best[start + 1, better], origin[start + 1, better] = reach[better], start
            piece[start + 1, better] = self.byte_ids[text[start, better]]
            word = np.flatnonzero(sizes > start)
            slot = np.zeros(len(word), np.int32)
            for end in range(start, longest):
                child = trie.base[slot] + text[end, word]
                on = (trie.check[child] == slot) & (sizes[word] > end)
                word, slot = word[on], child[on]
                if not len(word):
                    break
                found = trie.value[slot]
                reach = np.where(found >= 0, best[start, word] + self.scores[found], -np.inf)
                better = reach > best[end + 1, word]
                at = word[better]
                best[end + 1, at], origin[end + 1, at], piece[end + 1, at] = reach[better], start, found[better]
        on_path, at, word = np.zeros((n, longest + 1), bool), sizes, np.arange(n)
        while len(word):
            on_path[word, at] = True
            at = origin[at, word]
            word, at = word[at > 0], at[at > 0]
        packed = piece.T[on_path].tobytes()
        ends = (4 * np.cumsum(on_path.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _pieces_from(self, text: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int, int, float]]:
        """``(start, end, id, score)`` of all pieces of ``text`` that start from ``low`` to ``high``, in order."""
        trie, start, length = self.trie, np.arange(low, high), 0
        slot = np.zeros(len(start), np.int32)
        found = [(start, start + 1, self.byte_ids[text[start]], np.full(len(start), self.byte_score))]
        while len(start):
            child = trie.base[slot] + text[start + length]
            on, length = trie.check[child] == slot, length + 1
            start, slot = start[on], child[on]
            piece = trie.value[slot]
            real = piece >= 0
            found.append((start[real], start[real] + length, piece[real], self.scores[piece[real]]))
            inside = start + length < len(text)
            start, slot = start[inside], slot[inside]
        columns = [np.concatenate(c) for c in zip(*found)]
        order = np.argsort(columns[0], kind="stable")
        return zip(*(c[order].tolist() for c in columns))

    def split_long(self, word: bytes) -> bytes:
        """The same as ``split`` for one word, in a time that grows with its length alone."""
        text, size = np.frombuffer(word, np.uint8).astype(np.int32), len(word)
        best, origin, piece = array("d", [-np.inf]) * (size + 1), array("q", [0]) * (size + 1), array("i", [0]) * (size + 1)
        best[0] = 0
        for low in range(0, size, WINDOW_BYTES):
            for start, end, found, score in self._pieces_from(text, low, min(size, low + WINDOW_BYTES)):
                reach = best[start] + score
                if reach > best[end]:
                    best[end], origin[end], piece[end] = reach, start, found
        ids, at = array("i"), size
        while at:
            ids.append(piece[at])
            at = origin[at]
        return ids[::-1].tobytes()

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """Ids of UTF-8 texts, each with one space put in front; a null or empty text has none."""
        units = [self.units.findall(b" " + t) if t else [] for t in texts]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        new = sorted(set().union(*units) - self.keys(), key=len)
        long = {}
        while new and len(new[-1]) > LONG_WORD:
            word = new.pop()
            long[word] = self.split_long(word)
        while new:
            room = max(1, JOINT_BYTES // len(new[-1]))
            joint = new[-room:]
            del new[-room:]
            self.update(zip(joint, self.split(joint)))
        return [np.frombuffer(b"".join([long[w] if len(w) > LONG_WORD else self[w] for w in u]), np.int32) for u in units]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))[1:]


def _rebuilt(state: dict) -> UnigramTokenizer:
    tokenizer = UnigramTokenizer.__new__(UnigramTokenizer)
    tokenizer.__dict__.update(state)
    return tokenizer


def tokenizer_path() -> str:
    """The folder of tokenizer files named by ``TOKENIZER_DIR``."""
    return os.environ["TOKENIZER_DIR"]


def id_lists(ids: list[np.ndarray], nulls: list[bool] | None = None) -> pa.ListArray:
    offsets = np.r_[0, np.cumsum([len(x) for x in ids])].astype(np.int32)
    mask = pa.array(nulls, pa.bool_()) if nulls else None
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *ids])), mask=mask)


def encode_documents(docs: DataFrame, tokenizer: UnigramTokenizer, keep: list[str]) -> DataFrame:
    """A struct ``doc`` of the ``keep`` columns, with ``token_ids`` and ``restored``.

    ``restored`` tells whether decoding the ids gives back the text. A null text has null ids and
    counts as restored, an empty one has no ids.
    """

    def find(texts: list[bytes | None]) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        restored = [tokenizer.decode(x.tolist()) == (t or b"") for x, t in zip(ids, texts)]
        return [id_lists(ids, [t is None for t in texts]), pa.array(restored, pa.bool_())]

    fields = StructType([StructField("token_ids", ArrayType(IntegerType())), StructField("restored", BooleanType())])
    return with_findings(docs, keep, fields, find)


def decode_documents(encoded: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """``doc_id`` and ``text`` of a table of ``doc_id`` and ``token_ids``; null ids give a null text."""

    def run(batches):
        for batch in batches:
            texts = [None if x is None else tokenizer.decode(x).decode(errors="replace") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, text string")


def encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, their number, and whether they decode to the same text."""
    tokenizer = UnigramTokenizer.load(tokenizer_path())
    encoded = encode_documents(corpus_table(spark, tables_dir, "documents"), tokenizer, ["doc_id"])
    n_tokens = F.coalesce(F.size("token_ids"), F.lit(0)).cast("long")
    return encoded.select("doc.doc_id", F.greatest(n_tokens, F.lit(0)).alias("n_tokens"), "restored", "token_ids")
