"""The window index against a plain search; all texts are made up for the test."""

import itertools
import random

import numpy as np
import pytest

from staysense.llm import decontaminate


def plain_search(text, items, size):
    """Words of ``text`` inside a window of an item, and the items found."""
    words, hit, names = text.split(), set(), set()
    for name, item in items:
        wanted = (item or "").split()
        n = min(size, len(wanted))
        windows = {tuple(wanted[i : i + n]) for i in range(len(wanted) - n + 1)} if n else set()
        for i in range(len(words) - n + 1) if n else ():
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                names |= {name} - {None}
    return len(words), hit, sorted(names)


def found_in(texts, items, size):
    index = decontaminate.WindowIndex([(name, item and item.encode()) for name, item in items], size)
    n_words, hits, names, _ = decontaminate._find(index)([t.encode() for t in texts])
    ranges = [{i for a, b in itertools.batched(h, 2) for i in range(a, b)} for h in hits.to_pylist()]
    return list(zip(n_words.to_pylist(), ranges, names.to_pylist()))


@pytest.mark.parametrize("seed", range(5))
def test_index_finds_what_a_plain_search_finds(seed):
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice("abcd") for _ in range(n))
    items = [(str(i), text(rng.randrange(9))) for i in range(12)] + [("7", text(6)), (None, text(5)), ("x", None), ("y", "a a a a a a a")]
    texts = [text(rng.randrange(40)) for _ in range(60)] + ["", "e", "a"]
    assert found_in(texts, items, 4) == [plain_search(t, items, 4) for t in texts]


def test_equal_hashes_of_different_windows_are_resolved(monkeypatch):
    real = decontaminate.hashed
    monkeypatch.setattr(decontaminate, "hashed", lambda ids, starts, n, seed: real(ids, starts, n, seed) % np.uint64(2 if seed < 3 else 1 << 63))
    items = [("1", "a b c d"), ("2", "b c d e"), ("3", "c d e f g")]
    assert found_in(["x a b c d e f"], items, 3) == [(7, set(range(1, 7)), ["1", "2", "3"])]


def test_index_of_two_megabytes_stays_small():
    words = [f"w{i % 90_000}" for i in range(300_000)]
    index = decontaminate.WindowIndex((str(i), " ".join(words[i : i + 100]).encode()) for i in range(0, len(words), 100))
    arrays = [index.ids, *(a for w in index.windows for a in (w.hashes, w.places, w.owners, w.bounds))]
    assert sum(a.nbytes for a in arrays) < 25 * len(words)


def test_benchmark_without_words_finds_nothing():
    assert found_in(["a b", ""], [("1", None), ("2", " ")], 3) == [(2, set(), []), (0, set(), [])]
