"""The trie of conversations against one built from dictionaries. All turns are made up for the test."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from staysense.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, u long"


def expected(conversations):
    """Rows of the result for a dictionary of sequences of (role, text)."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def result(table):
    return sorted((tuple(r) for r in table.collect()), key=lambda r: r[:2])


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    rows = []
    for conv_id in [*range(-2, 60), 5000, 2**40]:
        n = int(rng.integers(1, 12)) if conv_id != 7 else 90
        rows += [(conv_id, t, "user" if t % 2 else None, str(rng.choice(["ja", "né é", "", "🙂 ok"])) if t > 2 else "hello", "x", 1) for t in range(n)]
    # A turn without a number, one sent twice, a null text, and a row of no conversation.
    return [*rows, (3, None, "system", "first", None, None), rows[0], rows[0], (4, 99, "user", None, None, None), (None, 1, "user", "lost", None, None)]


def sequences(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    return {c: [t[1:] for t in sorted(t)] for c, t in turns.items()}


@pytest.mark.parametrize("band, piece", [(2, 3), (32, 1024)])
def test_trie_equals_one_of_dictionaries(spark, rows, monkeypatch, band, piece):
    monkeypatch.setattr(trie, "PIECE", piece)
    monkeypatch.setattr(trie, "ID_BITS", 3 if piece == 3 else 12)
    turns = trie.numbered_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert result(trie.prefix_trie(turns, band=band)) == expected(sequences(rows))


def test_conversations_without_turns_end_at_the_root(spark):
    turns = trie.numbered_turns(spark.createDataFrame([(2, 1, "user", "hi", "", 0)], SCHEMA))
    everyone = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    assert result(trie.prefix_trie(turns, everyone)) == expected({1: [], 2: [("user", "hi")]})
    empty = trie.numbered_turns(spark.createDataFrame([], SCHEMA))
    assert trie.prefix_trie(empty).count() == 0


def test_turns_are_numbered_across_pieces(spark):
    rows = [(1, 1, t % 7, "x", "y") for t in range(50)] + [(2, 1, 0, "x", "y")]
    table = spark.createDataFrame([(c, t, x, y, i // 20, 1) for i, (c, _, t, x, y) in enumerate(rows)], "conv_id long, turn long, x string, y string, piece int, position long")
    numbered = trie.running(table, "piece", ["turn"], ["position"], trie.F.sum, lambda a, b: a + b)
    assert sorted(r.position for r in numbered.where("conv_id = 1").collect()) == list(range(1, 51))
