import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cartlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def listed_trie(turns, conversations):
    """Every prefix of every conversation, counted one by one."""
    sequences = {c: [] for c in conversations}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        sequences[conv].append((role or "", text or ""))
    members = {}
    for conv, sequence in sequences.items():
        for depth in range(len(sequence) + 1):
            members.setdefault(tuple(sequence[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        ends = sorted(c for c in convs if len(sequences[c]) == len(node))
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), len(childless),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


def built_trie(spark, turns, conversations):
    table = spark.createDataFrame([(*t, "x", "y") for t in turns], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.conversation_trie(prefix_trie.number_turns(table), ids).collect()
    rows = {tuple(r) for r in found}
    assert len(rows) == len(found)
    return rows


@pytest.mark.parametrize("seed", range(2))
def test_same_as_listing_all_prefixes(spark, seed):
    # Invented chats over few different turns, so that they branch at many depths.
    pick = random.Random(seed)
    turns = [
        (c, None if pick.random() < 0.05 else t, pick.choice(("user", "assistant", None)), pick.choice(("ja", "né, é", "", None, "😀 x" * (c % 3))))
        for c in range(-3, 60) for t in range(pick.choice((0, 1, 2, 5, 9)))
    ]
    turns += pick.sample(turns, 10)
    conversations = {*range(-3, 60)}
    assert built_trie(spark, turns, conversations) == listed_trie(turns, conversations)


def test_long_conversations_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SPAN", 4)
    monkeypatch.setattr(prefix_trie, "ID_RANGE_BITS", 1)
    turns = [(c, t, "user", "same" if t < 30 - c else f"own {c}") for c in range(9) for t in range(40)]
    turns += [(c, t, "user", "same") for c in range(20, 30) for t in range(3)]
    conversations = {*range(9), *range(20, 30)}
    assert built_trie(spark, turns, conversations) == listed_trie(turns, conversations)


def test_without_turns_or_conversations(spark):
    empty = hashlib.sha256(b"4,7").hexdigest()
    assert built_trie(spark, [], {7, 4}) == {(4, 0, None, 2, 0, 1, 0, empty)}
    assert built_trie(spark, [], set()) == set()


def test_rows_without_conversation_are_left_out(spark):
    table = spark.createDataFrame([(None, 1, "user", "a", "", ""), (5, 1, "user", "b" * 100_000, "", "")], SCHEMA)
    assert [(r.conv_id, r.position, r.n_chars) for r in prefix_trie.number_turns(table).collect()] == [(5, 1, 100_000)]
