"""The trie of conversation openings against one built in plain Python."""

import collections
import hashlib
import random

import pytest

from gridspark.llm import conversation_trie
from tests.llm.helpers import words

TURNS = "conv_id long, turn long, role string, text string, shard int, key string"


def brute_force(talks):
    """All nodes of the trie of ``{conv_id: [(role, text), ...]}``."""
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for c in sorted(talks):
        talk = tuple(talks[c])
        for d in range(len(talk) + 1):
            members[talk[:d]].append(c)
        ends[talk].append(c)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        out.add((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[: len(n)] == n and m != n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(words(n[-1][1])) for n in below if n),
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("shard", [4096, 3])
def test_nodes(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "SHARD_CONVERSATIONS", shard)
    r = random.Random(shard)
    # Chat turns made up for the test.
    said = [("user", "hello there"), ("assistant", "how can I help ?"), ("user", ""), (None, None), ("us", "erhello there"), ("user", "a\tb c")]
    talks = {c: [r.choice(said[: 2 + c % 5]) for _ in range(r.choice([0, 1, 2, 3, 5]))] for c in range(0, 120, 2)}
    talks[130] = [said[0]] * 400
    rows = [(c, i or None, *turn, 7, "x") for c, talk in talks.items() for i, turn in enumerate(talk)]
    rows += [(None, 1, "user", "lost", 1, "y")]
    r.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(3), ids).collect()
    want = brute_force({c: [(role or "", text or "") for role, text in talk] for c, talk in talks.items()})
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 0, "user", "a b", 1, "x"), (1, 0, "user", "a b", 1, "x"), (2, 0, "user", "a b", 1, "x"), (2, None, "user", "c", 1, "x")]
    df = spark.createDataFrame(rows, TURNS)
    got = {(x.conv_id, x.depth): (x.n_convs, x.n_leaves, x.saved_tokens) for x in conversation_trie.prefix_trie(df).collect()}
    assert got == {(1, 0): (2, 2, 0), (1, 1): (1, 1, 0), (1, 2): (1, 1, 0), (2, 1): (1, 1, 0), (2, 2): (1, 1, 0)}
    assert conversation_trie.prefix_trie(df.limit(0)).collect() == []
