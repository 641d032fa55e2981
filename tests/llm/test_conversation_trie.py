"""The trie of conversations against plain dictionaries of all beginnings."""

import random
from hashlib import sha256

import pytest

from inspectra.llm.conversation_trie import conversation_trie
from inspectra.llm.queries import describe_conversation_trie


def plain_trie(conversations):
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}

    def under(p):
        saved, leaves = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0, int(not children[p])
        for q in children[p]:
            more = under(q)
            saved, leaves = saved + more[0], leaves + more[1]
        return saved, leaves

    rows = set()
    for p, own in members.items():
        ends = ",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(p))))
        saved, leaves = under(p)
        rows.add((min(own), len(p), min(members[p[:-1]]) if p else None, len(own), len(children[p]), leaves, saved, sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("partitions", ["1", "4", "23"])
def test_trie_equals_plain_dictionaries(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rnd = random.Random(int(partitions))
        conversations = {}
        for c in rnd.sample(range(-5, 400), 240):
            old = rnd.choice(list(conversations.values())) if conversations else []
            begin = [("u", "same")] * 3 if rnd.random() < 0.3 else old[: rnd.randint(0, 6)]
            conversations[c] = begin + [(rnd.choice("ua"), rnd.choice(["", "hé", "x", "longer"])) for _ in range(rnd.choice([0, 0, 1, 5]))]
        turns = [(c, k, *turn) for c, own in conversations.items() for k, turn in enumerate(own)]
        rnd.shuffle(turns)
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        found = describe_conversation_trie(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), ids).collect()
        assert len(found) == len({tuple(r) for r in found})
        assert {tuple(r) for r in found} == plain_trie(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string, key string, depth long"
    # Made-up turns: a null number comes first, null texts are empty, and the same row can stand twice.
    rows = [(1, 2, "a", "b"), (1, None, None, None), (1, 2, "a", "b"), (2, 5, "", ""), (None, 1, "a", "b"), (3, 1, "a", "x" * 100_000)]
    turns = spark.createDataFrame([(*r, "k", 9) for r in rows], schema)
    trie = conversation_trie(turns)
    assert {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs) for r in trie.nodes.collect()} == {
        (1, 0, None, 3), (1, 1, 1, 2), (1, 2, 1, 1), (1, 3, 1, 1), (3, 1, 1, 1)
    }
    assert {tuple(r) for r in trie.ends.collect()} == {(1, 3, 1), (1, 1, 2), (3, 1, 3)}
    empty = conversation_trie(turns.limit(0))
    assert empty.nodes.count() == 0 and empty.ends.count() == 0
