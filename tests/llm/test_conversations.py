"""The trie of shared turns against one built by hand from all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from curated_lake.llm.conversations import shared_turns

SCHEMA = "conv_id long, turn long, role string, text string, name string"


def trie_by_hand(rows: list[tuple], extra: list[int]) -> list[tuple]:
    held: dict[int, list] = {c: [] for c in extra}
    for conv, turn, role, text, *_ in rows:
        held.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(held):
        held[conv] = tuple(t[1:] for t in sorted(held[conv]))
        for depth in range(len(held[conv]) + 1):
            members[held[conv][:depth]].append(conv)
    found = []
    for node, convs in members.items():
        below = [k for k in members if k[: len(node)] == node]
        leaves = [k for k in below if not any(o[:-1] == k for o in members if o)]
        saved = sum((len(members[k]) - 1) * len(k[-1][1].encode()) for k in below if k)
        ends = ",".join(str(c) for c in convs if held[c] == node)
        found.append((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(k) == len(node) + 1 for k in below),
            len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(found, key=str)


def test_random_conversations(spark):
    # Made-up turns from few texts, so that conversations share starts of every length.
    rng = random.Random(5)
    rows = []
    for conv in range(120):
        for turn in range(rng.choice([1, 2, 3, 5, 9, 17])):
            rows.append((conv, turn, rng.choice(["user", "user", None]), rng.choice(["é", "aa", "aa", "aa", None]), "x"))
    rows += [(200, None, "user", "aa", "x"), (200, 0, "user", "aa", "x"), (201, 0, "user", "aa", "x"), (201, 0, "user", "aa", "x")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    without = [300, 5000, 7]
    found = shared_turns(table, spark.createDataFrame([(c,) for c in without], "conv_id long")).collect()
    assert sorted(map(tuple, found), key=str) == trie_by_hand(rows, without)


def test_one_long_conversation_and_many_equal_ones(spark):
    # Made-up turns: one conversation of 70 turns, and 9000 that are all the same.
    rows = [(1, t, "user", str(t), None) for t in range(70)] + [(c, t, "user", "hi", None) for c in range(2, 9002) for t in range(2)]
    found = {(r["conv_id"], r["depth"]): r for r in shared_turns(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 73 and found[1, 1]["n_leaves"] == 1 and found[1, 0]["n_leaves"] == 2
    assert found[1, 0]["saved_tokens"] == 2 * 2 * 8999 and found[2, 2]["n_convs"] == 9000
    assert found[2, 2]["ends_sha256"] == hashlib.sha256(",".join(map(str, range(2, 9002))).encode()).hexdigest()


def test_no_conversations(spark):
    assert shared_turns(spark.createDataFrame([], SCHEMA)).count() == 0
