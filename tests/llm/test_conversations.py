"""The conversation trie against one built from the rebuilt texts themselves (made-up turns)."""

from __future__ import annotations

import hashlib
import random
import zlib

from clickrec.llm.conversations import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, `key` int"


def brute_force(turns: list[tuple]) -> set[tuple]:
    own: dict = {}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        own.setdefault(conv, []).append((role or "", text or ""))
    rebuilt = {}
    for conv, texts in own.items():
        head = zlib.crc32(str(conv).encode()) % 6
        rebuilt[conv] = (*own.get(conv - conv % 100, [])[:head], *texts[head:])
    members: dict = {}
    for conv, texts in rebuilt.items():
        for depth in range(len(texts) + 1):
            members.setdefault(texts[:depth], []).append(conv)
    rows = set()
    for node, own_members in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in own_members if len(rebuilt[c]) == len(node))))
        inner = {n[:-1] for n in below if n}
        rows.add((min(own_members), len(node), min(members[node[:-1]]) if node else None,
                  len(own_members), sum(n[:-1] == node for n in below if n and n != node),
                  sum(n not in inner for n in below),
                  sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def trie(spark, turns: list[tuple]) -> list[tuple]:
    rows = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA)
    return [tuple(r) for r in conversation_trie(rows).collect()]


def test_trie_equals_brute_force(spark):
    pick, turns = random.Random(8), []
    for conv in [*range(60), *range(110, 130), *range(200, 215), 12345]:
        for turn in range(pick.choice([1, 2, 4, 7, 12])):
            text = pick.choice(["yes", "no", "é" * 5, None, ""])
            turns.append((conv, turn or None, pick.choice(["user", None]), text))
    found = trie(spark, turns)
    assert len(found) == len(set(found)) and set(found) == brute_force(turns)


def test_long_conversation_and_many_copies(spark):
    turns = [(0, t, "user", str(t % 3)) for t in range(300)]
    turns += [(c, t, "user", str(t % 3)) for c in range(1, 40) for t in range(30)]
    assert set(trie(spark, turns)) == brute_force(turns)


def test_empty_table_and_missing_ids(spark):
    assert trie(spark, [(None, 1, "user", "hello")]) == []
