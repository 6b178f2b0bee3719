"""The prefix trie against a trie of dictionaries, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from screenlake.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_turns():
    """Conversations of few different turns, so that they share starts; some are long, NULL or empty."""
    rng = random.Random(3)
    phrases = ["hello", "how are  you", None, "", "tell me\tmore", "yes"]
    rows = []
    for c in range(0, 150, 2):
        length = rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 25])
        start = rng.choice([[], [0] * 8, [0] * 16, [1, 2, 0, 4]])
        said = (start + [rng.randrange(6) for _ in range(length)])[: max(length, len(start))]
        rows += [(c, t if t else None, ["user", "assistant", None][t % 3], phrases[k], "own column") for t, k in enumerate(said)]
    rows += [(900, t, "user", "again", None) for t in range(3000)] + [(901, t, "user", "again", None) for t in range(2500)]
    rows += [(902, 5, "user", "again", None)] * 3 + [(None, 1, "user", "hello", None)]
    return rows


def brute_force(rows, ids):
    said = {c: [] for c in ids}
    for c, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        said.setdefault(c, []).append((role or "", text or ""))
    names, members, ends, children, words = {(): 0}, Counter(), {}, Counter(), {0: 0}
    parent, first, paths = {0: None}, {}, {}
    for c in sorted(said):
        node, path = 0, [0]
        for turn in said[c]:
            if (node, turn) not in names:
                names[node, turn] = len(names)
                parent[names[node, turn]] = node
                children[node] += 1
                words[names[node, turn]] = len(WORDS.findall(turn[1]))
            node = names[node, turn]
            path.append(node)
        paths[c] = path
        members.update(path)
        ends.setdefault(node, []).append(c)
        for k in path:
            first.setdefault(k, c)
    leaves, saved, depth = Counter(), Counter(), {0: 0}
    for node in sorted(parent):
        depth[node] = depth[parent[node]] + 1 if node else 0
    for node in sorted(parent, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (members[node] - 1) * words[node]
        if node:
            leaves[parent[node]] += leaves[node]
            saved[parent[node]] += saved[node]
    digest = lambda node: hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()
    return Counter((first[n], depth[n], first[parent[n]] if n else None, members[n], children[n], leaves[n], saved[n], digest(n)) for n in first)


@pytest.mark.parametrize("part_rows", [4, 1024])
def test_trie_equals_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(conversations, "PART_ROWS", part_rows)
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    listed = spark.createDataFrame([(c,) for c in (-7, 3, 4, None, 4, 100_000)], "conv_id long")
    found = Counter(tuple(r) for r in conversations.prefix_trie(turns, listed).collect())
    assert found == brute_force(rows, [-7, 3, 4, 100_000])


def test_tables_without_conversations_have_no_nodes(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversations.prefix_trie(nothing).count() == 0
    turnless = conversations.prefix_trie(nothing, spark.createDataFrame([(8,), (5,)], "conv_id long")).collect()
    assert [tuple(r) for r in turnless] == [(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,8").hexdigest())]
