"""Removal of repeated byte strings against a count of all strings, on texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from screenlake.llm import repeats

SCHEMA = "doc_id long, text string, kept string"


def made_up_texts(length):
    """Texts over few letters with passages shared in whole, in part, with changes, across and inside documents."""
    rng = random.Random(length)
    draw = lambda n, letters="abcé": "".join(rng.choice(letters) for _ in range(n))
    passages = [draw(rng.randrange(length // 2, 4 * length)) for _ in range(6)]
    texts = [None, "", "a", "a" * (length - 1), "b" * length, "b" * (3 * length), "ab" * (2 * length), draw(length), draw(60 * length)]
    for _ in range(60):
        passage = rng.choice(passages)
        start = rng.randrange(len(passage) // 2)
        part = list(passage[start : start + rng.randrange(len(passage))])
        if part and rng.random() < 0.4:
            part[rng.randrange(len(part))] = "x"
        texts.append(draw(rng.randrange(2 * length)) + "".join(part) + draw(rng.randrange(2 * length)) + rng.choice(["", passage]))
    texts += texts[20:24]
    return [(i * 5 % 997, t, "own column") for i, t in enumerate(texts)] + [(3, texts[30], None), (3, texts[30], None), (None, draw(3 * length), None)]


def brute_force(rows, length):
    texts = [(i, (t or "").encode()) for i, t, _ in rows]
    seen = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    expected = Counter()
    for i, t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        expected[i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g)] += 1
    return expected


@pytest.mark.parametrize(("length", "piece"), [(400, 1 << 20), (400, 3000), (24, 1 << 20), (24, 100), (2, 1 << 20)])
def test_repeats_are_removed_as_by_brute_force(spark, monkeypatch, length, piece):
    monkeypatch.setattr(repeats, "PIECE", piece)
    rows = made_up_texts(length)
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4), length)
    assert found.columns == ["doc_id", "text", *repeats.RESULTS]
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect())
    assert got == brute_force(rows, length)


def test_an_empty_table_stays_empty(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
