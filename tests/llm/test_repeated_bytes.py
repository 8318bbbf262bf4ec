"""Removed bytes equal those of a search through all byte strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rollcall.llm import repeated_bytes


def brute_force(texts, window):
    """Per text the bytes that stay, how many go and in how many runs."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + window] for t in raw for i in range(len(t) - window + 1))
    found = {}
    for n, text in enumerate(raw):
        gone = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if seen[text[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        kept = bytes(b for b, out in zip(text, gone, strict=True) if not out)
        found[n] = (kept, len(text), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]))
    return found


def made_up_texts(seed, count, window):
    """Random letters with copies, shared passages of about the window's length, and periodic runs."""
    rng = random.Random(seed)
    draw = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [draw(rng.randint(window // 2, 3 * window)) for _ in range(12)]
    texts = []
    for _ in range(count):
        if texts and rng.random() < 0.1:
            texts.append(rng.choice(texts))
            continue
        parts = [draw(rng.randint(0, 2 * window)) for _ in range(rng.randint(1, 4))]
        parts += rng.sample(passages, rng.randint(0, 2)) + ["ab" * rng.choice([0, 0, window])]
        rng.shuffle(parts)
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize("window", [20, 45, 200])
def test_matches_all_windows(documents, window):
    texts = [None, "", "x", *made_up_texts(window, 150, window), "z" * (5 * window), "日本" * window]
    rows = repeated_bytes.remove_repeats(documents(texts), window).collect()
    assert len(rows) == len(texts)
    expected = brute_force(texts, window)
    for row in rows:
        assert (bytes(row.kept), row.n_bytes, row.n_removed, row.n_spans) == expected[row.doc_id], row.doc_id


def test_covers():
    for period, cover in repeated_bytes.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_odd_rows(spark):
    text = "".join(map(str, range(100)))
    frame = spark.createDataFrame([(1, text), (1, text), (None, text + "z"), (2, "é")], "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS kept")
    found = sorted((r.doc_id or 0, r.n_removed, r.key) for r in repeated_bytes.remove_repeats(frame, 50).collect())
    assert found == [(0, 190, 1), (1, 190, 1), (1, 190, 1), (2, 0, 1)]
    assert repeated_bytes.remove_repeats(frame.where("doc_id > 9"), 50).collect() == []
