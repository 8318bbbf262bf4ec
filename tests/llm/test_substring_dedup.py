"""Removed words equal those of a search through all windows."""

from __future__ import annotations

import hashlib
import random
import re

from rollcall.llm import substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts, window):
    """Per document its words and which of them a smaller document's window covers."""
    words = {i: WORD.findall(text or "") for i, text in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at : at + window]), i)
    gone = {i: [False] * len(w) for i, w in words.items()}
    for i, own in words.items():
        for at in range(len(own) - window + 1):
            if first[tuple(own[at : at + window])] < i:
                gone[i][at : at + window] = [True] * window
    return {i: (len(w), sum(gone[i]), [x for x, out in zip(w, gone[i], strict=True) if not out]) for i, w in words.items()}


def made_up_texts(seed, count=120):
    """Random words with copies, near copies and passages that many texts share."""
    rng = random.Random(seed)
    draw = lambda n: [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)]
    passages = [draw(n) for n in (9, 10, 11, 30, 200)]
    texts = []
    for _ in range(count):
        kind = rng.random()
        if texts and kind < 0.2:
            text = rng.choice(texts)
        else:
            words = draw(rng.randint(0, 60))
            for _ in range(rng.randint(0, 3)):
                at = rng.randint(0, len(words))
                words[at:at] = rng.choice(passages)
            text = rng.choice(["\n", " ", "\t  "]).join(words)
        texts.append(text)
    return texts


def test_matches_all_windows(spark, documents, monkeypatch):
    for heavy in (substring_dedup.HEAVY_SHARE, 1e-9):  # the second sends every shared window by itself
        monkeypatch.setattr(substring_dedup, "HEAVY_SHARE", heavy)
        texts = [None, "", *made_up_texts(3), "é　x\x1c " * 100, "é　x\x1c " * 90, "one " * 3000]
        expected = brute_force(dict(enumerate(texts)), 10)
        rows = substring_dedup.deduplicate(documents(texts), 10).collect()
        assert len(rows) == len(texts)
        for row in rows:
            assert (row.n_words, row.n_removed, WORD.findall(row.text or "")) == expected[row.doc_id], row.doc_id
            if not row.n_removed:
                assert row.text == texts[row.doc_id]


def test_odd_rows(spark, documents):
    text = " ".join(map(str, range(60)))
    rows = [(5, text), (5, text), (None, text), (7, "x " + text), (5, "y")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS n_words", "'z' AS doc")
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.doc) for r in substring_dedup.deduplicate(frame).collect())
    assert found == [(0, 60, 0, "z"), (5, 1, 0, "z"), (5, 60, 60, "z"), (5, 60, 60, "z"), (7, 61, 60, "z")]
    assert substring_dedup.deduplicate(frame.where("doc = ''")).collect() == []


def test_table_digests(spark, data_root):
    tables = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    expected = brute_force(texts, 50)
    for row in substring_dedup.kept_words(spark, tables).collect():
        count, gone, kept = expected[row.doc_id]
        assert (row.n_words, row.n_removed) == (count, gone)
        assert row.kept_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
