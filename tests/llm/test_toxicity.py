"""Misspelled terms are found, quotations count less, and held-out labels are predicted."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rollcall.llm import toxicity

PLAIN = "the house was cold and we walked along a quiet river until morning came over those hills".split()


def _distance_of_beginning(term, word):
    """Least edits that turn the term into a beginning of the word."""
    row = list(range(len(word) + 1))
    for i, letter in enumerate(term, 1):
        last, row[0] = row[0], i
        for k, other in enumerate(word, 1):
            last, row[k] = row[k], min(last + (letter != other), row[k] + 1, row[k - 1] + 1)
    return min(row)


def test_automaton_equals_edit_distance():
    rng = random.Random(4)
    terms = ["abba", "abcab", "cabbac", "bcbcbc"]
    automaton, in_word = toxicity.build_automaton(terms), toxicity.word_characters()
    words = ["".join(rng.choices("abcx", k=rng.randint(1, 9))) for _ in range(6000)]
    at, found = toxicity.find_terms(automaton, in_word, np.frombuffer(" ".join(words).encode("utf-32-le"), np.uint32))
    starts = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
    edits = dict(zip(np.searchsorted(starts, at).tolist(), ((found - 1) % 2).tolist(), strict=True))
    for i, word in enumerate(words):
        allowed = [d for d, t in ((_distance_of_beginning(t, word), t) for t in terms) if d <= int(len(t) >= 5)]
        assert edits.get(i) == (min(allowed) if allowed else None), word


@pytest.fixture(scope="module")
def model():
    """Made-up labels: toxic texts hold words that begin with `zorgu`."""
    rng = random.Random(1)
    sample = []
    for i in range(300):
        words = rng.choices(PLAIN, k=rng.randint(5, 60))
        if i % 3 == 0:
            words[rng.randrange(len(words))] = "zorgu" + rng.choice(["", "ta", "lem", "x"])
        sample.append((" ".join(words), int(i % 3 == 0)))
    return toxicity.train(sample)


def test_scores(documents, model):
    texts = [
        "you stupid idiot", "you ztupid 1diot, you wortless loser", "Zorgulon over those hills", "we walked along", None, "",
        'they called it "stupid" in the report', "you are stupid", "the house " * 50_000 + "you idiot moron",
    ]
    rows = {r.doc_id: r for r in toxicity.score_texts(documents(texts), model).collect()}
    assert [rows[i].predicted for i in (0, 1, 2, 8)] == [1] * 4
    assert [rows[i].predicted for i in (3, 4, 5)] == [0] * 3
    assert rows[6].score < rows[7].score
    assert rows[3].score == rows[4].score == rows[5].score


def test_terms_that_have_to_be_repeated():
    """Made-up labels: toxic texts say `brenk` three times, clean ones once."""
    rng = random.Random(2)
    sample = []
    for i in range(300):
        words = rng.choices(PLAIN, k=40)
        for at in rng.sample(range(40), 3 if i % 3 == 0 else 1):
            words[at] = "brenk" + rng.choice(["", "o", "ish"])
        sample.append((" ".join(words), int(i % 3 == 0)))
    model = toxicity.train(sample)
    assert model.needed[model.terms.index("brenk")] > 1


def test_clash_and_empty_table(documents, model):
    clash = documents(["x"]).selectExpr("*", "'a' AS score", "2 AS predicted")
    assert toxicity.score_texts(clash, model).first().predicted == 0
    assert toxicity.score_texts(clash.where("doc_id < 0"), model).collect() == []


def test_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic is not null")
    rows = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits >= 0.9 * sum(r.toxic for r in rows)
    assert hits >= 0.9 * sum(r.predicted for r in rows)
