"""Languages of made-up texts: held-out accuracy, rejection and odd rows."""

from __future__ import annotations

import random

import pytest

from rollcall.llm import language_id

# Made-up samples: each language draws its words from its own small list.
WORDS = {
    "en": "the and of with which through weather thing night house".split(),
    "de": "der und nicht schule über wetter zwischen straße haus auch".split(),
    "fr": "le et dans avec école être maison toujours beaucoup où".split(),
}


def _texts(language, count, seed):
    rng = random.Random(seed)
    return [(" ".join(rng.choices(WORDS[language], k=rng.randint(3, 60))), language) for _ in range(count)]


@pytest.fixture(scope="module")
def model():
    return language_id.train([pair for language in WORDS for pair in _texts(language, 100, 1)])


def test_held_out_texts_are_identified(documents, model):
    pairs = [pair for language in WORDS for pair in _texts(language, 60, 2)]
    rows = language_id.identify(documents([text for text, _ in pairs]), model).collect()
    right = sum(row.lang_pred == pairs[row.doc_id][1] for row in rows)
    assert right >= 0.98 * len(pairs)
    assert sum(row.accepted for row in rows) >= 0.98 * len(pairs)
    assert all(0 <= row.score <= 1 for row in rows)


def test_texts_without_letters_and_unknown_scripts_are_rejected(documents, model):
    rows = {r.doc_id: r for r in language_id.identify(documents([None, "", "12 34 !!", "中文 中文 文本", "the house " * 100_000]), model).collect()}
    assert [rows[i].lang_pred for i in range(3)] == ["und"] * 3
    assert [rows[i].score for i in range(3)] == [0.0] * 3
    assert not any(rows[i].accepted for i in range(4))
    assert rows[4].lang_pred == "en" and rows[4].accepted


def test_clashing_columns_and_empty_table(documents, model):
    clash = documents(["the house"]).selectExpr("*", "'x' AS score", "1 AS other")
    row = language_id.identify(clash, model).first()
    assert isinstance(row.score, float) and row.other == 1
    assert language_id.identify(clash.where("doc_id < 0"), model).collect() == []


def test_no_labels_is_an_error():
    with pytest.raises(ValueError):
        language_id.train([])
