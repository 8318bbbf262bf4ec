"""Pattern spans equal plain regular expressions; revealing words equal a count by hand."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from rollcall.llm import personal_data
from rollcall.llm.personal_data import pattern_spans

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits):
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def _plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and _luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(found)


def test_patterns_equal_plain_expressions():
    rng = random.Random(6)
    pieces = ["a", "@", ".", "b.c", "_", "-", " ", "+", "1", "25", "300", "4111111111111111", "4111 1111-1111 1111", "1.2.3.4", "(", ")", "é", "\n", "+1 (555) 010-99 99"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert pattern_spans(text) == _plain(text), text


def test_long_runs_take_little_time():
    for unit in ("a", "1", "@", "+1", "1.", "a@", "1 ", "a.", "1.1.1"):
        pattern_spans(unit * 300_000)


@pytest.fixture()
def table(documents):
    """Made-up people: `Quimby` always stands near one address, `house` anywhere."""
    ways = ["please ask {} at {} about the house", "{} lives behind that old house, write {} soon", "the house of {} ({}) burned down"]
    texts = [way.format("Quimby", "q.imb@mail.example") for way in ways] + ["the house near our house", "a house for the old people about that"] * 9
    texts += ["Zanzibar wrote to z@mail.example today"] * 5 + [None, "", "call +1 (555) 010-9999 or 10.0.0.1", "word " * 40_000 + "x@y.zz"]
    return documents(texts)


def test_revealing_words(table):
    rows = {r.doc_id: r for r in personal_data.sanitize(table).collect()}
    assert len(rows) == table.count()
    for i in range(3):
        assert "Quimby" not in rows[i].text and "[EMAIL]" in rows[i].text and "house" in rows[i].text
    assert rows[3].text == "the house near our house" and rows[3].spans == []
    assert rows[21].text == "Zanzibar wrote to [EMAIL] today"  # copies of one text say nothing about its words
    assert rows[26].text is None and rows[27].text == "" and rows[26].spans == rows[27].spans == []
    assert rows[28].text == "call [PHONE] or [IP]"
    assert rows[29].text.endswith("word [EMAIL]") and rows[29].lang == "en"


def test_heavy_keys_change_nothing(table, monkeypatch):
    order = lambda rows: sorted(map(str, rows))
    expected = order(personal_data.personal_spans(table).collect())
    monkeypatch.setattr(personal_data, "HEAVY", 20)
    assert order(personal_data.personal_spans(table).collect()) == expected


def test_odd_columns_and_rows(documents):
    odd = documents(["a@b.cc x", "a@b.cc x"]).selectExpr("CAST(NULL AS long) AS doc_id", "text", "1 AS spans", "2 AS place", "3 AS `meta.url`", "4 AS row")
    rows = personal_data.sanitize(odd).collect()
    assert rows[0] == rows[1] and rows[0].text == "[EMAIL] x" and (rows[0].place, rows[0]["meta.url"], rows[0].row) == (2, 3, 4)
    assert personal_data.personal_spans(odd.where("text IS NULL")).collect() == []


def test_whole_table(spark, data_root):
    tables = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = personal_data.document_personal_data(spark, tables).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for row in rows:
        spans = _plain(texts[row.doc_id])
        listed = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for _, k, _ in spans) for kind in range(4)]
        assert bool(row.spans) == bool(spans) and set(filter(None, listed.split(","))) <= set(row.spans.split(","))
