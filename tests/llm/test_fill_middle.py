"""Outputs equal a plain computation, and every text comes back exactly."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from rollcall.llm import fill_middle

# Made-up texts: none, one unit, sentinels inside, half a sentinel, other scripts, control bytes, a long one.
TEXTS = [None, "", "a", "abc", "ab1", "<P>", "x <S> y", "a<", "<P", "S>b<M", "été à l'école", "日本 x 👩‍👩‍👧", "\x00\n\t ", "The Cat-sat. " * 9000, "z" * 100_000]


def _expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    first, second = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rotation_in_place():
    rng = random.Random(3)
    for _ in range(300):
        block = bytes(rng.randrange(256) for _ in range(rng.randrange(12)))
        by, held = rng.randint(0, len(block)), bytearray(block)
        fill_middle.rotate(np.frombuffer(held, np.uint8), by)
        assert held == block[by:] + block[:by]


def test_outputs_and_round_trip(documents):
    texts = TEXTS * 20
    rows = fill_middle.undo(fill_middle.fill_in_middle(documents(texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.output) == _expected(row.doc_id, texts[row.doc_id])
        assert row.text == (texts[row.doc_id] or "")
    assert {row.form for row in rows} == {"plain", "psm", "spm"}


def test_whole_table(spark, data_root):
    tables = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = fill_middle.document_rearrangements(spark, tables).collect()
    assert len(rows) == len(texts)
    for row in rows:
        *facts, output = _expected(row.doc_id, texts[row.doc_id])
        assert [row.n, row.form, row.prefix_chars, row.middle_chars] == facts
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_odd_columns_and_rows(documents):
    clash = documents(["a b c", "a b c"]).selectExpr("CAST(NULL AS long) AS doc_id", "text", "1 AS form", "'u' AS `meta.url`", "7 AS `row`")
    rows = fill_middle.fill_in_middle(clash).collect()
    assert rows[0] == rows[1] and rows[0]["meta.url"] == "u" and rows[0]["row"] == 7 and rows[0].form in ("plain", "psm", "spm")
    assert fill_middle.fill_in_middle(clash.where("text IS NULL")).collect() == []
