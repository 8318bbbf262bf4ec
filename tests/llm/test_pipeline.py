"""The stages one after the other: clean documents stay, copies and unreadable ones go."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_stages_over_a_table(spark, data_root):
    tables = f"{data_root}/sf0.01"
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    before = documents
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, before, tables).checkpoint()
        assert after.columns == documents.columns, name
        assert dict(after.dtypes) == dict(documents.dtypes), name
        if name in ("language", "near_duplicates", "repeated_passages"):
            assert 0.7 * before.count() <= after.count() <= before.count(), name
            assert after.join(before, "doc_id", "left_anti").count() == 0
        before = after
    tokens = corpus_pipeline.STAGES[4][1](spark, before, tables)
    assert tokens.count() == before.count()
    assert tokens.where("size(ids) = 0").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_all_other_columns_stay(spark, data_root):
    tables = f"{data_root}/sf0.001"
    names = ["score", "accepted", "lang_pred", "n_words", "n_removed", "spans", "row", "document", "others", "source_size", "draws", "key", "meta.url"]
    documents = spark.read.parquet(f"{tables}/documents.parquet").selectExpr("*", *(f"concat('{i}-', doc_id) AS `{name}`" for i, name in enumerate(names)))
    for stage, work in corpus_pipeline.STAGES:
        after = work(spark, documents, tables)
        assert stage == "tokens" or after.columns == documents.columns, stage
        rows = after.select("doc_id", *(f"`{name}`" for name in names)).collect()
        assert rows, stage
        for row in rows:
            assert list(row[1:]) == [f"{i}-{row[0]}" for i in range(len(names))], stage


def test_empty_table(spark, data_root):
    tables = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        assert stage(spark, documents.where("doc_id < 0"), tables).collect() == [], name
