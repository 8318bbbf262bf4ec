"""Every job over a folder of tables without rows gives a result without rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from rollcall.llm import bpe, jaccard_join, language_id, line_quality, mixing, repeated_bytes, substring_dedup, toxicity


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    columns = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality long, toxic long"}
    for name, schema in columns.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_jobs(spark, tables):
    for job in (
        language_id.document_languages, mixing.taken_words, substring_dedup.kept_words, jaccard_join.document_classes,
        repeated_bytes.kept_bytes, line_quality.document_quality, bpe.document_tokens, toxicity.document_toxicity, corpus_pipeline.run,
    ):
        assert job(spark, tables).collect() == [], job.__name__
