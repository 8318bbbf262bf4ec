"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage takes (spark, documents, tables_dir) and returns a DataFrame; all but the last
return the columns of `documents`. `run` writes every stage's result as Parquet to the
cluster's shared folder and reads it again for the next one, so a lost executor costs only
work of the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm import bpe, jaccard_join, language_id, mixing, substring_dedup
from rollcall.llm.arrays import read_documents
from rollcall.sources.storage import job_dir

STAGES = [
    ("language", language_id.keep_identified),
    ("near_duplicates", jaccard_join.keep_one_of_each),
    ("repeated_passages", substring_dedup.drop_repeated_passages),
    ("mix", mixing.mix_sources),
    ("tokens", bpe.tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table; returns the mixed corpus as token ids."""
    documents = read_documents(spark, tables_dir)
    folder = f"{job_dir(spark, 'corpus')}/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, documents, tables_dir).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
