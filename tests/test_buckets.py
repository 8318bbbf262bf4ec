"""A lesson register in buckets: its marks meet the enrolments without a shuffle, and no record changes."""

from __future__ import annotations

import contextlib
import io
import os
import re

from compare import as_multiset
from rollcall.operators import records
from rollcall.sources import buckets
from rollcall.sources.tables import read_tables


def _shuffled_columns(frame) -> list[str]:
    """The columns that each shuffle of the plan carries."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain(mode="formatted")
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", out.getvalue())


def test_bucketed_marks_are_not_shuffled(spark, data_root, scratch_dir):
    tables = read_tables(spark, os.path.join(data_root, "sf0.001"))
    path, count = os.path.join(scratch_dir, "it's stored"), 4
    buckets.store_register(tables.class_attendance, "stored_marks", path, count)
    spark.sql("DROP TABLE stored_marks")  # its files stay, as they do after the session that wrote them
    stored = buckets.open_register(spark, "opened_marks", path, count)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = records.class_records(tables.with_marks(class_attendance=stored), bucketed=True)
        assert any("period" in columns for columns in _shuffled_columns(records.class_records(tables)))
        shuffled = _shuffled_columns(found)
        assert shuffled and not any("period" in columns for columns in shuffled)
        assert as_multiset(found.collect()) == as_multiset(records.class_records(tables).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
