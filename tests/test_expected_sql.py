"""Every job whose result SQL can state exactly agrees with that SQL, on the small
tables and on the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import diff
from rollcall.plans import jobs
from rollcall.plans.expected_sql import EXPECTED_SQL

STREAMING = {"class_mark_import_stream_upsert", "class_status_stream_counts",
             "daily_register_counts_stream", "register_disagreement_stream_alerts"}


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_sql_small(spark, data_root, name):
    tables = os.path.join(data_root, "sf0.001")
    assert diff(getattr(jobs, name)(spark, tables), tables, EXPECTED_SQL[name]) is None


@pytest.mark.parametrize("name", sorted(set(EXPECTED_SQL) - STREAMING))
def test_job_matches_sql_odd(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd tables next to the scale folders")
    assert diff(getattr(jobs, name)(spark, tables), tables, EXPECTED_SQL[name]) is None
