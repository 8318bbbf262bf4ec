"""Tables that jobs keep: daily totals, sketches, roster history, merged batches; and what is learned from them."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from compare import as_multiset
from rollcall.functions.calendar import SCHOOL_YEAR
from rollcall.operators import records, refresh
from rollcall.plans import jobs
from rollcall.sources import totals
from rollcall.sources.tables import CLASS_MARK_KEY, SCHEMAS, read_table, read_tables
from rollcall.streaming import marks

T = dt.datetime


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_totals_equal_a_full_count_after_the_import(spark, tables_dir, scratch_dir):
    tables, path = read_tables(spark, tables_dir), os.path.join(scratch_dir, "totals")
    batch = read_table(spark, tables_dir, "class_mark_import")
    after = tables.with_marks(class_attendance=jobs.class_mark_refresh(spark, tables_dir))
    expected = as_multiset(records.class_records(after, SCHOOL_YEAR).groupBy("date", "student_key", "status").count().collect())
    totals.store_totals(tables, path)
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/date=*/*") if not "2026-05-04" <= f.split("date=")[1][:10] <= "2026-05-15"}
    for _ in range(2):  # the second time changes nothing
        totals.import_totals(tables, batch, path, jobs.IMPORT_WINDOW)
        assert as_multiset(totals.read_totals(spark, path).collect()) == expected
    assert before and all(os.stat(f).st_mtime_ns == changed for f, changed in before.items())


def test_a_report_from_stored_totals(spark, tables_dir):
    tables = read_tables(spark, tables_dir)
    after = tables.with_marks(class_attendance=jobs.class_mark_refresh(spark, tables_dir))
    expected = jobs.tallies.status_totals(records.class_records(after, jobs.REPORTED_WEEK), jobs.STUDENT_GROUP)
    assert as_multiset(jobs.weekly_totals_from_store(spark, tables_dir).collect()) == as_multiset(expected.collect())


def test_weekly_run_reports_refreshed_tables(spark, tables_dir):
    tables = read_tables(spark, tables_dir)
    student = refresh.refresh_roster(tables.student, read_table(spark, tables_dir, "student_import"))
    new = {
        "class_attendance": refresh.refresh_class_marks(tables.class_attendance, read_table(spark, tables_dir, "class_mark_import"), jobs.REPORTED_WEEK),
        "homeroom_attendance": refresh.refresh_homeroom_marks(tables.homeroom_attendance, read_table(spark, tables_dir, "homeroom_mark_import"), jobs.REPORTED_WEEK),
    }
    after = tables.with_marks(student=student, **new)
    expected = collections.Counter()
    for name, recs in (("class", records.class_records(after, jobs.REPORTED_WEEK)), ("homeroom", records.homeroom_records(after, jobs.REPORTED_WEEK))):
        rows = jobs.tallies.status_totals(recs, jobs.STUDENT_GROUP).collect()
        expected += as_multiset([(name, *row) for row in rows])
    assert as_multiset(jobs.weekly_attendance_run(spark, tables_dir).collect()) == expected


def test_absent_students_by_span(spark, tables_dir):
    absent = jobs.class_records(spark, tables_dir).where("status = 'Absent'").select("date", "student_key").distinct().collect()
    exact = collections.defaultdict(set)
    for date, student in absent:
        for span in (("week", date - dt.timedelta(days=date.weekday())), ("month", date.replace(day=1)), ("window", SCHOOL_YEAR.start)):
            exact[span].add(student)
    found = {(r.span, r.span_start): r.absent_students for r in jobs.absent_students_by_span(spark, tables_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[span] - len(students)) <= 0.05 * len(students) for span, students in exact.items())


def test_roster_history_by_hand(spark):
    """Made-up students: one changes and changes back, one repeats, one is new."""
    ada = (1, "001", "Ada", "Grade 9", 10, 1, None)
    student = spark.createDataFrame([ada, (2, "002", None, "Grade 9", None, 1, 5)], SCHEMAS["student"])
    moved = (1, "001", "Ada", "Grade 10", 11, 2, None)
    batch = [(*moved, T(2026, 6, 14)), (*ada, T(2026, 6, 13)), (*ada, T(2026, 6, 15)), (*ada, T(2026, 6, 15)),
             (2, "002", None, "Grade 9", None, 1, 5, T(2026, 6, 13)), (3, "003", "Cy", "Grade 6", 7, 5, None, T(2026, 6, 13))]
    found = refresh.roster_history(student, spark.createDataFrame(batch, SCHEMAS["student_import"]))
    assert as_multiset(found.collect()) == as_multiset([
        (*ada, None, T(2026, 6, 14)), (*moved, T(2026, 6, 14), T(2026, 6, 15)), (*ada, T(2026, 6, 15), None),
        (2, "002", None, "Grade 9", None, 1, 5, None, None), (3, "003", "Cy", "Grade 6", 7, 5, None, T(2026, 6, 13), None),
    ])


def test_open_periods_are_the_refreshed_roster(spark, tables_dir):
    now = jobs.student_roster_history(spark, tables_dir).where("valid_to IS NULL").drop("valid_from", "valid_to")
    assert as_multiset(now.collect()) == as_multiset(jobs.student_roster_refresh(spark, tables_dir).collect())


def test_merged_batches_and_later_arrivals(spark, data_root, scratch_dir):
    rows = read_table(spark, os.path.join(data_root, "sf0.001"), "class_mark_import")
    schema, folder, landing = SCHEMAS["class_mark_import"], f"{scratch_dir}/marks", f"{scratch_dir}/landing"
    for number, newest_first in enumerate(("imported_at > '2026-05-17'", "period < 4", "true")):
        rows.where(newest_first).write.mode("append").parquet(landing)
        marks.upsert_mark_stream(marks.read_stream(spark, landing, schema), marks.current_table(spark, folder), f"{scratch_dir}/progress")
        if number == 1:
            half_written = f"{folder}/{marks.MERGED}{1:06}/batch_id=0"  # as a merge leaves it that was stopped
            rows.limit(5).write.parquet(half_written.replace("batch_id", "batch"))
            assert marks.current_table(spark, folder).endswith("000000")
        if number:
            table = marks.merge_batches(spark, folder, schema)
            assert marks.merge_batches(spark, folder, schema) == table  # nothing arrived since
    assert table.endswith("000002") and len(glob.glob(f"{table}/batch_id=*")) == 1
    expected = refresh.latest_versions(rows, CLASS_MARK_KEY).select(*schema.fieldNames())
    assert as_multiset(marks.read_newest(spark, table, schema, CLASS_MARK_KEY, "imported_at").collect()) == as_multiset(expected.collect())


def test_early_warning(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    risk = {r.student_key: r.risk for r in jobs.absence_early_warning(spark, tables_dir).collect()}
    later = F.col("date") > F.lit(jobs.WARNING_DAY)
    recs = records.class_records(read_tables(spark, tables_dir), SCHOOL_YEAR, notes=False)
    students = recs.groupBy("student_key").agg(F.count_if(later).alias("n"), F.count_if(~later).alias("m"), F.try_divide(F.count_if(later & (F.col("status") == "Absent")), F.count_if(later)).alias("share")).where("n > 0 and m > 0").collect()
    pairs = [(risk[s.student_key], s.share >= 0.1) for s in students]
    mean = sum(outcome for _, outcome in pairs) / len(pairs)
    assert sum((r - outcome) ** 2 for r, outcome in pairs) / len(pairs) <= 0.6 * mean * (1 - mean)
    small = records.class_records(read_tables(spark, os.path.join(data_root, "sf0.001")), SCHOOL_YEAR)
    assert jobs.risk.absence_risk(small.where("false"), SCHOOL_YEAR.start, jobs.WARNING_DAY).collect() == []


def test_daily_run_reports_refreshed_tables(spark, tables_dir):
    """The disagreements equal those of refreshed registers whose student-days are all gathered."""
    tables = read_tables(spark, tables_dir)
    day = jobs.DAILY
    after = tables.with_marks(
        student=refresh.refresh_roster(tables.student, read_table(spark, tables_dir, "student_import")),
        class_attendance=refresh.refresh_class_marks(tables.class_attendance, read_table(spark, tables_dir, "class_mark_import"), day),
        homeroom_attendance=refresh.refresh_homeroom_marks(tables.homeroom_attendance, read_table(spark, tables_dir, "homeroom_mark_import"), day),
    )
    days = jobs.reconcile.register_days(records.class_records(after, day), records.homeroom_records(after, day)).checkpoint()
    expected = as_multiset([(rule, *row) for rule in jobs.reconcile.RULES for row in jobs.reconcile.flagged_days(days, rule).collect()])
    assert as_multiset(jobs.daily_reconciliation_run(spark, tables_dir).collect()) == expected
