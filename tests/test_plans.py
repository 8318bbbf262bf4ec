"""Plan shape: no Python UDFs, no cartesian or nested-loop joins, date filters at the scan."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from rollcall.functions.calendar import AttendanceWindow, school_calendar
from rollcall.plans import jobs

PLANNED = [
    "class_records", "homeroom_records", "class_cumulative", "class_status_counts", "homeroom_status_breakdown",
    "class_absent_days", "class_non_present", "daily_register_counts", "homeroom_absent_class_attended",
    "homeroom_attended_class_absent_by_student", "class_mark_exclusions", "unmarked_lessons",
    "absence_note_reasons", "student_year_summary", "members_never_marked", "homeroom_register_coverage",
    "status_vocabulary", "approx_absence_quantiles", "homeroom_absence_streaks", "roster_changes",
    "class_mark_corrections", "roster_integrity_checks",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_cartesian_products_or_python(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for operator in FORBIDDEN:
        assert operator not in plan, operator


def test_date_filters_reach_the_register_scan(spark, data_root):
    plan = _plan(jobs.class_records(spark, os.path.join(data_root, "sf0.001")))
    scan = plan[plan.index("class_attendance.parquet"):]
    pushed = scan[scan.index("PushedFilters"):].splitlines()[0]
    assert "GreaterThanOrEqual(date,2025-08-25)" in pushed and "LessThanOrEqual(date,2026-06-14)" in pushed
    assert "IsNotNull(status)" in pushed
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "struct<student_id:bigint,class_id:bigint,date:date,period:int,status:string,note:string>" in read_schema


@pytest.mark.parametrize("name", ["class_records", "unmarked_lessons", "program_status_counts", "members_never_marked"])
def test_marks_are_dealt_out_once_by_class_and_student(spark, data_root, name):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    exchanges = [part for part in plan.split("\n\n") if "REPARTITION_BY_COL" in part]
    assert exchanges and all("hashpartitioning(class_key" in part and "student_key" in part for part in exchanges)
    by_class = [part for part in plan.split("\n\n") if re.search(r"hashpartitioning\(class_key#\w+, \d+\)", part)]
    assert not any("period" in part for part in by_class)


def test_counts_leave_notes_in_the_scan(spark, data_root):
    plan = _plan(jobs.program_status_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "note" not in plan


def test_column_pruning_reaches_the_roster_scan(spark, data_root):
    plan = _plan(jobs.class_records(spark, os.path.join(data_root, "sf0.001")))
    student_scan = plan[plan.index("student.parquet"):]
    read_schema = student_scan[student_scan.index("ReadSchema"):].splitlines()[0]
    assert "year_group_id" not in read_schema and "homeroom_advisor_id" not in read_schema


def test_school_calendar(spark):
    window = AttendanceWindow.of("2025-12-29", "2026-01-04", "sun-thurs")
    days = school_calendar(spark, window).collect()
    assert [d.day for d in days] == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    assert [d.school_day for d in days] == [True, True, True, True, False, False, True]


@pytest.mark.parametrize("name", ["class_cumulative", "class_status_counts", "class_status_breakdown", "class_absent_days", "class_non_present"])
def test_marks_meet_enrolments_once(spark, data_root, name):
    """Totals are read back from their checkpoint; the dates of a grid come from the shuffle that its cells need anyway."""
    report = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    report.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        report.explain()
    final = out.getvalue().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet[^\n]*membership\.parquet", final)) <= 1


@pytest.mark.parametrize("name", ["daily_register_counts", "reconciliation_daily_summary", "whole_day_class_absences"])
def test_counts_leave_notes_in_the_registers(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "note:string" not in plan
