"""Reports over a made-up school, with every expected value worked by hand."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest

from rollcall.functions.calendar import AttendanceWindow, WorkWeek
from rollcall.operators import insights, records, tallies
from rollcall.sources.tables import SCHEMAS, AttendanceTables

MON, TUE, LATER = dt.date(2026, 5, 4), dt.date(2026, 5, 5), dt.date(2026, 5, 11)
WEEK = AttendanceWindow.of("2026-05-04", "2026-05-08")


def _school(spark, lessons, homerooms=()):
    """Ada and Ben share a grade's name but not its number; Cem has no name and so no group."""
    rows = {
        "student": [(1, "007", "Ada", "Grade 9", 10, 1, 1), (2, "010", "Ben", "Grade 9", 11, 1, 2), (3, "011", None, "Grade 8", 9, 1, 1)],
        "teacher": [(1, "Dr. Ito"), (2, "Ms. Oz")],
        "year_group": [(1, "Class of 2030", "Middle")],
        "school_class": [(1, "Math", "core", False), (2, "Art", None, False), (3, "Old", None, True)],
        "membership": [(c, s, None) for c in (1, 2, 3) for s in (1, 2, 3)] + [(1, 1, None)],
        "class_attendance": list(lessons),
        "homeroom_attendance": list(homerooms),
    }
    return AttendanceTables(**{n: spark.createDataFrame(rows[n], SCHEMAS[n]) for n in AttendanceTables.names()})


LESSONS = [
    (1, 1, MON, 1, "Present", None), (1, 2, MON, 2, "Absent", "sick,\nat home"), (1, 1, MON, 3, "Late", ""), (1, 1, MON, 3, "Late", ""),
    (2, 1, MON, 1, "Absent", None), (2, 2, MON, 2, "Present", None), (2, 1, TUE, 1, "Excused", "x"),
    (3, 1, MON, 1, "Ghost", None), (1, 3, MON, 4, "Present", None), (1, 1, LATER, 1, "Present", None), (1, 1, TUE, 1, None, None),
]


def test_skipped_lessons(spark):
    found = insights.skipped_lessons(records.class_records(_school(spark, LESSONS), WEEK)).collect()
    assert [(r.student_id, r.date, r.period, r.note) for r in found] == [("007", MON, 2, "sick,\nat home")]


def test_restated_totals(spark):
    changed = [(1, 2, MON, 2, "Excused", "doctor"), *(row for row in LESSONS if row[:4] != (1, 2, MON, 2))]
    before, after = (records.class_records(_school(spark, rows), WEEK, notes=False) for rows in (LESSONS, changed))
    found = tallies.restated_totals(before, after).collect()
    assert sorted((r.student_id, r.status, r.marks_before, r.marks_after) for r in found) == [("007", "Absent", 1, 0), ("007", "Excused", 0, 1)]


def test_custom_absent_status_and_its_cells(spark):
    homerooms = [(1, 1, TUE, "Excused", " trip "), (1, 1, MON, "Excused", ""), (2, 1, MON, "Absent", "x")]
    found = tallies.totals_with_absences(records.homeroom_records(_school(spark, [], homerooms), WEEK), "Excused").collect()
    rows = {(r.student_id, r.status): (r.marks, [tuple(d) for d in r.absent_days]) for r in found}
    assert rows == {
        ("007", "Excused"): (2, [(MON, '"Excused"'), (TUE, " trip ")]), ("007", "Absent"): (0, []),
        ("010", "Excused"): (0, []), ("010", "Absent"): (1, []),
    }


def test_both_forms_of_the_week_start_agree(spark):
    days = [dt.date(2026, 5, 1) + dt.timedelta(days=i) for i in range(14)]
    frame = spark.createDataFrame([(d,) for d in days], "date date")
    for week, weekday in ((WorkWeek.MON_FRI, 0), (WorkWeek.SUN_THURS, 6)):
        found = {r.date: r.start for r in frame.select("date", week.week_start(frame.date).alias("start")).collect()}
        assert found == {d: week.start_of_week(d) for d in days}
        assert all(s.weekday() == weekday and 0 <= (d - s).days < 7 for d, s in found.items())
