"""A hand-worked school week with one row for each record rule.

The names, notes and ids below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rollcall.functions.calendar import AttendanceWindow, report_window
from rollcall.operators import insights, reconcile, records, tallies
from rollcall.sources.tables import SCHEMAS, AttendanceTables

D = dt.date
WEEK = report_window("weekly", "2024-01-14", "mon-fri")
GROUP = ["student_id", "student_name", "grade", "grade_no"]


def build(spark, **overrides) -> AttendanceTables:
    rows = {
        "student": [
            (1, "007", "Ada", "Grade 9", 10, 1, 1),
            (2, "010", "Ben", "Grade 10", 11, 2, 2),
            (3, "011", "Cy", "Grade 10", 11, 2, None),
        ],
        "year_group": [(1, "Class of 2027", "Middle"), (2, "Class of 2026", "Middle")],
        "teacher": [(1, "Dr. Ito"), (2, "R. Osei")],
        "school_class": [(1, "Math", "core", False), (2, "Art", "core", False), (3, "Latin", "core", True)],
        "membership": [
            (1, 1, None), (2, 1, None), (3, 1, None), (1, 2, None),
            (2, 2, dt.datetime(2024, 1, 20)), (1, 3, None),
        ],
        "class_attendance": [
            (1, 1, D(2024, 1, 8), 1, "Present", ""),
            (1, 2, D(2024, 1, 8), 2, "Late", "bus"),
            (1, 1, D(2024, 1, 9), 1, "Absent", ""),
            (2, 1, D(2024, 1, 8), 1, "Absent", None),
            (3, 1, D(2024, 1, 8), 1, "Absent", "sick"),
            (1, 3, D(2024, 1, 8), 3, "Present", ""),   # archived class
            (1, 2, D(2024, 1, 9), 2, None, ""),        # not marked
            (2, 2, D(2024, 1, 8), 2, "Absent", ""),    # deleted membership
            (3, 2, D(2024, 1, 8), 2, "Present", ""),   # no membership
            (2, 1, D(2024, 1, 13), 1, "Absent", ""),   # Saturday
            (2, 1, D(2024, 1, 5), 1, "Absent", ""),    # before the window
            (1, 1, D(2024, 1, 8), 1, "Present", ""),   # repeated row
        ],
        "homeroom_attendance": [
            (1, 1, D(2024, 1, 8), "Absent", "dentist"),
            (1, 1, D(2024, 1, 9), "Absent", ""),
            (2, 2, D(2024, 1, 8), "Present", "  "),
            (2, 2, D(2024, 1, 9), "Late", None),
            (2, 1, D(2024, 1, 10), "Absent", ""),       # earlier year group
            (3, 2, D(2024, 1, 8), "Present", ""),       # no advisor
        ],
    }
    rows.update(overrides)
    return AttendanceTables(**{name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in AttendanceTables.names()})


@pytest.fixture()
def tables(spark):
    return build(spark)


def test_windows():
    assert (WEEK.start, WEEK.end) == (D(2024, 1, 8), D(2024, 1, 14))
    sun = report_window("weekly", "2024-01-13", "sun-thurs")
    assert (sun.start, sun.work_week.off_days) == (D(2024, 1, 7), (4, 5))
    assert report_window("monthly", "2024-01-30").start == D(2024, 1, 1)
    assert report_window("daily", "2024-01-10").start == D(2024, 1, 10)
    with pytest.raises(ValueError):
        AttendanceWindow.of("2024-01-10", "2024-01-01")


def test_records_apply_every_rule(tables):
    cls = records.class_records(tables, WEEK)
    assert cls.count() == 5
    assert {r.day for r in cls.collect()} == {"Monday", "Tuesday"}
    hr = records.homeroom_records(tables, WEEK)
    assert sorted((r.student_id, r.date, r.advisor) for r in hr.collect()) == [
        ("007", D(2024, 1, 8), "Dr. Ito"), ("007", D(2024, 1, 9), "Dr. Ito"),
        ("010", D(2024, 1, 8), "R. Osei"), ("010", D(2024, 1, 9), "R. Osei"),
    ]
    assert {r.grade_no for r in cls.collect()} == {9, 10}


def test_exclusions_account_for_every_row(tables):
    counts = {r.reason: r.rows for r in records.class_mark_exclusions(tables, WEEK).collect()}
    assert counts == {
        "outside_window": 1, "off_day": 1, "not_marked": 1, "unknown_student": 0, "unknown_class": 0,
        "archived_class": 1, "no_live_membership": 2, "kept": 5,
    }


def test_cumulative_counts_every_status(tables):
    long = tallies.status_totals(records.class_records(tables, WEEK), GROUP, manual_statuses=["Field Trip"])
    got = {(r.student_id, r.status): r.marks for r in long.collect()}
    assert got[("007", "Absent")] == 1 and got[("007", "Late")] == 1 and got[("007", "Present")] == 1
    assert got[("010", "Absent")] == 1 and got[("010", "Late")] == 0 and got[("010", "Field Trip")] == 0
    assert len(got) == 3 * 4


def test_cumulative_always_has_the_absent_status(spark):
    only_present = build(spark, class_attendance=[(1, 1, D(2024, 1, 8), 1, "Present", "")])
    long = tallies.status_totals(records.class_records(only_present, WEEK), GROUP)
    assert sorted((r.status, r.marks) for r in long.collect()) == [("Absent", 0), ("Present", 1)]


def test_status_counts_keep_grade_labels_with_their_data(tables):
    table = tallies.margin_table(records.class_records(tables, WEEK), ["status"], ["grade", "grade_no"], "status", "grade")
    got = {(r.status, r.grade): r.marks for r in table.collect()}
    assert got[("Absent", "Grade 9")] == 1 and got[("Absent", "Grade 10")] == 2
    assert got[("Late", "Grade 9")] == 1 and got[("Late", "Grade 10")] == 0
    assert got[("Absent", "Total")] == 3 and got[("Total", "Grade 9")] == 3 and got[("Total", "Total")] == 5
    totals = [r for r in table.collect() if r.grade == "Total"]
    assert all(r.grade_no is None for r in totals)


def test_a_status_spelled_total_fails(spark):
    odd = build(spark, class_attendance=[(1, 1, D(2024, 1, 8), 1, "Total", "")])
    table = tallies.margin_table(records.class_records(odd, WEEK), ["status"], ["grade", "grade_no"], "status", "grade")
    with pytest.raises(PySparkException):
        table.collect()


def test_daily_counts_and_rules(tables):
    days = reconcile.register_days(records.class_records(tables, WEEK), records.homeroom_records(tables, WEEK))
    counts = {(r.student_id, r.date): tuple(r)[2:] for r in reconcile.daily_register_counts(days).collect()}
    assert counts == {
        ("007", D(2024, 1, 8)): (2, 0, 0, 1), ("007", D(2024, 1, 9)): (0, 1, 0, 1),
        ("010", D(2024, 1, 8)): (0, 1, 1, 0), ("010", D(2024, 1, 9)): (0, 0, 1, 0),
        ("011", D(2024, 1, 8)): (0, 1, 0, 0),
    }
    absent = reconcile.flagged_days(days, reconcile.HR_ABSENT_CLASS_ATTENDED).collect()
    assert len(absent) == 1
    row = absent[0]
    assert (row.student_id, row.hr_summary, row.total_classes, row.class_count) == ("007", 'Absent: "dentist"', 2, 2)
    assert [(c.class_name, c.label) for c in row.classes] == [("Math", "Present"), ("Art", 'Late: "bus"')]
    attended = reconcile.flagged_days(days, reconcile.HR_ATTENDED_CLASS_ABSENT).collect()
    assert [(r.student_id, r.hr_summary, r.total_classes, r.class_count) for r in attended] == [("010", "Present", 1, 1)]
    assert [(c.class_name, c.label) for c in attended[0].classes] == [("Math", "Absent")]


def test_rules_by_student_repeat_days(tables):
    homerooms = records.homeroom_records(tables, WEEK)
    days = reconcile.register_days(records.class_records(tables, WEEK), homerooms)
    by_student = reconcile.flagged_days_by_student(days, homerooms, reconcile.HR_ABSENT_CLASS_ATTENDED)
    assert sorted(r.hr_summary for r in by_student.collect()) == ["Absent", 'Absent: "dentist"']


def test_blank_note_labels(spark):
    from rollcall.functions.labels import status_label

    # Made-up notes: tab only, a Unicode space, a real reason with surrounding spaces.
    df = spark.createDataFrame([("Late", "\t"), ("Late", " "), ("Late", " bus "), ("Late", None)], "status string, note string")
    labels = [r[0] for r in df.select(status_label(F.col("status"), F.col("note"))).collect()]
    assert labels == ["Late", "Late", 'Late: " bus "', "Late"]


def test_streaks_pick_the_longest_then_earliest(spark):
    rows = [(1, "a", D(2024, 1, d), s) for d, s in [(1, "Absent"), (2, "Absent"), (3, "Present"), (4, "Absent"), (5, "Absent"), (8, "Absent")]]
    recs = spark.createDataFrame(rows, "student_key long, student_id string, date date, status string")
    (row,) = insights.homeroom_absence_streaks(recs).collect()
    assert (row.absent_days, row.longest_streak, row.streak_start, row.streak_end) == (5, 3, D(2024, 1, 4), D(2024, 1, 8))


def test_results_do_not_depend_on_partitioning(tables):
    recs = records.class_records(tables, WEEK)
    once = sorted(tallies.status_totals(recs, GROUP).collect())
    spread = sorted(tallies.status_totals(recs.repartition(7), GROUP).collect())
    assert once == spread


def test_large_registers_are_dealt_to_more_tasks(tables, monkeypatch, capsys):
    few = records.class_records(tables, WEEK)
    monkeypatch.setattr(records, "MARKS_PER_TASK", 1)
    monkeypatch.setattr(records, "MOST_LEFT_TO_SPARK", 0)
    many = records.class_records(tables.with_marks(stored_lessons=tables.class_attendance), WEEK)
    many.explain()
    tasks = tables.class_attendance.where(WEEK.contains(F.col("date"))).count()
    plan = capsys.readouterr().out
    assert plan.count(f", {tasks}), REPARTITION_BY_NUM") == 2  # marks and enrolments
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))


def test_large_homeroom_registers_are_dealt_to_more_tasks(tables, monkeypatch, capsys):
    few = records.homeroom_records(tables, WEEK)
    monkeypatch.setattr(records, "MARKS_PER_TASK", 1)
    monkeypatch.setattr(records, "MOST_LEFT_TO_SPARK", 0)
    many = records.homeroom_records(tables.with_marks(stored_homerooms=tables.homeroom_attendance), WEEK)
    many.explain()
    tasks = tables.homeroom_attendance.where(WEEK.contains(F.col("date"))).count()
    assert capsys.readouterr().out.count(f", {tasks}), REPARTITION_BY_NUM") == 2  # marks and students
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))


def test_no_more_tasks_than_marks_are_written_straight_to(spark, monkeypatch):
    monkeypatch.setattr(records, "MARKS_PER_TASK", 1)
    assert records.tasks_for(spark.range(150)) == [150]
    assert records.tasks_for(spark.range(300)) == [200]


def test_marks_of_large_registers_are_not_sorted_to_join_the_roster(tables, monkeypatch, capsys):
    monkeypatch.setattr(records, "MARKS_PER_TASK", 1)
    monkeypatch.setattr(records, "MOST_LEFT_TO_SPARK", 0)
    stored = tables.with_marks(stored_lessons=tables.class_attendance, stored_homerooms=tables.homeroom_attendance)
    for build in (records.class_records, records.homeroom_records):
        build(stored, WEEK).explain()
        assert "ShuffledHashJoin" in capsys.readouterr().out
