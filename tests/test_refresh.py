"""Loads and refreshes: re-running changes nothing, emptied days end up empty, conflicts are set aside.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from rollcall.functions.calendar import AttendanceWindow
from rollcall.operators.refresh import refresh_class_marks, refresh_roster, roster_changes
from rollcall.sources.tables import  SCHEMAS

D, T = dt.date, dt.datetime
WINDOW = AttendanceWindow.of("2026-05-04", "2026-05-08", "mon-fri")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_roster_refresh_is_idempotent_and_keeps_absent_ids(spark):
    student = spark.createDataFrame(
        [(1, "001", "Ada", "Grade 9", 10, 1, 1), (2, "002", "Ben", "Grade 9", 10, 1, None)], SCHEMAS["student"]
    )
    batch = spark.createDataFrame(
        [
            (1, "001", "Ada", "Grade 10", 11, 2, 1, T(2026, 6, 13)),
            (1, "001", "Ada L.", "Grade 10", 11, 2, 1, T(2026, 6, 14)),
            (1, "001", "Ada L.", "Grade 10", 11, 2, 1, T(2026, 6, 14)),
            (3, "003", "Cy", "Grade 6", 7, 5, None, T(2026, 6, 13)),
        ],
        SCHEMAS["student_import"],
    )
    once = refresh_roster(student, batch)
    assert _rows(once) == [
        (1, "001", "Ada L.", "Grade 10", 11, 2, 1),
        (2, "002", "Ben", "Grade 9", 10, 1, None),
        (3, "003", "Cy", "Grade 6", 7, 5, None),
    ]
    assert _rows(refresh_roster(once, batch)) == _rows(once)
    changes = {r.id: (r.change, r.changed_columns) for r in roster_changes(student, batch).collect()}
    assert changes == {
        1: ("updated", ["display_name", "class_grade", "class_grade_number", "year_group_id"]),
        3: ("new", []),
    }
    assert roster_changes(once, batch).count() == 0
