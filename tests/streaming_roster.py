"""A roster of two students who share a school id, for streaming tests; names and ids are made up."""

from __future__ import annotations

from rollcall.sources.tables import SCHEMAS, AttendanceTables


def roster_tables(spark) -> AttendanceTables:
    rows = {
        "student": [(1, "007", "Ada", "Grade 9", 10, 1, 1), (2, "007", "Ada B.", "Grade 9", 10, 1, 1)],
        "teacher": [(1, "Dr. Ito")],
        "year_group": [(1, "Class of 2030", "Middle")],
        "school_class": [(1, "Math", "core", False)],
        "membership": [(1, 1, None), (1, 2, None)],
        "class_attendance": [],
        "homeroom_attendance": [],
    }
    return AttendanceTables(**{n: spark.createDataFrame(rows[n], SCHEMAS[n]) for n in AttendanceTables.names()})
