"""Roster integrity: rows that break the references the reports rely on.

One row per check, always present (0 when nothing fails). Counts are of
distinct rows, except `membership_duplicate_live`, which counts (class, student)
pairs with two or more stored live rows. Each table is scanned once: the checks
on one table are conditional counts of a single aggregate over left joins with
the (unique) referenced keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.sources.tables import AttendanceTables

CHECKS = [
    "student_no_advisor", "student_unknown_advisor", "student_unknown_year_group", "student_null_grade_no",
    "class_archived_null", "membership_unknown_student", "membership_unknown_class",
    "membership_duplicate_live", "class_mark_unknown_student", "class_mark_unknown_class",
    "class_mark_no_live_membership", "homeroom_mark_unknown_student", "homeroom_mark_other_year_group",
]


def _known(df: DataFrame, key: str, as_name: str, flag: str) -> DataFrame:
    return df.select(F.col(key).alias(as_name)).distinct().withColumn(flag, F.lit(True))


def _as_rows(totals: DataFrame) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in totals.columns)
    return totals.selectExpr(f"stack({len(totals.columns)}, {pairs}) AS (check, offending_rows)")


def roster_integrity_checks(tables: AttendanceTables) -> DataFrame:
    """Count roster and register rows that break a reference, one row per check."""
    students = _known(tables.student, "id", "student_id", "known_student")
    classes = _known(tables.school_class, "id", "class_id", "known_class")

    roster = (
        tables.student.dropDuplicates()
        .join(_known(tables.teacher, "id", "homeroom_advisor_id", "known_advisor"), "homeroom_advisor_id", "left")
        .join(F.broadcast(_known(tables.year_group, "id", "year_group_id", "known_year_group")), "year_group_id", "left")
        .agg(
            F.count_if(F.col("homeroom_advisor_id").isNull()).alias("student_no_advisor"),
            F.count_if(F.col("homeroom_advisor_id").isNotNull() & F.col("known_advisor").isNull())
            .alias("student_unknown_advisor"),
            F.count_if(F.col("known_year_group").isNull()).alias("student_unknown_year_group"),
            F.count_if(F.col("class_grade_number").isNull()).alias("student_null_grade_no"),
        )
    )
    archived = tables.school_class.dropDuplicates().agg(
        F.count_if(F.col("archived").isNull()).alias("class_archived_null")
    )
    membership = (
        tables.membership.dropDuplicates()
        .join(students.withColumnRenamed("student_id", "user_id"), "user_id", "left")
        .join(classes, "class_id", "left")
        .agg(
            F.count_if(F.col("known_student").isNull()).alias("membership_unknown_student"),
            F.count_if(F.col("known_class").isNull()).alias("membership_unknown_class"),
        )
    )
    live = tables.membership.where(F.col("deleted_at").isNull())
    duplicate_live = live.groupBy("class_id", "user_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col("n") >= 2).alias("membership_duplicate_live")
    )
    live_pairs = live.select("class_id", F.col("user_id").alias("student_id")).distinct().withColumn("live", F.lit(True))
    lessons = (
        tables.class_attendance.drop("note").dropDuplicates()
        .join(students, "student_id", "left")
        .join(classes, "class_id", "left")
        .join(live_pairs, ["class_id", "student_id"], "left")
        .agg(
            F.count_if(F.col("known_student").isNull()).alias("class_mark_unknown_student"),
            F.count_if(F.col("known_class").isNull()).alias("class_mark_unknown_class"),
            F.count_if(F.col("live").isNull()).alias("class_mark_no_live_membership"),
        )
    )
    current = tables.student.select(
        F.col("id").alias("student_id"), F.col("year_group_id").alias("current_year_group_id"),
        F.lit(True).alias("known_student"),
    ).dropDuplicates(["student_id"])
    homerooms = (
        tables.homeroom_attendance.drop("note").dropDuplicates()
        .join(current, "student_id", "left")
        .agg(
            F.count_if(F.col("known_student").isNull()).alias("homeroom_mark_unknown_student"),
            F.count_if(
                F.col("known_student").isNotNull()
                & ~F.coalesce(F.col("current_year_group_id") == F.col("year_group_id"), F.lit(False))
            ).alias("homeroom_mark_other_year_group"),
        )
    )
    parts = [roster, archived, membership, duplicate_live, lessons, homerooms]
    rows = _as_rows(parts[0])
    for part in parts[1:]:
        rows = rows.unionByName(_as_rows(part))
    return rows.select("check", F.col("offending_rows").cast("bigint"))
