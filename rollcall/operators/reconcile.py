"""Register reconciliation: student-days on which the homeroom and lesson registers disagree.

Both registers are tagged, stacked and aggregated once per (student_id, date).
That single aggregation yields the four daily counts and, for the days a rule
flags, the homeroom record and the list of disagreeing lessons. A student-day
holds at most a day's lessons, so the per-day lists stay small, and counting
uses partial aggregation before the shuffle.

Rules (a mark is absent when its status equals `absent_status` exactly):

* homeroom absent, class attended: exactly one absent homeroom mark and at least
  one lesson mark that is not absent; lists those lessons.
* homeroom attended, class absent: exactly one homeroom mark that is not absent
  and at least one absent lesson mark; lists the missed lessons.

A day with one absent and one other homeroom mark can satisfy both rules.
`student_id` is the school's own identifier, so students sharing it are counted
together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.calendar import AttendanceWindow
from rollcall.functions.labels import status_label
from rollcall.operators import records
from rollcall.sources.storage import job_dir
from rollcall.sources.tables import AttendanceTables

HR_ABSENT_CLASS_ATTENDED = "homeroom_absent_class_attended"
HR_ATTENDED_CLASS_ABSENT = "homeroom_attended_class_absent"
RULES = [HR_ABSENT_CLASS_ATTENDED, HR_ATTENDED_CLASS_ABSENT]

COUNT_COLUMNS = ["classes_not_absent", "classes_absent", "homeroom_not_absent", "homeroom_absent"]
HOMEROOM_DETAILS = ["student_name", "year_group", "advisor", "grade", "grade_no", "hr_summary"]
RULE_COLUMNS = [
    "date", "student_id", *HOMEROOM_DETAILS, "total_classes", "class_count", "classes",
]


def _homeroom_detail(note: Column) -> Column:
    return F.struct(
        "student_name", "year_group", "advisor", "grade", "grade_no",
        status_label(F.col("status"), note).alias("hr_summary"),
    )


def _note(marks: DataFrame) -> Column:
    """The note of records that were built with it; counts do without."""
    return F.col("note") if "note" in marks.columns else F.lit(None).cast("string")


def register_days(class_records: DataFrame, homeroom_records: DataFrame, absent_status: str = "Absent") -> DataFrame:
    """One row per (student_id, date) present in either register.

    Columns: the four counts, `absent_classes` and `attended_classes` (structs of
    period, class_name and label) and `hr_absent` / `hr_attended` (the homeroom
    details of one absent / not-absent homeroom mark of the day). Unused columns
    are pruned by the optimizer, so the counts alone cost one partial aggregation.
    """
    absent = F.col("status") == F.lit(absent_status)
    lessons = class_records.select(
        "student_id", "date",
        F.lit(True).alias("is_class"),
        absent.alias("is_absent"),
        F.struct("period", "class_name", status_label(F.col("status"), _note(class_records)).alias("label")).alias("lesson"),
        F.lit(None).alias("homeroom"),
    )
    homerooms = homeroom_records.select(
        "student_id", "date",
        F.lit(False).alias("is_class"),
        absent.alias("is_absent"),
        F.lit(None).alias("lesson"),
        _homeroom_detail(_note(homeroom_records)).alias("homeroom"),
    )
    marks = lessons.unionByName(homerooms)
    cls, hr = F.col("is_class"), ~F.col("is_class")
    is_absent = F.col("is_absent")
    return marks.groupBy("student_id", "date").agg(
        F.count_if(cls & ~is_absent).alias("classes_not_absent"),
        F.count_if(cls & is_absent).alias("classes_absent"),
        F.count_if(hr & ~is_absent).alias("homeroom_not_absent"),
        F.count_if(hr & is_absent).alias("homeroom_absent"),
        F.collect_list(F.when(cls & is_absent, F.col("lesson"))).alias("absent_classes"),
        F.collect_list(F.when(cls & ~is_absent, F.col("lesson"))).alias("attended_classes"),
        # A rule needs exactly one homeroom mark of a side, so keep the list and
        # read its first element: a list aggregate stays hash-based, unlike
        # first() over a struct, which forces a sort-based aggregation.
        F.collect_list(F.when(hr & is_absent, F.col("homeroom"))).alias("hr_absent_marks"),
        F.collect_list(F.when(hr & ~is_absent, F.col("homeroom"))).alias("hr_attended_marks"),
    ).withColumns({
        "hr_absent": F.try_element_at("hr_absent_marks", F.lit(1)),
        "hr_attended": F.try_element_at("hr_attended_marks", F.lit(1)),
    }).drop("hr_absent_marks", "hr_attended_marks")


def daily_register_counts(days: DataFrame) -> DataFrame:
    """Per student-day, lesson and homeroom marks that were absent and not absent."""
    return days.select("student_id", "date", *[F.col(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])


def rule_condition(rule: str) -> Column:
    if rule == HR_ABSENT_CLASS_ATTENDED:
        return (F.col("homeroom_absent") == 1) & (F.col("classes_not_absent") > 0)
    if rule == HR_ATTENDED_CLASS_ABSENT:
        return (F.col("homeroom_not_absent") == 1) & (F.col("classes_absent") > 0)
    raise ValueError(f"unknown rule {rule!r}")


def disagreeing_days(tables: AttendanceTables, window: AttendanceWindow, absent_status: str = "Absent") -> DataFrame:
    """`register_days` for the student-days that one of the rules flags.

    The rules need only counts, so the first pass over the registers leaves notes and class
    names alone. The second reads them for the flagged days. Those are written to a table of
    their own, so Spark knows its size: it sends a small one to the scans of the registers and
    shuffles a large one.
    """
    counted = register_days(records.class_records(tables, window, notes=False), records.homeroom_records(tables, window, notes=False), absent_status)
    either = rule_condition(HR_ABSENT_CLASS_ATTENDED) | rule_condition(HR_ATTENDED_CLASS_ABSENT)
    students = tables.student.select(F.col("id").alias("key"), "student_id")
    flagged = counted.where(either).select("student_id", "date").join(students, "student_id").select(F.col("key").alias("student_id"), "date")
    spark, path = tables.student.sparkSession, f"{job_dir(tables.student.sparkSession, 'disagreeing_days')}/{uuid.uuid4().hex}"
    flagged.write.parquet(path)
    flagged = spark.read.schema(flagged.schema).parquet(path)
    few = tables.with_marks(
        class_attendance=tables.class_attendance.join(flagged, ["student_id", "date"], "left_semi"),
        homeroom_attendance=tables.homeroom_attendance.join(flagged, ["student_id", "date"], "left_semi"),
    )
    return register_days(records.class_records(few, window), records.homeroom_records(few, window), absent_status)


def _rule_parts(rule: str) -> tuple[str, str, str]:
    """(homeroom detail column, lesson list column, class count column) of a rule."""
    if rule == HR_ABSENT_CLASS_ATTENDED:
        return "hr_absent", "attended_classes", "classes_not_absent"
    return "hr_attended", "absent_classes", "classes_absent"


def _ordered_classes(lessons: str) -> Column:
    ordered = F.array_sort(F.col(lessons))
    return F.transform(
        ordered, lambda x: F.struct(x["class_name"].alias("class_name"), x["label"].alias("label"))
    )


def flagged_days(days: DataFrame, rule: str) -> DataFrame:
    """Student-days a rule flags, with that day's homeroom details and the disagreeing lessons.

    Lessons are ordered by period, then class name, then label.
    """
    detail, lessons, count = _rule_parts(rule)
    flagged = days.where(rule_condition(rule))
    return flagged.select(
        "date",
        "student_id",
        *[F.col(f"{detail}.{c}").alias(c) for c in HOMEROOM_DETAILS],
        (F.col("classes_not_absent") + F.col("classes_absent")).cast("bigint").alias("total_classes"),
        F.col(count).cast("bigint").alias("class_count"),
        _ordered_classes(lessons).alias("classes"),
    )


def flagged_days_by_student(days: DataFrame, homeroom_records: DataFrame, rule: str, absent_status: str = "Absent") -> DataFrame:
    """A rule's flagged days with homeroom details matched on the student alone.

    The details come from every homeroom record of the same side (absent, or not
    absent) of that student anywhere in the window, so a flagged day repeats once
    per distinct combination of details (the student-matched layout of the
    disagreement report); identical rows appear once.
    """
    absent = F.col("status") == F.lit(absent_status)
    side = absent if rule == HR_ABSENT_CLASS_ATTENDED else ~absent
    details = (
        homeroom_records.where(side)
        .select("student_id", _homeroom_detail(F.col("note")).alias("d"))
        .select("student_id", *[F.col(f"d.{c}").alias(c) for c in HOMEROOM_DETAILS])
        .distinct()
    )
    days_only = flagged_days(days, rule).drop(*HOMEROOM_DETAILS)
    return days_only.join(details, "student_id").select(*RULE_COLUMNS)


def whole_day_class_absences(days: DataFrame) -> DataFrame:
    """Student-days on which every lesson mark is absent, with the day's homeroom counts."""
    return daily_register_counts(days).where(
        (F.col("classes_absent") > 0) & (F.col("classes_not_absent") == 0)
    ).select("student_id", "date", "classes_absent", "homeroom_absent", "homeroom_not_absent")


def reconciliation_daily_summary(days: DataFrame) -> DataFrame:
    """Per date, student-days in either register and how many each rule flags."""
    return days.groupBy("date").agg(
        F.count(F.lit(1)).alias("student_days"),
        F.count_if(rule_condition(HR_ABSENT_CLASS_ATTENDED)).alias("hr_absent_class_attended"),
        F.count_if(rule_condition(HR_ATTENDED_CLASS_ABSENT)).alias("hr_attended_class_absent"),
    )


def advisor_disagreement_counts(days: DataFrame) -> DataFrame:
    """Per advisor name (exactly as stored), the student-days each rule flags."""
    absent_side = days.where(rule_condition(HR_ABSENT_CLASS_ATTENDED)).select(
        F.col("hr_absent.advisor").alias("advisor"), F.lit(1).alias("a"), F.lit(0).alias("b")
    )
    attended_side = days.where(rule_condition(HR_ATTENDED_CLASS_ABSENT)).select(
        F.col("hr_attended.advisor").alias("advisor"), F.lit(0).alias("a"), F.lit(1).alias("b")
    )
    return absent_side.unionByName(attended_side).groupBy("advisor").agg(
        F.sum("a").cast("bigint").alias("hr_absent_class_attended"),
        F.sum("b").cast("bigint").alias("hr_attended_class_absent"),
    )
