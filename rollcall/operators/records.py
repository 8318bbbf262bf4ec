"""Attendance records: register marks joined to the roster for one window.

Every report starts from one of the two record tables built here.

Class records keep a lesson mark when its date is a school day of the window,
it has a status (an empty string counts), its student and class exist, the class
is not archived (NULL counts as archived) and the student has a live enrolment
in the class. Homeroom records keep a homeroom mark when its date is a school day
of the window, it has a status, it was taken under the student's *current* year
group and the student's advisor is a known teacher. The roster is read as of
now: a student who left a class or changed year group loses the earlier marks.

Plan shape: the date filter reaches the Parquet scan. Live enrolments are joined
to their students and classes first, which are small beside the register. The
marks are then dealt out once, by class and student: repeated rows are dropped
and the enrolment joined on that same partitioning, and a class that the whole
school attends is spread over its students. Marks compress so well that Spark, which packs
tasks by their bytes, would give one task tens of millions of them; so a large register is
dealt to a number of tasks that grows with its rows. That number stays within
`spark.shuffle.sort.bypassMergeThreshold`: up to there, a task that reads marks writes each one
straight to its target, but beyond, it gathers and sorts all that it reads in memory. Homeroom
marks are dealt out in the same way, by student and year group. The roster's part of each task
is small, so marks are looked up in a hash table of it and needn't be sorted. Counts leave the notes out
(`notes=False`), so long texts stay out of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.calendar import SCHOOL_YEAR, AttendanceWindow, day_name
from rollcall.functions.labels import summary
from rollcall.sources.tables import AttendanceTables

#: Marks that one task removes repeated rows from and joins, about.
MARKS_PER_TASK = 500_000
#: Up to so many tasks, Spark chooses their number itself.
MOST_LEFT_TO_SPARK = 8
CLASS_RECORD_COLUMNS = [
    "student_key", "class_key", "student_id", "student_name", "class_name", "grade",
    "grade_no", "program", "date", "day", "period", "status", "note",
]
HOMEROOM_RECORD_COLUMNS = [
    "student_key", "student_id", "student_name", "year_group", "advisor", "grade",
    "grade_no", "program", "date", "day", "status", "note",
]

CLASS_EXCLUSION_REASONS = [
    "outside_window", "off_day", "not_marked", "unknown_student", "unknown_class",
    "archived_class", "no_live_membership", "kept",
]
HOMEROOM_EXCLUSION_REASONS = [
    "outside_window", "off_day", "not_marked", "unknown_student", "other_year_group",
    "unknown_year_group", "no_advisor", "kept",
]


def _student_columns(student: DataFrame) -> DataFrame:
    return student.select(
        F.col("id").alias("student_key"),
        "student_id",
        F.col("display_name").alias("student_name"),
        F.col("class_grade").alias("grade"),
        (F.col("class_grade_number") - 1).alias("grade_no"),
        "year_group_id",
        "homeroom_advisor_id",
    )


def with_students(rows: DataFrame, student: DataFrame) -> DataFrame:
    """Add the students' id, name and grade to rows that have their key."""
    return rows.join(_student_columns(student).drop("year_group_id", "homeroom_advisor_id"), "student_key")


def live_enrolments(membership: DataFrame) -> DataFrame:
    """(class_key, student_key) pairs with at least one membership row not deleted."""
    return membership.where(F.col("deleted_at").isNull()).select(
        F.col("class_id").alias("class_key"), F.col("user_id").alias("student_key")
    )


def tasks_for(stored: DataFrame | None) -> list[int]:
    """The number of tasks that so many marks ask for; none if they are few, or not stored."""
    if stored is None:
        return []
    most = int(stored.sparkSession.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    tasks = min(stored.count() // MARKS_PER_TASK, most)
    # Spark may join the tasks of a small register, but not those of a given number.
    return [tasks] if tasks > MOST_LEFT_TO_SPARK else []


def _tasks(stored: DataFrame | None, window: AttendanceWindow) -> list[int]:
    """The number of tasks that the window's part of a stored register asks for."""
    return tasks_for(stored if stored is None else stored.where(window.contains(F.col("date"))))


def _enrolled_class_marks(
    tables: AttendanceTables, window: AttendanceWindow, status_test: Column, values: list[str], bucketed: bool = False
) -> DataFrame:
    """Marks with `values` whose student is enrolled in the unarchived class, with student and class details.

    Marks of a `bucketed` register stay in their buckets.
    """
    students = _student_columns(tables.student).drop("year_group_id", "homeroom_advisor_id")
    enrolments = (
        live_enrolments(tables.membership).distinct()
        .join(students, "student_key")
        .join(_unarchived_classes(tables.school_class), "class_key")
    )
    marks = tables.class_attendance.where(window.school_day(F.col("date")) & status_test).select(
        F.col("student_id").alias("student_key"), F.col("class_id").alias("class_key"), "date", "period", *values
    )
    # Rows with equal keys are copies, so they stay equal without their notes.
    keys = ["class_key", "student_key"]
    if not bucketed:
        tasks = _tasks(tables.stored_lessons, window)
        marks = marks.repartition(*tasks, *keys)
        if tasks:  # else the marks would be dealt out again
            enrolments = enrolments.repartition(*tasks, *keys).hint("shuffle_hash")
    return marks.dropDuplicates().join(enrolments, keys)


def _unarchived_classes(school_class: DataFrame) -> DataFrame:
    return school_class.where(F.col("archived") == F.lit(False)).select(
        F.col("id").alias("class_key"),
        F.col("name").alias("class_name"),
        F.col("program_code").alias("program"),
    )


def class_records(
    tables: AttendanceTables, window: AttendanceWindow = SCHOOL_YEAR, notes: bool = True, bucketed: bool = False
) -> DataFrame:
    """One row per kept lesson mark of the window, with student, class and calendar details.

    Say `bucketed` if the lesson register is a table that `rollcall.sources.buckets` wrote: its
    marks are then not shuffled.
    """
    values = ["status", "note"] if notes else ["status"]
    joined = _enrolled_class_marks(tables, window, F.col("status").isNotNull(), values, bucketed)
    columns = [c for c in CLASS_RECORD_COLUMNS if notes or c != "note"]
    return joined.withColumn("day", day_name(F.col("date"))).select(*columns)


def unmarked_lessons(tables: AttendanceTables, window: AttendanceWindow = SCHOOL_YEAR) -> DataFrame:
    """Per class and school day, register rows that would be records but have no status yet.

    An empty-string status is a mark. Lessons with no register row cannot be seen.
    """
    rows = _enrolled_class_marks(tables, window, F.col("status").isNull(), [])
    return rows.groupBy("class_key", "class_name", "date").agg(F.count(F.lit(1)).alias("unmarked"))


def homeroom_records(
    tables: AttendanceTables, window: AttendanceWindow = SCHOOL_YEAR, notes: bool = True
) -> DataFrame:
    """One row per kept homeroom mark of the window, with student, year group and advisor."""
    values = ["status", "note"] if notes else ["status"]
    marks = (
        tables.homeroom_attendance.where(
            window.school_day(F.col("date")) & F.col("status").isNotNull()
        )
        .select(
            F.col("student_id").alias("student_key"), "year_group_id", "date", *values
        )
    )
    students, keys = _student_columns(tables.student), ["student_key", "year_group_id"]
    if tasks := _tasks(tables.stored_homerooms, window):
        marks, students = marks.repartition(*tasks, *keys), students.repartition(*tasks, *keys).hint("shuffle_hash")
    # A school has a handful of year groups, so this side is always small.
    year_groups = F.broadcast(
        tables.year_group.select(
            F.col("id").alias("year_group_id"),
            F.col("name").alias("year_group"),
            "program",
        )
    )
    advisors = tables.teacher.select(
        F.col("id").alias("homeroom_advisor_id"), F.col("full_name").alias("advisor")
    )
    joined = (
        marks.dropDuplicates().join(students, keys)
        .join(year_groups, "year_group_id")
        .join(advisors, "homeroom_advisor_id")
    )
    columns = [c for c in HOMEROOM_RECORD_COLUMNS if notes or c != "note"]
    return joined.withColumn("day", day_name(F.col("date"))).select(*columns)


def _reason_counts(rows: DataFrame, reasons: list[str]) -> DataFrame:
    """One row per reason, all of them present, with the number of rows it applies to."""
    totals = rows.agg(
        *[F.count_if(F.col("reason") == r).alias(r) for r in reasons]
    )
    pairs = ", ".join(f"'{r}', `{r}`" for r in reasons)
    return totals.selectExpr(f"stack({len(reasons)}, {pairs}) AS (reason, rows)")


def _flag(test: Column) -> Column:
    return F.coalesce(test, F.lit(False))


def class_mark_exclusions(tables: AttendanceTables, window: AttendanceWindow = SCHOOL_YEAR) -> DataFrame:
    """How many distinct lesson mark rows each record rule removes, and how many are kept.

    Each distinct row gets the first rule that removes it; the counts add up to
    the distinct rows of the register and `kept` equals the class record count.
    """
    rows = tables.class_attendance.drop("note").dropDuplicates()
    students = tables.student.select(F.col("id").alias("student_id"), F.lit(True).alias("known_student"))
    classes = tables.school_class.select(
        F.col("id").alias("class_id"), F.lit(True).alias("known_class"), "archived"
    )
    live = (
        live_enrolments(tables.membership)
        .withColumnsRenamed({"class_key": "class_id", "student_key": "student_id"})
        .distinct()
        .withColumn("live", F.lit(True))
    )
    flagged = (
        rows.join(students, "student_id", "left")
        .join(classes, "class_id", "left")
        .join(live, ["class_id", "student_id"], "left")
    )
    reason = (
        F.when(~_flag(window.contains(F.col("date"))), "outside_window")
        .when(~_flag(window.work_week.is_school_day(F.col("date"))), "off_day")
        .when(F.col("status").isNull(), "not_marked")
        .when(F.col("known_student").isNull(), "unknown_student")
        .when(F.col("known_class").isNull(), "unknown_class")
        .when(~_flag(F.col("archived") == F.lit(False)), "archived_class")
        .when(F.col("live").isNull(), "no_live_membership")
        .otherwise("kept")
    )
    return _reason_counts(flagged.select(reason.alias("reason")), CLASS_EXCLUSION_REASONS)


def homeroom_mark_exclusions(tables: AttendanceTables, window: AttendanceWindow = SCHOOL_YEAR) -> DataFrame:
    """How many distinct homeroom mark rows each record rule removes, and how many are kept."""
    rows = tables.homeroom_attendance.drop("note").dropDuplicates()
    students = tables.student.select(
        F.col("id").alias("student_id"),
        F.lit(True).alias("known_student"),
        F.col("year_group_id").alias("current_year_group_id"),
        "homeroom_advisor_id",
    )
    year_groups = F.broadcast(
        tables.year_group.select(F.col("id").alias("year_group_id"), F.lit(True).alias("known_year_group"))
    )
    advisors = tables.teacher.select(
        F.col("id").alias("homeroom_advisor_id"), F.lit(True).alias("known_advisor")
    )
    flagged = (
        rows.join(students, "student_id", "left")
        .join(year_groups, "year_group_id", "left")
        .join(advisors, "homeroom_advisor_id", "left")
    )
    reason = (
        F.when(~_flag(window.contains(F.col("date"))), "outside_window")
        .when(~_flag(window.work_week.is_school_day(F.col("date"))), "off_day")
        .when(F.col("status").isNull(), "not_marked")
        .when(F.col("known_student").isNull(), "unknown_student")
        .when(~_flag(F.col("current_year_group_id") == F.col("year_group_id")), "other_year_group")
        .when(F.col("known_year_group").isNull(), "unknown_year_group")
        .when(F.col("known_advisor").isNull(), "no_advisor")
        .otherwise("kept")
    )
    return _reason_counts(flagged.select(reason.alias("reason")), HOMEROOM_EXCLUSION_REASONS)


def raw_data(class_records: DataFrame) -> DataFrame:
    """Class records with a printable `Status "Note"` summary (a NULL note prints as empty)."""
    return class_records.withColumn("summary", summary(F.col("status"), F.col("note")))
