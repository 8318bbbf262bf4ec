"""Attendance indicators derived from the record tables.

Each function is a short declarative plan over class or homeroom records (or
both), using built-in aggregates; approximate variants use Spark's sketches
(HyperLogLog++ and the Greenwald-Khanna quantile summary) so they stay cheap
across many schools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.calendar import AttendanceWindow, school_calendar
from rollcall.functions.labels import normalized_reason, normalized_status
from rollcall.operators.records import live_enrolments
from rollcall.operators.tallies import STUDENT_GROUP
from rollcall.sources.tables import AttendanceTables


#: Sketches of 2 ** 14 cells miss the true number by 0.8 % on average.
SKETCH_BITS = 14


def _absent(absent_status: str):
    return F.col("status") == F.lit(absent_status)


def absence_leaders(class_records: DataFrame, absent_status: str = "Absent") -> DataFrame:
    """Per student group, absences and all lesson marks; students without absences show 0."""
    return class_records.dropna(subset=STUDENT_GROUP).groupBy(*STUDENT_GROUP).agg(
        F.count_if(_absent(absent_status)).alias("absences"),
        F.count(F.lit(1)).alias("marks"),
    )


def absence_note_reasons(class_records: DataFrame, absent_status: str = "Absent") -> DataFrame:
    """Absences grouped by their note, trimmed and lower-cased; blank notes give `(none)`."""
    absences = class_records.where(_absent(absent_status)).select(
        normalized_reason(F.col("note")).alias("reason"), "student_key"
    )
    return absences.groupBy("reason").agg(
        F.count(F.lit(1)).alias("absences"),
        F.countDistinct("student_key").alias("students"),
    )


def student_year_summary(
    tables: AttendanceTables, class_records: DataFrame, homeroom_records: DataFrame, absent_status: str = "Absent"
) -> DataFrame:
    """Per student in either register: lessons and homeroom days marked, and absences of each."""
    absent = _absent(absent_status)
    marks = class_records.select(
        "student_key", F.lit(True).alias("is_class"), absent.alias("is_absent")
    ).unionByName(
        homeroom_records.select("student_key", F.lit(False).alias("is_class"), absent.alias("is_absent"))
    )
    cls, hr, is_absent = F.col("is_class"), ~F.col("is_class"), F.col("is_absent")
    totals = marks.groupBy("student_key").agg(
        F.count_if(cls).alias("lessons"),
        F.count_if(cls & is_absent).alias("lesson_absences"),
        F.count_if(hr).alias("homeroom_days"),
        F.count_if(hr & is_absent).alias("homeroom_absences"),
    )
    students = tables.student.select(
        F.col("id").alias("student_key"), "student_id", F.col("display_name").alias("student_name")
    )
    return totals.join(students, "student_key").select(
        "student_key", "student_id", "student_name",
        "lessons", "lesson_absences", "homeroom_days", "homeroom_absences",
    )


def members_never_marked(tables: AttendanceTables, class_records: DataFrame) -> DataFrame:
    """Live enrolments in unarchived classes of known students with no lesson record in the window."""
    enrolments = live_enrolments(tables.membership).distinct()
    students = tables.student.select(F.col("id").alias("student_key"), "student_id")
    classes = tables.school_class.where(F.col("archived") == F.lit(False)).select(
        F.col("id").alias("class_key"), F.col("name").alias("class_name")
    )
    # Distinct pairs are pre-aggregated before the shuffle: far fewer than marks.
    marked = class_records.select("student_key", "class_key").distinct()
    return (
        enrolments.join(students, "student_key")
        .join(classes, "class_key")
        .join(marked, ["student_key", "class_key"], "left_anti")
        .select("student_key", "class_key", "student_id", "class_name")
    )


def homeroom_register_coverage(
    spark: SparkSession, tables: AttendanceTables, homeroom_records: DataFrame, window: AttendanceWindow
) -> DataFrame:
    """Per school day of the window, the share of eligible students with a homeroom mark.

    Eligible students have an advisor who is a known teacher and a current year
    group that exists. Every school day appears, marked or not.
    """
    advisors = tables.teacher.select(F.col("id").alias("homeroom_advisor_id"))
    year_groups = F.broadcast(tables.year_group.select(F.col("id").alias("year_group_id")))
    eligible = (
        tables.student.join(advisors, "homeroom_advisor_id", "left_semi")
        .join(year_groups, "year_group_id", "left_semi")
        .select(F.count(F.lit(1)))
        .scalar()
    )
    marked = homeroom_records.groupBy("date").agg(F.countDistinct("student_key").alias("marked_students"))
    # The calendar has one row per day of the window.
    days = F.broadcast(school_calendar(spark, window).where("school_day").select("date"))
    return days.join(marked, "date", "left").select(
        "date",
        eligible.alias("eligible_students"),
        F.coalesce("marked_students", F.lit(0)).alias("marked_students"),
    ).select(
        "date", "eligible_students", "marked_students",
        F.when(F.col("eligible_students") > 0, F.col("marked_students") / F.col("eligible_students"))
        .cast("double").alias("coverage"),
    )


def status_vocabulary(tables: AttendanceTables) -> DataFrame:
    """Every stored status spelling per register with its frequency.

    `variant` flags a spelling when another spelling of the same register has the
    same trimmed, lower-cased form and more marks (or as many and sorts first).
    """
    def spellings(marks: DataFrame, register: str) -> DataFrame:
        return marks.drop("note").dropDuplicates().groupBy("status").agg(F.count(F.lit(1)).alias("marks")).select(
            F.lit(register).alias("register"), "status", "marks"
        )

    counted = spellings(tables.class_attendance, "class").unionByName(
        spellings(tables.homeroom_attendance, "homeroom")
    ).withColumn("normalized", normalized_status(F.col("status")))
    same_form = Window.partitionBy("register", "normalized").orderBy(F.col("marks").desc(), F.col("status"))
    return counted.select(
        "register", "status", "marks", "normalized",
        (F.col("status").isNotNull() & (F.row_number().over(same_form) > 1)).alias("variant"),
    )


def approx_daily_absent_students(class_records: DataFrame, absent_status: str = "Absent", rsd: float = 0.01) -> DataFrame:
    """Per date with absences, an estimate of the distinct students absent from a lesson."""
    return class_records.where(_absent(absent_status)).groupBy("date").agg(
        F.approx_count_distinct("student_key", rsd).cast("double").alias("absent_students")
    )


def daily_absence_sketches(class_records: DataFrame, absent_status: str = "Absent") -> DataFrame:
    """Per date, a HyperLogLog sketch of the students absent from a lesson; its size doesn't depend on their number."""
    return class_records.where(_absent(absent_status)).groupBy("date").agg(F.hll_sketch_agg("student_key", SKETCH_BITS).alias("sketch"))


def absent_students_by_span(sketches: DataFrame, window: AttendanceWindow) -> DataFrame:
    """About how many different students missed a lesson in each week, month and the window, from daily sketches."""
    span = lambda name, start: F.struct(F.lit(name).alias("span"), start.alias("span_start"))
    spans = F.array(
        span("week", window.work_week.week_start(F.col("date"))), span("month", F.trunc("date", "month")), span("window", F.lit(window.start))
    )
    return sketches.select("sketch", F.explode(spans).alias("s")).groupBy("s.span", "s.span_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("absent_students")
    )


def approx_absence_quantiles(class_records: DataFrame, absent_status: str = "Absent", accuracy: int = 10000) -> DataFrame:
    """Per grade, approximate median, 90th and 99th percentile of students' lesson absences."""
    per_student = class_records.where(F.col("grade").isNotNull()).groupBy("student_key", "grade").agg(
        F.count_if(_absent(absent_status)).alias("x")
    )
    summary = per_student.groupBy("grade").agg(
        F.count(F.lit(1)).alias("students"),
        F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return summary.select(
        "grade", "students",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def grade_weekly_absence_trend(class_records: DataFrame, window: AttendanceWindow, absent_status: str = "Absent") -> DataFrame:
    """Lesson marks and absences per work week and grade."""
    weekly = class_records.dropna(subset=["grade", "grade_no"]).withColumn(
        "week_start", window.work_week.week_start(F.col("date"))
    )
    return weekly.groupBy("week_start", "grade", "grade_no").agg(
        F.count(F.lit(1)).alias("marks"), F.count_if(_absent(absent_status)).alias("absences")
    )


def program_status_counts(class_records: DataFrame) -> DataFrame:
    """Lesson marks by class program and status; records without a program are left out."""
    return class_records.where(F.col("program").isNotNull()).groupBy("program", "status").agg(
        F.count(F.lit(1)).alias("marks")
    )


def chronic_absence_students(class_records: DataFrame, absent_status: str = "Absent", threshold: float = 0.1) -> DataFrame:
    """Students absent from at least `threshold` of their marked lessons."""
    per_student = class_records.groupBy("student_key", "student_id", "student_name", "grade").agg(
        F.count(F.lit(1)).alias("marks"), F.count_if(_absent(absent_status)).alias("absences")
    )
    rated = per_student.withColumn("absence_rate", (F.col("absences") / F.col("marks")).cast("double"))
    return rated.where(F.col("absence_rate") >= F.lit(threshold)).select(
        "student_key", "student_id", "student_name", "grade", "marks", "absences", "absence_rate"
    )


def homeroom_absence_streaks(homeroom_records: DataFrame, absent_status: str = "Absent") -> DataFrame:
    """Per student, the longest run of consecutive absent homeroom records (earliest on ties).

    Gaps and islands: within a student's records ordered by date, the difference
    between the overall position and the position among absences is constant
    along a run of absences. Days without a record neither break nor extend a run.
    """
    by_date = Window.partitionBy("student_key").orderBy("date")
    numbered = homeroom_records.select(
        "student_key", "student_id", "date", _absent(absent_status).alias("is_absent"),
        F.row_number().over(by_date).alias("pos"),
    )
    absences = numbered.where("is_absent").withColumn(
        "island", F.col("pos") - F.row_number().over(by_date)
    )
    runs = absences.groupBy("student_key", "student_id", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("date").alias("start"), F.max("date").alias("end")
    )
    return runs.groupBy("student_key", "student_id").agg(
        F.sum("length").cast("bigint").alias("absent_days"),
        # Longest run first, then the earliest one.
        F.max_by(F.struct("length", "start", "end"), F.struct(F.col("length"), -F.unix_date("start"))).alias("best"),
    ).select(
        "student_key", "student_id", "absent_days",
        F.col("best.length").cast("bigint").alias("longest_streak"),
        F.col("best.start").alias("streak_start"),
        F.col("best.end").alias("streak_end"),
    )


def period_day_absence_profile(class_records: DataFrame, absent_status: str = "Absent") -> DataFrame:
    """Lesson marks and absences by weekday name and period."""
    return class_records.groupBy("day", "period").agg(
        F.count(F.lit(1)).alias("marks"), F.count_if(_absent(absent_status)).alias("absences")
    )


def daily_status_totals(class_records: DataFrame, homeroom_records: DataFrame) -> DataFrame:
    """Per register, date and status, the number of records."""
    marks = class_records.select(F.lit("class").alias("register"), "date", "status").unionByName(
        homeroom_records.select(F.lit("homeroom").alias("register"), "date", "status")
    )
    return marks.groupBy("register", "date", "status").agg(F.count(F.lit(1)).alias("marks"))


def skipped_lessons(class_records: DataFrame, absent_status: str = "Absent") -> DataFrame:
    """Absences with a lesson before and one after on the same day that the student did not miss."""
    attended = F.when(F.col("status") != F.lit(absent_status), F.col("period"))
    day = Window.partitionBy("student_key", "date")
    placed = class_records.withColumns({"_first": F.min(attended).over(day), "_last": F.max(attended).over(day)})
    between = (F.col("_first") < F.col("period")) & (F.col("period") < F.col("_last"))
    return placed.where(_absent(absent_status) & between).select(
        "student_key", "class_key", "date", "period", "student_id", "student_name", "class_name", "note"
    )
