"""Ready-to-run jobs: each reads a folder of tables and returns one result DataFrame.

Every job takes `(spark, tables_dir)`, reads the tables it needs from
`<tables_dir>/<name>.parquet` with their declared schemas and runs one report
with its default parameters. Jobs that write tables put them under the shared
folder named by `spark.checkpoint.dir` (see `rollcall.sources.storage`) and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.calendar import SCHOOL_YEAR, AttendanceWindow, report_window
from rollcall.operators import grids, insights, integrity, reconcile, records, refresh, risk, tallies
from rollcall.operators.tallies import STUDENT_GROUP
from rollcall.plans import bundles
from rollcall.sources import buckets, marks, totals
from rollcall.sources.storage import job_dir
from rollcall.sources.tables import (
    CLASS_ATTENDANCE_SCHEMA,
    CLASS_MARK_KEY,
    HOMEROOM_ATTENDANCE_SCHEMA,
    HOMEROOM_MARK_KEY,
    SCHEMAS,
    STUDENT_SCHEMA,
    read_table,
    read_tables,
    table_path,
)
from rollcall.streaming import marks as streams

# The week of the headline "who missed the most lessons this week" report.
LEADERS_WEEK = report_window("weekly", "2026-05-17", "mon-fri")
# Month to date, and a Sunday-to-Thursday school week, for the scope variants.
MONTH_TO_DATE = report_window("monthly", "2026-05-17", "mon-fri")
SUN_THURS_WEEK = report_window("weekly", "2026-05-14", "sun-thurs")
# One day, and the school week up to it, for the daily run and restated totals.
DAILY = report_window("daily", "2026-05-15", "mon-fri")
REPORTED_WEEK = report_window("weekly", "2026-05-15", "mon-fri")
# The fortnight the register re-imports cover.
IMPORT_WINDOW = AttendanceWindow.of("2026-05-04", "2026-05-15", "mon-fri")
# The last day whose records the early warning may know.
WARNING_DAY = dt.date(2026, 1, 30)


def _class_records(spark: SparkSession, tables_dir: str, window: AttendanceWindow = SCHOOL_YEAR) -> DataFrame:
    return records.class_records(read_tables(spark, tables_dir), window)


def _homeroom_records(spark: SparkSession, tables_dir: str, window: AttendanceWindow = SCHOOL_YEAR) -> DataFrame:
    return records.homeroom_records(read_tables(spark, tables_dir), window)


def _class_statuses(spark: SparkSession, tables_dir: str, window: AttendanceWindow = SCHOOL_YEAR) -> DataFrame:
    """Class records without their notes, for reports that only count."""
    return records.class_records(read_tables(spark, tables_dir), window, notes=False)


def _homeroom_statuses(spark: SparkSession, tables_dir: str, window: AttendanceWindow = SCHOOL_YEAR) -> DataFrame:
    """Homeroom records without their notes, for reports that only count."""
    return records.homeroom_records(read_tables(spark, tables_dir), window, notes=False)


def _register_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student-days for reports that only count: notes are left in the registers."""
    tables = read_tables(spark, tables_dir)
    return reconcile.register_days(
        records.class_records(tables, SCHOOL_YEAR, notes=False), records.homeroom_records(tables, SCHOOL_YEAR, notes=False)
    )


def _disagreeing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.disagreeing_days(read_tables(spark, tables_dir), SCHOOL_YEAR)


# Records -------------------------------------------------------------------

def class_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _class_records(spark, tables_dir)


def homeroom_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _homeroom_records(spark, tables_dir)


def class_raw_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.raw_data(_class_records(spark, tables_dir))


def unmarked_lessons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.unmarked_lessons(read_tables(spark, tables_dir), SCHOOL_YEAR)


def class_mark_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.class_mark_exclusions(read_tables(spark, tables_dir), SCHOOL_YEAR)


def homeroom_mark_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.homeroom_mark_exclusions(read_tables(spark, tables_dir), SCHOOL_YEAR)


# Tallies ---------------------------------------------------------------------

def weekly_absence_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.absence_leaders(_class_statuses(spark, tables_dir, LEADERS_WEEK))


def class_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.status_totals(_class_statuses(spark, tables_dir), STUDENT_GROUP)


def homeroom_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.status_totals(_homeroom_statuses(spark, tables_dir), STUDENT_GROUP)


def class_cumulative_month_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-student lesson status totals for the month to date (monthly scope)."""
    return tallies.status_totals(_class_statuses(spark, tables_dir, MONTH_TO_DATE), STUDENT_GROUP)


def homeroom_cumulative_sun_thurs_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-student homeroom status totals for a Sunday-to-Thursday school week."""
    return tallies.status_totals(_homeroom_statuses(spark, tables_dir, SUN_THURS_WEEK), STUDENT_GROUP)


def class_cumulative_manual_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-student lesson totals that list Field Trip and Remote whether or not a mark has them."""
    return tallies.status_totals(
        _class_statuses(spark, tables_dir), STUDENT_GROUP, manual_statuses=["Field Trip", "Remote"]
    )


def homeroom_cumulative_custom_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-student homeroom totals for a school whose absence status is Excused, with those absences' cells."""
    return tallies.totals_with_absences(_homeroom_records(spark, tables_dir), "Excused")


def weekly_totals_restated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student totals of a weekly lesson report that change once the week's marks are imported again."""
    tables = read_tables(spark, tables_dir)
    batch = read_table(spark, tables_dir, "class_mark_import")
    again = tables.with_marks(class_attendance=refresh.refresh_class_marks(tables.class_attendance, batch, REPORTED_WEEK))
    return tallies.restated_totals(
        records.class_records(tables, REPORTED_WEEK, notes=False), records.class_records(again, REPORTED_WEEK, notes=False)
    )


def class_cumulative_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.status_totals(
        _class_statuses(spark, tables_dir), ["class_key", "class_name", "program"], required=["class_key"]
    )


def advisor_homeroom_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.status_totals(_homeroom_statuses(spark, tables_dir), ["advisor"])


def class_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.margin_table(_class_statuses(spark, tables_dir), ["status"], ["grade", "grade_no"], "status", "grade")


def homeroom_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.margin_table(_homeroom_statuses(spark, tables_dir), ["status"], ["grade", "grade_no"], "status", "grade")


def class_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.margin_table(
        _class_statuses(spark, tables_dir), ["date", "status"], ["grade", "grade_no"], "status", "grade"
    )


def homeroom_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tallies.margin_table(
        _homeroom_statuses(spark, tables_dir), ["date", "status"], ["grade", "grade_no", "advisor"], "status", "grade"
    )


# Grids -------------------------------------------------------------------------

def class_absent_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grids.class_absent_days(_class_records(spark, tables_dir))


def homeroom_absent_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grids.homeroom_absent_days(_homeroom_records(spark, tables_dir))


def class_non_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grids.class_non_present(_class_records(spark, tables_dir))


def homeroom_non_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grids.homeroom_non_present(_homeroom_records(spark, tables_dir))


# Reconciliation ----------------------------------------------------------------

def daily_register_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.daily_register_counts(_register_days(spark, tables_dir))


def homeroom_absent_class_attended(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.flagged_days(_disagreeing_days(spark, tables_dir), reconcile.HR_ABSENT_CLASS_ATTENDED)


def homeroom_attended_class_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.flagged_days(_disagreeing_days(spark, tables_dir), reconcile.HR_ATTENDED_CLASS_ABSENT)


def _flagged_by_student(spark: SparkSession, tables_dir: str, rule: str) -> DataFrame:
    tables = read_tables(spark, tables_dir)
    homerooms = records.homeroom_records(tables, SCHOOL_YEAR)
    days = reconcile.disagreeing_days(tables, SCHOOL_YEAR)
    return reconcile.flagged_days_by_student(days, homerooms, rule)


def homeroom_absent_class_attended_by_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flagged_by_student(spark, tables_dir, reconcile.HR_ABSENT_CLASS_ATTENDED)


def homeroom_attended_class_absent_by_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flagged_by_student(spark, tables_dir, reconcile.HR_ATTENDED_CLASS_ABSENT)


def reconciliation_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.reconciliation_daily_summary(_register_days(spark, tables_dir))


def advisor_disagreement_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.advisor_disagreement_counts(_register_days(spark, tables_dir))


def whole_day_class_absences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.whole_day_class_absences(_register_days(spark, tables_dir))


# Indicators ------------------------------------------------------------------------

def absence_note_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.absence_note_reasons(_class_records(spark, tables_dir))


def student_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = read_tables(spark, tables_dir)
    return insights.student_year_summary(
        tables, records.class_records(tables, SCHOOL_YEAR, notes=False), records.homeroom_records(tables, SCHOOL_YEAR, notes=False)
    )


def skipped_lessons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lessons missed between two others that the student did not miss."""
    return insights.skipped_lessons(_class_records(spark, tables_dir))


def members_never_marked(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = read_tables(spark, tables_dir)
    return insights.members_never_marked(tables, records.class_records(tables, SCHOOL_YEAR, notes=False))


def homeroom_register_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = read_tables(spark, tables_dir)
    return insights.homeroom_register_coverage(
        spark, tables, records.homeroom_records(tables, SCHOOL_YEAR, notes=False), SCHOOL_YEAR
    )


def status_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.status_vocabulary(read_tables(spark, tables_dir))


def approx_daily_absent_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.approx_daily_absent_students(_class_statuses(spark, tables_dir))


def approx_absence_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.approx_absence_quantiles(_class_statuses(spark, tables_dir))


def grade_weekly_absence_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.grade_weekly_absence_trend(_class_statuses(spark, tables_dir), SCHOOL_YEAR)


def program_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.program_status_counts(_class_statuses(spark, tables_dir))


def chronic_absence_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.chronic_absence_students(_class_statuses(spark, tables_dir))


def homeroom_absence_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.homeroom_absence_streaks(_homeroom_statuses(spark, tables_dir))


def period_day_absence_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.period_day_absence_profile(_class_statuses(spark, tables_dir))


def daily_status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = read_tables(spark, tables_dir)
    return insights.daily_status_totals(
        records.class_records(tables, SCHOOL_YEAR, notes=False), records.homeroom_records(tables, SCHOOL_YEAR, notes=False)
    )


# Roster and mark refresh (pure DataFrame results) --------------------------------

def roster_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.roster_changes(read_table(spark, tables_dir, "student"), read_table(spark, tables_dir, "student_import"))


def class_mark_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.class_mark_corrections(
        read_table(spark, tables_dir, "class_attendance"),
        read_table(spark, tables_dir, "class_mark_import"),
        IMPORT_WINDOW,
    )


def homeroom_mark_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.homeroom_mark_corrections(
        read_table(spark, tables_dir, "homeroom_attendance"),
        read_table(spark, tables_dir, "homeroom_mark_import"),
        IMPORT_WINDOW,
    )


# Jobs that write tables ----------------------------------------------------------

def _folder(spark: SparkSession, tables_dir: str, job: str, *parts: str) -> str:
    """A job's folder, one per input: a job over other tables doesn't touch it, and a stream over the same ones resumes."""
    return os.path.join(job_dir(spark, job), hashlib.sha1(tables_dir.encode()).hexdigest()[:16], *parts)


def class_mark_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw lesson register into a clean date-partitioned mark table."""
    return marks.load_marks(
        spark, table_path(tables_dir, "class_attendance"), CLASS_ATTENDANCE_SCHEMA, CLASS_MARK_KEY,
        _folder(spark, tables_dir, "class_mark_load", "class_marks"), _folder(spark, tables_dir, "class_mark_load", "quarantine"),
    )


def homeroom_mark_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw homeroom register into a clean date-partitioned mark table."""
    return marks.load_marks(
        spark, table_path(tables_dir, "homeroom_attendance"), HOMEROOM_ATTENDANCE_SCHEMA, HOMEROOM_MARK_KEY,
        _folder(spark, tables_dir, "homeroom_mark_load", "homeroom_marks"), _folder(spark, tables_dir, "homeroom_mark_load", "quarantine"),
    )


def student_roster_refresh(spark: SparkSession, tables_dir: str, job: str = "student_roster_refresh") -> DataFrame:
    """Upsert the roster batch into the student table and write the refreshed table."""
    path = _folder(spark, tables_dir, job, "student")
    refreshed = refresh.refresh_roster(
        read_table(spark, tables_dir, "student"), read_table(spark, tables_dir, "student_import")
    )
    refreshed.write.mode("overwrite").parquet(path)
    return spark.read.schema(STUDENT_SCHEMA).parquet(path)


def _mark_refresh(
    spark: SparkSession, tables_dir: str, register: str, batch: str, job: str, window: AttendanceWindow = IMPORT_WINDOW
) -> DataFrame:
    keys = CLASS_MARK_KEY if register == "class_attendance" else HOMEROOM_MARK_KEY
    path = _folder(spark, tables_dir, job, register)
    # The mark table to refresh starts as a copy of the given register.
    marks.write_mark_table(read_table(spark, tables_dir, register), path)
    return marks.refresh_mark_table(
        spark, path, SCHEMAS[register], read_table(spark, tables_dir, batch), keys, window
    )


def class_mark_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the import fortnight's lesson marks with the re-imported batch."""
    return _mark_refresh(spark, tables_dir, "class_attendance", "class_mark_import", "class_mark_refresh")


def homeroom_mark_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the import fortnight's homeroom marks with the re-imported batch."""
    return _mark_refresh(spark, tables_dir, "homeroom_attendance", "homeroom_mark_import", "homeroom_mark_refresh")


def daily_reconciliation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day's run: import roster and register corrections, then report where the registers disagree.

    Writes the refreshed tables and one report per rule; returns the rows of both reports.
    """
    job = "daily_reconciliation_run"
    tables = read_tables(spark, tables_dir).with_marks(
        student=student_roster_refresh(spark, tables_dir, job),
        class_attendance=_mark_refresh(spark, tables_dir, "class_attendance", "class_mark_import", job, DAILY),
        homeroom_attendance=_mark_refresh(spark, tables_dir, "homeroom_attendance", "homeroom_mark_import", job, DAILY),
    )
    days = reconcile.disagreeing_days(tables, DAILY).checkpoint()
    reports = []
    for rule in (reconcile.HR_ABSENT_CLASS_ATTENDED, reconcile.HR_ATTENDED_CLASS_ABSENT):
        flagged, path = reconcile.flagged_days(days, rule), _folder(spark, tables_dir, job, rule)
        flagged.write.mode("overwrite").parquet(path)
        reports.append(spark.read.schema(flagged.schema).parquet(path).select(F.lit(rule).alias("rule"), "*"))
    return reports[0].unionAll(reports[1])


def weekly_attendance_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week's run: import roster and register corrections, then write the lesson and homeroom reports.

    Returns the per-student status totals of both registers.
    """
    job = "weekly_attendance_run"
    tables = read_tables(spark, tables_dir).with_marks(
        student=student_roster_refresh(spark, tables_dir, job),
        class_attendance=_mark_refresh(spark, tables_dir, "class_attendance", "class_mark_import", job, REPORTED_WEEK),
        homeroom_attendance=_mark_refresh(spark, tables_dir, "homeroom_attendance", "homeroom_mark_import", job, REPORTED_WEEK),
    )
    bundles.class_report_bundle(tables, REPORTED_WEEK, _folder(spark, tables_dir, job, "class_reports"))
    bundles.homeroom_report_bundle(tables, REPORTED_WEEK, _folder(spark, tables_dir, job, "homeroom_reports"))
    registers = {
        "class": records.class_records(tables, REPORTED_WEEK, notes=False),
        "homeroom": records.homeroom_records(tables, REPORTED_WEEK, notes=False),
    }
    lessons, homerooms = (tallies.status_totals(recs, STUDENT_GROUP).select(F.lit(name).alias("register"), "*") for name, recs in registers.items())
    return lessons.unionAll(homerooms)


def student_roster_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write which details of each student held from when to when."""
    path = _folder(spark, tables_dir, "student_roster_history", "student_history")
    history = refresh.roster_history(read_table(spark, tables_dir, "student"), read_table(spark, tables_dir, "student_import"))
    history.write.mode("overwrite").parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def _kept_totals(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Store the totals of the register as given, then take in the import; returns the table's path."""
    tables, path = read_tables(spark, tables_dir), _folder(spark, tables_dir, job, "class_totals")
    totals.store_totals(tables, path)
    totals.import_totals(tables, read_table(spark, tables_dir, "class_mark_import"), path, IMPORT_WINDOW)
    return path


def class_totals_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lesson totals per date, student and status, stored once and kept in step with the import."""
    return totals.read_totals(spark, _kept_totals(spark, tables_dir, "class_totals_upkeep"))


def weekly_totals_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week's lesson totals per student after the import, added up from stored daily totals."""
    stored = totals.read_totals(spark, _kept_totals(spark, tables_dir, "weekly_totals_from_store"))
    week = stored.where(REPORTED_WEEK.contains(F.col("date")))
    return tallies.status_totals(records.with_students(week, read_table(spark, tables_dir, "student")), STUDENT_GROUP, marks="marks")


def absent_students_by_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different absent students per week, month and the whole year, from one stored sketch a day."""
    path = _folder(spark, tables_dir, "absent_students_by_span", "daily_sketches")
    insights.daily_absence_sketches(_class_statuses(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return insights.absent_students_by_span(spark.read.schema("date date, sketch binary").parquet(path), SCHOOL_YEAR)


def absence_early_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's risk of missing a tenth or more of the lessons after January."""
    return risk.absence_risk(_class_statuses(spark, tables_dir), SCHOOL_YEAR.start, WARNING_DAY)


def register_bucketed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the lesson register in buckets by class and student; returns the class records, read from there."""
    tables = read_tables(spark, tables_dir)
    folder = _folder(spark, tables_dir, "register_bucketed_load", uuid.uuid4().hex)
    stored = buckets.store_register(tables.class_attendance, f"class_marks_{os.path.basename(folder)}", folder)
    return records.class_records(tables.with_marks(class_attendance=stored), bucketed=True)


def class_records_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the school year's class records as a plain CSV; returns its data lines."""
    path = _folder(spark, tables_dir, "class_records_csv_export", "class_records_csv")
    return bundles.write_class_records_csv(_class_records(spark, tables_dir), path)


def reconciliation_spreadsheet_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the homeroom-attended, class-absent rule as a spreadsheet CSV; returns its data lines."""
    path = _folder(spark, tables_dir, "reconciliation_spreadsheet_csv", f"{reconcile.HR_ATTENDED_CLASS_ABSENT}.csv")
    flagged = reconcile.flagged_days(_disagreeing_days(spark, tables_dir), reconcile.HR_ATTENDED_CLASS_ABSENT)
    written = bundles.write_spreadsheet_csv(flagged.checkpoint(), reconcile.HR_ATTENDED_CLASS_ABSENT, path)
    return written.where("line_no > 1").select("line")


def class_report_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The school year's lesson report, five named tables; returns the manifest."""
    out = _folder(spark, tables_dir, "class_report_bundle")
    return bundles.class_report_bundle(read_tables(spark, tables_dir), SCHOOL_YEAR, out)


def class_report_bundle_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The school year's lesson report as its five CSV files, record by record."""
    out = _folder(spark, tables_dir, "class_report_bundle_files")
    return bundles.class_report_files(read_tables(spark, tables_dir), SCHOOL_YEAR, out)


def homeroom_report_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The school year's homeroom report, four named tables; returns the manifest."""
    out = _folder(spark, tables_dir, "homeroom_report_bundle")
    return bundles.homeroom_report_bundle(read_tables(spark, tables_dir), SCHOOL_YEAR, out)


def reconciliation_report_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both reconciliation rules for the school year as spreadsheet CSVs; returns the manifest."""
    out = _folder(spark, tables_dir, "reconciliation_report_bundle")
    return bundles.reconciliation_report_bundle(read_tables(spark, tables_dir), SCHOOL_YEAR, out)


def reconciliation_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both reconciliation rules for the school year as the spreadsheet files that staff open, record by record."""
    out = _folder(spark, tables_dir, "reconciliation_report_files")
    return bundles.write_reconciliation_files(read_tables(spark, tables_dir), SCHOOL_YEAR, out)


def status_counts_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The printed status-by-grade tables of both registers, record by record."""
    margins = {"class_status_counts": class_status_counts, "homeroom_status_counts": homeroom_status_counts}
    reports = {name: bundles.wide_status_counts(count(spark, tables_dir).checkpoint()) for name, count in margins.items()}
    return bundles.write_report_files(reports, _folder(spark, tables_dir, "status_counts_files"))


# Streaming jobs --------------------------------------------------------------------

def _register_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    # The braces make the path a pattern, which a stream needs to read a single file as well as a folder of parts.
    return streams.read_stream(spark, os.path.join(tables_dir, f"{{{name}.parquet}}"), SCHEMAS[name])


def _streamed_tables(spark: SparkSession, tables_dir: str):
    return read_tables(spark, tables_dir).with_marks(
        class_attendance=_register_stream(spark, tables_dir, "class_attendance"),
        homeroom_attendance=_register_stream(spark, tables_dir, "homeroom_attendance"),
    )


def class_mark_import_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the streamed lesson-mark import into a current mark table (newest version wins)."""
    folder = _folder(spark, tables_dir, "class_mark_import_stream_upsert")
    arrivals = _register_stream(spark, tables_dir, "class_mark_import")
    return streams.upsert_mark_stream(arrivals, os.path.join(folder, "marks"), os.path.join(folder, "progress"))


def class_status_stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of lesson marks per date and status over the streamed register."""
    folder = _folder(spark, tables_dir, "class_status_stream_counts")
    register = _register_stream(spark, tables_dir, "class_attendance")
    return streams.stream_status_counts(register, os.path.join(folder, "counts_by_date"), os.path.join(folder, "counts_progress"))


def daily_register_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student-day register counts maintained from both streamed registers."""
    folder = _folder(spark, tables_dir, "daily_register_counts_stream")
    return streams.stream_daily_register_counts(
        _streamed_tables(spark, tables_dir), os.path.join(folder, "counts_by_date"), os.path.join(folder, "counts_progress")
    )


def register_disagreement_stream_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for student-days whose registers disagree, maintained from both streamed registers."""
    folder = _folder(spark, tables_dir, "register_disagreement_stream_alerts")
    return streams.stream_disagreement_alerts(
        _streamed_tables(spark, tables_dir), os.path.join(folder, "alerts_by_date"), os.path.join(folder, "alerts_progress")
    )


# Data quality ------------------------------------------------------------------------

def roster_integrity_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count roster and register rows that break the references the reports rely on."""
    return integrity.roster_integrity_checks(read_tables(spark, tables_dir))
