"""Stored daily totals of the lesson register, kept in step with imports.

A totals table holds the number of lesson records per date, student and status,
partitioned by date. Reports over any window add up a few numbers per student and
day instead of reading, joining and counting the register again.

An import replaces all marks of its window's school days, so the totals of those days
follow from the import alone: they are counted from its newest versions, and their
partitions are replaced. The register isn't read, no other day is touched, and taking
in the same import again, or again after a stop, gives the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from rollcall.functions.calendar import SCHOOL_YEAR, AttendanceWindow
from rollcall.operators import records, refresh
from rollcall.sources.marks import read_mark_table, replace_days, write_days
from rollcall.sources.tables import CLASS_MARK_KEY, AttendanceTables, schema_of

TOTALS_SCHEMA = schema_of(("date", DateType()), ("student_key", LongType()), ("status", StringType()), ("marks", LongType()))


def _daily_totals(tables: AttendanceTables, window: AttendanceWindow) -> DataFrame:
    counted = records.class_records(tables, window, notes=False)
    return counted.groupBy("date", "student_key", "status").agg(F.count(F.lit(1)).alias("marks"))


def store_totals(tables: AttendanceTables, path: str, window: AttendanceWindow = SCHOOL_YEAR) -> None:
    """Count the whole register once and write its totals table."""
    write_days(_daily_totals(tables, window), path)


def import_totals(tables: AttendanceTables, batch: DataFrame, path: str, window: AttendanceWindow) -> None:
    """Bring the totals of the window's school days up to date with an import of lesson marks.

    `tables` gives the roster; its registers aren't read. The window has to lie within the
    one that the totals were stored for.
    """
    newest = refresh.newest_marks(batch, CLASS_MARK_KEY, window, [*CLASS_MARK_KEY, "status"])
    counted = _daily_totals(tables.with_marks(class_attendance=newest), window)
    replace_days(batch.sparkSession, path, TOTALS_SCHEMA, counted, window.school_day(F.col("date")))


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    return read_mark_table(spark, path, TOTALS_SCHEMA)
