"""Structured Streaming jobs that keep mark tables and register counts current.

Each job reads register rows as a file stream, keeps its progress in a checkpoint
folder, and writes every micro-batch with `foreachBatch` to a folder of its own,
named by the batch number. Nothing that an earlier batch wrote is touched: a batch
that is replayed after a stop, even one that was half written, replaces its own
folder and nothing else, and a few late rows cost one small folder.

Readers take the newest version of each key over all folders. When the folders have become
many, `merge_batches` writes those to a new table with which the stream goes on.

Counts are kept per date (`keep_days`). A batch adds its rows to the stored arrivals and
counts the dates that it touches anew, over all that has arrived for them. So repeated and
late rows need no state in the stream, and a replay gives the same rows. Repeated rows are
stored as they come and dropped when they are counted, so marks are dealt out by their keys once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from rollcall.functions.calendar import SCHOOL_YEAR, AttendanceWindow
from rollcall.operators import reconcile, records
from rollcall.operators.refresh import latest_versions
from rollcall.sources.marks import replace_days
from rollcall.sources.storage import finished_folders
from rollcall.sources.tables import CLASS_MARK_KEY, AttendanceTables, schema_of

BATCH = "batch_id"
MERGED = "merged-"
ARRIVALS = "arrivals"


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a folder, or of all that a path pattern matches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_versions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows that batches have written, with their batch number; empty if there is no table yet."""
    return read_written(spark, path, StructType([*schema.fields, StructField(BATCH, LongType())]))


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a table; none if it has not been written yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_newest(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], version: str) -> DataFrame:
    """The row with the greatest `version` of every key."""
    return latest_versions(read_versions(spark, path, schema), keys, version).select(*schema.fieldNames())


def write_batch(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str], version: str) -> None:
    """Write a batch's newest row per key to the batch's own folder."""
    newest = latest_versions(batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")), keys, version).drop(BATCH)
    newest.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH}={batch_id}"))


def compact(spark: SparkSession, path: str, new_path: str, schema: StructType, keys: Sequence[str], version: str) -> None:
    """Write the newest version of every key to a new table that later batches can go on with."""
    rows = read_versions(spark, path, schema)
    last = rows.agg(F.max(BATCH)).first()[0]
    if last is not None:
        newest = latest_versions(rows, keys, version).select(*schema.fieldNames())
        newest.withColumn(BATCH, F.lit(last)).write.mode("overwrite").partitionBy(BATCH).parquet(new_path)


def current_table(spark: SparkSession, folder: str) -> str:
    """The table in `folder` that the last finished merge wrote, or the one to start with."""
    merged = finished_folders(spark, folder, MERGED)
    return os.path.join(folder, merged[-1] if merged else f"{MERGED}{0:06}")


def merge_batches(spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str] = tuple(CLASS_MARK_KEY), version: str = "imported_at") -> str:
    """Merge the current table's batch folders into the next table; returns the table to go on with.

    The next table counts only once it is written to the end. After a stop in between, the
    stream goes on with the old one, and the next merge starts over. The stream's progress
    isn't touched, so earlier arrivals are not read again. A table of one batch stays.
    """
    path = current_table(spark, folder)
    if read_versions(spark, path, schema).select(BATCH).distinct().count() < 2:
        return path
    number = int(os.path.basename(path).removeprefix(MERGED)) + 1
    compact(spark, path, os.path.join(folder, f"{MERGED}{number:06}"), schema, keys, version)
    return current_table(spark, folder)


def _run(stream: DataFrame, merge: Callable[[DataFrame, int], None], progress: str) -> None:
    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", progress)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upsert_mark_stream(
    marks: DataFrame, table_path: str, progress_path: str, keys: Sequence[str] = tuple(CLASS_MARK_KEY)
) -> DataFrame:
    """Merge a stream of imported mark versions into a current mark table.

    Per mark key the row with the latest `imported_at` is kept, whatever the order
    in which versions arrive. Processes what is available, then returns the table.
    """
    schema = marks.schema
    _run(marks, lambda df, batch_id: write_batch(df, batch_id, table_path, keys, "imported_at"), progress_path)
    return read_newest(marks.sparkSession, table_path, schema, keys, "imported_at")


def keep_days(
    registers: dict[str, DataFrame], recount: Callable[[dict[str, DataFrame]], DataFrame], schema: StructType,
    table_path: str, progress_path: str,
) -> DataFrame:
    """Keep a table of counts, partitioned by date, in step with streamed registers.

    `recount` gets all rows that have arrived for some dates, per register and with repeated ones,
    and returns the counts of those dates, with the columns of `schema`. They replace what the table holds for
    these dates, so counts that no longer hold go away. Arrivals are stored beside the progress;
    `merge_batches` merges them as it does other streamed tables (with `batch_id` as version).
    Processes what is available, then returns the table.
    """
    folders = {name: os.path.join(progress_path, ARRIVALS, name) for name in registers}
    tagged = [rows.select(F.lit(name).alias("register"), "*") for name, rows in registers.items()]
    stream = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        spark, arrived, dates = batch.sparkSession, {}, set()
        for name, rows in registers.items():
            table = current_table(spark, folders[name])
            own = os.path.join(table, f"{BATCH}={batch_id}")
            new = batch.where(F.col("register") == name).select(*rows.columns)
            # Files hold few dates each, so a later recount skips most of them.
            new.hint("rebalance", "date").sortWithinPartitions("date").write.mode("overwrite").parquet(own)
            dates |= {r.date for r in spark.read.schema(rows.schema).parquet(own).select("date").distinct().collect()}
            arrived[name] = read_versions(spark, table, rows.schema).drop(BATCH)
        touched = F.col("date").isin(dates - {None})
        if None in dates:
            touched |= F.col("date").isNull()
        counts = recount({name: rows.where(touched) for name, rows in arrived.items()})
        replace_days(spark, table_path, schema, counts.select(*schema.fieldNames()).checkpoint(), touched)

    _run(stream, take_in, progress_path)
    return read_written(stream.sparkSession, table_path, schema)


STATUS_COUNTS_SCHEMA = schema_of(("date", DateType()), ("status", StringType()), ("marks", LongType()))


def stream_status_counts(marks: DataFrame, table_path: str, progress_path: str) -> DataFrame:
    """Running counts of lesson marks per date and status over a stream of register rows.

    Repeated rows count once; every date counts however late its rows arrive.
    """

    def recount(arrived: dict[str, DataFrame]) -> DataFrame:
        rows = arrived["class_attendance"]
        distinct = rows.repartition(*records.tasks_for(rows), "class_id", "student_id").dropDuplicates()
        return distinct.groupBy("date", "status").agg(F.count(F.lit(1)).alias("marks"))

    marked = marks.where(F.col("status").isNotNull()).select(*CLASS_MARK_KEY, "status")
    return keep_days({"class_attendance": marked}, recount, STATUS_COUNTS_SCHEMA, table_path, progress_path)


COUNTS_SCHEMA = schema_of(
    ("student_id", StringType()), ("date", DateType()), ("classes_not_absent", LongType()),
    ("classes_absent", LongType()), ("homeroom_not_absent", LongType()), ("homeroom_absent", LongType()),
)


def _keep_register_counts(
    tables: AttendanceTables, window: AttendanceWindow, absent_status: str, report: Callable[[DataFrame], DataFrame],
    schema: StructType, table_path: str, progress_path: str,
) -> DataFrame:
    """Keep a report on the student-days of both streamed registers; rows outside the window are not stored."""
    marked = window.school_day(F.col("date")) & F.col("status").isNotNull()
    registers = {name: getattr(tables, name).where(marked).drop("note") for name in ("class_attendance", "homeroom_attendance")}

    def recount(arrived: dict[str, DataFrame]) -> DataFrame:
        now = tables.with_marks(**arrived, stored_lessons=arrived["class_attendance"], stored_homerooms=arrived["homeroom_attendance"])
        lessons, homerooms = records.class_records(now, window, notes=False), records.homeroom_records(now, window, notes=False)
        return report(reconcile.daily_register_counts(reconcile.register_days(lessons, homerooms, absent_status)))

    return keep_days(registers, recount, schema, table_path, progress_path)


def stream_daily_register_counts(
    tables: AttendanceTables, table_path: str, progress_path: str,
    window: AttendanceWindow = SCHOOL_YEAR, absent_status: str = "Absent",
) -> DataFrame:
    """Keep per student-day register counts current as both registers stream in.

    `tables.class_attendance` and `tables.homeroom_attendance` are streams; the
    roster tables are static and read as they are when a batch arrives. The record
    rules are those of the batch reports.
    """
    return _keep_register_counts(tables, window, absent_status, lambda counts: counts, COUNTS_SCHEMA, table_path, progress_path)


ALERT_SCHEMA = schema_of(("rule", StringType()), ("date", DateType()), ("student_id", StringType()), ("class_count", LongType()))


def disagreement_alerts(counts: DataFrame) -> DataFrame:
    """One row per student-day and rule whose register counts disagree."""
    counted = {reconcile.HR_ABSENT_CLASS_ATTENDED: "classes_not_absent", reconcile.HR_ATTENDED_CLASS_ABSENT: "classes_absent"}
    # One pass over the counts: each student-day offers an alert per rule, null where the rule doesn't hold.
    offered = F.array(*(
        F.when(reconcile.rule_condition(rule), F.struct(F.lit(rule).alias("rule"), F.col(count).alias("class_count")))
        for rule, count in counted.items()
    ))
    return counts.select("date", "student_id", F.inline(F.array_compact(offered)))


def stream_disagreement_alerts(
    tables: AttendanceTables, table_path: str, progress_path: str,
    window: AttendanceWindow = SCHOOL_YEAR, absent_status: str = "Absent",
) -> DataFrame:
    """Raise an alert per student-day and rule whose registers disagree, as marks stream in.

    An alert goes away once later rows make its student-day stop qualifying. Returns the
    alerts that hold.
    """
    return _keep_register_counts(tables, window, absent_status, disagreement_alerts, ALERT_SCHEMA, table_path, progress_path)
