"""Incremental refresh of the roster and the registers from import batches.

An import batch may hold several versions of a row; the one with the latest
`imported_at` wins. Picking it is a `max_by` aggregate per key, which Spark
pre-aggregates before the shuffle, so no window over each key's versions is needed.
Every refresh is a pure function of (current table, batch): applying the same
batch twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.calendar import AttendanceWindow
from rollcall.sources.tables import CLASS_MARK_KEY, HOMEROOM_MARK_KEY

STUDENT_COLUMNS = [
    "id", "student_id", "display_name", "class_grade", "class_grade_number",
    "year_group_id", "homeroom_advisor_id",
]
ROSTER_COMPARED = STUDENT_COLUMNS[1:]


def latest_versions(batch: DataFrame, keys: Sequence[str], version: str = "imported_at") -> DataFrame:
    """Per key, the row with the greatest `version` (the version column is kept)."""
    keys = list(keys)
    values = [c for c in batch.columns if c not in keys]
    winners = batch.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(version)).alias("v"))
    return winners.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def refresh_roster(student: DataFrame, student_import: DataFrame) -> DataFrame:
    """Upsert a roster batch: the newest imported version of an id replaces its row.

    New ids are added and ids missing from the batch keep their rows; nothing is
    deleted, so archived students stay.
    """
    winners = latest_versions(student_import, ["id"]).select(*STUDENT_COLUMNS)
    kept = student.select(*STUDENT_COLUMNS).join(winners.select("id"), "id", "left_anti")
    return kept.unionByName(winners)


def roster_history(student: DataFrame, student_import: DataFrame) -> DataFrame:
    """Which details of a student held from when to when: one row per period.

    The current table comes first, without a beginning; every imported version follows at its
    time of import. A version that repeats the details before it opens no new period.
    """
    versions = student.select(*STUDENT_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("valid_from")).unionAll(
        student_import.select(*STUDENT_COLUMNS, "imported_at")
    ).distinct()
    in_order = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    details = F.struct(*ROSTER_COMPARED)
    changed = (F.col("place") == 1) | ~details.eqNullSafe(F.col("before"))
    periods = versions.withColumns({"before": F.lag(details).over(in_order), "place": F.row_number().over(in_order)}).where(changed)
    return periods.select(*STUDENT_COLUMNS, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def roster_changes(student: DataFrame, student_import: DataFrame) -> DataFrame:
    """Which ids a roster batch adds or alters, and which columns change (NULL equals NULL)."""
    winners = latest_versions(student_import, ["id"]).select(*STUDENT_COLUMNS)
    current = student.select(*[F.col(c).alias(c if c == "id" else f"cur_{c}") for c in STUDENT_COLUMNS])
    both = winners.join(current.withColumn("_known", F.lit(True)), "id", "left")
    differing = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"cur_{c}")), F.lit(c)) for c in ROSTER_COMPARED]),
        lambda x: x.isNotNull(),
    )
    labelled = both.select(
        "id",
        F.when(F.col("_known").isNull(), F.lit("new")).otherwise(F.lit("updated")).alias("change"),
        F.when(F.col("_known").isNull(), F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
    )
    return labelled.where((F.col("change") == "new") | (F.size("changed_columns") > 0))


def _on_school_days(window: AttendanceWindow) -> Column:
    return F.coalesce(window.school_day(F.col("date")), F.lit(False))


def newest_marks(batch: DataFrame, keys: Sequence[str], window: AttendanceWindow, columns: Sequence[str]) -> DataFrame:
    """The newest version of each of a batch's marks on the window's school days."""
    return latest_versions(batch.where(_on_school_days(window)), keys).select(*columns)


def refresh_marks(
    current: DataFrame, batch: DataFrame, keys: Sequence[str], window: AttendanceWindow
) -> DataFrame:
    """Replace the marks of the window's school days with the batch's newest versions.

    Rows outside the window or on off days stay as they are; every current row on
    a school day of the window is dropped, so withdrawn marks disappear and a day
    the batch leaves empty ends up empty. Batch rows outside those days are ignored.
    """
    columns = current.columns
    kept = current.where(~_on_school_days(window)).dropDuplicates()
    return kept.unionByName(newest_marks(batch, keys, window, columns))


def refresh_class_marks(current: DataFrame, batch: DataFrame, window: AttendanceWindow) -> DataFrame:
    return refresh_marks(current, batch, CLASS_MARK_KEY, window)


def refresh_homeroom_marks(current: DataFrame, batch: DataFrame, window: AttendanceWindow) -> DataFrame:
    return refresh_marks(current, batch, HOMEROOM_MARK_KEY, window)


def mark_corrections(
    current: DataFrame, batch: DataFrame, keys: Sequence[str], window: AttendanceWindow
) -> DataFrame:
    """What a batch changes on the window's school days: marks added, removed or altered.

    Compares the current distinct rows with the batch's newest versions by key;
    status and note are compared exactly, with NULL equal to NULL.
    """
    keys = list(keys)
    old = current.where(_on_school_days(window)).dropDuplicates().select(
        *keys, F.col("status").alias("old_status"), F.col("note").alias("old_note"), F.lit(True).alias("_old")
    )
    new = newest_marks(batch, keys, window, [*keys, "status", "note"]).select(
        *keys, F.col("status").alias("new_status"), F.col("note").alias("new_note"), F.lit(True).alias("_new")
    )
    both = old.join(new, keys, "full")
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(
            ~F.col("old_status").eqNullSafe(F.col("new_status")) | ~F.col("old_note").eqNullSafe(F.col("new_note")),
            F.lit("changed"),
        )
    )
    return both.select(*keys, change.alias("change"), "old_status", "old_note", "new_status", "new_note").where(
        F.col("change").isNotNull()
    )


def class_mark_corrections(current: DataFrame, batch: DataFrame, window: AttendanceWindow) -> DataFrame:
    return mark_corrections(current, batch, CLASS_MARK_KEY, window)


def homeroom_mark_corrections(current: DataFrame, batch: DataFrame, window: AttendanceWindow) -> DataFrame:
    return mark_corrections(current, batch, HOMEROOM_MARK_KEY, window)
