"""Status tallies over attendance records: per-group totals and tables with margins.

Results are long DataFrames with a fixed schema: one row per group and status,
or per row key and column key. The sets of statuses, dates and grades are read
from the data, so the zero cells of a complete table are generated here rather
than by a cross join: the bounded side (statuses, or dates of the window times
statuses) is gathered once by a scalar subquery and exploded against the
per-group counts, which were pre-aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.grids import absence_cells

TOTAL = "Total"
#: What a per-student report groups by.
STUDENT_GROUP = ["student_id", "student_name", "grade", "grade_no"]


def _status_set(counts: DataFrame, extra: Sequence[str]) -> Column:
    """Observed statuses plus `extra`, as one array computed by a scalar subquery."""
    observed = counts.select(F.array_sort(F.collect_set("status"))).scalar()
    if not extra:
        return observed
    return F.array_union(observed, F.array(*[F.lit(s) for s in extra]))


def status_totals(
    records: DataFrame,
    keys: Sequence[str],
    absent_status: str = "Absent",
    manual_statuses: Sequence[str] = (),
    required: Sequence[str] | None = None,
    marks: str | None = None,
) -> DataFrame:
    """Per group, the number of records with each status, zeros included.

    The status set is every status in the records plus `absent_status` and
    `manual_statuses`, compared exactly (case and white space matter). Records
    with a NULL in one of the `required` keys (all keys by default) are left out.
    With `marks`, each row stands for as many records as that column says.
    Returns `*keys, status, marks`.
    """
    keys = list(keys)
    required = keys if required is None else list(required)
    base = records.dropna(subset=required) if required else records
    number = F.sum(marks) if marks else F.count(F.lit(1))
    # Read twice below; from the checkpoint, the records behind them are joined once.
    counts = base.groupBy(*keys, "status").agg(number.alias("marks")).checkpoint()
    statuses = _status_set(counts, [absent_status, *manual_statuses])
    per_group = counts.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("status", "marks"))).alias("by_status")
    )
    return per_group.select(*keys, "by_status", F.explode(statuses).alias("status")).select(
        *keys,
        "status",
        F.coalesce(F.try_element_at("by_status", F.col("status")), F.lit(0)).cast("bigint").alias("marks"),
    )


def restated_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per student group and status, the totals of two sets of records where they differ (0 where one has none)."""
    columns = [*STUDENT_GROUP, "status"]
    sides = before.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new")).unionAll(
        after.select(*columns, F.lit(0), F.lit(1))
    )
    totals = sides.dropna(subset=STUDENT_GROUP).groupBy(*columns).agg(
        F.sum("old").alias("marks_before"), F.sum("new").alias("marks_after")
    )
    return totals.where("marks_before <> marks_after")


def totals_with_absences(records: DataFrame, absent_status: str) -> DataFrame:
    """Status totals per student, with the dates and printed cells of the absences in the absent status's rows."""
    entries = F.array_sort(F.collect_list(F.struct("date", "cell")))
    cells = absence_cells(records, STUDENT_GROUP, absent_status).dropna(subset=STUDENT_GROUP)
    listed = cells.groupBy(*STUDENT_GROUP).agg(entries.alias("absent_days")).withColumn("status", F.lit(absent_status))
    none = F.array().cast("array<struct<date:date,cell:string>>")
    totals = status_totals(records, STUDENT_GROUP, absent_status)
    return totals.join(listed, [*STUDENT_GROUP, "status"], "left").select(
        *STUDENT_GROUP, "status", "marks", F.coalesce("absent_days", none).alias("absent_days")
    )


def _check_label(value: Column, label_column: str) -> Column:
    return F.when(
        value == F.lit(TOTAL),
        F.raise_error(F.lit(f"a real {label_column} is spelled {TOTAL}, which marks totals")),
    ).otherwise(value)


def margin_table(
    records: DataFrame,
    row_keys: Sequence[str],
    col_keys: Sequence[str],
    row_label: str,
    col_label: str,
) -> DataFrame:
    """Complete count table of row keys by column keys, with row, column and grand totals.

    Records with a NULL key are left out. Every observed row-key combination is
    paired with every observed column-key combination (0 where no record falls).
    A row total has `col_label` = Total and the other column keys NULL; a column
    total has `row_label` = Total and the other row keys NULL; the grand total has
    both. A real value spelled Total in a label column fails the job. The row-key
    combinations are the side that is gathered and spread, so they should be the
    bounded one (statuses, or dates of the window with statuses). Returns
    `*row_keys, *col_keys, marks`; empty input gives no rows.
    """
    rows, cols = list(row_keys), list(col_keys)
    base = records.dropna(subset=rows + cols)
    # Pre-aggregated cell counts, then gathered by column key so that the exploded
    # complete grid and the counts meet in the same partitions. They are read three times,
    # so a checkpoint saves joining the records behind them again.
    counts = base.groupBy(*rows, *cols).agg(F.count(F.lit(1)).alias("marks")).repartition(*cols).checkpoint()
    row_combos = counts.select(F.array_sort(F.collect_set(F.struct(*rows)))).scalar()
    grid = counts.select(*cols).distinct().select(*cols, F.explode(row_combos).alias("row")).select(
        *[F.col(f"row.{r}").alias(r) for r in rows], *cols
    )
    cells = grid.join(counts, rows + cols, "left").select(
        *rows, *cols, F.coalesce(F.col("marks"), F.lit(0)).alias("marks")
    )
    summed = cells.groupingSets([rows + cols, rows, cols, []], *rows, *cols).agg(
        F.sum("marks").cast("bigint").alias("marks"),
        F.grouping(row_label).alias("_rows_total"),
        F.grouping(col_label).alias("_cols_total"),
    )
    labelled = {
        row_label: F.when(F.col("_rows_total") == 1, F.lit(TOTAL)).otherwise(_check_label(F.col(row_label), row_label)),
        col_label: F.when(F.col("_cols_total") == 1, F.lit(TOTAL)).otherwise(_check_label(F.col(col_label), col_label)),
    }
    return summed.select(*[labelled.get(c, F.col(c)).alias(c) for c in rows + cols], "marks")
