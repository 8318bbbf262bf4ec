"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "student", "teacher", "year_group", "school_class", "membership", "class_attendance",
    "homeroom_attendance", "student_import", "class_mark_import", "homeroom_mark_import",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_df, tables_dir: str, sql: str) -> str | None:
    """None when the rows agree, else a short description of the difference."""
    columns, expected = duckdb_rows(tables_dir, sql)
    if list(spark_df.columns) != columns:
        return f"columns differ: {spark_df.columns} vs {columns}"
    got = as_multiset(spark_df.collect())
    want = as_multiset(expected)
    if got == want:
        return None
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return f"{sum(got.values())} rows vs {sum(want.values())}; extra {extra}; missing {missing}"
