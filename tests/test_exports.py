"""CSV exports: exact bytes for awkward values, and one header line per document."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import os

from rollcall.plans import jobs
from rollcall.operators import reconcile


def _document(path: str) -> str:
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def test_reconciliation_and_status_count_files(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    records = jobs.reconciliation_report_files(spark, tables).orderBy("report", "line_no").collect()
    for report in {r.report for r in records}:
        lines = [r.line for r in records if r.report == report]
        parsed = list(csv.reader(io.StringIO("\n".join(lines))))
        assert parsed[0][:2] == ["Date", "Student Id"]
        keys = [(row[1], row[0]) for row in parsed[1:]]
        assert keys and keys == sorted(keys)
    counts = jobs.status_counts_files(spark, tables).collect()
    for report in ("class_status_counts", "homeroom_status_counts"):
        lines = [r.line for r in sorted((r for r in counts if r.report == report), key=lambda r: r.line_no)]
        table = list(csv.reader(io.StringIO("\n".join(lines))))
        grades = [int(g.split()[1]) for g in table[0][1:-1]]
        assert table[0][0] == "Status" and table[0][-1] == "Total" and grades == sorted(grades)
        assert [row[0] for row in table[1:]] == [*sorted(row[0] for row in table[1:-1]), "Total"]
        cells = {(r.status, r.grade): r.marks for r in getattr(jobs, report)(spark, tables).collect()}
        assert cells == {(row[0], grade): int(cell) for row in table[1:] for grade, cell in zip(table[0][1:], row[1:], strict=True)}
