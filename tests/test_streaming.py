"""Streaming jobs: arrival order, repeated rows and restarts do not change the result.

Files arrive one at a time in a watched folder; after each arrival the job runs
again on the same progress folder, as it would after a stop.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DateType, LongType, StringType

from rollcall.operators import records
from rollcall.operators.refresh import latest_versions
from rollcall.plans import jobs
from rollcall.sources.tables import CLASS_MARK_KEY, SCHEMAS, schema_of
from rollcall.streaming.marks import (
    ARRIVALS, BATCH, compact, merge_batches, read_newest, read_stream, stream_status_counts, upsert_mark_stream, write_batch,
)

T = dt.datetime
D = dt.date


def _arrow_schema(names_types):
    return pa.schema(names_types)


CLASS_ARROW = _arrow_schema([
    ("student_id", pa.int64()), ("class_id", pa.int64()), ("date", pa.date32()), ("period", pa.int32()),
    ("status", pa.string()), ("note", pa.string()),
])
IMPORT_ARROW = CLASS_ARROW.append(pa.field("imported_at", pa.timestamp("us")))


def _arrive(folder: str, name: str, rows, schema: pa.Schema) -> None:
    os.makedirs(folder, exist_ok=True)
    columns = list(zip(*rows))
    table = pa.table({f.name: pa.array(list(col), f.type) for f, col in zip(schema, columns)}, schema=schema)
    pq.write_table(table, os.path.join(folder, name))


def test_upsert_keeps_newest_version_whatever_the_order(spark, scratch_dir):
    schema = SCHEMAS["class_mark_import"]
    d = D(2026, 5, 4)
    arrivals = [
        [(1, 1, d, 1, "Excused", "doctor", T(2026, 5, 18)), (1, 1, d, 1, "Excused", "doctor", T(2026, 5, 18))],
        [(1, 1, d, 1, "Absent", "", T(2026, 5, 16)), (1, 1, d, 2, "Present", None, T(2026, 5, 16))],
        [(1, 1, d, 1, "Late", "old", T(2026, 5, 17)), (2, 1, D(2026, 5, 5), 1, "Absent", "x", T(2026, 5, 16))],
    ]
    incoming = os.path.join(scratch_dir, "incoming")
    table, progress = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "progress")
    for i, rows in enumerate(arrivals):
        _arrive(incoming, f"batch{i}.parquet", rows, IMPORT_ARROW)
        result = upsert_mark_stream(read_stream(spark, incoming, schema), table, progress)
    rerun = upsert_mark_stream(read_stream(spark, incoming, schema), table, progress)
    everything = spark.createDataFrame([r for rows in arrivals for r in rows], schema)
    expected = latest_versions(everything, CLASS_MARK_KEY).select(*result.columns)
    assert sorted(result.collect()) == sorted(expected.collect())
    assert sorted(rerun.collect()) == sorted(result.collect())
    assert [r.status for r in result.where("period = 1 AND student_id = 1").collect()] == ["Excused"]


def test_status_counts_count_repeated_rows_once_across_restarts(spark, scratch_dir):
    schema = SCHEMAS["class_attendance"]
    d1, d2 = D(2026, 5, 4), D(2026, 5, 5)
    arrivals = [
        [(1, 1, d2, 1, "Absent", ""), (1, 1, d1, 1, "Present", None)],
        [(1, 1, d1, 1, "Present", None), (2, 1, d1, 1, "Present", "x"), (3, 1, d1, 1, None, "")],
        [(1, 1, d2, 1, "Absent", ""), (2, 1, d2, 1, "absent", "")],
    ]
    incoming = os.path.join(scratch_dir, "register")
    table, progress = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "progress")
    for i, rows in enumerate(arrivals):
        _arrive(incoming, f"part{i}.parquet", rows, CLASS_ARROW)
        result = stream_status_counts(read_stream(spark, incoming, schema), table, progress)
    rerun = stream_status_counts(read_stream(spark, incoming, schema), table, progress)
    got = sorted((r.date, r.status, r.marks) for r in result.collect())
    assert got == sorted((r.date, r.status, r.marks) for r in rerun.collect())
    assert got == [(d1, "Present", 2), (d2, "Absent", 1), (d2, "absent", 1)]


HOMEROOM_ARROW = _arrow_schema([
    ("student_id", pa.int64()), ("year_group_id", pa.int64()), ("date", pa.date32()),
    ("status", pa.string()), ("note", pa.string()),
])


def test_alerts_follow_the_registers_and_retract(spark, scratch_dir):
    from streaming_roster import roster_tables

    from rollcall.functions.calendar import AttendanceWindow
    from rollcall.streaming.marks import stream_daily_register_counts, stream_disagreement_alerts

    day = D(2026, 5, 4)
    window = AttendanceWindow.of("2026-05-04", "2026-05-08")
    lessons, homerooms = os.path.join(scratch_dir, "lessons"), os.path.join(scratch_dir, "homerooms")
    alerts, counts = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "counts")

    def run():
        tables = roster_tables(spark).with_marks(
            class_attendance=read_stream(spark, lessons, SCHEMAS["class_attendance"]),
            homeroom_attendance=read_stream(spark, homerooms, SCHEMAS["homeroom_attendance"]),
        )
        found = stream_disagreement_alerts(tables, alerts, os.path.join(scratch_dir, "p_alerts"), window)
        tally = stream_daily_register_counts(tables, counts, os.path.join(scratch_dir, "p_counts"), window)
        return sorted(tuple(r) for r in found.collect()), sorted(tuple(r) for r in tally.collect())

    # Present in homeroom, absent from a lesson: flagged.
    _arrive(homerooms, "h0.parquet", [(1, 1, day, "Present", None)], HOMEROOM_ARROW)
    _arrive(lessons, "c0.parquet", [(1, 1, day, 1, "Absent", None)], CLASS_ARROW)
    found, tally = run()
    assert found == [("homeroom_attended_class_absent", day, "007", 1)]
    assert tally == [("007", day, 0, 1, 1, 0)]
    # A repeated lesson row changes nothing.
    _arrive(lessons, "c1.parquet", [(1, 1, day, 1, "Absent", None)], CLASS_ARROW)
    assert run() == (found, tally)
    # The second student sharing the school id gets a homeroom mark that day: the
    # student-day now has two homeroom marks, so the alert is retracted.
    _arrive(homerooms, "h1.parquet", [(2, 1, day, "Late", None)], HOMEROOM_ARROW)
    found, tally = run()
    assert tally == [("007", day, 0, 1, 2, 0)]
    assert found == []


def test_streams_read_tables_stored_as_folders(spark, data_root, scratch_dir):
    """The same rows come from one file per table and from folders of part files."""
    single = os.path.join(data_root, "sf0.001")
    parts = os.path.join(scratch_dir, "parts")
    for name in SCHEMAS:
        spark.read.parquet(os.path.join(single, f"{name}.parquet")).repartition(2).write.parquet(os.path.join(parts, f"{name}.parquet"))
    for job in (
        jobs.class_mark_import_stream_upsert, jobs.class_status_stream_counts,
        jobs.daily_register_counts_stream, jobs.register_disagreement_stream_alerts,
    ):
        expected = sorted(map(repr, job(spark, single).collect()))
        assert expected and sorted(map(repr, job(spark, parts).collect())) == expected, job.__name__


COUNTS = schema_of(("date", DateType()), ("status", StringType()), ("marks", LongType()))


def test_a_half_written_batch_is_replaced_by_its_replay(spark, scratch_dir):
    table, keys = os.path.join(scratch_dir, "table"), ["date", "status"]
    batch = lambda *rows: spark.createDataFrame([(D(2026, 5, 4), *row) for row in rows], COUNTS)
    write_batch(batch(("Absent", 1), ("Late", 5)), 0, table, keys, BATCH)
    # A stop while the second batch was written left only some of its rows.
    batch(("Absent", 2)).write.parquet(os.path.join(table, f"{BATCH}=1"))
    write_batch(batch(("Absent", 2), ("Present", 7)), 1, table, keys, BATCH)
    current = lambda path: sorted((r.status, r.marks) for r in read_newest(spark, path, COUNTS, keys, BATCH).collect())
    assert current(table) == [("Absent", 2), ("Late", 5), ("Present", 7)]
    compacted = os.path.join(scratch_dir, "compacted")
    compact(spark, table, compacted, COUNTS, keys, BATCH)
    assert current(compacted) == current(table)
    write_batch(batch(("Late", 6)), 2, compacted, keys, BATCH)
    assert current(compacted) == [("Absent", 2), ("Late", 6), ("Present", 7)]


def test_only_a_missing_table_counts_as_empty(spark, scratch_dir):
    assert read_newest(spark, os.path.join(scratch_dir, "none"), COUNTS, ["date"], BATCH).collect() == []
    broken = os.path.join(scratch_dir, "broken", f"{BATCH}=0")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w", encoding="utf-8") as file:
        file.write("no table")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_newest(spark, os.path.dirname(broken), COUNTS, ["date"], BATCH).collect()


def test_a_replayed_batch_changes_no_count_and_needs_no_state(spark, scratch_dir):
    days = [D(2026, 5, 4), D(2026, 5, 5), None]
    incoming, table, progress = (os.path.join(scratch_dir, name) for name in ("register", "counts", "progress"))
    for i in range(3):
        rows = [(s, 1, days[(s + i) % 3], 1, "Absent" if s % 2 else "Late", None) for s in range(6)]
        _arrive(incoming, f"part{i}.parquet", rows, CLASS_ARROW)
        result = stream_status_counts(read_stream(spark, incoming, SCHEMAS["class_attendance"]), table, progress)
    expected = sorted(map(repr, result.collect()))
    assert len(expected) == 6 and all("marks=3" in row for row in expected)
    assert not os.path.exists(os.path.join(progress, "state"))
    for name in ("2", ".2.crc"):  # as if the stream had stopped before it noted that the last batch was done
        os.remove(os.path.join(progress, "commits", name))
    replayed = stream_status_counts(read_stream(spark, incoming, SCHEMAS["class_attendance"]), table, progress)
    assert sorted(map(repr, replayed.collect())) == expected
    # Merged arrivals count like the batches that they came from.
    arrivals = os.path.join(progress, ARRIVALS, "class_attendance")
    kept = schema_of(*((f.name, f.dataType) for f in SCHEMAS["class_attendance"] if f.name != "note"))
    assert merge_batches(spark, arrivals, kept, version=BATCH).endswith("000001")
    _arrive(incoming, "part3.parquet", [(0, 1, days[0], 1, "Late", None), (9, 1, days[0], 1, "Late", None)], CLASS_ARROW)
    after = stream_status_counts(read_stream(spark, incoming, SCHEMAS["class_attendance"]), table, progress)
    assert sorted(map(repr, after.collect())) == sorted(r.replace("marks=3", "marks=4") if "5, 4)" in r and "Late" in r else r for r in expected)


def test_repeated_rows_are_dropped_when_they_are_counted_only(spark, scratch_dir):
    incoming, table, progress = (os.path.join(scratch_dir, name) for name in ("register", "counts", "progress"))
    _arrive(incoming, "part.parquet", [(s % 3, 1, D(2026, 5, 4), 1, "Late", None) for s in range(6)], CLASS_ARROW)
    result = stream_status_counts(read_stream(spark, incoming, SCHEMAS["class_attendance"]), table, progress)
    assert [r.marks for r in result.collect()] == [3]
    assert spark.read.parquet(os.path.join(progress, ARRIVALS, "class_attendance", "*")).count() == 6


def test_streamed_marks_are_dealt_to_tasks_by_their_rows(spark, scratch_dir, monkeypatch):
    asked, tasks_for = [], records.tasks_for
    monkeypatch.setattr(records, "MARKS_PER_TASK", 2)
    monkeypatch.setattr(records, "MOST_LEFT_TO_SPARK", 0)
    monkeypatch.setattr(records, "tasks_for", lambda rows: asked.append(tasks_for(rows)) or asked[-1])
    incoming, table, progress = (os.path.join(scratch_dir, name) for name in ("register", "counts", "progress"))
    _arrive(incoming, "part.parquet", [(s % 5, 1, D(2026, 5, 4), 1, "Late", None) for s in range(6)], CLASS_ARROW)
    result = stream_status_counts(read_stream(spark, incoming, SCHEMAS["class_attendance"]), table, progress)
    assert [r.marks for r in result.collect()] == [5] and asked == [[3]]
