"""Results SQL cannot state exactly, checked against brute force in Python on the small tables."""

from __future__ import annotations

import collections
import math
import os
import re

import pytest

from rollcall.plans import jobs

BLANK = re.compile(r"^[\s\x1c-\x1f]*$")


def _label(status, note):
    return status if note is None or BLANK.match(note) else f'{status}: "{note}"'


@pytest.fixture(scope="module")
def small(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    cls = [r.asDict() for r in jobs.class_records(spark, tables).collect()]
    hr = [r.asDict() for r in jobs.homeroom_records(spark, tables).collect()]
    return tables, cls, hr


def _expected_rule(cls, hr, absent_rule: bool, by_student: bool):
    day_classes = collections.defaultdict(list)
    for r in cls:
        day_classes[(r["student_id"], r["date"])].append(r)
    day_hr = collections.defaultdict(list)
    for r in hr:
        day_hr[(r["student_id"], r["date"])].append(r)
    out = set()
    for key in set(day_classes) | set(day_hr):
        lessons, homerooms = day_classes[key], day_hr[key]
        hr_side = [h for h in homerooms if (h["status"] == "Absent") == absent_rule]
        disagreeing = [c for c in lessons if (c["status"] == "Absent") != absent_rule]
        if len(hr_side) != 1 or not disagreeing:
            continue
        classes = tuple(
            (name, label) for _, name, label in sorted(
                (c["period"], c["class_name"], _label(c["status"], c["note"])) for c in disagreeing
            )
        )
        sources = hr_side if not by_student else [
            h for h in hr if h["student_id"] == key[0] and (h["status"] == "Absent") == absent_rule
        ]
        for h in sources:
            out.add((key[1], key[0], h["student_name"], h["year_group"], h["advisor"], h["grade"], h["grade_no"],
                     _label(h["status"], h["note"]), len(lessons), len(disagreeing), classes))
    return out


@pytest.mark.parametrize("name, absent_rule, by_student", [
    ("homeroom_absent_class_attended", True, False),
    ("homeroom_attended_class_absent", False, False),
    ("homeroom_absent_class_attended_by_student", True, True),
    ("homeroom_attended_class_absent_by_student", False, True),
])
def test_rules_match_brute_force(spark, small, name, absent_rule, by_student):
    tables, cls, hr = small
    rows = getattr(jobs, name)(spark, tables).collect()
    got = {tuple(r[:-1]) + (tuple((c.class_name, c.label) for c in r.classes),) for r in rows}
    assert len(got) == len(rows)
    assert got == _expected_rule(cls, hr, absent_rule, by_student)


def test_approx_daily_absent_students_within_five_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    exact = collections.defaultdict(set)
    for r in jobs.class_records(spark, tables).where("status = 'Absent'").select("date", "student_key").collect():
        exact[r.date].add(r.student_key)
    got = {r.date: r.absent_students for r in jobs.approx_daily_absent_students(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, students in exact.items():
        assert abs(got[day] - len(students)) <= 0.05 * len(students)


def test_approx_quantiles_within_rank_tolerance(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    per_student = collections.defaultdict(lambda: [None, 0])
    recs = jobs.class_records(spark, tables).where("grade IS NOT NULL").select("student_key", "grade", "status")
    for r in recs.collect():
        entry = per_student[r.student_key]
        entry[0] = r.grade
        entry[1] += r.status == "Absent"
    by_grade = collections.defaultdict(list)
    for grade, x in per_student.values():
        by_grade[grade].append(x)
    rows = {r.grade: r for r in jobs.approx_absence_quantiles(spark, tables).collect()}
    assert set(rows) == set(by_grade)
    for grade, xs in by_grade.items():
        xs.sort()
        n = len(xs)
        assert rows[grade].students == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in [(0.5, rows[grade].p50), (0.9, rows[grade].p90), (0.99, rows[grade].p99)]:
            target = math.ceil(q * n)
            allowed = {xs[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert value in allowed


def test_bundles_report_the_rows_they_write(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    manifest = {r.report: r.rows for r in jobs.class_report_bundle(spark, tables).collect()}
    assert manifest["raw_data"] == jobs.class_records(spark, tables).count()
    assert manifest["absent_days"] == jobs.class_absent_days(spark, tables).select(
        "student_id", "student_name", "class_name", "grade", "grade_no", "day", "period").distinct().count()
    breakdown = jobs.class_status_breakdown(spark, tables)
    assert manifest["status_breakdown"] == breakdown.select("date", "status").distinct().count()
    reconciliation = {r.report: r.rows for r in jobs.reconciliation_report_bundle(spark, tables).collect()}
    assert sorted(reconciliation.values()) == sorted([
        jobs.homeroom_absent_class_attended(spark, tables).count(),
        jobs.homeroom_attended_class_absent(spark, tables).count(),
    ])
