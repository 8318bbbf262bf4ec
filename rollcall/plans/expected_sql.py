"""DuckDB SQL stating what the jobs of `rollcall.plans.jobs` return.

Each constant is a complete query over the input tables, registered as views
under their table names, with the jobs' default parameters written in. The SQL
is deliberately written the plain way (cross joins of the observed keys,
correlated existence tests, one aggregate per count) so that it checks the
Spark formulations instead of repeating them. Tests compare each job with its
SQL; approximate jobs and jobs returning nested values are tested separately.
"""

from __future__ import annotations

# A school day of a window; the default off days are ISO days 6 and 7 (Saturday, Sunday).
_SCHOOL_DAY = "{col} BETWEEN DATE '{start}' AND DATE '{end}' AND isodow({col}) NOT IN ({off})"

_RECORDS_TEMPLATE = """
class_marks AS (
  SELECT DISTINCT student_id, class_id, date, period, status, note
  FROM class_attendance
  WHERE {class_day} AND status IS NOT NULL
),
class_records AS (
  SELECT s.id AS student_key, c.id AS class_key, s.student_id, s.display_name AS student_name,
         c.name AS class_name, s.class_grade AS grade, s.class_grade_number - 1 AS grade_no,
         c.program_code AS program, m.date, dayname(m.date) AS day, m.period, m.status, m.note
  FROM class_marks m
  JOIN student s ON s.id = m.student_id
  JOIN school_class c ON c.id = m.class_id AND c.archived = false
  WHERE EXISTS (
    SELECT 1 FROM membership ms
    WHERE ms.class_id = m.class_id AND ms.user_id = m.student_id AND ms.deleted_at IS NULL
  )
),
homeroom_marks AS (
  SELECT DISTINCT student_id, year_group_id, date, status, note
  FROM homeroom_attendance
  WHERE {homeroom_day} AND status IS NOT NULL
),
homeroom_records AS (
  SELECT s.id AS student_key, s.student_id, s.display_name AS student_name, y.name AS year_group,
         t.full_name AS advisor, s.class_grade AS grade, s.class_grade_number - 1 AS grade_no,
         y.program, m.date, dayname(m.date) AS day, m.status, m.note
  FROM homeroom_marks m
  JOIN student s ON s.id = m.student_id AND s.year_group_id = m.year_group_id
  JOIN year_group y ON y.id = m.year_group_id
  JOIN teacher t ON t.id = s.homeroom_advisor_id
)"""


def _records(start: str, end: str, off: str = "6, 7") -> str:
    day = _SCHOOL_DAY.format(col="date", start=start, end=end, off=off)
    return "WITH " + _RECORDS_TEMPLATE.format(class_day=day, homeroom_day=day)


# Both record tables for the school year 2025-08-25 .. 2026-06-14.
RECORDS_CTE = _records("2025-08-25", "2026-06-14")
# The same for the week 2026-05-11 .. 2026-05-17.
LEADERS_WEEK_CTE = _records("2026-05-11", "2026-05-17")

CLASS_RECORDS_SQL = RECORDS_CTE + "\nSELECT * FROM class_records"
HOMEROOM_RECORDS_SQL = RECORDS_CTE + "\nSELECT * FROM homeroom_records"
CLASS_RAW_DATA_SQL = RECORDS_CTE + """
SELECT *, status || ' "' || coalesce(note, '') || '"' AS summary FROM class_records"""

WEEKLY_ABSENCE_LEADERS_SQL = LEADERS_WEEK_CTE + """
SELECT student_id, student_name, grade, grade_no,
       CAST(count(*) FILTER (WHERE status = 'Absent') AS BIGINT) AS absences,
       CAST(count(*) AS BIGINT) AS marks
FROM class_records
WHERE student_id IS NOT NULL AND student_name IS NOT NULL AND grade IS NOT NULL AND grade_no IS NOT NULL
GROUP BY student_id, student_name, grade, grade_no"""


def _status_totals(
    records: str, keys: list[str], required: list[str], cte: str = RECORDS_CTE, listed: tuple[str, ...] = ("Absent",)
) -> str:
    key_list = ", ".join(keys)
    filters = " AND ".join(f"{k} IS NOT NULL" for k in required) or "true"
    match = " AND ".join(f"b.{k} IS NOT DISTINCT FROM g.{k}" for k in keys)
    return cte + f""",
base AS (SELECT * FROM {records} WHERE {filters}),
groups AS (SELECT DISTINCT {key_list} FROM base),
statuses AS (SELECT DISTINCT status FROM base UNION VALUES {", ".join(f"('{s}')" for s in listed)})
SELECT {", ".join(f"g.{k}" for k in keys)}, s.status,
       CAST(count(b.status) AS BIGINT) AS marks
FROM groups g CROSS JOIN statuses s
LEFT JOIN base b ON {match} AND b.status = s.status
GROUP BY ALL"""


_STUDENT_GROUP = ["student_id", "student_name", "grade", "grade_no"]
CLASS_CUMULATIVE_SQL = _status_totals("class_records", _STUDENT_GROUP, _STUDENT_GROUP)
HOMEROOM_CUMULATIVE_SQL = _status_totals("homeroom_records", _STUDENT_GROUP, _STUDENT_GROUP)
CLASS_CUMULATIVE_BY_CLASS_SQL = _status_totals("class_records", ["class_key", "class_name", "program"], ["class_key"])
ADVISOR_HOMEROOM_CUMULATIVE_SQL = _status_totals("homeroom_records", ["advisor"], ["advisor"])
CLASS_CUMULATIVE_MANUAL_STATUS_SQL = _status_totals(
    "class_records", _STUDENT_GROUP, _STUDENT_GROUP, listed=("Absent", "Field Trip", "Remote")
)
# Month to date: 2026-05-01 .. 2026-05-17, Monday to Friday.
CLASS_CUMULATIVE_MONTH_TO_DATE_SQL = _status_totals(
    "class_records", _STUDENT_GROUP, _STUDENT_GROUP, _records("2026-05-01", "2026-05-17")
)
# Sunday 2026-05-10 .. Thursday 2026-05-14; Friday and Saturday (ISO 5 and 6) are off.
HOMEROOM_CUMULATIVE_SUN_THURS_WEEK_SQL = _status_totals(
    "homeroom_records", _STUDENT_GROUP, _STUDENT_GROUP, _records("2026-05-10", "2026-05-14", "5, 6")
)


def _margins(records: str, rows: list[str], cols: list[str]) -> str:
    """Complete table of rows x cols with totals; `status` and `grade` carry the Total labels."""
    everything = rows + cols
    row_list, col_list = ", ".join(rows), ", ".join(cols)
    filters = " AND ".join(f"{k} IS NOT NULL" for k in everything)
    match = " AND ".join(f"b.{k} = r.{k}" for k in rows) + " AND " + " AND ".join(f"b.{k} = c.{k}" for k in cols)

    def pick(side: list[str], label: str, total_side: bool) -> list[str]:
        out = []
        for k in side:
            if total_side:
                out.append(f"'Total' AS {k}" if k == label else f"NULL AS {k}")
            else:
                out.append(k)
        return out

    row_label, col_label = "status", "grade"
    per_row = ", ".join(pick(rows, row_label, False) + pick(cols, col_label, True))
    per_col = ", ".join(pick(rows, row_label, True) + pick(cols, col_label, False))
    grand = ", ".join(pick(rows, row_label, True) + pick(cols, col_label, True))
    return RECORDS_CTE + f""",
base AS (SELECT * FROM {records} WHERE {filters}),
r AS (SELECT DISTINCT {row_list} FROM base),
c AS (SELECT DISTINCT {col_list} FROM base),
cells AS (
  SELECT {", ".join(f"r.{k}" for k in rows)}, {", ".join(f"c.{k}" for k in cols)},
         CAST(count(b.status) AS BIGINT) AS marks
  FROM r CROSS JOIN c LEFT JOIN base b ON {match}
  GROUP BY ALL
)
SELECT {", ".join(everything)}, marks FROM cells
UNION ALL SELECT {per_row}, CAST(sum(marks) AS BIGINT) FROM cells GROUP BY {row_list}
UNION ALL SELECT {per_col}, CAST(sum(marks) AS BIGINT) FROM cells GROUP BY {col_list}
UNION ALL SELECT {grand}, CAST(count(*) AS BIGINT) FROM base HAVING count(*) > 0"""


CLASS_STATUS_COUNTS_SQL = _margins("class_records", ["status"], ["grade", "grade_no"])
HOMEROOM_STATUS_COUNTS_SQL = _margins("homeroom_records", ["status"], ["grade", "grade_no"])
CLASS_STATUS_BREAKDOWN_SQL = _margins("class_records", ["date", "status"], ["grade", "grade_no"])
HOMEROOM_STATUS_BREAKDOWN_SQL = _margins("homeroom_records", ["date", "status"], ["grade", "grade_no", "advisor"])


def _grid(records: str, keys: list[str], where: str, cell: str, fill: str) -> str:
    key_list = ", ".join(keys)
    match = " AND ".join(f"x.{k} IS NOT DISTINCT FROM g.{k}" for k in keys)
    return RECORDS_CTE + f""",
picked AS (SELECT {key_list}, date, {cell} AS cell FROM {records} WHERE {where}),
grid_rows AS (SELECT DISTINCT {key_list} FROM picked),
grid_dates AS (SELECT DISTINCT date FROM picked)
SELECT {", ".join(f"g.{k}" for k in keys)}, d.date, coalesce(x.cell, '{fill}') AS cell
FROM grid_rows g CROSS JOIN grid_dates d
LEFT JOIN picked x ON {match} AND x.date = d.date"""


_CLASS_GRID = ["student_id", "student_name", "class_name", "grade", "grade_no", "day", "period"]
_HOMEROOM_GRID = ["student_id", "student_name", "grade", "grade_no", "advisor"]
_ABSENCE_CELL = "CASE WHEN coalesce(note, '') = '' THEN '\"Absent\"' ELSE note END"
_SUMMARY_CELL = "status || ' \"' || coalesce(note, '') || '\"'"
CLASS_ABSENT_DAYS_SQL = _grid("class_records", _CLASS_GRID, "status = 'Absent'", _ABSENCE_CELL, "-")
HOMEROOM_ABSENT_DAYS_SQL = _grid("homeroom_records", _HOMEROOM_GRID, "status = 'Absent'", _ABSENCE_CELL, "-")
CLASS_NON_PRESENT_SQL = _grid("class_records", _CLASS_GRID, "status <> 'Present'", _SUMMARY_CELL, "Present")
HOMEROOM_NON_PRESENT_SQL = _grid("homeroom_records", _HOMEROOM_GRID, "status <> 'Present'", _SUMMARY_CELL, "Present")

# Four counts per student-day, outer-joined as four separate tallies.
_COUNTS_CTE = RECORDS_CTE + """,
cna AS (SELECT student_id, date, count(*) AS n FROM class_records WHERE status <> 'Absent' GROUP BY ALL),
ca AS (SELECT student_id, date, count(*) AS n FROM class_records WHERE status = 'Absent' GROUP BY ALL),
hna AS (SELECT student_id, date, count(*) AS n FROM homeroom_records WHERE status <> 'Absent' GROUP BY ALL),
ha AS (SELECT student_id, date, count(*) AS n FROM homeroom_records WHERE status = 'Absent' GROUP BY ALL),
day_keys AS (
  SELECT student_id, date FROM cna UNION SELECT student_id, date FROM ca
  UNION SELECT student_id, date FROM hna UNION SELECT student_id, date FROM ha
),
counts AS (
  SELECT k.student_id, k.date,
         CAST(coalesce(cna.n, 0) AS BIGINT) AS classes_not_absent,
         CAST(coalesce(ca.n, 0) AS BIGINT) AS classes_absent,
         CAST(coalesce(hna.n, 0) AS BIGINT) AS homeroom_not_absent,
         CAST(coalesce(ha.n, 0) AS BIGINT) AS homeroom_absent
  FROM day_keys k
  LEFT JOIN cna USING (student_id, date) LEFT JOIN ca USING (student_id, date)
  LEFT JOIN hna USING (student_id, date) LEFT JOIN ha USING (student_id, date)
)"""

DAILY_REGISTER_COUNTS_SQL = _COUNTS_CTE + "\nSELECT * FROM counts"
WHOLE_DAY_CLASS_ABSENCES_SQL = _COUNTS_CTE + """
SELECT student_id, date, classes_absent, homeroom_absent, homeroom_not_absent
FROM counts WHERE classes_absent > 0 AND classes_not_absent = 0"""
RECONCILIATION_DAILY_SUMMARY_SQL = _COUNTS_CTE + """
SELECT date, CAST(count(*) AS BIGINT) AS student_days,
       CAST(count(*) FILTER (WHERE homeroom_absent = 1 AND classes_not_absent > 0) AS BIGINT) AS hr_absent_class_attended,
       CAST(count(*) FILTER (WHERE homeroom_not_absent = 1 AND classes_absent > 0) AS BIGINT) AS hr_attended_class_absent
FROM counts GROUP BY date"""
ADVISOR_DISAGREEMENT_COUNTS_SQL = _COUNTS_CTE + """,
flagged AS (
  SELECT h.advisor, 1 AS a, 0 AS b FROM counts k
  JOIN homeroom_records h ON h.student_id = k.student_id AND h.date = k.date AND h.status = 'Absent'
  WHERE k.homeroom_absent = 1 AND k.classes_not_absent > 0
  UNION ALL
  SELECT h.advisor, 0, 1 FROM counts k
  JOIN homeroom_records h ON h.student_id = k.student_id AND h.date = k.date AND h.status <> 'Absent'
  WHERE k.homeroom_not_absent = 1 AND k.classes_absent > 0
)
SELECT advisor, CAST(sum(a) AS BIGINT) AS hr_absent_class_attended, CAST(sum(b) AS BIGINT) AS hr_attended_class_absent
FROM flagged GROUP BY advisor"""
DAILY_REGISTER_COUNTS_STREAM_SQL = DAILY_REGISTER_COUNTS_SQL
REGISTER_DISAGREEMENT_STREAM_ALERTS_SQL = _COUNTS_CTE + """
SELECT 'homeroom_absent_class_attended' AS rule, date, student_id, classes_not_absent AS class_count
FROM counts WHERE homeroom_absent = 1 AND classes_not_absent > 0
UNION ALL
SELECT 'homeroom_attended_class_absent', date, student_id, classes_absent
FROM counts WHERE homeroom_not_absent = 1 AND classes_absent > 0"""

UNMARKED_LESSONS_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM class_attendance
  WHERE date BETWEEN DATE '2025-08-25' AND DATE '2026-06-14' AND isodow(date) NOT IN (6, 7) AND status IS NULL
)
SELECT c.id AS class_key, c.name AS class_name, r.date, CAST(count(*) AS BIGINT) AS unmarked
FROM rows r
JOIN student s ON s.id = r.student_id
JOIN school_class c ON c.id = r.class_id AND c.archived = false
WHERE EXISTS (SELECT 1 FROM membership ms WHERE ms.class_id = r.class_id AND ms.user_id = r.student_id AND ms.deleted_at IS NULL)
GROUP BY ALL"""

CLASS_MARK_EXCLUSIONS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM class_attendance),
reasons AS (
  SELECT CASE
    WHEN NOT coalesce(r.date BETWEEN DATE '2025-08-25' AND DATE '2026-06-14', false) THEN 'outside_window'
    WHEN isodow(r.date) IN (6, 7) THEN 'off_day'
    WHEN r.status IS NULL THEN 'not_marked'
    WHEN NOT EXISTS (SELECT 1 FROM student s WHERE s.id = r.student_id) THEN 'unknown_student'
    WHEN NOT EXISTS (SELECT 1 FROM school_class c WHERE c.id = r.class_id) THEN 'unknown_class'
    WHEN NOT EXISTS (SELECT 1 FROM school_class c WHERE c.id = r.class_id AND c.archived = false) THEN 'archived_class'
    WHEN NOT EXISTS (SELECT 1 FROM membership ms WHERE ms.class_id = r.class_id AND ms.user_id = r.student_id
                     AND ms.deleted_at IS NULL) THEN 'no_live_membership'
    ELSE 'kept' END AS reason
  FROM rows r
),
all_reasons(reason) AS (VALUES ('outside_window'), ('off_day'), ('not_marked'), ('unknown_student'),
  ('unknown_class'), ('archived_class'), ('no_live_membership'), ('kept'))
SELECT a.reason, CAST(count(r.reason) AS BIGINT) AS rows
FROM all_reasons a LEFT JOIN reasons r ON r.reason = a.reason GROUP BY a.reason"""

HOMEROOM_MARK_EXCLUSIONS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM homeroom_attendance),
reasons AS (
  SELECT CASE
    WHEN NOT coalesce(r.date BETWEEN DATE '2025-08-25' AND DATE '2026-06-14', false) THEN 'outside_window'
    WHEN isodow(r.date) IN (6, 7) THEN 'off_day'
    WHEN r.status IS NULL THEN 'not_marked'
    WHEN NOT EXISTS (SELECT 1 FROM student s WHERE s.id = r.student_id) THEN 'unknown_student'
    WHEN NOT EXISTS (SELECT 1 FROM student s WHERE s.id = r.student_id AND s.year_group_id = r.year_group_id)
      THEN 'other_year_group'
    WHEN NOT EXISTS (SELECT 1 FROM year_group y WHERE y.id = r.year_group_id) THEN 'unknown_year_group'
    WHEN NOT EXISTS (SELECT 1 FROM student s JOIN teacher t ON t.id = s.homeroom_advisor_id WHERE s.id = r.student_id)
      THEN 'no_advisor'
    ELSE 'kept' END AS reason
  FROM rows r
),
all_reasons(reason) AS (VALUES ('outside_window'), ('off_day'), ('not_marked'), ('unknown_student'),
  ('other_year_group'), ('unknown_year_group'), ('no_advisor'), ('kept'))
SELECT a.reason, CAST(count(r.reason) AS BIGINT) AS rows
FROM all_reasons a LEFT JOIN reasons r ON r.reason = a.reason GROUP BY a.reason"""

ABSENCE_NOTE_REASONS_SQL = RECORDS_CTE + """,
absences AS (
  SELECT student_key,
         CASE WHEN note IS NULL OR regexp_matches(note, '^[\\s\\pZ\\x{1c}-\\x{1f}]*$') THEN '(none)'
              ELSE lower(regexp_replace(note, '^[\\s\\pZ\\x{1c}-\\x{1f}]+|[\\s\\pZ\\x{1c}-\\x{1f}]+$', '', 'g')) END AS reason
  FROM class_records WHERE status = 'Absent'
)
SELECT reason, CAST(count(*) AS BIGINT) AS absences, CAST(count(DISTINCT student_key) AS BIGINT) AS students
FROM absences GROUP BY reason"""

STUDENT_YEAR_SUMMARY_SQL = RECORDS_CTE + """,
keys AS (SELECT student_key FROM class_records UNION SELECT student_key FROM homeroom_records)
SELECT k.student_key, s.student_id, s.display_name AS student_name,
       CAST((SELECT count(*) FROM class_records c WHERE c.student_key = k.student_key) AS BIGINT) AS lessons,
       CAST((SELECT count(*) FROM class_records c WHERE c.student_key = k.student_key AND c.status = 'Absent') AS BIGINT)
         AS lesson_absences,
       CAST((SELECT count(*) FROM homeroom_records h WHERE h.student_key = k.student_key) AS BIGINT) AS homeroom_days,
       CAST((SELECT count(*) FROM homeroom_records h WHERE h.student_key = k.student_key AND h.status = 'Absent') AS BIGINT)
         AS homeroom_absences
FROM keys k JOIN student s ON s.id = k.student_key"""

MEMBERS_NEVER_MARKED_SQL = RECORDS_CTE + """,
enrolments AS (SELECT DISTINCT class_id, user_id FROM membership WHERE deleted_at IS NULL)
SELECT e.user_id AS student_key, e.class_id AS class_key, s.student_id, c.name AS class_name
FROM enrolments e
JOIN student s ON s.id = e.user_id
JOIN school_class c ON c.id = e.class_id AND c.archived = false
WHERE NOT EXISTS (SELECT 1 FROM class_records r WHERE r.student_key = e.user_id AND r.class_key = e.class_id)"""

HOMEROOM_REGISTER_COVERAGE_SQL = RECORDS_CTE + """,
days AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-08-25', DATE '2026-06-14', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) NOT IN (6, 7)
),
eligible AS (
  SELECT count(*) AS n FROM student s
  WHERE EXISTS (SELECT 1 FROM teacher t WHERE t.id = s.homeroom_advisor_id)
    AND EXISTS (SELECT 1 FROM year_group y WHERE y.id = s.year_group_id)
),
marked AS (SELECT date, count(DISTINCT student_key) AS n FROM homeroom_records GROUP BY date)
SELECT d.date, CAST(e.n AS BIGINT) AS eligible_students, CAST(coalesce(m.n, 0) AS BIGINT) AS marked_students,
       CASE WHEN e.n > 0 THEN coalesce(m.n, 0) / e.n END AS coverage
FROM days d CROSS JOIN eligible e LEFT JOIN marked m ON m.date = d.date"""

STATUS_VOCABULARY_SQL = """
WITH counted AS (
  SELECT 'class' AS register, status, count(*) AS marks FROM (SELECT DISTINCT * FROM class_attendance) GROUP BY status
  UNION ALL
  SELECT 'homeroom', status, count(*) FROM (SELECT DISTINCT * FROM homeroom_attendance) GROUP BY status
), normed AS (
  SELECT *, lower(regexp_replace(status, '^[\\s\\pZ\\x{1c}-\\x{1f}]+|[\\s\\pZ\\x{1c}-\\x{1f}]+$', '', 'g')) AS normalized
  FROM counted
)
SELECT n.register, n.status, CAST(n.marks AS BIGINT) AS marks, n.normalized,
       n.status IS NOT NULL AND EXISTS (
         SELECT 1 FROM normed o
         WHERE o.register = n.register AND o.normalized = n.normalized AND o.status IS NOT NULL
           AND o.status <> n.status
           AND (o.marks > n.marks OR (o.marks = n.marks AND o.status COLLATE C < n.status COLLATE C))
       ) AS variant
FROM normed n"""

GRADE_WEEKLY_ABSENCE_TREND_SQL = RECORDS_CTE + """
SELECT CAST(date - (isodow(date) - 1) * INTERVAL 1 DAY AS DATE) AS week_start, grade, grade_no,
       CAST(count(*) AS BIGINT) AS marks, CAST(count(*) FILTER (WHERE status = 'Absent') AS BIGINT) AS absences
FROM class_records WHERE grade IS NOT NULL AND grade_no IS NOT NULL
GROUP BY ALL"""

PROGRAM_STATUS_COUNTS_SQL = RECORDS_CTE + """
SELECT program, status, CAST(count(*) AS BIGINT) AS marks FROM class_records
WHERE program IS NOT NULL GROUP BY ALL"""

CHRONIC_ABSENCE_STUDENTS_SQL = RECORDS_CTE + """,
per_student AS (
  SELECT student_key, student_id, student_name, grade, count(*) AS marks,
         count(*) FILTER (WHERE status = 'Absent') AS absences
  FROM class_records GROUP BY ALL
)
SELECT student_key, student_id, student_name, grade, CAST(marks AS BIGINT) AS marks,
       CAST(absences AS BIGINT) AS absences, absences / marks AS absence_rate
FROM per_student WHERE absences / marks >= 0.1"""

HOMEROOM_ABSENCE_STREAKS_SQL = RECORDS_CTE + """,
numbered AS (
  SELECT student_key, student_id, date, status = 'Absent' AS absent,
         row_number() OVER (PARTITION BY student_key ORDER BY date) AS pos
  FROM homeroom_records
), islands AS (
  SELECT student_key, student_id, date,
         pos - row_number() OVER (PARTITION BY student_key ORDER BY date) AS island
  FROM numbered WHERE absent
), runs AS (
  SELECT student_key, student_id, island, count(*) AS len, min(date) AS first_day, max(date) AS last_day
  FROM islands GROUP BY ALL
), ranked AS (
  SELECT *, sum(len) OVER (PARTITION BY student_key) AS absent_days,
         row_number() OVER (PARTITION BY student_key ORDER BY len DESC, first_day) AS rk
  FROM runs
)
SELECT student_key, student_id, CAST(absent_days AS BIGINT) AS absent_days, CAST(len AS BIGINT) AS longest_streak,
       first_day AS streak_start, last_day AS streak_end
FROM ranked WHERE rk = 1"""

PERIOD_DAY_ABSENCE_PROFILE_SQL = RECORDS_CTE + """
SELECT day, period, CAST(count(*) AS BIGINT) AS marks,
       CAST(count(*) FILTER (WHERE status = 'Absent') AS BIGINT) AS absences
FROM class_records GROUP BY ALL"""

DAILY_STATUS_TOTALS_SQL = RECORDS_CTE + """
SELECT 'class' AS register, date, status, CAST(count(*) AS BIGINT) AS marks FROM class_records GROUP BY ALL
UNION ALL
SELECT 'homeroom', date, status, CAST(count(*) AS BIGINT) FROM homeroom_records GROUP BY ALL"""


def _latest(batch: str, keys: str) -> str:
    return f"""
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY imported_at DESC) AS rk
  FROM (SELECT DISTINCT * FROM {batch})
) WHERE rk = 1"""


_CLASS_KEY = "student_id, class_id, date, period"
_HOMEROOM_KEY = "student_id, year_group_id, date"
_IMPORT_DAY = _SCHOOL_DAY.format(col="date", start="2026-05-04", end="2026-05-15", off="6, 7")

CLASS_MARK_IMPORT_STREAM_UPSERT_SQL = _latest("class_mark_import", _CLASS_KEY)

CLASS_STATUS_STREAM_COUNTS_SQL = """
SELECT date, status, CAST(count(*) AS BIGINT) AS marks
FROM (SELECT DISTINCT * FROM class_attendance) WHERE status IS NOT NULL GROUP BY ALL"""

STUDENT_ROSTER_REFRESH_SQL = f"""
WITH winners AS ({_latest("student_import", "id")})
SELECT * EXCLUDE (imported_at) FROM winners
UNION ALL
SELECT * FROM student WHERE id NOT IN (SELECT id FROM winners)"""


def _mark_refresh(register: str, batch: str, keys: str) -> str:
    return f"""
WITH winners AS ({_latest(f"(SELECT * FROM {batch} WHERE {_IMPORT_DAY})", keys)})
SELECT DISTINCT * FROM {register} WHERE NOT coalesce({_IMPORT_DAY}, false)
UNION ALL
SELECT * EXCLUDE (imported_at) FROM winners"""


CLASS_MARK_REFRESH_SQL = _mark_refresh("class_attendance", "class_mark_import", _CLASS_KEY)
HOMEROOM_MARK_REFRESH_SQL = _mark_refresh("homeroom_attendance", "homeroom_mark_import", _HOMEROOM_KEY)


def _corrections(register: str, batch: str, keys: list[str]) -> str:
    key_list = ", ".join(keys)
    return f"""
WITH winners AS ({_latest(f"(SELECT * FROM {batch} WHERE {_IMPORT_DAY})", key_list)}),
old AS (SELECT DISTINCT * FROM {register} WHERE {_IMPORT_DAY})
SELECT {", ".join(f"coalesce(o.{k}, n.{k}) AS {k}" for k in keys)},
       CASE WHEN o.{keys[0]} IS NULL THEN 'added' WHEN n.{keys[0]} IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.status AS old_status, o.note AS old_note, n.status AS new_status, n.note AS new_note
FROM old o FULL OUTER JOIN winners n ON {" AND ".join(f"o.{k} = n.{k}" for k in keys)}
WHERE o.{keys[0]} IS NULL OR n.{keys[0]} IS NULL
   OR o.status IS DISTINCT FROM n.status OR o.note IS DISTINCT FROM n.note"""


CLASS_MARK_CORRECTIONS_SQL = _corrections("class_attendance", "class_mark_import", _CLASS_KEY.split(", "))
HOMEROOM_MARK_CORRECTIONS_SQL = _corrections("homeroom_attendance", "homeroom_mark_import", _HOMEROOM_KEY.split(", "))


def _mark_load(register: str, keys: list[str]) -> str:
    key_list = ", ".join(keys)
    complete = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""
WITH rows AS (SELECT DISTINCT * FROM {register} WHERE {complete})
SELECT * FROM rows WHERE ({key_list}) IN (SELECT ({key_list}) FROM rows GROUP BY ALL HAVING count(*) = 1)"""


CLASS_MARK_LOAD_SQL = _mark_load("class_attendance", _CLASS_KEY.split(", "))
HOMEROOM_MARK_LOAD_SQL = _mark_load("homeroom_attendance", _HOMEROOM_KEY.split(", "))

ROSTER_INTEGRITY_CHECKS_SQL = """
WITH s AS (SELECT DISTINCT * FROM student),
m AS (SELECT DISTINCT * FROM membership),
c AS (SELECT DISTINCT * FROM class_attendance),
h AS (SELECT DISTINCT * FROM homeroom_attendance)
SELECT 'student_no_advisor' AS "check", CAST(count(*) AS BIGINT) AS offending_rows FROM s WHERE homeroom_advisor_id IS NULL
UNION ALL SELECT 'student_unknown_advisor', count(*) FROM s
  WHERE homeroom_advisor_id IS NOT NULL AND homeroom_advisor_id NOT IN (SELECT id FROM teacher)
UNION ALL SELECT 'student_unknown_year_group', count(*) FROM s
  WHERE year_group_id IS NULL OR year_group_id NOT IN (SELECT id FROM year_group)
UNION ALL SELECT 'student_null_grade_no', count(*) FROM s WHERE class_grade_number IS NULL
UNION ALL SELECT 'class_archived_null', count(*) FROM (SELECT DISTINCT * FROM school_class) WHERE archived IS NULL
UNION ALL SELECT 'membership_unknown_student', count(*) FROM m
  WHERE NOT EXISTS (SELECT 1 FROM student x WHERE x.id = m.user_id)
UNION ALL SELECT 'membership_unknown_class', count(*) FROM m
  WHERE NOT EXISTS (SELECT 1 FROM school_class x WHERE x.id = m.class_id)
UNION ALL SELECT 'membership_duplicate_live', count(*) FROM (
  SELECT class_id, user_id FROM membership WHERE deleted_at IS NULL GROUP BY ALL HAVING count(*) >= 2)
UNION ALL SELECT 'class_mark_unknown_student', count(*) FROM c
  WHERE NOT EXISTS (SELECT 1 FROM student x WHERE x.id = c.student_id)
UNION ALL SELECT 'class_mark_unknown_class', count(*) FROM c
  WHERE NOT EXISTS (SELECT 1 FROM school_class x WHERE x.id = c.class_id)
UNION ALL SELECT 'class_mark_no_live_membership', count(*) FROM c
  WHERE NOT EXISTS (SELECT 1 FROM membership x WHERE x.class_id = c.class_id AND x.user_id = c.student_id
                    AND x.deleted_at IS NULL)
UNION ALL SELECT 'homeroom_mark_unknown_student', count(*) FROM h
  WHERE NOT EXISTS (SELECT 1 FROM student x WHERE x.id = h.student_id)
UNION ALL SELECT 'homeroom_mark_other_year_group', count(*) FROM h
  WHERE EXISTS (SELECT 1 FROM student x WHERE x.id = h.student_id)
    AND NOT EXISTS (SELECT 1 FROM student x WHERE x.id = h.student_id AND x.year_group_id = h.year_group_id)"""

# Query name -> SQL, for every job whose result SQL states exactly.
SKIPPED_LESSONS_SQL = RECORDS_CTE + """
SELECT student_key, class_key, date, period, student_id, student_name, class_name, note
FROM class_records r
WHERE status = 'Absent'
  AND EXISTS (SELECT 1 FROM class_records e WHERE e.student_key = r.student_key AND e.date = r.date
              AND e.status <> 'Absent' AND e.period < r.period)
  AND EXISTS (SELECT 1 FROM class_records l WHERE l.student_key = r.student_key AND l.date = r.date
              AND l.status <> 'Absent' AND l.period > r.period)"""


EXPECTED_SQL: dict[str, str] = {
    "weekly_absence_leaders": WEEKLY_ABSENCE_LEADERS_SQL,
    "class_records": CLASS_RECORDS_SQL,
    "register_bucketed_load": CLASS_RECORDS_SQL,
    "homeroom_records": HOMEROOM_RECORDS_SQL,
    "class_raw_data": CLASS_RAW_DATA_SQL,
    "unmarked_lessons": UNMARKED_LESSONS_SQL,
    "class_mark_exclusions": CLASS_MARK_EXCLUSIONS_SQL,
    "homeroom_mark_exclusions": HOMEROOM_MARK_EXCLUSIONS_SQL,
    "class_cumulative": CLASS_CUMULATIVE_SQL,
    "homeroom_cumulative": HOMEROOM_CUMULATIVE_SQL,
    "class_cumulative_by_class": CLASS_CUMULATIVE_BY_CLASS_SQL,
    "advisor_homeroom_cumulative": ADVISOR_HOMEROOM_CUMULATIVE_SQL,
    "class_status_counts": CLASS_STATUS_COUNTS_SQL,
    "homeroom_status_counts": HOMEROOM_STATUS_COUNTS_SQL,
    "class_status_breakdown": CLASS_STATUS_BREAKDOWN_SQL,
    "homeroom_status_breakdown": HOMEROOM_STATUS_BREAKDOWN_SQL,
    "class_absent_days": CLASS_ABSENT_DAYS_SQL,
    "homeroom_absent_days": HOMEROOM_ABSENT_DAYS_SQL,
    "class_non_present": CLASS_NON_PRESENT_SQL,
    "homeroom_non_present": HOMEROOM_NON_PRESENT_SQL,
    "daily_register_counts": DAILY_REGISTER_COUNTS_SQL,
    "whole_day_class_absences": WHOLE_DAY_CLASS_ABSENCES_SQL,
    "reconciliation_daily_summary": RECONCILIATION_DAILY_SUMMARY_SQL,
    "advisor_disagreement_counts": ADVISOR_DISAGREEMENT_COUNTS_SQL,
    "daily_register_counts_stream": DAILY_REGISTER_COUNTS_STREAM_SQL,
    "register_disagreement_stream_alerts": REGISTER_DISAGREEMENT_STREAM_ALERTS_SQL,
    "absence_note_reasons": ABSENCE_NOTE_REASONS_SQL,
    "student_year_summary": STUDENT_YEAR_SUMMARY_SQL,
    "members_never_marked": MEMBERS_NEVER_MARKED_SQL,
    "homeroom_register_coverage": HOMEROOM_REGISTER_COVERAGE_SQL,
    "status_vocabulary": STATUS_VOCABULARY_SQL,
    "grade_weekly_absence_trend": GRADE_WEEKLY_ABSENCE_TREND_SQL,
    "program_status_counts": PROGRAM_STATUS_COUNTS_SQL,
    "chronic_absence_students": CHRONIC_ABSENCE_STUDENTS_SQL,
    "homeroom_absence_streaks": HOMEROOM_ABSENCE_STREAKS_SQL,
    "period_day_absence_profile": PERIOD_DAY_ABSENCE_PROFILE_SQL,
    "daily_status_totals": DAILY_STATUS_TOTALS_SQL,
    "class_mark_import_stream_upsert": CLASS_MARK_IMPORT_STREAM_UPSERT_SQL,
    "class_status_stream_counts": CLASS_STATUS_STREAM_COUNTS_SQL,
    "student_roster_refresh": STUDENT_ROSTER_REFRESH_SQL,
    "class_mark_refresh": CLASS_MARK_REFRESH_SQL,
    "homeroom_mark_refresh": HOMEROOM_MARK_REFRESH_SQL,
    "class_mark_corrections": CLASS_MARK_CORRECTIONS_SQL,
    "homeroom_mark_corrections": HOMEROOM_MARK_CORRECTIONS_SQL,
    "class_mark_load": CLASS_MARK_LOAD_SQL,
    "homeroom_mark_load": HOMEROOM_MARK_LOAD_SQL,
    "roster_integrity_checks": ROSTER_INTEGRITY_CHECKS_SQL,
    "class_cumulative_month_to_date": CLASS_CUMULATIVE_MONTH_TO_DATE_SQL,
    "homeroom_cumulative_sun_thurs_week": HOMEROOM_CUMULATIVE_SUN_THURS_WEEK_SQL,
    "class_cumulative_manual_status": CLASS_CUMULATIVE_MANUAL_STATUS_SQL,
    "skipped_lessons": SKIPPED_LESSONS_SQL,
}
