"""School attendance analytics on Spark.

Builds calendar-aware attendance records from a school's roster and its two
registers (lessons and the daily homeroom register), and derives from them
per-student status totals, margins by date, grade and advisor, absence grids,
reconciliation reports of the days on which the registers disagree, roster and
mark refresh jobs, exports and streaming maintenance of the same results.

Every operator takes and returns Spark DataFrames and is built from built-in
Spark SQL expressions, so Catalyst can prune, push down and plan the work.
"""

from rollcall.functions.calendar import AttendanceWindow, WorkWeek, report_window
from rollcall.sources.tables import AttendanceTables, read_tables

__all__ = [
    "AttendanceTables",
    "AttendanceWindow",
    "WorkWeek",
    "read_tables",
    "report_window",
]
