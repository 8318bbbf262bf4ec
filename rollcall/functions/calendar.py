"""Work weeks, report windows and the school calendar.

A report covers an inclusive date window. Off days are fixed by the work week:
Saturday and Sunday for `mon-fri`, Friday and Saturday for `sun-thurs`. There is
no holiday list, so a school day is any other day of the window.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class WorkWeek(Enum):
    MON_FRI = "mon-fri"
    SUN_THURS = "sun-thurs"

    @property
    def off_days(self) -> tuple[int, int]:
        """Off days numbered with Monday as 0, as Spark's `weekday` numbers them."""
        return (5, 6) if self is WorkWeek.MON_FRI else (4, 5)

    @property
    def opening_day(self) -> int:
        """The weekday after the off days, on which a week starts."""
        return (max(self.off_days) + 1) % 7

    def start_of_week(self, day: dt.date) -> dt.date:
        """The week's opening day, on or up to six days before `day`."""
        return day - dt.timedelta(days=(day.weekday() - self.opening_day) % 7)

    def week_start(self, date: Column) -> Column:
        """Column form of `start_of_week`."""
        return F.date_sub(date, F.pmod(F.weekday(date) - self.opening_day, F.lit(7)))

    def is_school_day(self, date: Column) -> Column:
        return ~F.weekday(date).isin(*self.off_days)


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class AttendanceWindow:
    """An inclusive date window with the work week that decides its off days."""

    start: dt.date
    end: dt.date
    work_week: WorkWeek = WorkWeek.MON_FRI

    @classmethod
    def of(
        cls, start: dt.date | str, end: dt.date | str, work_week: WorkWeek | str = WorkWeek.MON_FRI
    ) -> "AttendanceWindow":
        start_d, end_d = _as_date(start), _as_date(end)
        if start_d > end_d:
            raise ValueError(f"window start {start_d} is after its end {end_d}")
        return cls(start_d, end_d, WorkWeek(work_week))

    def contains(self, date: Column) -> Column:
        """Date in the window, both ends included (a filter Spark pushes to the scan)."""
        return date.between(F.lit(self.start), F.lit(self.end))

    def school_day(self, date: Column) -> Column:
        """Date in the window and not an off day."""
        return self.contains(date) & self.work_week.is_school_day(date)

    def days(self) -> int:
        return (self.end - self.start).days + 1


# The default window: the school year of the register tables.
SCHOOL_YEAR = AttendanceWindow.of("2025-08-25", "2026-06-14", WorkWeek.MON_FRI)


def report_window(
    scope: str, end_date: dt.date | str, work_week: WorkWeek | str = WorkWeek.MON_FRI
) -> AttendanceWindow:
    """Resolve a report scope to a window ending on `end_date`.

    `daily` is the end date alone, `weekly` runs from the first day of its work
    week, `monthly` from the first of its month.
    """
    end = _as_date(end_date)
    week = WorkWeek(work_week)
    if scope == "daily":
        start = end
    elif scope == "weekly":
        start = week.start_of_week(end)
    elif scope == "monthly":
        start = end.replace(day=1)
    else:
        raise ValueError(f"unknown scope {scope!r}; expected daily, weekly or monthly")
    return AttendanceWindow(start, end, week)


def day_name(date: Column) -> Column:
    """Full English weekday name, e.g. Monday."""
    return F.date_format(date, "EEEE")


def school_calendar(spark: SparkSession, window: AttendanceWindow) -> DataFrame:
    """Every date of the window with its day name and school-day flag.

    One row per day, generated from a single `sequence`; its size is the window
    length, so it is safe to broadcast.
    """
    dates = spark.range(1).select(
        F.explode(F.sequence(F.lit(window.start), F.lit(window.end))).alias("date")
    )
    return dates.select(
        "date",
        day_name(F.col("date")).alias("day"),
        window.work_week.is_school_day(F.col("date")).alias("school_day"),
    )
