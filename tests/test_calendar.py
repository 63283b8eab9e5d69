"""The time dimension against a day-by-day calendar built with Python's datetime."""

from __future__ import annotations

import calendar
import datetime as dt

from retailforge.plans.gold import CALENDAR_END, CALENDAR_START, dim_time


def expected_row(i: int, day: dt.date) -> tuple:
    return (
        i, day, day.year, (day.month - 1) // 3 + 1, 1 if day.month <= 6 else 2, day.month,
        calendar.month_name[day.month], day.isocalendar()[1], (day.day - 1) // 7 + 1, day.day,
        calendar.day_name[day.weekday()], day.isoweekday() % 7 + 1, day.timetuple().tm_yday,
        day.weekday() >= 5, calendar.isleap(day.year),
    )


def test_calendar_matches_python(spark):
    rows = [tuple(r) for r in dim_time(spark).orderBy("time_id").collect()]
    n = (CALENDAR_END - CALENDAR_START).days + 1
    assert n == 28489 and len(rows) == n
    want = [expected_row(i, CALENDAR_START + dt.timedelta(days=i)) for i in range(n)]
    assert rows == want


def test_short_range(spark):
    start, end = dt.date(1999, 12, 30), dt.date(2000, 1, 2)
    rows = [tuple(r) for r in dim_time(spark, start, end).orderBy("time_id").collect()]
    assert rows == [expected_row(i, start + dt.timedelta(days=i)) for i in range(4)]
