"""Column rules for day-first dates, times, ages and calendar attributes.

Raw dates are written day first: ``dd/MM/yyyy`` or ``dd/MM/yyyy H:mm`` with
a one- or two-digit hour. Text is matched against the exact shape first and
then built with ``try_`` constructors, so an impossible date such as
``31/02/2020`` gives NULL instead of an error, and no time zone is involved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
DATETIME_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"

# Age bands: below 30 is young, below 60 adult, anything else (NULL too) senior.
AGE_BOUNDS = (30, 60)
AGE_LABELS = ("Young", "Adult", "Senior")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Exactly ``dd/MM/yyyy`` naming a real calendar date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "dd/MM/yyyy"))


def parse_datetime(c: Column | str) -> Column:
    """``dd/MM/yyyy H:mm`` naming a real time, as a zone-free timestamp, else NULL.

    One pattern match checks the shape; the parts then sit at known places,
    so they are cut out with plain substrings rather than more regexes.
    """
    c = _col(c)

    def number(part: Column) -> Column:
        return part.try_cast("int")

    return F.when(
        c.rlike(DATETIME_PATTERN),
        F.try_make_timestamp_ntz(
            number(F.substring(c, 7, 4)), number(F.substring(c, 4, 2)), number(F.substring(c, 1, 2)),
            number(F.substring_index(F.substring(c, 12, 5), ":", 1)), number(F.substring_index(c, ":", -1)),
            F.lit(0),
        ),
    )


def parse_datetime_as_date(c: Column | str) -> Column:
    """Date part of ``dd/MM/yyyy H:mm`` text naming a real time, else NULL."""
    return F.to_date(parse_datetime(c))


def age_years(birth: Column | str, as_of: dt.date | str | Column | None = None) -> Column:
    """Year of ``as_of`` minus year of birth; the birthday is ignored.

    ``as_of`` defaults to the current date; tests pin it.
    """
    if as_of is None:
        ref = F.current_date()
    elif isinstance(as_of, Column):
        ref = as_of
    else:
        ref = F.lit(str(as_of)).cast("date")
    return (F.year(ref) - F.year(_col(birth))).cast("int")


def age_band(age: Column | str, bounds=AGE_BOUNDS, labels=AGE_LABELS, null_label: str | None = None) -> Column:
    """``Young`` below 30, ``Adult`` below 60, otherwise ``Senior``.

    A NULL age gives ``null_label``, or the last label if there is none.
    """
    age = _col(age)
    out = F.when(age < bounds[0], F.lit(labels[0]))
    for bound, label in zip(bounds[1:], labels[1:-1]):
        out = out.when(age < bound, F.lit(label))
    if null_label is not None:
        out = out.when(age.isNull(), F.lit(null_label))
    return out.otherwise(F.lit(labels[-1]))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``, counting midnights crossed."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def week_of_month(d: Column | str) -> Column:
    """Days 1-7 are week 1, days 8-14 week 2, and so on."""
    return (F.floor((F.dayofmonth(_col(d)) - 1) / 7) + 1).cast("int")


def semester(d: Column | str) -> Column:
    """1 for January to June, 2 for July to December."""
    return F.when(F.month(_col(d)) <= 6, F.lit(1)).otherwise(F.lit(2))


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_col(d)).isin(1, 7)


def is_leap_year(d: Column | str) -> Column:
    """Gregorian leap year: the year's last day is day 366."""
    return F.dayofyear(F.make_date(F.year(_col(d)), F.lit(12), F.lit(31))) == 366


def clock_micros(time: Column | str) -> Column:
    """Microseconds from 1970 to a time without a zone, whatever zone the session has."""
    t = _col(time)
    seconds = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint") * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
