"""Column rules on literal inputs, each checked with ANSI mode on and off.

All inputs are made up for the tests, including the deliberately malformed
phones, dates, numbers and identifiers.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailforge import functions as R


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def apply(spark, rule, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(rule(F.col("x")).alias("y")).collect()]


CASES = [
    (R.parse_int, ["12", "12.7", "-3.9", "+5", "007", ".5", "-0.5", "n/a", "1e3", " 12", "", None,
                   "99999999999", "2147483647", "2147483648"],
     [12, 12, -3, 5, 7, 0, 0, None, None, None, None, None, None, 2147483647, None]),
    (R.parse_float, ["4.5", "-2", "3,5", "n/a", "NaN", "1e3", None, ".5"],
     [4.5, -2.0, None, None, None, None, None, 0.5]),
    (R.parse_decimal_comma, ["69,99", "-12,50", "2,345", "1.234,56", "99999999,99", "99999999,995", "n/a", None],
     [Decimal("69.99"), Decimal("-12.50"), Decimal("2.35"), None, Decimal("99999999.99"), None, None, None]),
    (R.clamp_stock, ["-3", "7", "12.0", "12.7", "n/a", None], [0, 7, 12, 12, None, None]),
    (R.percent_to_fraction, ["1.5%", "3", "0%", "1,2%", None], [0.015, 0.03, 0.0, None, None]),
    (R.discount_magnitude, ["10%", "-5", "7", "12,5%", None], [10.0, 5.0, 7.0, None, None]),
    (R.credit_days, ["90 días", "30-60", "contado", "120 dias", None, "99999999999 días"],
     [90, 3060, None, 120, None, None]),
    (R.pad_postal_code, ["8001", "28001", "280011", None, "ab"], ["08001", "28001", "28001", None, "000ab"]),
    (R.phone_customer,
     ["600-111-222", "34600111222", "12345", "0034600111222", "n/a", None, "+34 600111222", "3412345678"],
     ["+34 600 111 222", "+34 600 111 222", "+34 000 012 345", "+34 003 460 011", "+34 000 000 000", None,
      "+34 600 111 222", "+34 123 456 78"]),
    (R.phone_employee, ["+34600 11 12 22", "600111222", "34600111222", None, "+34 6001"],
     ["+34 600 111 222", "+34 600 111 222", "+34 346 001 112", "+34 000 000 000", "+34 600 1 "]),
    (R.phone_provider, ["+34 900111222", "+44 900111222", "900 111 222", None, "0034 923 804 578",
                        "+351 994170801"],
     ["+34 900 111 222", "+34 900 111 222", "900111222", None, "+34 349 238 04578", "+34 199 417 0801"]),
    (R.strip_spaces, ["info@la tienda.example", "a\tb c", None], ["info@latienda.example", "a\tbc", None]),
    (R.format_ssn, ["900 12 3456", "1234", "90012345678", None, "622-34-7620"],
     ["900-12-3456", "000-00-1234", "900-12-3456", "000-00-0000", "622-34-7620"]),
    (R.token_to_boolean, ["Sí", "Si", "sí", "No", " Sí", None], [True, False, False, False, False, False]),
    (R.parse_date, ["05/03/1982", "31/02/2020", "1/2/2020", "01/02/2020 0:00", "2020-02-01", None, "29/02/2024"],
     [dt.date(1982, 3, 5), None, None, None, None, None, dt.date(2024, 2, 29)]),
    (R.parse_datetime, ["01/02/2020 9:05", "01/02/2020 09:05", "01/02/2020 24:00", "31/02/2020 9:05",
                        "1/2/2020 9:05", "01/02/2020 9:5", "01/02/2020", None],
     [dt.datetime(2020, 2, 1, 9, 5), dt.datetime(2020, 2, 1, 9, 5), None, None, None, None, None, None]),
    (R.parse_datetime_as_date, ["01/02/2020 9:05", "18/07/1977 0:00", "n/a"],
     [dt.date(2020, 2, 1), dt.date(1977, 7, 18), None]),
]


@pytest.mark.parametrize("rule,values,expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_rule(session, rule, values, expected):
    assert apply(session, rule, values) == expected


def test_repair_sign(session):
    assert apply(session, lambda c: R.repair_sign(R.parse_float(c)), ["-34.99", "59.99", "39,99", None]) == \
        [34.99, 59.99, None, None]


def test_impute_email(session):
    # Made-up employees: a missing email, an email kept as written, odd store ids and a missing name.
    rows = [(None, "Ana  María Núñez", "7"), ("e 1@mail.example", "X", "1"), (None, "Luz Sol", "n/a"),
            (None, "Luz\tSol", None), (None, None, "3"), (None, "Íñigo Ruiz", "12.5")]
    df = session.createDataFrame(rows, "email string, name string, store string")
    got = [r[0] for r in df.select(R.impute_email("email", "name", "store")).collect()]
    assert got == ["ana.maría.núñez@gamezone007.com", "e 1@mail.example", "luz.sol@gamezonenull.com",
                   "luz.sol@gamezonenull.com", None, "íñigo.ruiz@gamezonenull.com"]


def test_age_and_band(session):
    df = session.createDataFrame([("31/12/2000",), ("01/01/1994",), ("01/01/1965",), ("01/01/1950",), (None,)],
                                 "b string")
    age = R.age_years(R.parse_date("b"), dt.date(2024, 6, 30))
    got = [tuple(r) for r in df.select(age, R.age_band(age)).collect()]
    assert got == [(24, "Young"), (30, "Adult"), (59, "Adult"), (74, "Senior"), (None, "Senior")]


def test_days_between_counts_midnights(session):
    df = session.createDataFrame([("01/02/2020 23:00", "02/02/2020 1:00"), ("05/02/2020 9:00", "01/02/2020 9:00"),
                                  (None, "01/02/2020 9:00")], "a string, b string")
    got = [r[0] for r in df.select(R.days_between(R.parse_datetime("a"), R.parse_datetime("b"))).collect()]
    assert got == [1, -4, None]


def test_calendar_helpers(session):
    days = [dt.date(2024, 1, 7), dt.date(2024, 1, 8), dt.date(2024, 7, 1), dt.date(1900, 3, 1), dt.date(2000, 3, 1)]
    df = session.createDataFrame([(d,) for d in days], "d date")
    got = [tuple(r) for r in df.select(R.week_of_month("d"), R.semester("d"), R.is_weekend("d"),
                                       R.is_leap_year("d")).collect()]
    assert got == [(1, 1, True, True), (2, 1, False, True), (1, 2, False, True), (1, 1, False, False),
                   (1, 1, False, True)]


def test_low_stock_flag(session):
    assert apply(session, R.low_stock_flag, [9, 10, None, -1], "int") == [True, False, None, True]
