"""Column rules against plain-Python versions on generated text.

Hypothesis generates batches of short strings over digits, signs, points,
commas, spaces, percent signs, slashes and colons (made-up values shaped
like the raw exports); each batch is one Spark job compared row by row with
the Python version of the rule.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailforge import functions as R

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
TEXT = st.text(alphabet="0123456789+-., %/:a", max_size=12)
BATCH = st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=60)


def spark_values(spark, rule, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(rule(F.col("x"))).collect()]


def py_int(s):
    if s is None or not NUMBER.fullmatch(s):
        return None
    whole = re.match(r"[+-]?[0-9]*", s).group(0)
    n = int(whole) if re.search("[0-9]", whole) else 0
    return n if -2**31 <= n < 2**31 else None


def py_decimal_comma(s):
    if s is None:
        return None
    t = s.replace(",", ".")
    if not NUMBER.fullmatch(t):
        return None
    d = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) <= Decimal("99999999.99") else None


def py_phone_customer(s):
    if s is None:
        return None
    d = re.sub("[^0-9]", "", s)
    if len(d) < 9:
        d = d.rjust(9, "0")
    elif len(d) > 9 and d.startswith("34"):
        d = d[2:]
    return f"+34 {d[0:3]} {d[3:6]} {d[6:9]}"


def py_ssn(s):
    if s is None:
        return "000-00-0000"
    d = re.sub("[^0-9]", "", s)
    d = d.rjust(9, "0")[:9]
    return f"{d[0:3]}-{d[3:5]}-{d[5:9]}"


def py_credit_days(s):
    if s is None:
        return None
    d = re.sub("[^0-9]", "", s)
    if not d:
        return None
    n = int(d)
    return n if n < 2**31 else None


def py_datetime(s):
    if s is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}", s):
        return None
    day, month, rest = s.split("/")
    year, time = rest.split(" ")
    hour, minute = time.split(":")
    try:
        return dt.datetime(int(year), int(month), int(day), int(hour), int(minute))
    except ValueError:
        return None


@settings(max_examples=25, deadline=None)
@given(BATCH)
def test_parse_int(spark, values):
    assert spark_values(spark, R.parse_int, values) == [py_int(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(BATCH)
def test_parse_decimal_comma(spark, values):
    assert spark_values(spark, R.parse_decimal_comma, values) == [py_decimal_comma(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(BATCH)
def test_phone_customer(spark, values):
    assert spark_values(spark, R.phone_customer, values) == [py_phone_customer(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(BATCH)
def test_format_ssn(spark, values):
    assert spark_values(spark, R.format_ssn, values) == [py_ssn(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(BATCH)
def test_credit_days(spark, values):
    assert spark_values(spark, R.credit_days, values) == [py_credit_days(v) for v in values]


DATETIMES = st.builds(
    lambda d, m, y, h, mi: f"{d:02d}/{m:02d}/{y:04d} {h}:{mi:02d}",
    st.integers(0, 32), st.integers(0, 13), st.integers(1, 2100), st.integers(0, 25), st.integers(0, 61),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), DATETIMES, TEXT), min_size=1, max_size=60))
def test_parse_datetime(spark, values):
    assert spark_values(spark, R.parse_datetime, values) == [py_datetime(v) for v in values]


def py_latest(rows):
    """Latest stamp per key (NULL key is one key), ties by the other columns ascending, NULLs last."""
    best = {}
    for key, stamp, a, b in rows:
        rank = ((stamp is None, -(stamp or 0)), (a is None, a or ""), (b is None, b or 0))
        if key not in best or rank < best[key][0]:
            best[key] = (rank, (key, stamp, a, b))
    return sorted((row for _, row in best.values()), key=repr)


ROWS = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from("abc")), st.one_of(st.none(), st.integers(0, 3)),
                          st.one_of(st.none(), st.sampled_from(["x", "y", ""])),
                          st.one_of(st.none(), st.integers(-2, 2))), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None)
@given(ROWS)
def test_keep_latest_per_key(spark, rows):
    from retailforge.operators.frames import keep_latest_per_key

    df = spark.createDataFrame(rows, "k string, load_timestamp long, a string, b int").repartition(3)
    got = sorted((tuple(r) for r in keep_latest_per_key(df, "k").select("k", "load_timestamp", "a", "b").collect()),
                 key=repr)
    assert got == py_latest(rows)


def py_phone_employee(s):
    if s is None:
        return "+34 000 000 000"
    k = re.sub(r"[^+0-9]", "", s if s.startswith("+34") else "+34" + s)
    return f"{k[0:3]} {k[3:6]} {k[6:9]} {k[9:12]}"


def py_phone_provider(s):
    if s is None:
        return None
    d = re.sub("[^0-9]", "", s)
    out, i = [], 0
    while i + 11 <= len(d):
        run = d[i:i + 11]
        out.append(f"+34 {run[2:5]} {run[5:8]} {run[8:11]}")
        i += 11
    return "".join(out) + d[i:]


PHONES = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+ -()/", max_size=26)), min_size=1, max_size=60)


@settings(max_examples=25, deadline=None)
@given(PHONES)
def test_phone_employee(spark, values):
    assert spark_values(spark, R.phone_employee, values) == [py_phone_employee(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(PHONES)
def test_phone_provider(spark, values):
    assert spark_values(spark, R.phone_provider, values) == [py_phone_provider(v) for v in values]
