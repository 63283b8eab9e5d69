"""Sales against versions, promotions and the calendar: brute force, DuckDB, and the allowed error of summaries."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from compare import duckdb_with_raw, same_rows
from retailforge.operators.intervals import join_periods
from retailforge.plans import periods as P
from retailforge.plans.model import Model

YEARS = "2021-01-01", "2024-12-31"
JOBS = {
    "sales_at_time_values": (P.sales_at_time_values, P.SALES_AT_TIME_VALUES_SQL),
    "promotion_effect": (P.promotion_effect, P.PROMOTION_EFFECT_SQL),
    "sales_subtotals": (P.sales_subtotals, P.SALES_SUBTOTALS_SQL),
    "sales_by_calendar": (lambda spark, raw: P.sales_by_calendar(spark, raw, *YEARS), P.SALES_BY_CALENDAR_SQL),
}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_rows_as_duckdb(spark, data_root, name, folder):
    raw, (job, sql) = str(data_root / folder), JOBS[name]
    con, got = duckdb_with_raw(raw), job(spark, raw)
    want = con.execute(sql).fetchall()
    assert [d[0] for d in con.description] == got.columns
    ok, message = same_rows([tuple(r) for r in got.collect()], want)
    assert ok, message


def test_as_of_join_with_a_popular_key(spark):
    """A third of the facts and half of the versions have one key; keys and times may be unknown."""
    rng, start = random.Random(1), dt.datetime(2020, 1, 1)

    def time() -> dt.datetime:
        return start + dt.timedelta(hours=rng.randrange(24 * 900))

    opens = defaultdict(set)
    for i in range(800):
        opens["hot" if i % 2 else f"k{rng.randrange(60)}"].add(time())
    versions = [(key, n, a, b) for key, times in opens.items() for n, (a, b) in enumerate(zip(sorted(times), [*sorted(times)[1:], None], strict=True))]
    facts = [(i, None if i % 50 == 0 else "hot" if i % 3 == 0 else f"k{rng.randrange(70)}", None if i % 41 == 0 else time()) for i in range(6_000)]
    facts += [(6_000 + n, "hot", at) for n, at in enumerate(sorted(opens["hot"])[:50])]  # exactly when a version begins
    want = {(i, key, at, next((n for k, n, a, b in versions if k == key and at and a <= at and (b is None or at < b)), None)) for i, key, at in facts}
    left = spark.createDataFrame(facts, "id int, key string, at timestamp_ntz")
    right = spark.createDataFrame(versions, "key string, version int, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = join_periods(left, right, "at", on=["key"], how="left")
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(facts)


def test_periods_are_joined_by_equality(spark, sf0001):
    for job in (P.promotion_effect, P.sales_at_time_values):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_customers_of_any_period(spark, sf001, scratch):
    model = Model(spark, sf001)
    sales = (model.gold("fct_sales").join(model.gold("dim_stores").select("store_id", "region"), "store_id")
             .where("customer_id is not null and sale_date is not null").selectExpr("region", "to_date(sale_date)", "customer_id").distinct().collect())
    asked = [*P.months_and_years(2021, 2024), (dt.date(2022, 5, 17), dt.date(2022, 5, 17)), (dt.date(1990, 1, 1), dt.date(1990, 12, 31))]
    want = defaultdict(set)
    for region, day, customer in sales:
        for a, b in asked:
            if a <= day <= b:
                want[region, a, b].add(customer)
    got = {tuple(r)[:3]: r["n_customers"] for r in P.customer_reach(spark, sf001, asked, scratch).collect()}
    assert got.keys() == want.keys() and len(asked) == 55
    assert all(abs(n - len(want[key])) <= max(2, 0.05 * len(want[key])) for key, n in got.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_times_have_the_right_rank(spark, data_root, folder):
    raw, hours = str(data_root / folder), defaultdict(list)
    for company, a, b in Model(spark, raw).gold("fct_shipments").select("shipping_company", "shipping_date", "estimated_delivery_date").collect():
        if a and b:
            hours[company].append((b - a).total_seconds() / 3600)
    rows = P.delivery_time_percentiles(spark, raw).collect()
    assert {(r["shipping_company"], r["percentile"]) for r in rows} == {(c, p) for c in hours for p in (50, 90, 99)}
    for r in rows:
        own = sorted(hours[r["shipping_company"]])
        assert r["n_shipments"] == len(own)
        assert bisect_right(own, r["hours"]) >= (r["percentile"] - 1) / 100 * len(own)
        assert bisect_left(own, r["hours"]) <= (r["percentile"] + 1) / 100 * len(own)
