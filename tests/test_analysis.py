"""The analyses on small raw tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from retailforge.plans import analysis
from retailforge.sources.schemas import RAW_TABLES

LOADED = dt.datetime(2024, 12, 1)


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory) -> str:
    """Made-up raw tables: a re-sent sale, an unknown customer, unreadable values and a customer who moved back."""
    folder = str(tmp_path_factory.mktemp("raw"))
    sale = {"store_id": "1", "product_id": "P", "load_timestamp": LOADED}
    rows = {
        "raw_sales": [
            {**sale, "sale_id": "1", "customer_id": "A", "sale_date": "30/12/2024 9:00", "quantity": "9", "total_price": "90,00"},
            {**sale, "sale_id": "1", "customer_id": "A", "sale_date": "30/12/2024 9:00", "quantity": "2", "total_price": "20,00",
             "load_timestamp": LOADED + dt.timedelta(1)},
            {**sale, "sale_id": "2", "customer_id": "B", "sale_date": "01/01/2024 9:00", "quantity": "1", "total_price": "5,00"},
            {**sale, "sale_id": "3", "customer_id": "B", "sale_date": "soon", "quantity": "1", "total_price": "n/a"}],
        "raw_inventory": [  # the columns arrive under rotated names
            {"inventario_id": "P", "product_id": "1", "store_id": "10", "available_stock": "INV1", "load_timestamp": LOADED},
            {"inventario_id": "Q", "product_id": "1", "store_id": "few", "available_stock": "INV2", "load_timestamp": LOADED}],
        "raw_customers": [{"customer_id": "A", "city": city, "birth_date": "01/01/2000", "load_timestamp": LOADED + dt.timedelta(day)}
                          for day, city in enumerate(("Lugo", "Lugo", "Vigo", "Lugo"))],
    }
    for name, table in RAW_TABLES.items():
        data = [tuple(r.get(f.name) for f in table.schema.fields) for r in rows.get(name, [])]
        spark.createDataFrame(data, table.schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_stock_cover(spark, raw_dir):
    got = {tuple(r) for r in analysis.stock_cover(spark, raw_dir, as_of="2024-12-31").collect()}
    assert got == {("1", "P", 10, 2, 450.0), ("1", "Q", None, 0, None)}


def test_customer_value(spark, raw_dir):
    got = {r["customer_id"]: (r["recency_days"], r["n_sales"], str(r["revenue"]), r["recency_score"], r["frequency_score"], r["revenue_score"], r["age_group"])
           for r in analysis.customer_value(spark, raw_dir, as_of="2024-12-31").collect()}
    assert got["A"][:6] == (1, 1, "20.00", 3, 1, 3) and got["A"][6] != "Unknown"
    assert got["B"] == (365, 1, "5.00", 1, 1, 1, "Unknown")


def test_dimension_history(spark, raw_dir, scratch):
    got = sorted(tuple(r) for r in analysis.dimension_history(spark, raw_dir, scratch).collect())
    days = [LOADED + dt.timedelta(d) for d in (0, 2, 3)]
    assert got == [("customers", "A", i + 1, day, end, end is None) for i, (day, end) in enumerate(zip(days, [*days[1:], None], strict=True))]
    assert "city" in spark.read.parquet(f"{scratch}/history/customers").columns


def test_unreadable_values(spark, raw_dir):
    got = {tuple(r) for r in analysis.unreadable_values(spark, raw_dir).collect()}
    assert got == {("raw_sales", "sale_date", "soon", 1), ("raw_sales", "total_price", "n/a", 1), ("raw_inventory", "store_id", "few", 1)}


def test_bought_together_equals_brute_force(spark, sf0001):
    rows = {tuple(r) for r in spark.read.parquet(f"{sf0001}/raw_sales.parquet").select("customer_id", "product_id").collect()}
    buyers: dict[str, set[str]] = {}
    for customer, product in rows:
        if customer is not None and product is not None:
            buyers.setdefault(product, set()).add(customer)
    everyone = len(set().union(*buyers.values()))
    want = set()
    for product, own in buyers.items():
        common = sorted((-len(own & theirs), other) for other, theirs in buyers.items() if other != product and own & theirs)
        want |= {(product, at, other, -n, round(-n * everyone / (len(own) * len(buyers[other])), 9))
                 for at, (n, other) in enumerate(common[:10], start=1)}
    got = [tuple(r) for r in analysis.bought_together(spark, sf0001).collect()]
    assert len(got) == len(want)
    assert {(*r[:4], round(r[4], 9)) for r in got} == want


@pytest.mark.parametrize("cutoff", ["2022-12-03", "2024-07-01", "2024-12-03"])
def test_forecast_beats_the_mean_of_the_last_days(spark, sf001, cutoff):
    day = dt.date.fromisoformat(cutoff)
    sold: dict[tuple[str, dt.date], int] = {}
    for r in analysis._sales_once(spark, sf001).select("store_id", "day", "quantity").na.drop().collect():
        sold[r["store_id"], r["day"]] = sold.get((r["store_id"], r["day"]), 0) + r["quantity"]
    got = analysis.demand_forecast(spark, sf001, cutoff).collect()
    stores = {store for store, when in sold if when <= day}
    assert {(r["store_id"], r["sale_day"]) for r in got} == {(s, day + dt.timedelta(n)) for s in stores for n in range(1, 29)}
    assert len(got) == 28 * len(stores)
    assert all(r["units_actual"] == sold.get((r["store_id"], r["sale_day"]), 0) for r in got)
    usual = {s: sum(sold.get((s, day - dt.timedelta(n)), 0) for n in range(28)) / 28 for s in stores}
    assert (sum((r["units_forecast"] - r["units_actual"]) ** 2 for r in got)
            < sum((usual[r["store_id"]] - r["units_actual"]) ** 2 for r in got))


def test_forecast_without_sales(spark, raw_dir):
    assert analysis.demand_forecast(spark, raw_dir, "2020-01-01").collect() == []


def test_product_pairs_are_shuffled_as_numbers(spark, sf0001, capsys):
    analysis.bought_together(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(product#\d+L, other#\d+L", plan)
    assert not re.search(r"hashpartitioning\(product_id#\d+, other_product_id#", plan)
