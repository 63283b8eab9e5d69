"""Every job and report against the same query written for DuckDB.

Runs on the sf0.01 tables and on the small ``odd`` tables, which carry NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import duckdb_with_raw, normalise, same_rows
from retailforge.plans import entrypoints as E
from compare import run_job
from retailforge.plans.sql_equivalents import SQL_EQUIVALENTS

# Reports whose row order is part of the result; their sort keys are unique.
ORDERED = ["low_stock_by_store", "low_stock_by_genre", "product_sales_by_region", "payment_method_usage",
           "employee_sales_by_store", "promotion_sales_by_store", "shipments_by_destination",
           "monthly_sales_by_store", "late_sales_by_store"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    raw = str(data_root / request.param)
    return raw, duckdb_with_raw(raw)


@pytest.mark.parametrize("name", sorted(SQL_EQUIVALENTS))
def test_same_rows_as_duckdb(spark, tables, name):
    raw, con = tables
    df = run_job(name)(spark, raw)
    got = [tuple(r) for r in df.collect()]
    want = con.execute(SQL_EQUIVALENTS[name]).fetchall()
    assert [d[0] for d in con.description] == df.columns
    ok, message = same_rows(got, want)
    assert ok, message


@pytest.mark.parametrize("name", ORDERED)
def test_same_order_as_duckdb(spark, tables, name):
    raw, con = tables
    got = normalise([tuple(r) for r in run_job(name)(spark, raw).collect()])
    assert got == normalise(con.execute(SQL_EQUIVALENTS[name]).fetchall())


def test_declared_output_types(spark, sf0001):
    assert E.sales_by_store(spark, sf0001).schema.simpleString() == "struct<store_name:string,total_sales:decimal(20,2)>"
    assert E.stock_by_product(spark, sf0001).schema.simpleString() == "struct<product_name:string,total_stock:bigint>"
    assert E.parse_timestamp(spark, sf0001).schema["sale_time"].dataType.simpleString() == "timestamp_ntz"


@pytest.mark.parametrize("name", sorted(SQL_EQUIVALENTS))
def test_same_rows_without_ansi(spark, odd, name):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = [tuple(r) for r in run_job(name)(spark, odd).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    ok, message = same_rows(got, duckdb_with_raw(odd).execute(SQL_EQUIVALENTS[name]).fetchall())
    assert ok, message


@pytest.mark.parametrize("name", ["low_stock_items", "product_stock_by_store", "sales_by_store",
                                  "employee_sales_by_store", "promotion_sales_by_store", "shipping_cost_by_region",
                                  "revenue_reconciliation", "foreign_key_audit", "monthly_sales_by_store"])
def test_same_rows_without_broadcast(spark, odd, name):
    """With broadcasting off, joins fall back to sort-merge and give the same rows."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        df = run_job(name)(spark, odd)
        got = [tuple(r) for r in df.collect()]
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    ok, message = same_rows(got, duckdb_with_raw(odd).execute(SQL_EQUIVALENTS[name]).fetchall())
    assert ok, message
