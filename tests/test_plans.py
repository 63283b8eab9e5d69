"""Plan checks: pruned scans, partial aggregation before shuffles, no Python or Cartesian steps."""

from __future__ import annotations

import re

import pytest

from retailforge.plans import entrypoints as E
from compare import run_job

REPORTS = ["low_stock_items", "stock_by_product", "low_stock_by_store", "product_stock_by_store",
           "low_stock_by_genre", "sales_by_store", "product_sales_by_region", "payment_method_usage",
           "employee_sales_by_store", "promotion_sales_by_store", "revenue_reconciliation",
           "delivery_days_by_carrier", "on_time_rate_by_carrier", "shipments_by_destination",
           "shipping_cost_by_region", "cost_vs_punctuality", "primary_key_audit", "foreign_key_audit",
           "width_audit", "dedup_by_key"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, sf0001, name):
    plan = physical(run_job(name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_sales_scan_reads_only_needed_columns(spark, sf0001):
    plan = physical(E.sales_by_store(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    sales = [s for s in schemas if "total_price" in s]
    assert sales == ["struct<store_id:string,total_price:string>"]


def test_fact_is_aggregated_before_it_is_joined(spark, sf0001):
    plan = E.promotion_sales_by_store(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    # The first join above the sales scan sees the per-key aggregate, not sale rows.
    join_at = plan.find("Join Inner")
    agg_at = plan.find("Aggregate [store_id", join_at)
    assert join_at >= 0 and agg_at > join_at


def test_dedup_limits_before_the_shuffle(spark, sf0001):
    plan = physical(E.dedup_by_key(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_name_filter_reaches_the_product_side(spark, sf0001):
    plan = E.product_stock_by_store(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Leyendas de Vellmar" in plan


def _ancestors(plan: str, line_index: int) -> list[str]:
    """Operator lines above ``line_index`` in the tree, nearest first."""
    lines = plan.splitlines()

    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :|+-"))

    out, current = [], depth(lines[line_index])
    for line in reversed(lines[:line_index]):
        if depth(line) < current:
            out.append(line.strip(" :|+-"))
            current = depth(line)
    return out


SALES_REPORTS = ["sales_by_store", "product_sales_by_region", "payment_method_usage", "employee_sales_by_store",
                 "promotion_sales_by_store", "revenue_reconciliation", "monthly_sales_by_store",
                 "late_sales_by_store"]


@pytest.mark.parametrize("name", SALES_REPORTS)
def test_sales_rows_are_combined_before_any_shuffle(spark, sf0001, name):
    plan = physical(run_job(name)(spark, sf0001))
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "raw_sales" in line]
    assert scans
    for i in scans:
        above = _ancestors(plan, i)
        first_exchange = next(k for k, op in enumerate(above) if op.startswith("Exchange"))
        assert any(op.startswith("HashAggregate") and "partial_" in op for op in above[:first_exchange]), above
