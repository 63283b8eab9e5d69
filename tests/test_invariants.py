"""Invariants: unique keys, independence from partitioning, consistent revenue, repeatable rebuilds."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import same_rows
from retailforge.operators.frames import keep_latest_per_key
from retailforge.plans import entrypoints as E
from compare import run_job
from retailforge.plans import silver
from retailforge.plans.model import Model, read_raw
from retailforge.sources.files import list_dirs
from retailforge.sources.lake import Lake


def test_keys_unique_after_dedup(spark, odd):
    m = Model(spark, odd)
    for name, key in [("trf_employees", "employee_id"), ("trf_inventory", "inventory_id"),
                      ("trf_promotions", "promotion_id")]:
        df = m.silver(name)
        assert df.count() == df.select(key).distinct().count()


def test_dedup_does_not_depend_on_partitioning(spark, odd):
    raw = read_raw(spark, odd, "raw_sales")
    a = keep_latest_per_key(raw.repartition(1), "sale_id").collect()
    b = keep_latest_per_key(raw.repartition(13, F.rand(7)), "sale_id").collect()
    ok, message = same_rows([tuple(r) for r in a], [tuple(r) for r in b])
    assert ok, message


def test_report_does_not_depend_on_partitioning(spark, sf001):
    from retailforge.plans import reports

    m = Model(spark, sf001)
    sales = m.gold("fct_sales")
    a = reports.promotion_sales_by_store(sales.repartition(1), m.gold("dim_stores"), m.gold("dim_promotions"))
    b = reports.promotion_sales_by_store(sales.repartition(17, F.rand(3)), m.gold("dim_stores"),
                                         m.gold("dim_promotions"))
    assert [tuple(r) for r in a.collect()] == [tuple(r) for r in b.collect()]


def test_revenue_reconciliation_flags_equality(spark, sf001, odd):
    for raw in (sf001, odd):
        row = E.revenue_reconciliation(spark, raw).first()
        assert row["consistent"] == (row["fact_total"] == row["by_store"] == row["by_employee"]
                                     == row["by_promotion"])


def test_seed_is_added_once(spark, odd):
    promotions = Model(spark, odd).silver("trf_promotions", seed=False)
    twice = silver.seed_default_promotion(silver.seed_default_promotion(promotions))
    assert twice.where("promotion_id = 'PROMO401'").count() == 1
    assert twice.count() == promotions.count() + 1


def test_full_refresh_is_repeatable(spark, odd, scratch):
    first = {tuple(r) for r in E.full_refresh(spark, odd, scratch, refresh_id="a").collect()}
    again = {tuple(r) for r in E.full_refresh(spark, odd, scratch, refresh_id="b").collect()}
    assert first == again and len(first) == 21
    lake = Lake(spark, scratch)
    assert len(list_dirs(spark, lake.table_dir("gold", "fct_sales"))) == 2
    assert lake.read("silver", "trf_promotions").where("promotion_id = 'PROMO401'").count() == 1
    assert ("gold", "dim_time", 28489) in first


def test_reports_from_published_tables_match_raw(spark, odd, scratch):
    E.full_refresh(spark, odd, scratch).collect()
    for name in ("sales_by_store", "promotion_sales_by_store", "low_stock_items", "shipping_cost_by_region",
                 "monthly_sales_by_store", "foreign_key_audit", "width_audit", "revenue_reconciliation"):
        from_raw = [tuple(r) for r in run_job(name)(spark, odd).collect()]
        from_lake = [tuple(r) for r in run_job(name)(spark, odd, root=scratch).collect()]
        ok, message = same_rows(from_raw, from_lake)
        assert ok, f"{name}: {message}"
