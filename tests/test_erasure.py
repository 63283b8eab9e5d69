"""Erasing customers from made-up tables of several files."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from retailforge.plans.erasure import TABLES, erase_customers
from retailforge.plans.gold import GOLD_JOBS
from retailforge.plans.silver import SILVER_JOBS
from retailforge.sources.changes import replaced_files
from retailforge.sources.lake import Lake, load_table
from retailforge.sources.schemas import GOLD_TABLES, RAW_TABLES, SILVER_TABLES

DAY = dt.datetime(2024, 5, 1)


@pytest.fixture()
def lake(spark, scratch) -> Lake:
    """Ten customers in ten files each, with a sale and a shipment; customer 3's sales name nobody in the shipments."""
    lake = Lake(spark, scratch)
    for i in range(10):
        rows = {
            "raw_customers": {"customer_id": f"C{i}", "customer_name": f"Made Up {i}", "load_timestamp": DAY},
            "raw_sales": {"sale_id": f"S{i}", "customer_id": f"C{i}", "comments": "made up", "total_price": "5,00", "store_id": "1", "load_timestamp": DAY},
            "raw_shipments": {"shipping_id": f"H{i}", "sale_id": f"S{i}", "customer_id": None if i == 3 else f"C{i}", "shipping_address": f"Street {i}",
                              "tracking_number": f"T{i}", "load_timestamp": DAY}}
        for name, row in rows.items():
            schema = RAW_TABLES[name].schema
            lake.append_raw(spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema).coalesce(1), name)
    refresh(lake)
    return lake


def refresh(lake: Lake) -> None:
    for raw, silver, gold in TABLES.values():
        lake.publish(SILVER_JOBS[silver][1](lake.read_raw(raw)), SILVER_TABLES[silver])
        lake.publish(GOLD_JOBS[gold][1](lake.read("silver", silver)), GOLD_TABLES[gold])


def contents(lake: Lake) -> dict[str, list[tuple]]:
    out = {raw: lake.read_raw(raw) for raw, _, _ in TABLES.values()}
    out |= {name: lake.read(zone, name) for _, *names in TABLES.values() for zone, name in zip(("silver", "gold"), names, strict=True)}
    return {name: sorted(map(tuple, df.collect()), key=str) for name, df in out.items()}


def files(lake: Lake) -> dict[str, tuple[int, int]]:
    root = Path(lake.root.removeprefix("file:"))
    return {str(p): (p.stat().st_mtime_ns, p.stat().st_size) for p in root.rglob("*.parquet") if p.is_file()}


def test_a_customer_disappears_and_other_files_stay(spark, lake):
    lake.spark.createDataFrame([("C3", 1), ("C4", 1)], "customer_id string, version int").write.parquet(f"{lake.root}/history/customers")
    before, known = contents(lake), files(lake)
    report = {tuple(r) for r in erase_customers(lake, ["C3", "C5", "nobody"]).collect()}
    assert report == {(zone, name, *((2, 0, 8) if kind == "customers" else (0, 2, 10)))
                      for kind, names in TABLES.items() for zone, name in zip(("bronze", "silver", "gold"), names, strict=True)}
    after = contents(lake)
    for name, rows in after.items():
        assert not any(value in ("C3", "C5", "Street 3", "Street 5", "T3", "T5", "Made Up 3") for row in rows for value in row)
        assert len(set(before[name]) & set(rows)) == 8  # all others are as they were
    assert files(lake).items() >= known.items()
    assert [tuple(r) for r in load_table(spark, f"{lake.root}/history/customers").collect()] == [("C4", 1)]
    assert len(replaced_files(spark, lake.raw_path("raw_sales"))) == 2

    # Erasing again changes nothing, and a refresh over the changed raw tables gives the same silver and gold.
    assert all(r["n_deleted"] == r["n_cleared"] == 0 for r in erase_customers(lake, ["C3", "C5"]).collect())
    assert contents(lake) == after
    refresh(lake)
    assert contents(lake) == after
    # Rows that arrive later are read as well.
    schema = RAW_TABLES["raw_sales"].schema
    lake.append_raw(spark.createDataFrame([("S99", *[None] * (len(schema) - 1))], schema), "raw_sales")
    assert lake.read_raw("raw_sales").count() == 11
