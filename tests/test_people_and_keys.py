"""Customers with several ids, and gold tables that keep their keys: against SQL, and on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import duckdb_with_raw, same_rows
from retailforge.plans import keyed_gold as K
from retailforge.plans import people
from retailforge.sources.lake import Lake
from retailforge.sources.schemas import GOLD_TABLES, RAW_TABLES


@pytest.mark.parametrize(("query", "sql"), [(people.duplicate_customers, people.DUPLICATE_CUSTOMERS_SQL), (K.keyed_gold, K.KEYED_GOLD_SQL)])
def test_against_sql(spark, odd, query, sql):
    ok, message = same_rows([tuple(r) for r in query(spark, odd).collect()], duckdb_with_raw(odd).execute(sql).fetchall())
    assert ok, message


def test_matches_chain_through_shared_contacts(spark, scratch):
    rows = [("C9", "Ana  Gil ", "A@x.es", "600111222"), ("C3", "ana gil", "b@x.es", "+34 600111222"), ("C5", "ANA GIL", " b@X.es", None),
            ("C1", "Ana Gíl", "a@x.es", "600111222"), ("C2", "Eva", None, "n/a"), ("C4", "Eva", "", "n/a"), ("C6", None, "b@x.es", "600111222"),
            (None, "ana gil", "a@x.es", None), ("C9", "Eva", "e@x.es", None), ("C7", "eva", "E@x.es", None)]
    schema = RAW_TABLES["raw_customers"].schema
    data = [dict(zip(("customer_id", "customer_name", "email", "phone"), row, strict=True)) for row in rows]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in data], schema).write.parquet(f"{scratch}/raw_customers.parquet")
    got = {r[0]: tuple(r)[1:] for r in people.duplicate_customers(spark, scratch).collect()}
    assert got == {**dict.fromkeys(("C3", "C5", "C7", "C9"), ("C3", 4)), **{c: (c, 1) for c in ("C1", "C2", "C4", "C6", None)}}


def test_rows_that_break_keys_are_set_aside(spark, scratch):
    def table(name: str, *rows: dict):
        schema = GOLD_TABLES[name].schema
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    lake, old, new = Lake(spark, scratch), dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    providers = table("dim_providers", {"provider_id": "P1"}, {"provider_id": None}, {"provider_id": "P1"})
    assert K.publish_keyed(providers, "dim_providers", lake) == ("dim_providers", 1, 1, 1)
    products = table("dim_products", {"product_id": "A", "provider_id": "P1", "load_timestamp": old}, {"product_id": "A", "provider_id": "P9", "load_timestamp": new},
                     {"product_id": "B", "provider_id": None}, {"product_id": "C", "provider_id": "P1", "load_timestamp": new}, {"product_id": "C", "provider_id": "P9", "load_timestamp": old})
    assert K.publish_keyed(products, "dim_products", lake) == ("dim_products", 2, 2, 1)
    assert {r["product_id"] for r in lake.read("gold", "dim_products").collect()} == {"B", "C"}
    assert [(r["product_id"], r["broken_keys"]) for r in K.quarantined(lake, "dim_products").collect()] == [("A", ["provider_id"])]
    assert [r["broken_keys"] for r in K.quarantined(lake, "dim_providers").collect()] == [["provider_id"]]
