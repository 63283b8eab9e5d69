"""Helpers that compare a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import inspect
import math
from functools import partial

import duckdb

from retailforge.plans import entrypoints

RAW_TABLES = [
    "raw_stores", "raw_payment_methods", "raw_promotions", "raw_providers", "raw_customers",
    "raw_employees", "raw_products", "raw_inventory", "raw_sales", "raw_shipments",
]


def duckdb_with_raw(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a = sorted(normalise(spark_rows), key=_key)
    b = sorted(normalise(duck_rows), key=_key)
    if a == b:
        return True, ""
    only_a = [r for r in a if r not in b][:5]
    only_b = [r for r in b if r not in a][:5]
    return False, f"{len(a)} vs {len(b)} rows; spark only {only_a}; duckdb only {only_b}"


def run_job(name: str):
    """The job of that name; ages are taken as of the day that the SQL versions use."""
    job = getattr(entrypoints, name)
    return partial(job, as_of="2024-06-30") if "as_of" in inspect.signature(job).parameters else job
