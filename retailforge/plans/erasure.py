"""Erases customers from every zone on request, and keeps their sales for the books."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailforge.sources.changes import rewrite_files
from retailforge.sources.files import path_exists
from retailforge.sources.lake import Lake, load_table, new_run_root
from retailforge.sources.schemas import ZONES

#: What tells of a customer in tables that keep their rows.
PERSONAL = ("customer_id", "comments", "shipping_address", "tracking_number")
#: Shipments first: they are found through sales, which forget their customers next.
TABLES = {"shipments": ("raw_shipments", "trf_shipments", "fct_shipments"), "sales": ("raw_sales", "trf_sales", "fct_sales"),
          "customers": ("raw_customers", "trf_customers", "dim_customers")}
ZONE_NAMES = ("bronze", "silver", "gold")


def _change(lake: Lake, path: str, schema, mark, change) -> int:
    """Apply ``change`` to marked rows of a table folder; returns how many there were."""
    load = partial(_load, lake, schema)
    rows = mark(load_table(lake.spark, path, lake.file_format, lake.options, schema).select("*", "_metadata"))
    return rewrite_files(lake.spark, path, rows, "_theirs", lambda df: change(mark(df)).select(df.columns), load,
                         lambda df, to: df.write.format(lake.file_format).options(**lake.options).save(to))


def _load(lake: Lake, schema, paths: str | list[str]) -> DataFrame:
    reader = lake.spark.read.format(lake.file_format).options(**lake.options)
    return (reader.schema(schema) if schema else reader).load(paths)


def _clear(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.when(~F.col("_theirs"), F.col(c)) for c in PERSONAL if c in df.columns})


def erase_customers(lake: Lake, customer_ids: Sequence[str]) -> DataFrame:
    """Erase the customers with exactly these ids from the raw zone, silver, gold and the customer history.

    Their customer rows go. Their sales and shipments stay without what tells
    of them (``PERSONAL``); a shipment is theirs if it names them or one of
    their sales. Only files with such rows are written anew, and the replaced
    ones are left to a retention job. A call that was stopped can be repeated.
    Returns ``zone, table_name, n_deleted, n_cleared, n_rows`` for each table.
    """
    spark, path = lake.spark, f"{new_run_root(lake.spark, 'erasure')}/sales"
    asked: Column = F.coalesce(F.col("customer_id").isin(list(customer_ids)), F.lit(False))
    # A popular customer may have any number of sales, so these stay a table.
    lake.read_raw("raw_sales").where(asked & F.col("sale_id").isNotNull()).select("sale_id").distinct().write.parquet(path)
    sales = spark.read.parquet(path).select(F.col("sale_id").alias("_sale"))

    def own(df: DataFrame) -> DataFrame:
        return df.withColumn("_theirs", asked)

    def own_or_of_sale(df: DataFrame) -> DataFrame:
        return df.join(sales, F.col("sale_id") == F.col("_sale"), "left").withColumn("_theirs", asked | F.col("_sale").isNotNull())

    done = []
    for kind, names in TABLES.items():
        for zone, name in zip(ZONE_NAMES, names, strict=True):
            raw = zone == "bronze"
            folder = lake.raw_path(name) if raw else lake.current(zone, name)
            schema = None if raw else ZONES[zone][name].schema
            mark, change = own_or_of_sale if kind == "shipments" else own, (lambda df: df.where("not _theirs")) if kind == "customers" else _clear
            n = _change(lake, folder, schema, mark, change)
            rows = lake.read_raw(name) if raw else lake.read(zone, name)
            deleted = n if kind == "customers" else 0
            done.append(rows.agg(F.count("*").alias("n_rows")).select(
                F.lit(zone).alias("zone"), F.lit(name).alias("table_name"), F.lit(deleted).cast("bigint").alias("n_deleted"),
                F.lit(n - deleted).cast("bigint").alias("n_cleared"), "n_rows"))
    history = f"{lake.root}/history/customers"
    if path_exists(spark, history):
        _change(lake, history, None, own, lambda df: df.where("not _theirs"))
    return reduce(DataFrame.union, done)
