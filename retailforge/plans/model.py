"""The silver and gold model as lazy DataFrames over a folder of raw tables.

:class:`Model` reads ``<raw_dir>/<table>.parquet`` and builds any silver or
gold table on demand, memoised per instance. Because everything stays lazy,
a report composes raw scan, cleaning, model and report into one plan, and
Catalyst prunes it down to the columns and rows the report needs: the sales
report reads only ``store_id`` and ``total_price`` from the raw sales files.

Given a :class:`~retailforge.sources.lake.Lake`, the model instead reads the
silver and gold tables a refresh has published there, so daily reports do
not clean the raw data again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retailforge.plans import gold, silver
from retailforge.sources.lake import Lake, read_table as read_raw


class Model:
    """Silver and gold tables derived lazily from one folder of raw tables, or read from a lake."""

    def __init__(self, spark: SparkSession, raw_dir: str | None, as_of: dt.date | str | None = None,
                 lake: Lake | None = None):
        self.spark = spark
        self.raw_dir = raw_dir
        self.as_of = as_of
        self.lake = lake
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, name)

    def silver(self, name: str, seed: bool = True) -> DataFrame:
        key = f"silver.{name}.{seed}"
        if key not in self._cache and self.lake is not None and seed:
            self._cache[key] = self.lake.read("silver", name)
        if key not in self._cache:
            raw_name, job = silver.SILVER_JOBS[name]
            raw = self.raw(raw_name)
            if name == "trf_customers":
                df = job(raw, self.as_of)
            elif name == "trf_promotions":
                df = job(raw, seed=seed)
            else:
                df = job(raw)
            self._cache[key] = df
        return self._cache[key]

    def gold(self, name: str) -> DataFrame:
        key = f"gold.{name}"
        if key not in self._cache and self.lake is not None:
            self._cache[key] = self.lake.read("gold", name)
        if key not in self._cache:
            if name == "dim_time":
                df = gold.dim_time(self.spark)
            else:
                silver_name, job = gold.GOLD_JOBS[name]
                df = job(self.silver(silver_name))
            self._cache[key] = df
        return self._cache[key]
