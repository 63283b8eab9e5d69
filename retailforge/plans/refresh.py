"""Full refresh: rebuild every silver and gold table from the raw zone.

The documented order is ten silver tables, then the default promotion added
to silver promotions, then eleven gold tables. Every step publishes a
complete new table version (see :class:`retailforge.sources.lake.Lake`), so
a rerun replaces rows instead of appending them, and gold reads the silver
versions written by the same refresh, which also cuts the plan lineage.

Within a phase the tables are independent, so they are published by
concurrent Spark jobs (``parallelism`` at a time) that share the cluster;
the phases themselves run in the documented order.

A refresh is resumable. After each step it records, under
``<root>/_refresh/<refresh_id>/``, which version it wrote. Started again
with the same ``refresh_id`` after a stop -- between steps or in the middle
of a write -- it skips the recorded steps and redoes the rest. A write that
was cut off never got its ``_SUCCESS`` marker, so no reader ever sees it,
and the seeding step adds the default promotion only if it is absent, so it
stays single however often it runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailforge.plans import gold, silver
from retailforge.plans.model import read_raw
from retailforge.sources.files import path_exists, read_text, write_text
from retailforge.sources.lake import Lake
from retailforge.sources.schemas import GOLD, GOLD_TABLES, SILVER, SILVER_TABLES, ZONES

SEED_STEP = (SILVER, "trf_promotions", "seed")


def refresh_steps() -> list[tuple[str, str, str]]:
    """``(zone, table, action)`` in the documented order."""
    steps = [(SILVER, name, "build") for name in silver.SILVER_JOBS]
    steps.append(SEED_STEP)
    steps += [(GOLD, name, "build") for name in list(gold.GOLD_JOBS) + ["dim_time"]]
    return steps


class FullRefresh:
    """One resumable rebuild of silver and gold from a folder of raw tables."""

    def __init__(self, spark: SparkSession, raw_dir: str, lake: Lake,
                 as_of: dt.date | str | None = None, refresh_id: str | None = None, parallelism: int = 4,
                 raw_format: str = "parquet", raw_options: Mapping[str, str] | None = None):
        self.spark = spark
        self.raw_format, self.raw_options = raw_format, raw_options
        self.parallelism = max(1, parallelism)
        self.raw_dir = raw_dir
        self.lake = lake
        self.as_of = as_of
        self.refresh_id = refresh_id or uuid.uuid4().hex[:12]

    # progress log ----------------------------------------------------------
    def _marker(self, zone: str, table: str, action: str) -> str:
        return f"{self.lake.root}/_refresh/{self.refresh_id}/{zone}.{table}.{action}"

    def recorded(self, zone: str, table: str, action: str = "build") -> str | None:
        """The version a finished step wrote, if it finished."""
        path = read_text(self.spark, self._marker(zone, table, action))
        if path and path_exists(self.spark, f"{path}/_SUCCESS"):
            return path
        return None

    def version(self, zone: str, table: str) -> str:
        """The latest version of a table written by this refresh."""
        if (zone, table) == SEED_STEP[:2]:
            seeded = self.recorded(*SEED_STEP)
            if seeded:
                return seeded
        path = self.recorded(zone, table)
        if path is None:
            raise RuntimeError(f"{zone}.{table} has not been built by refresh {self.refresh_id}")
        return path

    def _read(self, zone: str, table: str) -> DataFrame:
        return self.lake.read_version(self.version(zone, table), ZONES[zone][table])

    # steps -----------------------------------------------------------------
    def _build(self, zone: str, table: str, action: str) -> DataFrame:
        if action == "seed":
            return silver.seed_default_promotion(self._read(SILVER, "trf_promotions"))
        if zone == SILVER:
            raw_name, job = silver.SILVER_JOBS[table]
            raw = read_raw(self.spark, self.raw_dir, raw_name, self.raw_format, self.raw_options)
            if table == "trf_customers":
                return job(raw, self.as_of)
            if table == "trf_promotions":
                return job(raw, seed=False)
            return job(raw)
        if table == "dim_time":
            return gold.dim_time(self.spark)
        silver_name, job = gold.GOLD_JOBS[table]
        return job(self._read(SILVER, silver_name))

    def run_step(self, zone: str, table: str, action: str = "build") -> str:
        done = self.recorded(zone, table, action)
        if done:
            return done
        definition = (SILVER_TABLES if zone == SILVER else GOLD_TABLES)[table]
        path = self.lake.publish(self._build(zone, table, action), definition)
        write_text(self.spark, self._marker(zone, table, action), path)
        return path

    def _run_phase(self, steps: list[tuple[str, str, str]]) -> None:
        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            for done in [pool.submit(self.run_step, *step) for step in steps]:
                done.result()

    def run(self) -> DataFrame:
        """Run (or finish) every step and return ``zone, table_name, n_rows``.

        Phases: the silver tables, then the default promotion, then the gold
        tables.
        """
        steps = refresh_steps()
        seed_at = steps.index(SEED_STEP)
        self._run_phase(steps[:seed_at])
        self.run_step(*SEED_STEP)
        self._run_phase(steps[seed_at + 1:])
        return self.row_counts()

    def row_counts(self) -> DataFrame:
        """Row count of each table this refresh wrote, read back from storage."""
        counts = [
            self._read(zone, table)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(zone).alias("zone"), F.lit(table).alias("table_name"), "n_rows")
            for zone, table, action in refresh_steps() if action == "build"
        ]
        return reduce(DataFrame.unionByName, counts)


def full_refresh(spark: SparkSession, raw_dir: str, lake: Lake, as_of: dt.date | str | None = None,
                 refresh_id: str | None = None, parallelism: int = 4) -> DataFrame:
    """Rebuild silver and gold; pass the ``refresh_id`` of a stopped run to finish it."""
    return FullRefresh(spark, raw_dir, lake, as_of, refresh_id, parallelism).run()
