"""From a delivery of CSV exports to silver and gold in one call."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailforge.plans.refresh import FullRefresh
from retailforge.sources.ingest import ingest_exports
from retailforge.sources.lake import Lake
from retailforge.sources.schemas import RAW, ZONES


def load_delivery(spark: SparkSession, manifest: Mapping[str, str], lake: Lake, loaded_at: dt.datetime | None = None,
                  as_of: dt.date | str | None = None, parallelism: int = 4) -> DataFrame:
    """Append a delivery's files to the raw zone and, if all of them loaded, rebuild silver and gold.

    ``manifest`` maps each CSV path to its raw table. If a file fails, the
    others are still appended, but silver and gold stay as they were. Returns
    the status of every file, as ``ingest_exports`` does.
    """
    statuses = ingest_exports(spark, manifest, lake, loaded_at, parallelism=parallelism)
    if statuses.where("status <> 'loaded'").isEmpty():
        FullRefresh(spark, lake.raw_dir, lake, as_of, parallelism=parallelism,
                    raw_format=lake.file_format, raw_options=lake.options).run()
    return statuses


def table_sizes(lake: Lake) -> DataFrame:
    """``zone, table_name, n_rows`` of every table that the lake holds now."""
    sizes = []
    for zone, tables in ZONES.items():
        for name in tables:
            if zone == RAW or lake.current(zone, name):
                rows = lake.read_raw(name) if zone == RAW else lake.read(zone, name)
                sizes.append(rows.agg(F.count("*").alias("n")).select(F.lit(zone), F.lit(name), "n"))
    counted = [tuple(r) for part in sizes for r in part.collect()]
    return lake.spark.createDataFrame(counted, "zone string, table_name string, n_rows bigint")
