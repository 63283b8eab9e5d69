"""Incremental refresh: only raw files not yet taken in reach silver and gold.

Every raw table is read as a stream of files, so its checkpoint records what
has been taken in, and a refresh that was stopped goes on where it was.

* Tables that keep every row are appended to: raw files go to the silver
  table, and what is new there goes on to the gold table.
* Employees and inventory keep the latest row per key: rows that are newer than
  the stored ones take their place, and only files that hold such keys are
  written anew. The few promotions are published whole, as their default row
  depends on all others. Merging the same rows again changes nothing.

The tables end up as a full refresh would leave them, however the raw rows
were split. Customer ages are those of the day when the row was taken in; a
full refresh restates them. After a full refresh, whose versions no stream
has written, the appended tables are filled anew.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailforge.operators.frames import keep_latest_per_key
from retailforge.operators.graphs import checkpoint
from retailforge.plans import gold, silver
from retailforge.sources.files import path_exists
from retailforge.sources.lake import Lake, stream_files
from retailforge.sources.schemas import GOLD_TABLES, RAW_TABLES, SILVER_TABLES, ZONES, TableDef
from retailforge.streaming.sales import append_rows, stream_clean_sales

#: Silver tables with one row per key.
KEYED = {"trf_employees": "employee_id", "trf_inventory": "inventory_id", "trf_promotions": "promotion_id"}


def _progress_dir(lake: Lake, table: TableDef, version: str, source: str) -> str:
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return f"{lake.root}/_taken_in/{table.zone}.{table.name}/{version}-{tag}"


def _output(lake: Lake, table: TableDef, source: str) -> tuple[str, str]:
    """The version that ``source`` is appended to, and the checkpoint of doing so.

    A current version that was not filled from ``source`` is left as it is, and a new one is begun.
    """
    path = lake.current(table.zone, table.name)
    if path is None or not path_exists(lake.spark, _progress_dir(lake, table, path.rsplit("/", 1)[1], source)):
        path = lake.new_version(table)
    return path, _progress_dir(lake, table, path.rsplit("/", 1)[1], source)


def stream_silver_sales(lake: Lake, every: str | None = None) -> StreamingQuery:
    """Clean the lake's raw sales as they arrive and append them to its silver sales, where gold jobs read them."""
    source = lake.raw_path("raw_sales")
    return stream_clean_sales(lake.spark, source, *_output(lake, SILVER_TABLES["trf_sales"], source), every=every)


def _rows_read(query: StreamingQuery) -> int:
    query.awaitTermination()
    return sum(p.numInputRows for p in query.recentProgress)


def _append(lake: Lake, source: str, columns: TableDef, job: Callable[[DataFrame], DataFrame], table: TableDef) -> int:
    rows = job(stream_files(lake.spark, source, columns.schema))
    return _rows_read(append_rows(rows, *_output(lake, table, source)))


def _take_in_rows(lake: Lake, name: str, gold_name: str, as_of: dt.date | str | None) -> int:
    """Append new raw rows to a silver table, and its new rows to the gold table."""
    raw_name, clean = silver.SILVER_JOBS[name]
    if name == "trf_sales":
        taken = _rows_read(stream_silver_sales(lake))
    else:
        job = (lambda raw: clean(raw, as_of)) if name == "trf_customers" else clean
        taken = _append(lake, lake.raw_path(raw_name), RAW_TABLES[raw_name], job, SILVER_TABLES[name])
    path = lake.current("silver", name)
    if path:
        _append(lake, path, SILVER_TABLES[name], gold.GOLD_JOBS[gold_name][1], GOLD_TABLES[gold_name])
    return taken


def _without_default(promotions: DataFrame) -> DataFrame:
    """Promotions without the added default, which must not compete with rows of its key."""
    added = [F.col(c).eqNullSafe(F.lit(v)) for c, v in silver.DEFAULT_PROMOTION.items()]
    return promotions.where(~reduce(lambda a, b: a & b, added))


def _newer_rows(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The latest of ``rows`` per key, where ``known`` has no row of that key that is as late."""
    rows = checkpoint(rows)
    keys = rows.select(F.col(key).alias("_key")).distinct()
    known = known.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    # The mark is the last column to break ties, so a known row wins over its copy.
    both = rows.withColumn("_new", F.lit(True)).unionByName(known.withColumn("_new", F.lit(False)))
    return keep_latest_per_key(both, key).where("_new").drop("_new")


def _take_in_keys(lake: Lake, name: str, gold_name: str) -> int:
    """Merge new raw rows into a silver table of latest rows, and publish it and its gold table."""
    raw_name, clean = silver.SILVER_JOBS[name]
    table, source = SILVER_TABLES[name], lake.raw_path(raw_name)

    def merge(batch: DataFrame, _: int) -> None:
        here = Lake(batch.sparkSession, lake.root)
        stored = here.current("silver", name) and here.current("gold", gold_name)
        if stored and name != "trf_promotions":
            newer = checkpoint(_newer_rows(clean(batch), here.read("silver", name), KEYED[name]))
            if not newer.isEmpty():
                # Gold first: a run that stops in between finds the same newer rows again.
                here.replace_rows(gold.GOLD_JOBS[gold_name][1](newer), GOLD_TABLES[gold_name], KEYED[name])
                here.replace_rows(newer, table, KEYED[name])
            return
        rows = clean(batch, seed=False) if name == "trf_promotions" else clean(batch)
        if here.current("silver", name):
            known = here.read("silver", name)
            rows = rows.unionByName(_without_default(known) if name == "trf_promotions" else known)
        latest = keep_latest_per_key(rows, KEYED[name])
        here.publish(silver.seed_default_promotion(latest) if name == "trf_promotions" else latest, table)
        here.publish(gold.GOLD_JOBS[gold_name][1](here.read("silver", name)), GOLD_TABLES[gold_name])

    writer = stream_files(lake.spark, source, RAW_TABLES[raw_name].schema).writeStream.foreachBatch(merge)
    progress = _progress_dir(lake, table, "merged", source)
    return _rows_read(writer.option("checkpointLocation", progress).trigger(availableNow=True).start())


def incremental_refresh(lake: Lake, as_of: dt.date | str | None = None, parallelism: int = 4) -> DataFrame:
    """Bring silver and gold up to date with the raw files added since the last call.

    Returns ``zone, table_name, n_rows, n_new, last_loaded`` per table: its
    rows, the raw rows taken in by this call, and its latest load time.
    """
    if lake.file_format != "parquet":
        raise ValueError("an incremental refresh needs a lake of Parquet tables")
    if lake.current("gold", "dim_time") is None:
        lake.publish(gold.dim_time(lake.spark), GOLD_TABLES["dim_time"])

    def take_in(gold_name: str) -> int:
        name = gold.GOLD_JOBS[gold_name][0]
        return _take_in_keys(lake, name, gold_name) if name in KEYED else _take_in_rows(lake, name, gold_name, as_of)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        taken = dict(zip(gold.GOLD_JOBS, pool.map(take_in, gold.GOLD_JOBS), strict=True))
    new = {("gold", "dim_time"): 0}
    for gold_name, n in taken.items():
        new["silver", gold.GOLD_JOBS[gold_name][0]] = new["gold", gold_name] = n
    found = []
    for (zone, name), n in new.items():
        loaded = F.max("load_timestamp") if "load_timestamp" in ZONES[zone][name].columns else F.lit(None).cast("timestamp_ntz")
        found.append(lake.read(zone, name).agg(F.count("*").alias("n_rows"), loaded.alias("last_loaded")).select(
            F.lit(zone).alias("zone"), F.lit(name).alias("table_name"), "n_rows",
            F.lit(n).cast("bigint").alias("n_new"), "last_loaded"))
    return reduce(DataFrame.union, found)
