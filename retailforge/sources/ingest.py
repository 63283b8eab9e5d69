"""CSV exports into the raw zone, and the empty zone tables.

Exports are headed, ``;``-separated UTF-8 CSV. Each is read with a fixed
all-text schema in header order -- no type inference, so leading zeros,
accents and spaces stay as written and no extra pass over the file is
needed -- stamped with one load time for the whole batch and appended to its
raw table. A file that cannot be read is reported and the others go on.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from retailforge.sources.lake import Lake
from retailforge.sources.schemas import RAW, RAW_TABLES, ZONES, raw_csv_schema

STATUS_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("status", StringType()),
    StructField("n_rows", LongType()),
])


def read_export(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> DataFrame:
    """One CSV export as text columns; empty fields are NULL.

    Quotes inside a quoted value are doubled. The header must name the
    table's columns in their order; reading fails if it does not.

    ``multi_line`` allows quoted values spanning lines, at the cost of
    reading each file in one task.
    """
    return (spark.read.schema(raw_csv_schema(table))
            .option("header", True).option("sep", ";").option("encoding", "UTF-8")
            .option("mode", "FAILFAST").option("multiLine", multi_line)
            .option("escape", '"').option("enforceSchema", False)
            .csv(path))


def _load(spark: SparkSession, path: str, table: str, lake: Lake, stamp, multi_line: bool) -> tuple[str, str, int]:
    try:
        if table not in RAW_TABLES:
            raise KeyError(f"{table} is not a raw table")
        counted = Observation(f"rows_{table}_{uuid.uuid4().hex[:8]}")
        rows = read_export(spark, path, table, multi_line).withColumn("load_timestamp", stamp)
        lake.append_raw(rows.observe(counted, F.count(F.lit(1)).alias("n")), table)
        return table, "loaded", int(counted.get["n"])
    except Exception as error:  # a bad file is reported and the batch goes on
        reason = str(error).strip().splitlines()[0] if str(error).strip() else ""
        print(f"could not load {path} into {table}: {type(error).__name__}: {reason}")
        return table, "failed", 0


def ingest_exports(spark: SparkSession, manifest: Mapping[str, str], lake: Lake,
                   loaded_at: dt.datetime | None = None, multi_line: bool = False,
                   parallelism: int = 4) -> DataFrame:
    """Append each ``path -> raw table`` export to the raw zone.

    Every file of the batch gets the same ``load_timestamp`` (now, unless
    ``loaded_at`` pins it). Up to ``parallelism`` tables load as concurrent
    Spark jobs; files of the same table load one after another. Returns one row per manifest
    entry: ``table_name``, ``status`` (``loaded`` or ``failed``) and
    ``n_rows`` appended, counted while the rows are written.
    """
    # As text, so that neither the process's time zone nor the session's moves it.
    stamp = F.lit((loaded_at or dt.datetime.now()).isoformat(sep=" ")).cast("timestamp_ntz")
    entries = list(manifest.items())
    by_table: dict[str, list[int]] = {}
    for i, (_, table) in enumerate(entries):
        by_table.setdefault(table, []).append(i)

    def load_table(indexes: list[int]) -> list[tuple[int, tuple[str, str, int]]]:
        # Appends to one folder share its commit area, so one table's files load in turn.
        return [(i, _load(spark, entries[i][0], entries[i][1], lake, stamp, multi_line)) for i in indexes]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        done = [row for part in pool.map(load_table, by_table.values()) for row in part]
    report = [row for _, row in sorted(done)]
    return spark.createDataFrame(report, STATUS_SCHEMA)


def create_zone_tables(spark: SparkSession, lake: Lake) -> list[tuple[str, str, str]]:
    """Create every declared table that does not exist yet, with its columns and types.

    Raw tables become empty Parquet folders that ingestion appends to;
    silver and gold tables get an empty committed version, unless they have
    a version already. Returns ``(zone, table, location)`` per table.
    """
    created = []
    for zone, tables in ZONES.items():
        for name, table in tables.items():
            empty = spark.createDataFrame([], table.schema)
            if zone == RAW:
                lake.append_raw(empty, name)
                created.append((zone, name, lake.raw_path(name)))
            else:
                created.append((zone, name, lake.current(zone, name) or lake.publish(empty, table)))
    return created
