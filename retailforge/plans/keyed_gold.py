"""A gold model whose declared keys hold, so that joins neither lose nor multiply rows.

Parents are published before their children. Rows that break a key go to a
quarantine zone beside the gold one, with the names of the columns that broke.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailforge.operators.frames import keep_latest_per_key
from retailforge.plans.gold import GOLD_JOBS
from retailforge.plans.model import Model
from retailforge.plans.sql_equivalents import with_model
from retailforge.sources.lake import Lake, load_table, new_run_root
from retailforge.sources.schemas import GOLD, GOLD_TABLES

QUARANTINE = "quarantine"


def parents_first() -> list[list[str]]:
    """The keyed gold tables in levels; each refers only to tables of earlier levels."""
    levels: list[list[str]] = []
    left, done = list(GOLD_JOBS), set()
    while left:
        levels.append([name for name in left if done.issuperset(GOLD_TABLES[name].references.values())])
        done.update(levels[-1])
        left = [name for name in left if name not in done]
    return levels


def _keyed_gold_sql() -> str:
    """Each table's latest rows, those of them that keep all foreign keys, and the counts."""
    tables, counts = [], []
    for name in (name for level in parents_first() for name in level):
        table = GOLD_TABLES[name]
        order = ", ".join(["load_timestamp DESC NULLS LAST", *(f"{c} NULLS LAST" for c in table.columns if c not in (table.key, "load_timestamp"))])
        keeps = " AND ".join(["true", *(f"({c} IS NULL OR {c} IN (SELECT {c} FROM published_{p}))" for c, p in table.references.items())])
        tables += [f"latest_{name} AS MATERIALIZED (SELECT * FROM {name} WHERE {table.key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {table.key} ORDER BY {order}) = 1)",
                   f"published_{name} AS MATERIALIZED (SELECT * FROM latest_{name} WHERE {keeps})"]
        counts.append(f"SELECT '{name}' AS table_name, p AS n_rows, keyed - l AS n_replaced, n - keyed + l - p AS n_quarantined FROM (SELECT count(*) AS n, "
                      f"count({table.key}) AS keyed, (SELECT count(*) FROM latest_{name}) AS l, (SELECT count(*) FROM published_{name}) AS p FROM {name})")
    return with_model(f"SELECT * FROM (WITH {', '.join(tables)}\n" + "\nUNION ALL\n".join(counts) + ")", *GOLD_JOBS)


KEYED_GOLD_SQL = _keyed_gold_sql()


def publish_keyed(rows: DataFrame, name: str, lake: Lake) -> tuple[str, int, int, int]:
    """Publish a gold table with one row per key and no orphans; its parents must be published.

    Of a key's rows the latest loaded stays, and if it is an orphan, no older
    one takes its place. Returns the table's name and how many rows were
    published, replaced by a later one, and quarantined.
    """
    table = GOLD_TABLES[name]
    keyed = keep_latest_per_key(rows.where(F.col(table.key).isNotNull()), table.key)
    for column, parent in table.references.items():  # parents have each key once
        found = F.col(f"_{column}")
        keys = lake.read(GOLD, parent).select(F.col(column).alias(f"_{column}"))
        keyed = keyed.join(keys, F.col(column) == found, "left")
    broken = F.array_compact(F.array(*(F.when(F.col(c).isNotNull() & F.col(f"_{c}").isNull(), F.lit(c)) for c in table.references)))
    keyed = keyed.select(*table.columns, (broken if table.references else F.array().cast("array<string>")).alias("broken_keys"))
    unkeyed = rows.where(F.col(table.key).isNull()).withColumn("broken_keys", F.array(F.lit(table.key)))
    # Written once, and then divided without joining and sorting again.
    judged = lake.publish(keyed.unionByName(unkeyed), replace(table, zone="judged"))
    judged = load_table(lake.spark, judged, lake.file_format, lake.options)
    sound = F.size("broken_keys") == 0
    lake.publish(judged.where(~sound), replace(table, zone=QUARANTINE))
    lake.publish(judged.where(sound).drop("broken_keys"), table)
    n_sound, n_all = judged.agg(F.count_if(sound), F.count("*")).first()
    return name, n_sound, rows.count() - n_all, n_all - n_sound


def quarantined(lake: Lake, name: str) -> DataFrame:
    """The rows of a gold table that its last keyed version left out, with ``broken_keys``."""
    return load_table(lake.spark, lake.current(QUARANTINE, name), lake.file_format, lake.options)


def keyed_gold(spark: SparkSession, raw_dir: str, as_of: dt.date | str | None = None, root: str | None = None) -> DataFrame:
    """Publish the ten keyed gold tables from raw ones; one row per table with what became of its rows."""
    lake, model, done = Lake(spark, root or new_run_root(spark)), Model(spark, raw_dir, as_of), []
    with ThreadPoolExecutor(max_workers=4) as pool:
        for level in parents_first():
            done += pool.map(lambda name: publish_keyed(model.gold(name), name, lake), level)
    return spark.createDataFrame(done, "table_name string, n_rows bigint, n_replaced bigint, n_quarantined bigint")
