"""Deliveries of nested JSON records, one object per line, kept in one table.

Records are stored as variants, so a field that a later delivery adds needs no
new column: it can be queried from then on, and is NULL in what came before.
A line that is no JSON object is kept as text, and the rest of its file loads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailforge.sources.files import list_dirs, path_exists

SCHEMA = "delivery int, record variant, broken_text string"


def _loaded(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The folder of each delivery that was loaded completely; the first one if two loads ran at once."""
    found: dict[int, str] = {}
    for name in sorted(list_dirs(spark, table_dir)):
        number = name.removeprefix("delivery-").split("-")[0]
        if name.startswith("delivery-") and int(number) not in found and path_exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            found[int(number)] = f"{table_dir}/{name}"
    return found


def load_records(spark: SparkSession, path: str, delivery: int, table_dir: str) -> bool:
    """Add the JSON lines of ``path`` to the table as one delivery, unless it has that delivery already.

    Empty lines are skipped. Returns whether anything was loaded. A load that
    was cut off leaves nothing that readers see and can be repeated.
    """
    if delivery in _loaded(spark, table_dir):
        return False
    line = F.col("value")
    parsed = F.try_parse_json(line)
    record = F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)
    rows = spark.read.option("lineSep", "\n").text(path).where(F.trim(line) != "").select(
        F.lit(delivery).alias("delivery"), record.alias("record"), line.alias("line"))
    rows = rows.select("delivery", "record", F.when(F.col("record").isNull(), F.col("line")).alias("broken_text"))
    rows.write.parquet(f"{table_dir}/delivery-{delivery:010d}-{uuid.uuid4().hex[:8]}")
    return True


def read_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per line of all deliveries: its number, and the record or the text of a broken one."""
    folders = list(_loaded(spark, table_dir).values())
    return spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)


def text_field(path: str) -> Column:
    """A field of a record as text, such as ``$.item.price``; NULL where the record lacks it."""
    return F.try_variant_get("record", path, "string")


def delivered_fields(records: DataFrame) -> DataFrame:
    """The fields and types that each delivery holds, to see what is new."""
    return records.groupBy("delivery").agg(F.schema_of_variant_agg("record").alias("fields"))


def sale_lines(records: DataFrame) -> DataFrame:
    """Records of sales as columns of text, with broken lines beside them."""
    return records.select("delivery", text_field("$.sale_id").alias("sale_id"), *(
        text_field(f"$.item.{name}").alias(name) for name in ("product_id", "quantity", "total_price")),
        text_field("$.note.comments").alias("comments"), "broken_text")
