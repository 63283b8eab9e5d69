"""Frame-level operators: realigning rotated columns, keeping the latest row
per key, and adding a default member row once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Raw inventory arrives with its columns rotated: each raw name (left) holds
# the values of the column named on the right.
INVENTORY_REALIGNMENT = {
    "inventario_id": "product_id",
    "product_id": "store_id",
    "store_id": "available_stock",
    "available_stock": "inventory_id",
}


def realign_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once, so a rotation of names is safe.

    ``withColumnsRenamed`` applies renames one after another, which turns a
    rotation into duplicate names; a single ``select`` of aliases does not.
    Columns not in ``mapping`` keep their names and positions.
    """
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def latest_order(df: DataFrame, key: Sequence[str], stamp: str = "load_timestamp") -> list[Column]:
    """The newest ``stamp`` first, then every other column ascending, NULLs last.

    This is a total order on distinct rows, so the row it picks per key does
    not depend on how the input is split or ordered.
    """
    rest = [c for c in df.columns if c not in key and c != stamp]
    return [F.col(stamp).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]


def keep_latest_per_key(df: DataFrame, key: str | Sequence[str], stamp: str = "load_timestamp") -> DataFrame:
    """One row per key: the latest loaded, ties broken by the other columns.

    A NULL key is one key. Planned as ``row_number() = 1``, which Spark runs
    as a partial per-key limit before the shuffle and a final one after it,
    so a hot key sends at most one row per input partition across the
    network.
    """
    key = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*key).orderBy(*latest_order(df, key, stamp))
    rank = "__row_in_key"
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def add_row_if_absent(df: DataFrame, row: DataFrame, key: str) -> DataFrame:
    """Append ``row`` (same columns as ``df``) unless its key is already present.

    Applying it twice adds nothing the second time. ``df`` is read once and
    shuffled by its key, so it should hold few rows of each, as a table of
    latest rows does.
    """
    added = "__added"
    both = df.withColumn(added, F.lit(0)).unionByName(row.withColumn(added, F.lit(1)))
    # All rows of df tie for the first rank of their key; an added one has it only if there are none.
    rank = F.rank().over(Window.partitionBy(key).orderBy(added))
    return both.withColumn("__rank", rank).where("__rank = 1").drop(added, "__rank")
