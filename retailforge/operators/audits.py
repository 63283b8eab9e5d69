"""Key and width audits: the declared constraints checked as queries.

Parquet tables cannot enforce a primary key, a foreign key or a text width,
so these jobs list the rows that break them. Each audit reads a table once,
combines map side, and shuffles only one row per distinct offending key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def primary_key_audit(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """NULL or repeated key values, with how many rows carry them.

    ``tables`` maps a table name to its DataFrame and key column. Keys that
    occur once are absent from the result.
    """
    found = []
    for name, (df, key) in tables.items():
        counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
        found.append(
            counts.where(F.col("key_value").isNull() | (F.col("n_rows") > 1))
            .select(F.lit(name).alias("table_name"), "key_value", "n_rows")
        )
    return _union(found)


def foreign_key_audit(
    tables: Mapping[str, DataFrame],
    relations: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Non-NULL child key values that no parent row has, with how many child rows carry them.

    ``relations`` lists ``(child_table, child_column, parent_table)``; the
    parent column has the child column's name. Each child table is read
    once for all its foreign keys: its key columns are unpivoted and counted
    per value, so a child's hot key becomes one row before the anti join.
    Each child is anti-joined only to the distinct keys of the parents it
    references.
    """
    by_child: dict[str, list[tuple[str, str]]] = {}
    for child, column, parent in relations:
        by_child.setdefault(child, []).append((column, parent))

    def parent_keys(cols: list[tuple[str, str]]) -> DataFrame:
        return _union(
            tables[parent].select(F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"),
                                  F.col(column).cast("string").alias("key_value"))
            .where(F.col("key_value").isNotNull())
            for parent, column in sorted({(p, c) for c, p in cols})
        ).distinct()

    found = []
    for child, cols in by_child.items():
        pairs = F.explode(F.array(*[
            F.struct(F.lit(c).alias("child_column"), F.lit(p).alias("parent_table"),
                     F.col(c).cast("string").alias("key_value"))
            for c, p in cols
        ])).alias("k")
        counts = (
            tables[child].select(pairs).select("k.*")
            .where(F.col("key_value").isNotNull())
            .groupBy("child_column", "parent_table", "key_value").agg(F.count(F.lit(1)).alias("n_rows"))
        )
        found.append(
            counts.join(parent_keys(cols), ["child_column", "parent_table", "key_value"], "left_anti")
            .select(F.lit(child).alias("child_table"), "child_column", "key_value", "n_rows")
        )
    return _union(found)


def width_audit(tables: Mapping[str, tuple[DataFrame, Mapping[str, int]]]) -> DataFrame:
    """Per table and text column, how many values are longer than the declared width.

    ``tables`` maps a table name to its DataFrame and ``{column: width}``.
    Length is counted in characters; NULL never counts. Only columns with at
    least one long value appear. Each table is read once with one global
    aggregate, which Spark combines per partition before a single final row.
    """
    found = []
    for name, (df, widths) in tables.items():
        if not widths:
            continue
        cols = list(widths)
        counts = df.agg(*[
            F.count_if(F.length(F.col(c)) > F.lit(w)).alias(c) for c, w in widths.items()
        ])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_rows")) for c in cols
        ])).alias("w")).select("w.*")
        found.append(
            stacked.where(F.col("n_rows") > 0)
            .select(F.lit(name).alias("table_name"), "column_name", "n_rows")
        )
    return _union(found)


def repeat_audit(tables: Mapping[str, tuple[DataFrame, str]], stamp: str = "load_timestamp") -> DataFrame:
    """How each table's rows repeat its key: copies, reloads and changed re-sends.

    Per table: ``n_rows``; ``n_keys`` (a NULL key is one key);
    ``exact_copies``, rows identical to another, load stamp included;
    ``reloaded_unchanged``, extra load stamps of a row whose other values did
    not change; ``changed_resends``, extra versions of a key with other
    values. The four parts add up: ``n_rows = n_keys + exact_copies +
    reloaded_unchanged + changed_resends``.

    Of each row only the key, the stamp and a SHA-256 digest of the other
    values are shuffled. Three grouping levels, each combined map side: whole
    rows, rows without the stamp, keys. Every level spreads a hot key over its distinct values,
    so a key carrying a third of the rows is shuffled as a handful of
    partial counts.
    """
    found = []
    for name, (df, key) in tables.items():
        values = F.to_json(F.struct(*(c for c in df.columns if c not in (key, stamp))), {"ignoreNullFields": "false"})
        rows = df.select(key, stamp, F.sha2(values, 256).alias("digest"))
        whole = rows.groupBy(key, stamp, "digest").agg(F.count(F.lit(1)).alias("n"))
        versions = whole.groupBy(key, "digest").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("stamps"))
        keys = versions.groupBy(key).agg(
            F.sum("n").alias("n"), F.sum("stamps").alias("stamps"), F.count(F.lit(1)).alias("contents"))
        found.append(keys.agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_keys"),
            F.sum("stamps").cast("bigint").alias("stamps"),
            F.sum("contents").cast("bigint").alias("contents"),
        ).select(
            F.lit(name).alias("table_name"), "n_rows", "n_keys",
            (F.col("n_rows") - F.col("stamps")).alias("exact_copies"),
            (F.col("stamps") - F.col("contents")).alias("reloaded_unchanged"),
            (F.col("contents") - F.col("n_keys")).alias("changed_resends"),
        ))
    return _union(found)
