"""Puts documents into shards of equal size with the longest-processing-time rule.

Groups that must stay together are sorted by size, and each goes to the shard
with the least so far. Only groups above a fixed share of all data are placed
one by one; the others are first gathered, by hash, into a fixed number of
bundles. So the heap holds a bounded number of pieces at any corpus size.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailforge.operators.graphs import checkpoint

#: Bundles for each shard; a bundle then has about a thousandth of a shard.
BUNDLES_PER_SHARD = 1024
#: Rows of a shard are numbered in so many parts.
NUMBERED_PARTS = 256


def longest_first(sizes: list[int], shards: int) -> list[int]:
    """The shard of each piece: largest pieces first, each to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + sizes[at], shard))
        placed[at] = shard
    return placed


def balance_shards(docs: DataFrame, size: Column, group: Column, order: Column, shards: int = 8) -> DataFrame:
    """Add ``shard`` and ``slot`` so that shards have near equal totals of ``size``.

    Rows with equal ``group`` values (NULL equals NULL) share a shard. Within
    a shard, slots count from 0 without gaps; ``order`` should tell rows
    apart, and rows that it does not tell apart still get slots of their own.
    All columns and rows are kept; columns already called ``shard`` or
    ``slot`` are replaced. A NULL size counts as 0. A single group larger
    than a shard's share makes its shard larger than the others.
    """
    spark, bundles = docs.sparkSession, shards * BUNDLES_PER_SHARD
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    key = F.struct(F.xxhash64(group).alias("h1"), F.xxhash64(F.lit(1), group).alias("h2"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), key.alias("_group"), order.alias("_order"))
    groups = (docs.select(key.alias("g"), F.coalesce(size, F.lit(0)).cast("bigint").alias("n"))
              .groupBy("g").agg(F.sum("n").alias("n")))
    groups = checkpoint(groups.select("g", "n", F.pmod("g.h1", F.lit(bundles)).alias("bundle")))
    total = groups.agg(F.sum("n")).first()[0] or 0
    large = F.col("n") * bundles > total
    alone = groups.where(large).select("g.h1", "g.h2", "n").collect()  # fewer than there are bundles
    together = groups.where(~large).groupBy("bundle").agg(F.sum("n")).collect()
    placed = longest_first([r[2] for r in alone] + [r[1] for r in together], shards)
    own = spark.createDataFrame(pa.table({
        "h1": pa.array([r[0] for r in alone], pa.int64()), "h2": pa.array([r[1] for r in alone], pa.int64()),
        "own": pa.array(placed[:len(alone)], pa.int32())}))
    shared = spark.createDataFrame(pa.table({
        "bundle": pa.array([r[0] for r in together], pa.int64()), "shared": pa.array(placed[len(alone):], pa.int32())}))
    rows = (rows.join(F.broadcast(own.select(F.struct("h1", "h2").alias("_group"), "own")), "_group", "left")
            .withColumn("_bundle", F.pmod("_group.h1", F.lit(bundles)))
            .join(F.broadcast(shared.withColumnRenamed("bundle", "_bundle")), "_bundle", "left")
            .withColumn("shard", F.coalesce("own", "shared"))
            .withColumn("_part", F.pmod(F.xxhash64("_order"), F.lit(NUMBERED_PARTS))))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "_part").count()
    offsets = counts.select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_order"))
    return (rows.withColumn("_number", number).join(F.broadcast(offsets), ["shard", "_part"])
            .select("row.*", "shard", (F.col("_before") + F.col("_number") - 1).alias("slot")))
