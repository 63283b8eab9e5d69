"""Connected components of links held in a DataFrame, and reliable checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailforge.sources.lake import default_root


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and go on from there.

    The files survive the loss of executors, and Spark removes them once
    nothing refers to them any more where its cleaner is set to.
    """
    spark: SparkSession = df.sparkSession
    default_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return df.checkpoint()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id that each linked id can reach: one row (id, component_id) per id.

    Alternates two steps until nothing changes. In the first, each id's
    larger neighbours move to its smallest neighbour; in the second, its
    smaller ones do. Paths halve each time, so the number of steps grows with
    the logarithm of the longest one. A popular id costs one combined row per
    task and key, and its links are joined back by a join that Spark splits
    where it is skewed.
    """
    edges = checkpoint(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                       .where("u != v").distinct())
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").where("u != v").distinct())
        new = checkpoint(small)
        same = [d.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first() for d in (edges, new)]
        edges = new
        if same[0] == same[1]:
            break
    roots = edges.select(F.col("v").alias("id")).distinct()
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
            .union(roots.select("id", F.col("id").alias("component_id"))))
