"""Turns raw documents into training shards, one written stage after another.

Each stage takes (spark, docs, folder of Parquet tables) and returns a
DataFrame; ``run`` writes it and hands what it reads back to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailforge.llm import decontamination, minhash_dedup, quality, queries, sharding
from retailforge.sources.lake import new_run_root


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scored = quality.score_quality(docs, queries.quality_model(docs, folder))
    return scored.where(F.col("score") >= queries.LEAST_QUALITY).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    copies = minhash_dedup.group_near_copies(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(docs, benchmark)
    return found.where(~decontamination.is_contaminated(F.col("n_hit"), F.col("n_words"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The largest mix in which each domain has its target weight; no document comes twice."""
    return queries.mix_documents(docs, share=None, max_epochs=1).select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and their place in it."""
    return sharding.balance_shards(docs, size=queries.text_bytes(), group=F.coalesce("text", F.lit("")), order=F.col("doc_id"))


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is kept under the shared folder."""
    root = new_run_root(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for at, (name, stage) in enumerate(STAGES):
        path = f"{root}/{at}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
