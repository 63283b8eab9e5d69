"""Drops lines that an earlier document already holds, from levelled runs of line hashes.

The runs are tables of (hash, first document), bucketed and sorted by hash,
that together hold every line once. There are as many buckets as shuffle
partitions, so Spark joins a batch to them as they lie. A batch of documents reduces its lines to
one row per hash, is anti-joined with each run, bucket by bucket, and what is
left becomes a new run. ``fan_in`` runs of one level are merged into one of
the next, so a line is rewritten once per level and not once per batch.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailforge.operators.graphs import checkpoint
from retailforge.sources.lake import new_run_root

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


class LineRuns:
    """Sorted runs of line hashes in levels, as bucketed Parquet tables under one new folder."""

    def __init__(self, spark: SparkSession, fan_in: int = 3):
        self.spark, self.fan_in = spark, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.root = new_run_root(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.written: list[str] = []

    @property
    def runs(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def _write(self, df: DataFrame) -> str:
        name = f"line_run_{uuid4().hex}"
        (df.repartition(self.buckets, "h1", "h2").write.format("parquet").option("path", f"{self.root}/{name}")
         .bucketBy(self.buckets, "h1", "h2").sortBy("h1", "h2").saveAsTable(name))
        self.written.append(name)
        return name

    def add(self, batch: DataFrame) -> None:
        """Take in a batch of (h1, h2, id), whose ids are larger than those of the batches before."""
        firsts = batch.groupBy("h1", "h2").agg(F.min("id").alias("owner"))
        new = reduce(lambda df, run: df.join(self.spark.table(run), ["h1", "h2"], "left_anti"), self.runs, firsts)
        self.levels[0].append(self._write(new))
        for at, level in enumerate(self.levels):
            if len(level) >= self.fan_in:
                if at + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[at + 1].append(self._write(reduce(DataFrame.union, map(self.spark.table, level))))
                self.levels[at] = []

    def owners(self) -> DataFrame:
        """Every line hash with the smallest document that holds it."""
        return self.spark.read.schema("h1 bigint, h2 bigint, owner bigint").parquet(*(f"{self.root}/{name}" for name in self.runs))

    def unlist(self) -> None:
        """Take the runs out of the session's catalog when no batch will follow; their files stay."""
        for name in self.written:
            self.spark.sql(f"DROP TABLE {name}")
        self.written = []


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_chars: int = 10, batches: int = 4) -> DataFrame:
    """Keep each line of at least ``min_chars`` characters in its first document only.

    Lines end at line feeds and are compared without white space at their
    ends and with A-Z in lower case. Returns (id_column, n_lines, n_dropped,
    kept_text), one row per row of ``docs``. A NULL or empty text is one
    empty line; shorter lines and lines repeated only inside one document
    stay. A row without an id keeps all its lines and owns none; rows that
    share an id count as one document and should hold the same text. Other
    columns are not read.

    Documents are taken in ``batches`` of ascending ids. Hashes have 128 bits.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    lines = (texts.where("id is not null").select("id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .select("id", "at", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
             .select("id", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    lines = checkpoint(lines)
    cuts = lines.select(F.percentile_approx("id", [i / batches for i in range(1, batches)])).first()[0] or []
    runs = LineRuns(spark)
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        part = lines if low is None else lines.where(F.col("id") > low)
        runs.add((part if high is None else part.where(F.col("id") <= high)).select("h1", "h2", "id"))
    runs.unlist()
    dropped = (lines.join(runs.owners(), ["h1", "h2"]).where("owner < id")
               .groupBy("id").agg(F.array_sort(F.collect_set(F.col("at") + 1)).alias("dropped")))
    joined = texts.join(dropped, "id", "left")
    # What lies between one dropped line and the next is kept; so each line is touched once.
    rows = F.split("text", "\n")
    edges = F.concat(F.array(F.lit(0)), F.col("dropped"), F.array(F.size(rows) + 1))
    kept = joined.select("id", "text", "dropped", rows.alias("rows"), edges.alias("edges")).select(
        F.col("id").alias(id_column), F.size("rows").cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(F.transform(
            F.sequence(F.lit(1), F.size("edges") - 1),
            lambda i: F.slice("rows", F.get("edges", i - 1) + 1, F.get("edges", i) - F.get("edges", i - 1) - 1))),
            "\n")).alias("kept_text"))
    return kept
