"""A SparkSession configured for the retail jobs."""

from __future__ import annotations

import shutil
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession


def build_session(app_name: str = "retailforge", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Get or create a session with adaptive execution on and the UI off.

    ``master`` and ``shuffle_partitions`` are left to the cluster when not
    given. Adaptive execution re-plans joins with measured sizes (broadcast
    below ``spark.sql.autoBroadcastJoinThreshold``, sort-merge above), splits
    skewed join partitions and coalesces small shuffle partitions toward
    128 MB each.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def send_library(spark: SparkSession) -> None:
    """Send this package to the executors, where it is not installed on them."""
    package = Path(__file__).resolve().parent
    archive = shutil.make_archive(f"{SparkFiles.getRootDirectory()}/code/retailforge", "zip", package.parent, package.name)
    spark.sparkContext.addPyFile(archive)
