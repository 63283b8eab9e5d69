"""Small steps on any file system that Spark reaches."""

from __future__ import annotations

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = resolve(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = resolve(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path``; empty when it is not a folder."""
    fs, p = resolve(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Give a file its final name, so that readers never see half of it."""
    fs, p = resolve(spark, path)
    if not fs.rename(p, resolve(spark, to)[1]):
        raise OSError(f"could not rename {path} to {to}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, replacing one of the same name."""
    fs, p = resolve(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = resolve(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
