"""Zone storage on any Hadoop-compatible file system.

Layout under a root folder:

* ``raw/<table>.parquet`` -- the raw zone, appended to by ingestion;
* ``silver/<table>/version-<stamp>-<id>/`` and ``gold/...`` -- each publish
  writes a complete new version folder; Spark's commit protocol adds
  ``_SUCCESS`` only once every task's files are in place. A version may also
  be the output folder of a stream, which goes on appending to it.

Readers take the newest version that has ``_SUCCESS`` or a stream's commit
log, so a publish replaces a table's rows atomically, a write stopped half
way is never seen, and nothing is ever deleted. Single rows are changed through
:mod:`retailforge.sources.changes`. Old versions stay for time travel or a retention
job the operator runs. The root should be a shared folder every executor
reaches, such as the one the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql.types import StructType

from retailforge.sources.changes import changed_paths, replace_keys
from retailforge.sources.files import list_dirs, path_exists, resolve
from retailforge.sources.schemas import RAW, ZONES, TableDef

SUCCESS = "_SUCCESS"
STREAM_LOG = "_spark_metadata"
VERSION_PREFIX = "version-"


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a batch job finished ``folder``, or a stream has committed rows to it."""
    if path_exists(spark, f"{folder}/{SUCCESS}"):
        return True
    fs, log = resolve(spark, f"{folder}/{STREAM_LOG}")
    return fs.exists(log) and any(not s.getPath().getName().startswith(".") for s in fs.listStatus(log))


def default_root(spark: SparkSession, name: str = "retailforge-lake") -> str:
    """A folder under the session's shared checkpoint folder.

    The cluster names that folder in ``spark.checkpoint.dir``. If the session
    has none, a local session (a laptop or a test) gets a new temporary
    folder; any other session is refused, since a machine-local folder is
    not shared by executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder, or pass a lake root")
        import tempfile

        base = tempfile.mkdtemp(prefix="retailforge-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/{name}"


def new_run_root(spark: SparkSession, name: str = "retailforge-lake") -> str:
    """A fresh lake root for one run, so runs never share or replace each other's files."""
    return f"{default_root(spark, name)}/run-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:10]}"


def read_table(spark: SparkSession, folder: str, name: str, file_format: str = "parquet",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.<file_format>``, in any format that Spark reads."""
    return load_table(spark, f"{folder.rstrip('/')}/{name}.{file_format}", file_format, options)


def load_table(spark: SparkSession, path: str, file_format: str = "parquet", options: Mapping[str, str] | None = None,
               schema: StructType | None = None) -> DataFrame:
    """The rows of one table folder, with the changes made to its files since they were written."""
    def load(paths: str | list[str]) -> DataFrame:
        reader = spark.read.format(file_format).options(**(options or {}))
        return (reader.schema(schema) if schema else reader).load(paths)

    files = changed_paths(spark, path, load)
    if files is None:
        return load(path)
    return load(files) if files else load(path).limit(0)


def stream_files(spark: SparkSession, folder: str, schema: StructType, file_format: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of ``folder`` as a stream, oldest first, however old they are."""
    # By default Spark skips files a week older than the newest one it has seen.
    reader = spark.readStream.format(file_format).schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


class Lake:
    """The raw, silver and gold zones under one root folder.

    ``file_format`` and ``options`` say how its tables are written and read.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet",
                 options: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.file_format = file_format
        self.options = dict(options or {})

    # raw zone --------------------------------------------------------------
    @property
    def raw_dir(self) -> str:
        return f"{self.root}/{RAW}"

    def raw_path(self, name: str) -> str:
        return f"{self.raw_dir}/{name}.{self.file_format}"

    def append_raw(self, df: DataFrame, name: str) -> None:
        """Append rows to a raw table; a second load of the same file doubles it."""
        df.write.format(self.file_format).options(**self.options).mode("append").save(self.raw_path(name))

    def read_raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.raw_dir, name, self.file_format, self.options)

    # silver and gold -------------------------------------------------------
    def table_dir(self, zone: str, name: str) -> str:
        return f"{self.root}/{zone}/{name}"

    def current(self, zone: str, name: str) -> str | None:
        """The newest committed version of a table."""
        base = self.table_dir(zone, name)
        found = sorted((v for v in list_dirs(self.spark, base) if v.startswith(VERSION_PREFIX)), reverse=True)
        return next((f"{base}/{v}" for v in found if is_committed(self.spark, f"{base}/{v}")), None)

    def new_version(self, table: TableDef) -> str:
        """A folder for the next version of ``table``.

        Versions are numbered from the last committed one, so no clock decides which is newest.
        """
        last = self.current(table.zone, table.name)
        number = int(last.rsplit("/", 1)[1].removeprefix(VERSION_PREFIX).split("-")[0]) + 1 if last else 1
        return f"{self.table_dir(table.zone, table.name)}/{VERSION_PREFIX}{number:020d}-{uuid.uuid4().hex[:8]}"

    def publish(self, df: DataFrame, table: TableDef) -> str:
        """Write ``df`` as a new complete version of ``table`` and return its folder."""
        path = self.new_version(table)
        df.write.format(self.file_format).options(**self.options).mode("errorifexists").save(path)
        return path

    def replace_rows(self, rows: DataFrame, table: TableDef, key: str) -> int:
        """Put ``rows`` in place of the current ones with the same keys, and add the others.

        Returns how many rows were replaced. The version stays, and so do its
        files without such keys.
        """
        path = self.current(table.zone, table.name)
        if path is None:
            raise FileNotFoundError(f"{table.zone}.{table.name} has no committed version under {self.root}")
        reader = self.spark.read.format(self.file_format).options(**self.options).schema(table.schema)
        return replace_keys(self.spark, path, self.read_version(path, table), rows, key, reader.load,
                            lambda df, to: df.write.format(self.file_format).options(**self.options).save(to))

    def read_version(self, path: str, table: TableDef) -> DataFrame:
        """The rows of one version; a stream may have committed it without any."""
        return load_table(self.spark, path, self.file_format, self.options, table.schema)

    def read(self, zone: str, name: str) -> DataFrame:
        path = self.current(zone, name)
        if path is None:
            raise FileNotFoundError(f"{zone}.{name} has no committed version under {self.root}")
        return self.read_version(path, ZONES[zone][name])
