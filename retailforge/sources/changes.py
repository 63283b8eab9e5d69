"""Copy-on-write changes to stored tables: only files that hold affected rows are written anew.

A changed table keeps its folder. Beside its files lies ``_changes/``, a log
with one small text per change that names the files no longer read and those
that take their place. Readers see a change as soon as its text is complete,
and files added to the folder later count as before. Replaced files stay until
a retention job removes them; :func:`replaced_files` lists them.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailforge.sources.files import list_files, read_text, rename, write_text

LOG = "_changes"


def _plain(path: str) -> str:
    """One spelling for a file's address: Spark writes ``file:/x`` here and ``file:///x`` there."""
    return re.sub(r"^(\w+):/(?!/)", r"\1:///", unquote(path))


def _changes(spark: SparkSession, path: str) -> list[dict]:
    """All complete changes of a table, oldest first."""
    names = [name for name in list_files(spark, f"{path}/{LOG}") if name.endswith(".json")]
    return [json.loads(read_text(spark, f"{path}/{LOG}/{name}")) for name in names]


def replaced_files(spark: SparkSession, path: str) -> list[str]:
    """Files of a table that a change has taken out and that no reader needs any more."""
    return sorted({name for change in _changes(spark, path) for name in change["replaced"]})


def changed_paths(spark: SparkSession, path: str, load: Callable[..., DataFrame]) -> list[str] | None:
    """The files that make up a table now, or None if it was never changed."""
    changes = _changes(spark, path)
    if not changes:
        return None
    gone = {name for change in changes for name in change["replaced"]}
    own = {_plain(name) for name in load(path).inputFiles()}
    return sorted((own | {name for change in changes for name in change["added"]}) - gone)


def rewrite_files(spark: SparkSession, path: str, rows: DataFrame, hit: str, change: Callable[[DataFrame], DataFrame],
                  load: Callable[..., DataFrame], save: Callable[[DataFrame, str], None]) -> int:
    """Apply ``change`` to the files of a table that hold rows whose column ``hit`` is true.

    ``rows`` are the table's current rows with that column. Returns how many
    rows were hit. A change that was cut off has no effect.
    """
    found = _files_of(rows.where(hit))
    if found:
        _exchange(spark, path, [*found], change(load([*found])), load, save)
    return sum(found.values())


def replace_keys(spark: SparkSession, path: str, table: DataFrame, rows: DataFrame, key: str,
                 load: Callable[..., DataFrame], save: Callable[[DataFrame, str], None]) -> int:
    """Put ``rows`` in place of those of ``table`` with the same keys, and add those with new keys.

    ``table`` is what ``path`` holds now. NULL is a key like any other. Returns
    how many rows were replaced. Only files that hold one of the keys are
    written anew, and all rows change at once; a call that was cut off has no
    effect.
    """
    keys = rows.select(F.col(key).alias("_key")).distinct()
    same = F.col(key).eqNullSafe(F.col("_key"))
    found = _files_of(table.select(key, "_metadata").join(keys, same, "left_semi"))
    if found:
        rows = load([*found]).join(keys, same, "left_anti").unionByName(rows)
    _exchange(spark, path, [*found], rows, load, save)
    return sum(found.values())


def _files_of(rows: DataFrame) -> dict[str, int]:
    """The files that hold the rows, with how many each has."""
    found = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n")).collect()
    return {_plain(row["file"]): row["n"] for row in found}


def _exchange(spark: SparkSession, path: str, files: list[str], rows: DataFrame,
              load: Callable[..., DataFrame], save: Callable[[DataFrame, str], None]) -> None:
    """Write ``rows``, and log that their files take the place of ``files``."""
    number = f"{len(_changes(spark, path)):08d}-{uuid.uuid4().hex[:8]}"
    folder = f"{path}/{LOG}/{number}"
    save(rows, folder)
    added = [_plain(name) for name in load(folder).inputFiles()]
    write_text(spark, f"{path}/{LOG}/{number}.part", json.dumps({"replaced": files, "added": added}))
    rename(spark, f"{path}/{LOG}/{number}.part", f"{path}/{LOG}/{number}.json")
