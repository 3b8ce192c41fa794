"""Tables a job writes for itself and reads back.

A staged table cuts lineage: once its files are committed to the shared folder,
losing an executor costs nothing that came before them.  Folders made here are
removed when their Spark context stops, at the latest when the Python process
ends; a job can drop one earlier.  Nothing else is ever removed.
"""

from __future__ import annotations

import atexit
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from quarry.config import run_dir

_MADE: dict[str, SparkContext] = {}
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_WATCHED: set[str] = set()


def _remove(path: str) -> None:
    """Delete a folder made here, through Spark's file systems."""
    context = _MADE.pop(path)
    if context._jsc is not None:
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)


def _remove_before_stop(context: SparkContext) -> None:
    """Have the context remove what was staged with it before it stops."""
    if context.applicationId in _WATCHED:
        return
    _WATCHED.add(context.applicationId)
    stop = context.stop

    def remove_and_stop() -> None:
        remove_staged(context)
        stop()

    context.stop = remove_and_stop


def staging_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder, removed when the session stops."""
    path = run_dir(spark, name)
    _remove_before_stop(spark.sparkContext)
    _MADE[path] = spark.sparkContext
    return path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return it read back."""
    spark = df.sparkSession
    path = staging_folder(spark, name)
    df.write.parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[staged] = path
    return staged


def drop_staged(df: DataFrame) -> None:
    """Remove the files of a table that ``stage`` returned, once nothing reads it any more."""
    path = _FOLDERS.pop(df, None)
    if path in _MADE:
        _remove(path)


def remove_staged(context: SparkContext | None = None) -> None:
    """Delete every folder staged with ``context``, or with any."""
    for path in [p for p, made_by in _MADE.items() if context in (None, made_by)]:
        _remove(path)


atexit.register(remove_staged)
