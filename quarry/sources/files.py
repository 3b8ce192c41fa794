"""Text and CSV sources and sinks.

* ``read_log_text``: raw log files, one row per line, with the file they came
  from.  Text files carry no row index, so ``line_no`` is null there; use the
  Parquet log table when line identity matters.
* ``read_csv`` / ``write_csv``: RFC 4180 style CSV with a header, ``"`` as
  both quote and escape (a doubled quote inside a quoted field), nothing
  trimmed, UTF-8, null as an empty unquoted field.
* ``export_reports``: one CSV folder per report, overwritten on every run.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}

_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "emptyValue": '""',
}


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines from text files: ``value, log_file, line_no``.

    The schema is the fixed single ``value`` column of the text source; the
    origin file comes from the scan's file metadata.
    """
    return spark.read.text(path).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("log_file"),
        F.lit(None).cast(T.LongType()).alias("line_no"),
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header.

    Without a schema every column is read as text (no inference pass); give a
    schema to read typed columns.  ``multiLine`` keeps quoted line breaks
    inside one record; parallelism then comes from the number of files, which
    ``write_csv`` keeps at one per writing task.
    """
    reader = spark.read.options(**_CSV_READ)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder with a header, replacing what was there.

    ``single_file`` funnels the rows through one task; use it only for small
    reports.  Large tables keep one file per task.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def report_folder_name(prefix: str, title: str) -> str:
    """``prefix`` + title lower-cased with spaces as underscores."""
    return prefix + title.lower().replace(" ", "_")


def export_reports(
    reports: Mapping[str, DataFrame], root: str, prefix: str = "", single_file: bool = True
) -> dict[str, str]:
    """Write each report to ``root/<prefix><title as folder name>``.

    Titles that are empty, contain a path separator or collide after the name
    mapping are refused before anything is written.  The writes are
    independent Spark jobs and are submitted together.  Returns title ->
    folder.
    """
    folders: dict[str, str] = {}
    seen: dict[str, str] = {}
    for title in reports:
        name = report_folder_name(prefix, title)
        if not title.strip() or re.search(r"[/\\]", title) or name in (".", ".."):
            raise ValueError(f"report title {title!r} cannot name a folder")
        if name in seen:
            raise ValueError(f"report titles {seen[name]!r} and {title!r} map to the same folder {name!r}")
        seen[name] = title
        folders[title] = os.path.join(root, name)
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(reports)))) as pool:
        futures = [
            pool.submit(write_csv, df, folders[title], single_file) for title, df in reports.items()
        ]
        for f in futures:
            f.result()
    return folders
