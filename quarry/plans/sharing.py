"""A copy of the request log that is fit for sharing: visitors can be counted, but not found out."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.config import job_dir
from quarry.functions import weblog as wl
from quarry.plans import access_log as al
from quarry.sources.tables import read_access_log

#: For published sample data; a real log needs a secret of its own.
SAMPLE_KEY = "sample log"
SHARED_SCHEMA = (
    "log_file STRING, line_no BIGINT, visitor STRING, timestamp TIMESTAMP, method STRING, path STRING, "
    "status INT, bytes BIGINT, referer_host STRING"
)


def pseudonym(value: Column, secret: Column) -> Column:
    """Keyed digest of a value, 128 bits in hexadecimal digits; null stays null.

    The secret goes into both an inner and an outer digest, so that no digest of a
    longer value follows from a known one.
    """
    inner = F.sha2(F.concat(secret, value), 256)
    return F.substring(F.sha2(F.concat(secret, inner), 256), 1, 32)


def share_export(lines: DataFrame, path: str, key: str) -> DataFrame:
    """Write the parsed log without addresses, user names, agents and query strings to ``path``, and read it back.

    Equal addresses get equal pseudonyms under one ``key``, in every run, and
    others under another key.  The key reaches the tasks as the result of a
    subquery, so neither the output nor a query plan or event log shows it.
    """
    spark = lines.sparkSession
    # Of fixed length, so that secret and value cannot be cut in two ways.
    secret = spark.createDataFrame([(hashlib.sha256(key.encode()).hexdigest(),)], "secret STRING").scalar()
    shared = al.parse(lines).select(
        "log_file", "line_no", pseudonym(F.col("ip"), secret).alias("visitor"), "timestamp", "method",
        wl.url_path(F.col("url")).alias("path"), "status", "bytes", wl.referer_host(F.col("referer")).alias("referer_host"),
    )
    shared.write.mode("overwrite").parquet(path)
    return spark.read.schema(SHARED_SCHEMA).parquet(path)


def log_share_export_job(spark: SparkSession, root: str, key: str = SAMPLE_KEY) -> DataFrame:
    """Store a copy of the log in which visitors have pseudonyms, and return it."""
    path = os.path.join(job_dir(spark, "log_share_export_job", root), "requests")
    return share_export(read_access_log(spark, root), path, key)
