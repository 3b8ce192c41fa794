"""A stored daily traffic table that is kept current as deliveries of log lines arrive.

A delivery is all rows that arrived on one UTC date.  The target folder holds,
delivery by delivery, the lines it brought first (``lines``) and what they add to
each day, client by client (``added``), so that distinct clients stay exact when
late lines correct a day.  The daily table itself (``daily``) has one folder per
day, and a delivery rewrites only the days that it adds lines to.

What a delivery writes follows from the log and from earlier deliveries alone,
and replaces what it wrote before.  It counts once it is recorded (``loaded``), so
a run that was stopped or is repeated ends up with the same tables.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.config import path_exists
from quarry.functions import logline
from quarry.functions.timeparts import utc_date
from quarry.functions.weblog import is_server_error
from quarry.sources.tables import read_access_log
from quarry.staging import staging_folder

KEY = ["log_file", "line_no"]
SUMS = ["requests", "total_bytes", "server_errors"]
SCHEMAS = {
    "lines": "log_file STRING, line_no BIGINT, event_day DATE, ip STRING, bytes BIGINT, failed BOOLEAN, delivery DATE",
    "added": "ip STRING, requests BIGINT, total_bytes BIGINT, server_errors BIGINT, delivery DATE, event_day DATE",
    "daily": "requests BIGINT, total_bytes BIGINT, distinct_clients BIGINT, server_errors BIGINT, first_loaded DATE, "
    "last_loaded DATE, loads BIGINT, event_day DATE",
    "loaded": "rows BIGINT, delivery DATE",
}


def _read(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the target, empty while nothing has been written to it."""
    path = os.path.join(target, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], SCHEMAS[name])


def _write(rows: DataFrame, target: str, name: str, delivery: datetime.date, by: tuple[str, ...] = ()) -> None:
    """Replace what a table holds of one delivery."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by)
    writer.parquet(os.path.join(target, name, f"delivery={delivery}"))


def first_lines(lines: DataFrame, delivery: datetime.date, earlier: DataFrame) -> DataFrame:
    """The lines that first arrived on a UTC date, each with its earliest value; ``earlier`` has the keys known before.

    Lines are parsed before the shuffle, which then carries five small columns in
    place of the text.
    """
    start = int(datetime.datetime.combine(delivery, datetime.time(), datetime.timezone.utc).timestamp())
    arrived = lines.where(
        (F.col("arrived_at") >= F.timestamp_seconds(F.lit(start))) & (F.col("arrived_at") < F.timestamp_seconds(F.lit(start + 86_400)))
    )
    parsed = logline.parse_lines(arrived, keep=(*KEY, "arrived_at")).select(
        *KEY, "arrived_at",
        F.struct(utc_date(F.col("timestamp")).alias("event_day"), "ip", "bytes", is_server_error(F.col("status")).alias("failed")).alias("line"),
    )
    return parsed.groupBy(*KEY).agg(F.min_by("line", "arrived_at").alias("line")).join(earlier, KEY, "left_anti").select(*KEY, "line.*")


def load_delivery(lines: DataFrame, target: str, delivery: datetime.date) -> None:
    """Add the lines that first arrived on one UTC date, then correct the days they belong to.

    All earlier deliveries must be loaded.  Loading one again changes nothing.
    """
    spark = lines.sparkSession
    earlier = _read(spark, target, "lines").where(F.col("delivery") < F.lit(delivery)).select(*KEY)
    _write(first_lines(lines, delivery, earlier), target, "lines", delivery)

    own = F.col("delivery") == F.lit(delivery)
    added = _read(spark, target, "lines").where(own).groupBy("event_day", "ip").agg(
        F.count("*").alias("requests"), F.sum("bytes").alias("total_bytes"), F.count_if("failed").alias("server_errors")
    )
    _write(added.hint("rebalance", "event_day"), target, "added", delivery, by=("event_day",))

    # Both lists have one entry per day.
    days = [r["event_day"] for r in _read(spark, target, "added").where(own).select("event_day").distinct().collect()]
    counted = [r["delivery"] for r in _read(spark, target, "loaded").select("delivery").distinct().collect()]
    corrected = F.col("event_day").isin([d for d in days if d is not None])
    if None in days:
        corrected = corrected | F.col("event_day").isNull()
    known = _read(spark, target, "added").where(F.col("delivery").isin([*counted, delivery]) & corrected)
    daily = known.groupBy("event_day").agg(
        *[F.sum(c).alias(c) for c in SUMS], F.count_distinct("ip").alias("distinct_clients"),
        F.min("delivery").alias("first_loaded"), F.max("delivery").alias("last_loaded"), F.count_distinct("delivery").alias("loads"),
    )
    writer = daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_day")
    writer.parquet(os.path.join(target, "daily"))
    _write(spark.createDataFrame([(len(days),)], "rows BIGINT").coalesce(1), target, "loaded", delivery)


def update_rollup(lines: DataFrame, target: str) -> DataFrame:
    """Load all deliveries of ``lines`` that are due, in order of date, and return the daily table.

    The last one recorded is loaded again, as more of it may have arrived since.
    """
    spark = lines.sparkSession
    recorded = _read(spark, target, "loaded").agg(F.max("delivery")).first()[0]
    dates = [r[0] for r in lines.select(utc_date(F.col("arrived_at"))).distinct().collect()]
    for delivery in sorted(d for d in dates if recorded is None or d >= recorded):
        load_delivery(lines, target, delivery)
    return read_rollup(spark, target)


def read_rollup(spark: SparkSession, target: str) -> DataFrame:
    """The daily table: one row per UTC date of requests, and one for lines without a readable time."""
    return _read(spark, target, "daily").select(
        "event_day", "requests", "total_bytes", "distinct_clients", "server_errors", "first_loaded", "last_loaded", "loads"
    )


def log_daily_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the log delivery by delivery into a fresh daily traffic table, and return it."""
    return update_rollup(read_access_log(spark, root), staging_folder(spark, "daily-rollup"))
