"""Erasing visitors from the stored request table.

Days are replaced one at a time, and a stop in between must not lose the rows
that stay.  So these are written beside the table first (``kept``), then what is
erased from each day is recorded (``erased``).  From that moment a stopped
run is finished from those files by the next one; before it, the table is
as it was.  Both are emptied at the end, and neither ever holds an erased row.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.config import job_dir, path_exists
from quarry.plans.block_list import latest_label
from quarry.plans.log_jobs import PARTITIONED_SCHEMA, partitioned_load
from quarry.sources.tables import read_access_log, read_client_labels
from quarry.staging import stage

ERASED_SCHEMA = "event_date DATE, rows_erased BIGINT, clients_erased BIGINT"


def _on(days: list[datetime.date | None]) -> F.Column:
    """Whether a row belongs to one of some days, of which null may be one."""
    date = F.col("event_date")
    chosen = date.isin([d for d in days if d is not None])
    return F.coalesce(chosen, F.lit(None in days))


def _requests(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(PARTITIONED_SCHEMA).parquet(os.path.join(target, "requests"))


def forget_erasure(spark: SparkSession, target: str) -> None:
    """Empty the record of an erasure, then the rows kept for it."""
    for name, schema in (("erased", ERASED_SCHEMA), ("kept", PARTITIONED_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(os.path.join(target, name))


def finish_erasure(spark: SparkSession, target: str) -> DataFrame:
    """Replace the days of a recorded erasure by the rows kept of them; returns what was erased per day, if anything."""
    record = os.path.join(target, "erased")
    if not path_exists(spark, os.path.join(record, "_SUCCESS")):
        return spark.createDataFrame([], ERASED_SCHEMA)
    # One row per day.
    erased = spark.read.schema(ERASED_SCHEMA).parquet(record).collect()
    if erased:
        kept = spark.read.schema(PARTITIONED_SCHEMA).parquet(os.path.join(target, "kept"))
        table = os.path.join(target, "requests")
        writer = kept.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("event_date").parquet(table)
        left = {row["event_date"] for row in kept.select("event_date").distinct().collect()}
        for day in {row["event_date"] for row in erased} - left:
            folder = "__HIVE_DEFAULT_PARTITION__" if day is None else day
            kept.drop("event_date").limit(0).write.mode("overwrite").parquet(os.path.join(table, f"event_date={folder}"))
        forget_erasure(spark, target)
    return spark.createDataFrame(erased, ERASED_SCHEMA)


def erase_clients(clients: DataFrame, target: str) -> DataFrame:
    """Remove all requests of ``clients (ip)`` from ``target/requests``, a table by ``event_date``.

    Only days with such requests are written.  Returns for every day ``rows_before,
    rows_erased, clients_erased, rows_left``; after a stop, the rows that the stopped
    run erased are counted too.
    """
    spark = clients.sparkSession
    earlier = finish_erasure(spark, target)
    asked = stage(clients.where("ip IS NOT NULL").select("ip").distinct(), "clients-to-erase")
    requests = _requests(spark, target)
    found = requests.join(asked, "ip", "left_semi").groupBy("event_date")
    found = stage(found.agg(F.count("*").alias("rows_erased"), F.count_distinct("ip").alias("clients_erased")), "erased-requests")
    days = [row["event_date"] for row in found.select("event_date").collect()]
    if days:
        kept = requests.where(_on(days)).join(asked, "ip", "left_anti").select(*PARTITIONED_SCHEMA.names)
        kept.write.mode("overwrite").parquet(os.path.join(target, "kept"))
        found.coalesce(1).write.mode("overwrite").parquet(os.path.join(target, "erased"))
        finish_erasure(spark, target)

    left = _requests(spark, target).groupBy("event_date").agg(F.count("*").alias("rows_left"))
    none = F.lit(0).cast("long")
    erased = earlier.unionByName(found).withColumn("rows_left", none)
    counts = left.select("event_date", none.alias("rows_erased"), none.alias("clients_erased"), "rows_left").unionByName(erased)
    report = counts.groupBy("event_date").agg(*[F.sum(c).alias(c) for c in ("rows_erased", "clients_erased", "rows_left")])
    return report.select("event_date", (F.col("rows_erased") + F.col("rows_left")).alias("rows_before"), "rows_erased", "clients_erased", "rows_left")


def log_erasure_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the request table by day, erase all clients labelled as people from it, and report what was removed."""
    target = job_dir(spark, "log_erasure_job", root)
    # A fresh load has nothing to do with an erasure that an earlier run left unfinished.
    forget_erasure(spark, target)
    partitioned_load(read_access_log(spark, root), os.path.join(target, "requests"))
    people = read_client_labels(spark, root).groupBy("ip").agg(latest_label().alias("robot")).where("NOT robot")
    return erase_clients(people, target)
