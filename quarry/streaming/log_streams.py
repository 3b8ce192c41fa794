"""Structured Streaming over delivered log files.

The source is any stream of raw rows (``value, log_file, line_no,
arrived_at``): ``read_log_stream`` reads Parquet files a log shipper lands in
a folder, with the declared schema; ``read_text_stream`` reads raw text log
files.  Each ``run_*`` function takes that stream and an output folder.
Every query keeps its progress and state in a checkpoint folder, so running
it again (after a stop, a crash or new files) resumes exactly where the last
committed micro-batch ended:

* ``ingest``: parse and append to a Parquet table (file sink, exactly once).
* ``late_lines``: side output of rows that arrive over an hour after their stamp.
* ``dedup``: each (log_file, line_no) once, with its earliest delivery.
* ``status_counts``, ``hourly_windows``, ``error_windows``, ``rate_alerts``:
  running aggregates; late rows still update their window.
* ``watermark_windows``: hourly counts closed by a watermark; later rows are
  dropped.

Aggregates are written in update mode through ``foreachBatch``: each
micro-batch's changed rows go to a folder named by batch id (overwritten if
the batch is replayed), and ``read_*`` keeps each key's row from its latest
batch.  A run uses the ``availableNow`` trigger: it processes what has landed
and stops.

``dedup`` and ``rate_alerts`` remember a row for nearly every line.  Their state
lies in RocksDB on the executors' disks, so it may outgrow their memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.config import path_exists
from quarry.functions import logline
from quarry.functions import timeparts as tp
from quarry.functions import weblog as wl
from quarry.sources.tables import ACCESS_LOG_SCHEMA

# State on disk, with a bound on the memory that all its stores in an executor share.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "1000",
}

STREAM_COLUMNS = ["log_file", "line_no", "arrived_at", *logline.REQUEST_COLUMNS]

# Output schemas, used when a stream has not produced anything yet.
_SCHEMAS = {
    "requests": "log_file STRING, line_no BIGINT, arrived_at TIMESTAMP, ip STRING, timestamp TIMESTAMP, "
    "method STRING, url STRING, status INT, bytes BIGINT, referer STRING, user_agent STRING",
    "late_lines": "log_file STRING, line_no BIGINT, arrived_at TIMESTAMP, timestamp TIMESTAMP, lag_seconds DOUBLE",
    "dedup": "log_file STRING, line_no BIGINT, value STRING, arrived_at TIMESTAMP",
    "status_counts": "status INT, count BIGINT, batch_id BIGINT",
    "hourly_windows": "window_start TIMESTAMP, window_end TIMESTAMP, requests BIGINT, total_bytes BIGINT, "
    "batch_id BIGINT",
    "error_windows": "window_start TIMESTAMP, requests BIGINT, server_errors BIGINT, batch_id BIGINT",
    "rate_alerts": "ip STRING, window_start TIMESTAMP, requests BIGINT, batch_id BIGINT",
    "watermark_windows": "window_start TIMESTAMP, window_end TIMESTAMP, requests BIGINT, total_bytes BIGINT",
}


def _read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """An output folder read back; empty with its schema if nothing was written yet."""
    path = os.path.join(out_dir, name)
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], _SCHEMAS[name])


def _batch_size(files: int | None) -> dict[str, int]:
    """Source option for a bound on the files of one micro-batch, if one is wanted."""
    return {} if files is None else {"maxFilesPerTrigger": files}


def read_log_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw log rows from the landing folder as an unbounded stream (declared schema)."""
    return spark.readStream.schema(ACCESS_LOG_SCHEMA).options(**_batch_size(files_per_batch)).parquet(landing)


def read_text_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw log lines from text files landing in a folder, with the raw-row columns.

    ``log_file`` is the file the line came from, ``arrived_at`` the time of the
    micro-batch that read it; text files carry no line numbers, so
    ``line_no`` is null.
    """
    return (
        spark.readStream.options(**_batch_size(files_per_batch))
        .text(landing)
        .select(
            "value",
            F.col("_metadata.file_path").alias("log_file"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.current_timestamp().alias("arrived_at"),
        )
    )


def parsed_stream(raw: DataFrame) -> DataFrame:
    """A raw-row stream parsed permissively, origin and arrival kept."""
    return logline.parse_lines(raw, keep=("log_file", "line_no", "arrived_at"))


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_files(df: DataFrame, out_dir: str, name: str) -> None:
    query = (
        df.writeStream.format("parquet")
        .option("path", os.path.join(out_dir, name))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", name))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _await(query)


def _per_batch_folders(out_dir: str, name: str) -> Callable[[DataFrame, int], None]:
    table = os.path.join(out_dir, name)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))

    return write


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for queries started inside; a query keeps those it started with."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _update_batches(df: DataFrame, out_dir: str, name: str, settings: dict[str, str] | None = None) -> None:
    with _settings(df.sparkSession, settings or {}):
        query = (
            df.writeStream.foreachBatch(_per_batch_folders(out_dir, name))
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", name))
            .outputMode("update")
            .trigger(availableNow=True)
            .start()
        )
    _await(query)


def _latest_per_key(spark: SparkSession, out_dir: str, name: str, keys: list[str], values: list[str]):
    rows = _read_output(spark, out_dir, name)
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


# ---------------------------------------------------------------- ingest and side output


def run_ingest(raw: DataFrame, out_dir: str) -> None:
    """Append every parsed row to ``out_dir/requests``; exactly once across restarts."""
    _append_files(parsed_stream(raw).select(*STREAM_COLUMNS), out_dir, "requests")


def read_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested table (only files committed by the sink's log)."""
    return _read_output(spark, out_dir, "requests").select(*STREAM_COLUMNS)


def run_late_lines(raw: DataFrame, out_dir: str, max_lag_seconds: int = 3600) -> None:
    """Append rows stamped more than ``max_lag_seconds`` before their arrival to ``late_lines``."""
    parsed = parsed_stream(raw)
    lag = tp.seconds_between(F.col("arrived_at"), F.col("timestamp"))
    late = parsed.select(
        "log_file", "line_no", "arrived_at", "timestamp", lag.alias("lag_seconds")
    ).filter(F.col("lag_seconds") > max_lag_seconds)
    _append_files(late, out_dir, "late_lines")


def read_late_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_output(spark, out_dir, "late_lines").select(
        "log_file", "line_no", "arrived_at", "timestamp", "lag_seconds"
    )


# ---------------------------------------------------------------- deduplication


def _earliest(rows: DataFrame) -> DataFrame:
    """The earliest delivery of each (log_file, line_no)."""
    first = F.min(F.struct("arrived_at", "value")).alias("first")
    return rows.groupBy("log_file", "line_no").agg(first).select("log_file", "line_no", "first.value", "first.arrived_at")


def run_dedup(raw: DataFrame, out_dir: str) -> None:
    """Write each line when it is first seen, and again only if an earlier delivery of it turns up.

    The stream's state holds the earliest delivery of every line and the time of
    the micro-batch that brought it; a repeat leaves that time as it is, and so
    writes nothing.
    """
    seen = raw.withColumn("seen", F.current_timestamp())
    first = seen.groupBy("log_file", "line_no").agg(F.min(F.struct("arrived_at", "seen", "value")).alias("first"))
    new = first.where(F.col("first.seen") == F.current_timestamp()).select("log_file", "line_no", "first.value", "first.arrived_at")
    _update_batches(new, out_dir, "dedup", STATE_ON_DISK)


def read_dedup(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each line once, with its earliest delivery."""
    return _earliest(_read_output(spark, out_dir, "dedup"))


# ---------------------------------------------------------------- running aggregates


def run_status_counts(raw: DataFrame, out_dir: str) -> None:
    """Running request count per status code."""
    counts = parsed_stream(raw).groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    _update_batches(counts, out_dir, "status_counts")


def read_status_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest_per_key(spark, out_dir, "status_counts", ["status"], ["count"])


def run_hourly_windows(raw: DataFrame, out_dir: str) -> None:
    """Requests and bytes per event-time UTC hour; late rows still join their hour."""
    parsed = parsed_stream(raw).filter(F.col("timestamp").isNotNull())
    agg = parsed.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("total_bytes")
    )
    out = agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests", "total_bytes"
    )
    _update_batches(out, out_dir, "hourly_windows")


def read_hourly_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest_per_key(
        spark, out_dir, "hourly_windows", ["window_start"], ["window_end", "requests", "total_bytes"]
    ).select("window_start", "window_end", "requests", "total_bytes")


def run_error_windows(raw: DataFrame, out_dir: str) -> None:
    """Requests and server errors per five-minute event-time window."""
    parsed = parsed_stream(raw).filter(F.col("timestamp").isNotNull())
    agg = parsed.groupBy(F.window("timestamp", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(wl.is_server_error(F.col("status"))).alias("server_errors"),
    )
    _update_batches(
        agg.select(F.col("w.start").alias("window_start"), "requests", "server_errors"), out_dir, "error_windows"
    )


def read_error_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest_per_key(spark, out_dir, "error_windows", ["window_start"], ["requests", "server_errors"])


def run_rate_alerts(raw: DataFrame, out_dir: str, limit: int = 20) -> None:
    """Clients with at least ``limit`` requests in one UTC clock minute.

    The aggregate holds one count per (client, minute); only rows at or over
    the limit are written, and counts only grow, so once written a pair stays
    an alert.
    """
    parsed = parsed_stream(raw).filter(F.col("ip").isNotNull() & F.col("timestamp").isNotNull())
    agg = parsed.groupBy("ip", F.window("timestamp", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    alerts = agg.filter(F.col("requests") >= limit).select(
        "ip", F.col("w.start").alias("window_start"), "requests"
    )
    _update_batches(alerts, out_dir, "rate_alerts", STATE_ON_DISK)


def read_rate_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest_per_key(spark, out_dir, "rate_alerts", ["ip", "window_start"], ["requests"])


def run_watermark_windows(raw: DataFrame, out_dir: str, delay: str = "2 hours") -> None:
    """Hourly counts emitted once the watermark (latest stamp minus ``delay``) passes
    the window end; rows older than the watermark when they arrive are dropped."""
    parsed = parsed_stream(raw).filter(F.col("timestamp").isNotNull())
    agg = (
        parsed.withWatermark("timestamp", delay)
        .groupBy(F.window("timestamp", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("total_bytes"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "requests",
            "total_bytes",
        )
    )
    _append_files(agg, out_dir, "watermark_windows")


def read_watermark_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_output(spark, out_dir, "watermark_windows").select(
        "window_start", "window_end", "requests", "total_bytes"
    )
