"""Reading the access log: permissive parse, strict ingest, rejects, counts,
and delivery bookkeeping (repeated deliveries, arrival lag, per-file audit).

Query functions take ``(spark, root)`` where ``root`` holds the tables as
``<root>/<name>.parquet``; the ``DataFrame -> DataFrame`` cores beside them
work on any source of log rows with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import logline
from quarry.functions.timeparts import seconds_between, utc_date
from quarry.sources.tables import read_access_log

PARSED_COLUMNS = ["log_file", "line_no", *logline.REQUEST_COLUMNS]
REJECT_COLUMNS = ["log_file", "line_no", "arrived_at", "value"]


# ---------------------------------------------------------------- cores


def parse(lines: DataFrame) -> DataFrame:
    """Every line as one row of the eight request fields plus its origin."""
    return logline.parse_lines(lines, keep=("log_file", "line_no"))


def mark_valid(lines: DataFrame) -> DataFrame:
    """Raw rows plus a boolean ``valid`` for the strict whole-line rule."""
    return lines.withColumn("valid", logline.strict_valid(F.col("value")))


def strict(lines: DataFrame) -> DataFrame:
    """Only the strictly valid lines, with the same fields the permissive parse gives."""
    valid = lines.filter(logline.strict_valid(F.col("value")))
    return parse(valid)


def rejects(lines: DataFrame) -> DataFrame:
    """Lines that fail the strict rule, carried unchanged."""
    return lines.filter(~logline.strict_valid(F.col("value"))).select(*REJECT_COLUMNS)


def reject_reasons(lines: DataFrame) -> DataFrame:
    """Rejected lines by the first part that breaks the strict rule, with the number
    of files they come from and the latest arrival.

    Only rejected lines, a small part of a sound log, are read a second time.
    """
    broken = lines.filter(~logline.strict_valid(F.col("value"))).select(
        logline.reject_reason(F.col("value")).alias("reason"), "log_file", "arrived_at"
    )
    return broken.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("log_file").alias("log_files"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def row_counts(lines: DataFrame) -> DataFrame:
    """total_rows, valid_rows, rejected_rows and distinct (log_file, line_no) pairs.

    One pass: rows are pre-aggregated per (log_file, line_no) in each task,
    so the shuffle carries one small row per line, not the line text.
    """
    per_line = lines.groupBy("log_file", "line_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(logline.strict_valid(F.col("value"))).alias("valid"),
    )
    total = F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint")
    valid = F.coalesce(F.sum("valid"), F.lit(0)).cast("bigint")
    return per_line.agg(
        total.alias("total_rows"),
        valid.alias("valid_rows"),
        (total - valid).alias("rejected_rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
    )


def lines_dedup(lines: DataFrame) -> DataFrame:
    """One row per (log_file, line_no): the text of its earliest delivery, that
    arrival time, and how many times it was delivered."""
    return lines.groupBy("log_file", "line_no").agg(
        F.min_by("value", "arrived_at").alias("value"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Per log file: lines delivered twice or more, extra rows, and exact copies.

    Rows equal in (log_file, line_no, arrived_at) are copies of one delivery,
    so exact copies are counted on those three columns and the line text is
    never shuffled.  Each stage is a plain partial/final aggregate.
    """
    per_row = lines.groupBy("log_file", "line_no", "arrived_at").agg(F.count(F.lit(1)).alias("n"))
    per_line = per_row.groupBy("log_file", "line_no").agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("copies")
    )
    repeated = per_line.filter(F.col("rows") >= 2)
    return repeated.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("repeated_lines"),
        F.sum(F.col("rows") - 1).cast("bigint").alias("extra_rows"),
        F.sum("copies").cast("bigint").alias("exact_copies"),
    )


def arrival_lag(lines: DataFrame) -> DataFrame:
    """Per log file: rows, stamped rows, late (> 1 h) and early rows, worst lag."""
    ts = logline.log_timestamp(F.col("value"))
    staged = lines.select("log_file", seconds_between(F.col("arrived_at"), ts).alias("lag"))
    return staged.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("lag").alias("stamped_rows"),
        F.count_if(F.col("lag") > 3600).alias("late_rows"),
        F.count_if(F.col("lag") < 0).alias("early_rows"),
        F.max("lag").alias("max_lag_seconds"),
    )


def ingest_audit(lines: DataFrame) -> DataFrame:
    """Per log file: rows, distinct lines, valid / rejected rows, line and arrival range."""
    staged = lines.select(
        "log_file", "line_no", "arrived_at", logline.strict_valid(F.col("value")).alias("valid")
    )
    per_line = staged.groupBy("log_file", "line_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("valid").alias("valid_rows"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return per_line.groupBy("log_file").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("line_no").alias("distinct_lines"),
        F.sum("valid_rows").cast("bigint").alias("valid_rows"),
        (F.sum("rows") - F.sum("valid_rows")).cast("bigint").alias("rejected_rows"),
        F.max("line_no").alias("max_line_no"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )


def server_load(lines: DataFrame) -> DataFrame:
    """Per web server (log_file up to its last ``/``) and UTC arrival day: rows,
    distinct lines and strictly valid rows."""
    staged = lines.select(
        F.regexp_extract("log_file", r"^(.*)/[^/]*$", 1).alias("server"),
        utc_date(F.col("arrived_at")).alias("day"),
        "log_file",
        "line_no",
        logline.strict_valid(F.col("value")).alias("valid"),
    )
    per_line = staged.groupBy("server", "day", "log_file", "line_no").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("valid").alias("valid_rows")
    )
    return per_line.groupBy("server", "day").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("valid_rows").cast("bigint").alias("valid_rows"),
    )


# ---------------------------------------------------------------- queries


def parsed_requests(spark: SparkSession, root: str) -> DataFrame:
    """The access log parsed permissively (log_file, line_no and eight fields)."""
    return parse(read_access_log(spark, root))


def log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Permissive parse of every delivered line, repeated rows kept."""
    return parsed_requests(spark, root)


def log_parse_strict(spark: SparkSession, root: str) -> DataFrame:
    """Only lines matching the whole log format with a real timestamp."""
    return strict(read_access_log(spark, root))


def log_row_count(spark: SparkSession, root: str) -> DataFrame:
    """One row of totals: all delivered rows, strictly valid, rejected, and distinct source lines."""
    return row_counts(read_access_log(spark, root))


def log_reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why lines fail the strict rule: rejected lines per first broken part."""
    return reject_reasons(read_access_log(spark, root))


def log_lines_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per source line with first arrival and delivery count."""
    return lines_dedup(read_access_log(spark, root))


def log_duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per log file, how many lines the shipper sent more than once."""
    return duplicate_deliveries(read_access_log(spark, root))


def log_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per log file, how late lines reach the collector."""
    return arrival_lag(read_access_log(spark, root))


def log_ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: rows, distinct lines, valid and rejected rows, line and arrival range."""
    return ingest_audit(read_access_log(spark, root))


def log_server_load(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered per web server and arrival day."""
    return server_load(read_access_log(spark, root))
