"""Streaming queries run to the end in two stops, compared with batch answers."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_root
from quarry.functions import logline
from quarry.functions import timeparts as tp
from quarry.functions import weblog as wl
from quarry.plans import access_log as al
from quarry.plans import traffic
from quarry.sources.tables import read_access_log
from quarry.streaming import log_streams as ls

ROOT = data_root("sf0.001")
SLICES = 4


def _land(lines, landing, first, last):
    span = lines.agg(F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi")).first()
    step = (span["hi"] - span["lo"]) / SLICES
    for i in range(first, last):
        cond = F.lit(True)
        if i > 0:
            cond = cond & (F.col("arrived_at") >= F.lit(span["lo"] + step * i))
        if i < SLICES - 1:
            cond = cond & (F.col("arrived_at") < F.lit(span["lo"] + step * (i + 1)))
        lines.filter(cond).coalesce(1).write.parquet(os.path.join(landing, f"slice-{i:03d}"))


def _run_in_two_stops(spark, scratch_dir, run, **kwargs):
    lines = read_access_log(spark, ROOT)
    landing = os.path.join(scratch_dir, "landing")
    out = os.path.join(scratch_dir, "out")
    source = os.path.join(landing, "slice-*")
    _land(lines, landing, 0, SLICES // 2)
    run(ls.read_log_stream(spark, source), out, **kwargs)
    _land(lines, landing, SLICES // 2, SLICES)
    run(ls.read_log_stream(spark, source), out, **kwargs)
    return lines, out


def test_ingest_exactly_once(spark, scratch_dir):
    lines, out = _run_in_two_stops(spark, scratch_dir, ls.run_ingest)
    want = logline.parse_lines(lines, keep=("log_file", "line_no", "arrived_at"))
    assert_same_rows(ls.read_ingest(spark, out).collect(), want.collect())


def test_dedup_keeps_the_earliest_delivery_whatever_the_file_order(spark, scratch_dir):
    # Deliveries made up for the test; the earlier one lands second, after a restart.
    schema = "value string, log_file string, line_no long, arrived_at timestamp"
    early, late = (datetime.datetime(2024, 3, 10, hour, tzinfo=datetime.timezone.utc) for hour in (1, 2))
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    for stamps in ([(1, late), (2, early)], [(1, early), (2, late)]):
        rows = [("text", "web1", number, stamp) for number, stamp in stamps]
        spark.createDataFrame(rows, schema).repartition(2).write.mode("append").parquet(landing)
        ls.run_dedup(ls.read_log_stream(spark, landing), out)
    want = [("web1", 1, "text", early), ("web1", 2, "text", early)]
    assert_same_rows(ls.read_dedup(spark, out).collect(), want)


def test_a_repeat_in_a_later_batch_writes_nothing(spark, scratch_dir):
    # Deliveries made up for the test: line 1 comes again as a copy and later, line 2 is new.
    schema = "value string, log_file string, line_no long, arrived_at timestamp"
    one, two = (datetime.datetime(2024, 3, 10, hour, tzinfo=datetime.timezone.utc) for hour in (1, 2))
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    for rows in ([("a", "w", 1, one), ("a", "w", 1, one)], [("a", "w", 1, one), ("a", "w", 1, two)], [("a", "w", 1, two), ("b", "w", 2, two)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        ls.run_dedup(ls.read_log_stream(spark, landing), out)
    written = spark.read.parquet(os.path.join(out, "dedup")).select("line_no", "value", "arrived_at", "batch_id").collect()
    assert_same_rows(written, [(1, "a", one, 0), (2, "b", two, 2)])


def test_lines_seen_are_remembered_on_disk(spark, scratch_dir):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    _, out = _run_in_two_stops(spark, scratch_dir, ls.run_dedup)
    files = [f for _, _, found in os.walk(os.path.join(out, "_checkpoints", "dedup", "state")) for f in found]
    # A store on disk leaves archives, one in memory a log of changed rows.
    assert any(f.endswith(".zip") for f in files) and not any(f.endswith(".delta") for f in files)
    assert spark.conf.get(name) == before


def test_dedup_emits_each_line_once(spark, scratch_dir):
    lines, out = _run_in_two_stops(spark, scratch_dir, ls.run_dedup)
    want = al.lines_dedup(lines).select("log_file", "line_no", "value", "first_arrived_at")
    assert_same_rows(ls.read_dedup(spark, out).collect(), want.collect())


def test_status_counts(spark, scratch_dir):
    lines, out = _run_in_two_stops(spark, scratch_dir, ls.run_status_counts)
    assert_same_rows(ls.read_status_counts(spark, out).collect(), traffic.status_codes(al.parse(lines)).collect())


def test_hourly_windows_count_late_rows(spark, scratch_dir):
    lines, out = _run_in_two_stops(spark, scratch_dir, ls.run_hourly_windows)
    parsed = al.parse(lines).filter("timestamp is not null")
    hour = tp.utc_trunc_hour(F.col("timestamp"))
    want = parsed.groupBy(hour.alias("s")).agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").cast("bigint").alias("b"))
    want = want.select("s", F.col("s") + F.expr("INTERVAL 1 HOUR"), "n", "b")
    assert_same_rows(ls.read_hourly_windows(spark, out).collect(), want.collect())


def test_error_windows(spark, scratch_dir):
    lines, out = _run_in_two_stops(spark, scratch_dir, ls.run_error_windows)
    parsed = al.parse(lines).filter("timestamp is not null")
    want = parsed.groupBy(tp.utc_trunc(F.col("timestamp"), 300).alias("w")).agg(
        F.count(F.lit(1)), F.count_if(wl.is_server_error(F.col("status")))
    )
    assert_same_rows(ls.read_error_windows(spark, out).collect(), want.collect())


def test_rate_alerts(spark, scratch_dir):
    lines, out = _run_in_two_stops(spark, scratch_dir, ls.run_rate_alerts, limit=3)
    parsed = al.parse(lines).filter("ip is not null and timestamp is not null")
    want = (
        parsed.groupBy("ip", tp.utc_trunc_minute(F.col("timestamp")).alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n >= 3")
    )
    got = ls.read_rate_alerts(spark, out)
    assert got.count() > 0
    assert_same_rows(got.collect(), want.collect())


def test_late_lines_side_output(spark, scratch_dir):
    lines, out = _run_in_two_stops(spark, scratch_dir, ls.run_late_lines)
    staged = lines.select(
        "log_file", "line_no", "arrived_at", logline.log_timestamp(F.col("value")).alias("timestamp")
    ).withColumn("lag", tp.seconds_between(F.col("arrived_at"), F.col("timestamp")))
    want = staged.filter("lag > 3600")
    assert_same_rows(ls.read_late_lines(spark, out).collect(), want.collect())


@pytest.mark.parametrize("delay", ["2 hours"])
def test_watermark_windows_never_overcount(spark, scratch_dir, delay):
    lines, out = _run_in_two_stops(spark, scratch_dir, ls.run_watermark_windows, delay=delay)
    parsed = al.parse(lines).filter("timestamp is not null")
    exact = {
        r["s"]: r["n"]
        for r in parsed.groupBy(tp.utc_trunc_hour(F.col("timestamp")).alias("s")).count().withColumnRenamed("count", "n").collect()
    }
    got = ls.read_watermark_windows(spark, out).collect()
    assert got, "closed windows are emitted"
    for r in got:
        assert 0 < r["requests"] <= exact[r["window_start"]]


def test_text_files_stream_through_the_parser(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "text")
    os.makedirs(landing)
    # Made-up log lines written as a text file in the landing folder.
    with open(os.path.join(landing, "a.log"), "w") as fh:
        fh.write('192.0.2.1 - - [05/Mar/2024:01:10:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "UA/1"\n')
        fh.write("junk line\n")
    stream = logline.parse_lines(ls.read_text_stream(spark, landing), keep=("log_file", "line_no", "arrived_at"))
    out = os.path.join(scratch_dir, "out")
    query = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = spark.read.parquet(out).orderBy("ip").collect()
    assert [r["url"] for r in rows] == ["/a", None]
    assert all(r["log_file"].endswith("a.log") and r["arrived_at"] is not None for r in rows)


def test_reading_before_any_output_gives_empty_tables(spark, scratch_dir):
    out = os.path.join(scratch_dir, "nothing_yet")
    for read in (ls.read_ingest, ls.read_dedup, ls.read_status_counts, ls.read_hourly_windows,
                 ls.read_error_windows, ls.read_rate_alerts, ls.read_late_lines, ls.read_watermark_windows):
        assert read(spark, out).count() == 0
