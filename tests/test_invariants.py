"""Results do not depend on session settings; counts add up."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, data_root
from quarry.plans import access_log as al
from quarry.plans import tracks, traffic

ROOT = data_root("odd")

ZONE_FREE = [
    traffic.log_hourly_traffic,
    traffic.log_hourly_traffic_tz,
    traffic.log_weekday_hour_heatmap,
    traffic.log_daily_traffic,
    traffic.log_top_urls_daily,
]


@pytest.mark.parametrize("query", ZONE_FREE, ids=lambda q: q.__name__)
def test_independent_of_session_time_zone(spark, query):
    utc = query(spark, ROOT).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        other = query(spark, ROOT).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(other, utc)


def test_independent_of_shuffle_partitions(spark):
    before = traffic.log_top_ips(spark, ROOT).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = traffic.log_top_ips(spark, ROOT).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(after, before, ordered=True)


def test_counts_sum_to_rows(spark):
    total = al.read_access_log(spark, ROOT).count()
    for query, col in (
        (traffic.log_methods, "count"),
        (traffic.log_status_codes, "count"),
        (traffic.log_hourly_traffic, "requests"),
    ):
        assert sum(r[col] for r in query(spark, ROOT).collect()) == total
    counts = al.log_row_count(spark, ROOT).first()
    assert counts["valid_rows"] + counts["rejected_rows"] == counts["total_rows"] == total


@pytest.mark.parametrize(
    "query",
    [traffic.log_top_ips, traffic.log_status_codes, al.log_parse, tracks.tracks_clean, tracks.tracks_yearly_trends],
    ids=lambda q: q.__name__,
)
def test_independent_of_ansi_mode(spark, query):
    strict = query(spark, ROOT).collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        lenient = query(spark, ROOT).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert_same_rows(lenient, strict)
