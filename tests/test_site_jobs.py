"""Caches, the merged log, the block list, erasure and order sources against plain loops over the same rows."""

from __future__ import annotations

import glob
import os
from collections import Counter, OrderedDict, defaultdict
from ipaddress import ip_network

import numpy as np
import pytest

from quarry.config import job_dir
from quarry.functions import weblog as wl
from quarry.operators.recency import reuse_distances
from quarry.plans import access_log as al
from quarry.plans import block_list, caching, erasure, visits
from quarry.sources.tables import read_access_log, read_client_labels
from pyspark.sql import functions as F
from table_checks import assert_same_rows, data_root

TABLES = ["sf0.001", "odd"]


def first_lines(spark, root):
    """Every line once, as first delivered, parsed."""
    return al.parse(al.lines_dedup(read_access_log(spark, root)))


def nulls_first(*values):
    return tuple((v is not None, v) for v in values)


@pytest.mark.parametrize("length, kinds", [(0, 1), (1, 1), (64, 1), (500, 20), (777, 300)])
def test_reuse_distances(length, kinds):
    items = np.random.default_rng(length).integers(0, kinds, length)
    wanted = []
    for i, item in enumerate(items):
        before = [j for j in range(i) if items[j] == item]
        wanted.append(len(set(items[before[-1] + 1 : i])) if before else -1)
    assert reuse_distances(items).tolist() == wanted


@pytest.mark.parametrize("table", TABLES)
@pytest.mark.parametrize("block", [caching.BLOCK_REQUESTS, 40])
def test_cache_savings_equal_a_simulated_cache(spark, table, block):
    sizes = (1, 5, 30, 200)
    lines = [r for r in first_lines(spark, data_root(table)).collect() if (r["method"], r["status"]) == ("GET", 200)]
    lines = [r for r in lines if r["url"] is not None and r["timestamp"] is not None]
    lines.sort(key=lambda r: (r["timestamp"], r["log_file"], r["line_no"]))
    wanted = []
    for size in (*sizes, None):
        cache, hits, saved = OrderedDict(), 0, 0
        for r in lines:
            if r["url"] in cache:
                hits, saved = hits + 1, saved + (r["bytes"] or 0)
            cache[r["url"]] = True
            cache.move_to_end(r["url"])
            if size is not None and len(cache) > size:
                cache.popitem(last=False)
        wanted.append((size, len(lines), hits, hits / len(lines), saved))
    found = caching.cache_savings(read_access_log(spark, data_root(table)), sizes, block)
    assert_same_rows(found.collect(), wanted)


def test_a_cache_without_requests_saves_nothing(spark):
    empty = read_access_log(spark, data_root("odd")).limit(0)
    assert_same_rows(caching.cache_savings(empty, (3,)).collect(), [(3, 0, 0, None, 0), (None, 0, 0, None, 0)])


def test_an_order_counts_arrivals_of_earlier_visits_and_none_after_it(spark):
    """Made-up requests: an arrival in an earlier visit, two at once, one after the order, and a buyer who came directly."""
    rows = [
        ("1", "2024-03-04 10:00:00", "/", "https://B.example/x"), ("1", "2024-03-04 10:00:00", "/", "https://a.example/"),
        ("1", "2024-03-04 15:00:00", "/checkout?x=1", None), ("1", "2024-03-04 15:00:01", "/", "https://late.example/"),
        ("1", "2024-03-04 15:00:02", "/checkout", None), ("2", "2024-03-04 10:00:00", "/checkout", "https://shop.example.com/cart"),
        ("3", "2024-03-04 10:00:00", "/checkout", "https://b.example/"),
    ]
    requests = spark.createDataFrame(rows, "ip string, timestamp string, url string, referer string")
    requests = requests.select("ip", F.to_timestamp("timestamp").alias("timestamp"), "url", "referer", F.lit(200).alias("status"))
    wanted = [("a.example", 1, 1, 1), ("b.example", 2, 1, 1), ("late.example", 1, 0, 0), (None, 0, 1, 1)]
    assert_same_rows(visits.order_sources(requests.unionAll(requests)).collect(), wanted)


@pytest.mark.parametrize("table", TABLES)
def test_blocked_networks_hold_all_robots_and_nobody_else(spark, table):
    root = data_root(table)
    number = wl.ipv4_number(F.col("ip")).alias("n")
    labels = defaultdict(list)
    for r in read_client_labels(spark, root).select(number, "labeled_at", "is_bot").where("n IS NOT NULL").collect():
        labels[r["n"]].append((r["labeled_at"], r["is_bot"]))
    seen = Counter(r["n"] for r in al.parsed_requests(spark, root).select(number).where("n IS NOT NULL").collect())
    robots = {n for n, given in labels.items() if max(given)[1] == 1}
    others = ({*labels} | {*seen}) - robots
    wanted = set()
    for robot in robots:
        bits = next(b for b in range(24, 33) if not any(o >> (32 - b) == robot >> (32 - b) for o in others))
        inside = [r for r in robots if r >> (32 - bits) == robot >> (32 - bits)]
        network = ip_network(((robot >> (32 - bits)) << (32 - bits), bits))
        wanted.add((str(network), len(inside), sum(seen[r] for r in inside)))
    found = block_list.log_block_list_job(spark, root).collect()
    assert_same_rows(found, wanted)
    (path,) = glob.glob(os.path.join(job_dir(spark, "log_block_list_job", root), "networks", "part-*"))
    assert [ip_network(line.strip()) for line in open(path)] == sorted(ip_network(w[0]) for w in wanted)


def test_address_numbers(spark):
    given = ["10.1.2.3", "010.001.2.3", "0.0.0.0", "255.255.255.255", "256.1.1.1", "1.2.3", "::1", "", None]
    rows = spark.createDataFrame([(g,) for g in given], "ip string").select(wl.ipv4_number(F.col("ip"))).collect()
    assert [r[0] for r in rows] == [167838211, 167838211, 0, 2**32 - 1, None, None, None, None, None]


@pytest.fixture()
def small_log(spark):
    """Made-up lines: a day of one client alone, a shared day, an untouched day, and lines without time or address."""
    line = lambda ip, day: f'{ip} - - [{day:02}/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "UA"'
    values = [line("192.0.2.1", 4), line("192.0.2.1", 5), line("192.0.2.2", 5), line("192.0.2.2", 5), line("192.0.2.3", 6), "192.0.2.1 - - [x]", ""]
    rows = [(value, "f", i) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, "value string, log_file string, line_no long").withColumn("arrived_at", F.current_timestamp())
