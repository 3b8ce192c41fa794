"""Operators checked against brute-force versions on small built inputs and
against exact answers on the sample tables."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import data_root
from quarry.operators.kmeans import assign_clusters
from quarry.operators.ranking import top_k_per_group
from quarry.operators.sessions import sessionize
from quarry.operators.sketches import heavy_hitter_report
from quarry.plans.access_log import parsed_requests

T0 = datetime.datetime(2024, 3, 4, 0, 0, 0)


def _events():
    """Made-up request times: one hot client, gaps at and around the limit,
    equal times, nulls, and sessions that cross bucket edges."""
    rng = random.Random(5)
    rows = []
    t = 0
    for _ in range(3000):  # hot client, mostly short gaps
        t += rng.choice([1, 5, 30, 600, 1799, 1800, 1801, 4000])
        rows.append(("hot", T0 + datetime.timedelta(seconds=t)))
    for c in range(40):
        t = rng.randint(0, 10_000)
        for _ in range(rng.randint(1, 12)):
            t += rng.choice([0, 0, 60, 1800, 1801, 7200])
            rows.append((f"c{c}", T0 + datetime.timedelta(seconds=t)))
    rows += [(None, T0), ("nulltime", None), ("solo", T0)]
    rng.shuffle(rows)
    return rows


def _brute_sessions(rows, gap):
    by_key = defaultdict(list)
    for k, t in rows:
        if k is not None and t is not None:
            by_key[k].append(t)
    out = {}
    for k, times in by_key.items():
        times.sort()
        idx, prev, labels = 0, None, []
        for t in times:
            if prev is None or (t - prev).total_seconds() > gap:
                idx += 1
            labels.append((t, idx))
            prev = t
        out[k] = Counter(labels)
    return out


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86400 * 30])
def test_sessionize_matches_brute_force(spark, bucket_seconds):
    rows = _events()
    df = spark.createDataFrame(rows, "ip string, ts timestamp")
    got = sessionize(df, "ip", "ts", gap_seconds=1800, bucket_seconds=bucket_seconds).collect()
    actual = defaultdict(Counter)
    for r in got:
        actual[r["ip"]][(r["ts"], r["session_index"])] += 1
    assert dict(actual) == _brute_sessions(rows, 1800)


def test_top_k_per_group_matches_sort(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), f"u{rng.randint(0, 30)}", rng.randint(0, 5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, k string, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("k").asc()], 3).collect()
    expected = []
    for g in "abc":
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        expected += [(g, k, v, i + 1) for i, (_, k, v) in enumerate(ranked)]
    assert sorted((r["g"], r["k"], r["v"], r["rank"]) for r in got) == sorted(expected)


def test_heavy_hitters_bounds_on_skewed_input(spark):
    rng = random.Random(11)
    # A hot key with a third of all rows, a few warm keys, a long tail.
    keys = ["hot"] * 30000 + [f"w{i}" for i in range(5) for _ in range(1200)] + [
        f"t{rng.randint(0, 20000)}" for _ in range(60000)
    ]
    df = spark.createDataFrame([(k,) for k in keys], "url string").repartition(13)
    got = {r["key"]: r["est_hits"] for r in heavy_hitter_report(df, "url", 0.01, 0.001).collect()}
    exact = Counter(keys)
    n = len(keys)
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.009 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_heavy_hitter_urls_on_log(spark):
    requests = parsed_requests(spark, data_root("sf0.01"))
    exact = {r["url"]: r["count"] for r in requests.filter("url is not null").groupBy("url").count().collect()}
    n = sum(exact.values())
    got = {r["key"]: r["est_hits"] for r in heavy_hitter_report(requests, "url").collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[u] >= 0.009 * n and abs(got[u] - exact[u]) <= 0.001 * n for u in got)


def _check_fixed_point(vectors: np.ndarray, weights: np.ndarray, labels: np.ndarray, k: int):
    assert set(labels.tolist()) == set(range(k))
    centroids = np.stack(
        [np.average(vectors[labels == j], axis=0, weights=weights[labels == j]) for j in range(k)]
    )
    d = ((vectors[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    best = d.min(axis=1)
    own = d[np.arange(len(labels)), labels]
    assert np.all(own <= best + 1e-9)


def test_kmeans_reaches_fixed_point(spark):
    rng = np.random.default_rng(2)
    pts = np.concatenate([rng.normal(c, 1.0, size=(200, 2)) for c in (0, 5, 10)]).round(1)
    pts = np.concatenate([pts, pts[:50]])  # repeated rows
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "a double, b double")
    got = assign_clusters(df, ["a", "b"], k=4).collect()
    vectors = np.array([[r["a"], r["b"]] for r in got])
    labels = np.array([r["cluster"] for r in got])
    _check_fixed_point(vectors, np.ones(len(labels)), labels, 4)
    same = defaultdict(set)
    for v, c in zip(map(tuple, vectors), labels):
        same[v].add(c)
    assert all(len(c) == 1 for c in same.values())


def test_kmeans_fewer_distinct_vectors_than_k(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,), (None,)], "a double")
    got = {(r["a"], r["cluster"]) for r in assign_clusters(df, ["a"], k=8).collect()}
    assert got == {(1.0, 0), (2.0, 1)}
