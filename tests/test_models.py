"""Models and approximate queries checked against exact answers."""

from __future__ import annotations

import datetime
import math
import re
from collections import Counter, defaultdict
from urllib.parse import unquote_plus

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import data_root
from quarry.functions import weblog as wl
from quarry.plans import track_models, tracks, traffic
from quarry.plans.access_log import parsed_requests

ROOT = data_root("sf0.01")


@pytest.fixture(scope="module")
def requests(spark):
    return parsed_requests(spark, ROOT).cache()


def _features_numpy(rows):
    """The seven client features, standardised, computed row by row in Python."""
    per_ip = defaultdict(list)
    for r in rows:
        if r["ip"] is not None:
            per_ip[r["ip"]].append(r)
    ips = sorted(per_ip)
    feats = []
    for ip in ips:
        rs = per_ip[ip]
        n = len(rs)
        paths = {r["url"].split("?", 1)[0] for r in rs if r["url"] is not None}
        bot = any(
            r["user_agent"] is not None and any(w in r["user_agent"].lower() for w in ("bot", "spider", "crawl"))
            for r in rs
        )
        feats.append(
            [
                math.log1p(n),
                sum(r["method"] == "HEAD" for r in rs) / n,
                sum(r["status"] is not None and r["status"] >= 400 for r in rs) / n,
                len(paths) / n,
                sum(r["referer"] is None or r["referer"] == "-" for r in rs) / n,
                1.0 if bot else 0.0,
                sum(r["timestamp"] is None for r in rs) / n,
            ]
        )
    x = np.array(feats)
    mean, sd = x.mean(axis=0), x.std(axis=0)
    return ips, np.where(sd > 0, (x - mean) / np.where(sd > 0, sd, 1), 0.0)


def _fit_logistic(x, y, reg):
    """Newton's method on mean log loss + reg * ||w||^2 (intercept unpenalised)."""
    xa = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xa.shape[1])
    pen = np.full(xa.shape[1], 2 * reg)
    pen[0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = xa.T @ (p - y) / len(y) + pen * w
        hess = (xa.T * (p * (1 - p))) @ xa / len(y) + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_feature_clusters_are_a_fixed_point(spark):
    got = track_models.tracks_feature_clusters(spark, ROOT).collect()
    cols = track_models.SOUND_FEATURES
    x = np.array([[r[c] for c in cols] for r in got], dtype=float)
    labels = np.array([r["cluster"] for r in got])
    assert set(labels.tolist()) == set(range(6))
    centroids = np.stack([x[labels == j].mean(axis=0) for j in range(6)])
    d = ((x[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(x)), labels] <= d.min(axis=1) + 1e-9)
    complete = tracks.clean_tracks(spark, ROOT).dropna(subset=cols).count()
    assert len(got) == complete


def test_streams_regression_matches_least_squares(spark):
    got = {r["term"]: r for r in track_models.tracks_streams_regression(spark, ROOT).collect()}
    rows = tracks.clean_tracks(spark, ROOT).collect()
    use = [
        r
        for r in rows
        if r["streams"] is not None
        and r["streams"] > 0
        and r["in_playlists"] is not None
        and r["in_playlists"] >= 0
        and all(r[c] is not None for c in track_models.REGRESSION_COLUMNS)
    ]
    x = np.array(
        [[1.0, math.log10(1 + r["in_playlists"])] + [float(r[c]) for c in track_models.REGRESSION_COLUMNS] for r in use]
    )
    y = np.array([math.log10(r["streams"]) for r in use])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    terms = ["intercept", "log_playlists", *track_models.REGRESSION_COLUMNS]
    for t, b in zip(terms, beta):
        assert got[t]["coefficient"] == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert got[t]["rows_used"] == len(use)


def test_feature_correlations_match_numpy(spark):
    got = {r["feature"]: r for r in track_models.tracks_feature_correlations(spark, ROOT).collect()}
    rows = tracks.clean_tracks(spark, ROOT).collect()
    for f in track_models.CORRELATED_FEATURES:
        pairs = [(r["streams"], r[f]) for r in rows if r["streams"] is not None and r[f] is not None]
        a = np.array(pairs, dtype=float)
        assert got[f]["pairs"] == len(pairs)
        assert got[f]["correlation"] == pytest.approx(np.corrcoef(a[:, 0], a[:, 1])[0, 1], rel=1e-9)


def _rank_ok(values, value, q, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_bytes_quantiles_within_rank_bounds(spark, requests):
    got = traffic.bytes_quantiles_approx(requests).collect()
    staged = requests.select(wl.status_class(F.col("status")).alias("c"), "bytes").filter("c is not null and bytes is not null")
    exact = defaultdict(list)
    for r in staged.collect():
        exact[r["c"]].append(r["bytes"])
    assert {r["status_class"] for r in got} == set(exact)
    for r in got:
        vals = exact[r["status_class"]]
        assert r["rows"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], q, 0.01 * len(vals))


def test_streams_quantiles_within_rank_bounds(spark):
    got = tracks.tracks_streams_quantiles_approx(spark, ROOT).collect()
    exact = defaultdict(list)
    for r in tracks.clean_tracks(spark, ROOT).filter("streams is not null").collect():
        d = None if r["released_year"] is None else (r["released_year"] // 10) * 10
        exact[d].append(r["streams"])
    for r in got:
        vals = exact[r["decade"]]
        assert r["rows"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(vals, r[col], q, max(1.0, 0.01 * len(vals)))


def test_distinct_clients_within_five_percent(spark, requests):
    got = traffic.distinct_clients_daily_approx(requests).collect()
    exact = {r["day"]: r["n"] for r in traffic.daily_traffic(requests.filter("ip is not null")).select(
        "day", F.col("distinct_clients").alias("n")).collect()}
    for r in got:
        assert abs(r["approx_clients"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_sample_size_within_bounds(spark, requests):
    got = traffic.log_sample_lines(spark, ROOT).collect()
    sizes = defaultdict(int)
    for r in got:
        sizes[r["stratum"]] += 1
    strata = requests.select(
        F.coalesce(wl.status_class(F.col("status")), F.lit("other")).alias("s")
    ).groupBy("s").count().collect()
    for r in strata:
        n = r["count"]
        assert abs(sizes.get(r["s"], 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    columns = ["log_file", "line_no", "ip", "timestamp", "status", "url"]
    sampled = Counter(tuple(r[c] for c in columns) for r in got)
    assert sampled <= Counter(tuple(r) for r in requests.select(*columns).collect())


def _hour_counts(requests):
    counts = defaultdict(int)
    for r in requests.select("timestamp").collect():
        if r["timestamp"] is not None:
            counts[r["timestamp"].replace(minute=0, second=0, microsecond=0)] += 1
    return counts


def test_one_far_off_date_keeps_the_series_whole(spark):
    # Made-up requests, one stamped nine hundred years late.
    times = [(datetime.datetime(2024, 3, 4, 5),)] * 3 + [(datetime.datetime(2924, 3, 4, 5),)]
    series = traffic.hourly_series(spark.createDataFrame(times, "timestamp timestamp"))
    days = (times[-1][0] - times[0][0]).days + 1
    assert series.agg(F.count("*"), F.sum("requests")).first()[:] == (24 * days, 4)


def test_hourly_series_is_zero_filled(spark, requests):
    counts = _hour_counts(requests)
    first = min(counts).replace(hour=0)
    last = max(counts).replace(hour=23)
    expected = {}
    t = first
    while t <= last:
        expected[t] = counts.get(t, 0)
        t += datetime.timedelta(hours=1)
    got = {r["hour_start"]: r["requests"] for r in traffic.hourly_series(requests).collect()}
    assert got == expected


def test_forecast_is_the_recent_hourly_mean(spark, requests):
    counts = _hour_counts(requests)
    last_day = max(counts).date()
    got = {r["hour"]: r for r in traffic.traffic_forecast(requests).collect()}
    assert sorted(got) == list(range(24))
    for h in range(24):
        history = [
            counts.get(datetime.datetime.combine(last_day - datetime.timedelta(days=d), datetime.time(h)), 0)
            for d in range(7)
        ]
        row = got[h]
        assert row["forecast_requests"] == pytest.approx(np.mean(history))
        assert row["hour_start"] == datetime.datetime.combine(last_day + datetime.timedelta(days=1), datetime.time(h))
        assert row["lower_requests"] <= row["forecast_requests"] <= row["upper_requests"]


def test_site_search_terms_match_python(spark, requests):
    counts, clients = Counter(), defaultdict(set)
    for r in requests.select("url", "ip").collect():
        url = r["url"]
        if url is None or url.split("?", 1)[0] != "/search":
            continue
        m = re.search(r"[?&]q=([^&#]*)", url)
        raw = m.group(1) if m else ""
        if re.search(r"%(?![0-9A-Fa-f]{2})", raw):
            continue
        term = unquote_plus(raw, errors="replace").strip(" ").lower()
        if term:
            counts[term] += 1
            if r["ip"] is not None:
                clients[term].add(r["ip"])
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = traffic.site_search_terms(requests).collect()
    assert [(r["term"], r["requests"], r["distinct_clients"]) for r in got] == [
        (t, n, len(clients[t])) for t, n in want
    ]
