"""Catalogue cleaning and reports on small built tables."""

from __future__ import annotations

import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows
from quarry.functions import cells
from quarry.functions.cells import normalize_header, normalized_headers
from quarry.plans import tracks, tracks_sql

COLUMNS = [
    "track_name", "artists_name", "artist_count", "released_year", "released_month", "released_day",
    "in_playlists", "in_charts", "streams", "bpm", "key", "mode", "danceability_percent", "valence_percent",
    "energy_percent", "acousticness_percent", "instrumentalness_percent", "liveness_percent", "speechiness_percent",
]


def _raw(spark, rows):
    """Made-up catalogue rows given as dicts of text cells."""
    full = [tuple(r.get(c) for c in COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"`{c}` string" for c in COLUMNS))


def test_header_rule():
    assert normalize_header("In Playlists") == "in_playlists"
    assert normalize_header("artist(s)_name") == "artists_name"
    assert normalize_header("danceability_%") == "danceability_percent"
    assert normalize_header("danceability_percent") == "danceability_percent"


def test_header_collision_names_both():
    with pytest.raises(ValueError, match="'a b'.*'A_B'"):
        normalized_headers(["a b", "A_B"])


def test_numeric_cells(spark):
    rows = [
        {"track_name": "t", "streams": " 1,234 "},
        {"track_name": "t", "streams": "n/a"},
        {"track_name": "t", "streams": ""},
        {"track_name": "t", "streams": "-5"},
        {"track_name": "t", "streams": "99999999999999999999"},
        {"track_name": "t", "streams": "12a", "bpm": "3000000000"},
        {"track_name": "", "streams": "BPM120KeyCModeMajor"},
    ]
    got = tracks.clean(_raw(spark, rows)).select("track_name", "streams", "bpm").collect()
    assert [r["streams"] for r in got] == [1234, None, None, -5, None, None, None]
    assert got[5]["bpm"] is None and got[6]["track_name"] is None
    rejects = tracks.rejects(_raw(spark, rows)).collect()
    assert sorted((r["column"], r["raw_value"]) for r in rejects) == sorted(
        [
            ("streams", "n/a"),
            ("streams", "99999999999999999999"),
            ("streams", "12a"),
            ("bpm", "3000000000"),
            ("streams", "BPM120KeyCModeMajor"),
        ]
    )


def test_bpm_band_edges(spark):
    rows = [{"track_name": str(b), "bpm": b} for b in ["89", "90", "119", "120", "149", "150", None]]
    clean = tracks.clean(_raw(spark, rows))
    got = {r["track_name"]: r["b"] for r in clean.select("track_name", tracks.bpm_band(F.col("bpm")).alias("b")).collect()}
    assert got == {
        "89": "Slow (< 90)", "90": "Medium (90-120)", "119": "Medium (90-120)", "120": "Fast (120-150)",
        "149": "Fast (120-150)", "150": "Very Fast (150+)", "None": None,
    }
    order = [r["bpm_range"] for r in tracks.bpm_distribution(tracks.clean(_raw(spark, rows))).collect()]
    assert order == [None, "Fast (120-150)", "Medium (90-120)", "Slow (< 90)", "Very Fast (150+)"]


def test_half_up_rounding_is_exact(spark):
    # Means of exactly 1.005 and 2.75; doubles would round the first down.
    rows = [{"released_year": "2000", "danceability_percent": "1"} for _ in range(199)]
    rows.append({"released_year": "2000", "danceability_percent": "2"})
    rows += [{"released_year": "2001", "danceability_percent": v} for v in ["2", "3", "3", "3"]]
    got = {r["released_year"]: r["avg_danceability"] for r in tracks.yearly_trends(tracks.clean(_raw(spark, rows))).collect()}
    assert got[2000] == 1.01
    assert got[2001] == 2.75
    avg = tracks.avg_streams(tracks.clean(_raw(spark, [{"streams": "999"}, {"streams": "1000"}, {"streams": "n/a"}])))
    assert avg.first()["average_streams"] == 999.5


def test_empty_catalogue(spark):
    empty = tracks.clean(_raw(spark, []))
    assert tracks.top_songs(empty).count() == 0
    assert tracks.yearly_trends(empty).count() == 0
    avg = tracks.avg_streams(empty).collect()
    assert len(avg) == 1 and avg[0]["average_streams"] is None


def test_club_score_and_split_artists(spark):
    rows = [
        {"track_name": "a", "artists_name": "A", "danceability_percent": "80", "energy_percent": "91", "streams": "5"},
        {"track_name": "b", "artists_name": "A, B", "danceability_percent": "80", "streams": "7"},
        {"track_name": "c", "artists_name": " B ,B,, ", "streams": "1"},
    ]
    clean = tracks.clean(_raw(spark, rows))
    club = tracks.club_songs(clean).collect()
    assert [r["club_score"] for r in club] == [85.5, None, None]
    split = {r["artist"]: (r["tracks"], r["solo_tracks"], r["total_streams"]) for r in tracks.artist_split_stats(clean).collect()}
    assert split == {"A": (2, 1, 12), "B": (2, 1, 8)}
    top = [r["artists_name"] for r in tracks.top_artists(clean).collect()]
    assert top == [" B ,B,, ", "A", "A, B"]


def test_cell_typing_agrees_with_reference_sql(spark, scratch_dir):
    # Made-up cells mixing digits, signs, commas, white space and junk.
    rng = random.Random(3)
    bits = ["1", "0", "-", ",", " ", "\t", "\x0b", "\xa0", "x", "9", "+", ".", "\r", "\n", "2147483648",
            "9223372036854775808", "", "n/a", "　", "١"]
    cells_in = [None if rng.random() < 0.1 else "".join(rng.choice(bits) for _ in range(rng.randint(0, 5)))
                for _ in range(5000)]
    path = os.path.join(scratch_dir, "cells")
    spark.createDataFrame([(c, c) for c in cells_in], "bpm string, streams string").write.parquet(path)
    table = spark.read.parquet(path)
    got = table.select(
        "bpm", cells.parse_integer(F.col("bpm"), "int"), "streams", cells.parse_integer(F.col("streams"), "bigint")
    ).collect()
    con = duckdb.connect()
    con.sql(f"CREATE VIEW track_catalog AS SELECT * FROM read_parquet('{path}/*.parquet')")
    bpm, streams = (tracks_sql._num(c).rsplit(" AS ", 1)[0] for c in ("bpm", "streams"))
    want = con.sql(f"SELECT bpm, {bpm}, streams, {streams} FROM track_catalog").fetchall()
    assert_same_rows(got, want)
