"""Batch jobs: output layout, reruns, restarts and agreement with the queries."""

from __future__ import annotations

import datetime
import os
import shutil

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_root
from quarry.plans import access_log as al
from quarry.plans import track_jobs, tracks
from quarry.functions import logline
from quarry.sources.files import export_reports, read_csv, write_csv
from quarry.sources.tables import read_access_log, read_track_catalog

ROOT = data_root("sf0.001")


def _csv_files(folder):
    return sorted(f for f in os.listdir(folder) if f.endswith(".csv"))


def _expected_incremental(spark, lines):
    firsts = al.lines_dedup(lines).select(
        "log_file", "line_no", F.col("first_arrived_at").alias("arrived_at"), "value"
    )
    return logline.parse_lines(firsts, keep=("log_file", "line_no", "arrived_at"))


def test_catalogue_job_writes_top_songs_csv(spark, scratch_dir):
    csv_path = os.path.join(scratch_dir, "catalogue_csv")
    write_csv(read_track_catalog(spark, ROOT), csv_path)
    out = {r["report"]: r["row_count"] for r in track_jobs.report_job(spark, csv_path, scratch_dir).collect()}
    assert out["average_streams"] == 1 and out["top_10_songs_analysis"] <= 10
    folder = os.path.join(scratch_dir, track_jobs.TOP_SONGS_FOLDER)
    assert len(_csv_files(folder)) == 1
    back = read_csv(spark, folder, schema=None)
    assert back.columns == [
        "track_name", "artists_name", "streams", "danceability_percent", "energy_percent", "valence_percent"
    ]
    expected = tracks.top_songs(tracks.clean_tracks(spark, ROOT))
    got = back.select(
        "track_name", "artists_name", *[F.col(c).cast("bigint" if c == "streams" else "int") for c in back.columns[2:]]
    )
    assert_same_rows(got.collect(), expected.collect(), ordered=True)
    track_jobs.report_job(spark, csv_path, scratch_dir)
    assert len(_csv_files(folder)) == 1


def test_csv_roundtrip_keeps_odd_text(spark, scratch_dir):
    # Made-up catalogue rows with commas, quotes, padding, line breaks and emoji.
    rows = [
        (' Lead, "Title" ', "A, B", "1", "2020", "1", "1", "1,234", "0", " 12 ", "120", "C", "Major", "50", "50", "50", "1", "0", "1", "1"),
        ("Line\nbreak 🎵", "Zoë", "", None, "", "", "", "", "n/a", "", "", "", "", "", "", "", "", "", ""),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(19))).toDF(
        *read_track_catalog(spark, ROOT).columns
    )
    clean = tracks.clean(raw)
    back = track_jobs.csv_roundtrip(clean, os.path.join(scratch_dir, "rt"))
    assert_same_rows(back.collect(), clean.collect())


def test_export_refuses_unusable_titles(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], "n int")
    for titles in (["a/b"], [" "], ["Top Ten", "top ten"]):
        with pytest.raises(ValueError):
            export_reports({t: df for t in titles}, scratch_dir, prefix="x_")
    assert os.listdir(scratch_dir) == []


def test_clean_fails_on_header_collision(spark):
    raw = spark.createDataFrame([("a", "b")], "`Track Name` string, `track_name` string")
    with pytest.raises(ValueError, match="Track Name"):
        tracks.clean(raw)
