"""Catalogue jobs that read or write files.

* ``report_job``: read the track CSV (header, every cell as text), normalise
  headers, type the cells, compute the five reports and the average, save the
  top-songs report as one CSV file with a header.
* ``csv_roundtrip``: write the typed catalogue as CSV and read it back with an
  explicit schema; text survives byte for byte.
* ``quarantine_rejects``: write rejected numeric cells to a folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.config import job_dir
from quarry.plans import tracks as tk
from quarry.sources.files import read_csv, write_csv
from quarry.sources.tables import read_track_catalog

# Report names of the catalogue job, in report order.
REPORT_NAMES = [
    "top_10_songs_analysis",
    "yearly_audio_features",
    "top_artists",
    "bpm_distribution",
    "club_friendly_songs",
    "average_streams",
]
TOP_SONGS_FOLDER = "track_analysis_results"


def catalogue_reports(tracks: DataFrame) -> dict[str, DataFrame]:
    """The six catalogue reports over a clean track table, keyed by report name."""
    return dict(
        zip(
            REPORT_NAMES,
            [
                tk.top_songs(tracks),
                tk.yearly_trends(tracks),
                tk.top_artists(tracks),
                tk.bpm_distribution(tracks),
                tk.club_songs(tracks),
                tk.avg_streams(tracks),
            ],
        )
    )


def report_job(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Whole catalogue job over the CSV at ``csv_path``; returns ``report, row_count``.

    The clean table is used by six reports, so it is persisted once instead
    of parsing the CSV six times.
    """
    raw = read_csv(spark, csv_path)
    tracks = tk.clean(raw).persist()
    try:
        reports = catalogue_reports(tracks)
        top_path = os.path.join(out_dir, TOP_SONGS_FOLDER)
        write_csv(reports["top_10_songs_analysis"], top_path, single_file=True)
        counts = [(name, df.count()) for name, df in reports.items()]
        counts[0] = (REPORT_NAMES[0], read_csv(spark, top_path).count())
    finally:
        tracks.unpersist()
    return spark.createDataFrame(counts, "report STRING, row_count BIGINT")


def csv_roundtrip(tracks: DataFrame, path: str) -> DataFrame:
    """Write ``tracks`` as CSV under ``path`` (replaced) and read it back typed."""
    write_csv(tracks, path)
    return read_csv(tracks.sparkSession, path, schema=tk.CLEAN_SCHEMA)


def quarantine_rejects(raw: DataFrame, path: str) -> DataFrame:
    """Write the rejected numeric cells of the raw catalogue to ``path``; return them."""
    tk.rejects(raw).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def tracks_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The typed catalogue after a CSV write and read back."""
    path = os.path.join(job_dir(spark, "tracks_csv_roundtrip", root), "tracks_csv")
    return csv_roundtrip(tk.clean_tracks(spark, root), path)


def tracks_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected numeric cells written to the quarantine folder, read back."""
    path = os.path.join(job_dir(spark, "tracks_rejects", root), "quarantine")
    return quarantine_rejects(read_track_catalog(spark, root), path)
