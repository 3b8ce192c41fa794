"""Readers for the delivered tables, each with a declared schema.

A declared schema means no inference pass over the data and a stable result
type whatever the files hold.  Readers return lazy DataFrames; callers select
what they need and Catalyst prunes the Parquet scan to those columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One delivered log line and where it came from.
ACCESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# The catalogue as read from its CSV with a header and no type inference.
TRACK_CATALOG_COLUMNS = [
    "track_name",
    "artists_name",
    "artist_count",
    "released_year",
    "released_month",
    "released_day",
    "in_playlists",
    "in_charts",
    "streams",
    "bpm",
    "key",
    "mode",
    "danceability_percent",
    "valence_percent",
    "energy_percent",
    "acousticness_percent",
    "instrumentalness_percent",
    "liveness_percent",
    "speechiness_percent",
]

# Bot / person labels for client addresses.
CLIENT_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("is_bot", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data root (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Raw log rows: ``value, log_file, line_no, arrived_at``."""
    return spark.read.schema(ACCESS_LOG_SCHEMA).parquet(table_path(root, "access_log"))


def read_track_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with every cell as text, columns in file order."""
    return spark.read.parquet(table_path(root, "track_catalog"))


def read_client_labels(spark: SparkSession, root: str) -> DataFrame:
    """Client labels: ``ip, is_bot, source, labeled_at``."""
    return spark.read.schema(CLIENT_LABELS_SCHEMA).parquet(table_path(root, "client_labels"))
