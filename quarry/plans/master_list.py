"""One entry per song, whatever spelling, version or guest credits its catalogue entries have."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.config import job_dir
from quarry.operators.components import connected_components
from quarry.plans.tracks import clean_tracks, credited_artists
from quarry.staging import stage

TRACK = ["track_name", "artists_name"]


def song_title(name: Column) -> Column:
    """A title without parts in brackets, white space and capitals; null if nothing is left.

    A title that stands wholly in brackets keeps them.
    """
    squeeze = lambda text: F.nullif(F.lower(F.regexp_replace(text, r"(?U)\s+", "")), F.lit(""))
    outside = F.regexp_replace(F.regexp_replace(name, r"\([^)]*+\)", ""), r"\[[^\]]*+\]", "")
    return F.coalesce(squeeze(outside), squeeze(name))


def song_of_tracks(tracks: DataFrame) -> DataFrame:
    """Every track (title with artists) with its counts and the number of its ``song``.

    Tracks of one title that share an artist are one song, also through others
    between them.  Each track is linked to its pairs of title and artist, so a title
    that very many tracks have costs one link for each, not one for each two.
    """
    named = tracks.groupBy(*TRACK).agg(
        F.max("streams").alias("streams"), F.count("*").alias("listings"), F.min("released_year").alias("year")
    )
    named = stage(named.withColumn("track", F.monotonically_increasing_id()), "distinct-tracks")
    credited = named.select("track", song_title(F.col("track_name")).alias("title"), F.explode(credited_artists(F.col("artists_name"))).alias("artist"))
    # Tracks sort before titles, so each group is named after one of its tracks.
    node = F.struct(F.col("track").alias("track"), F.lit(None).cast("string").alias("title"), F.lit(None).cast("string").alias("artist"))
    key = F.struct(F.lit(2**63 - 1).alias("track"), "title", "artist")
    links = credited.where("title IS NOT NULL").select(node.alias("a"), key.alias("b"))
    songs = connected_components(links).select(F.col("node.track").alias("track"), F.col("component.track").alias("song"))
    return named.join(songs, "track", "left").withColumn("song", F.coalesce("song", "track")).drop("track")


def master_list(songs: DataFrame) -> DataFrame:
    """One row per song, named after its track with the most streams."""
    # Of structs the least has the most streams, then the least names; null names sort first.
    best = F.min(F.struct(F.col("streams").isNull().alias("unknown"), (-F.col("streams")).alias("fewer"), *TRACK))
    merged = songs.groupBy("song").agg(
        best.alias("best"), F.count("*").alias("versions"), F.sum("listings").alias("listings"),
        F.sum("streams").alias("total_streams"), F.min("year").alias("first_year"),
    )
    return merged.select("song", "best.track_name", "best.artists_name", "versions", "listings", "total_streams", "first_year")


def tracks_master_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the master song list and which song every track belongs to, and return the list."""
    target = job_dir(spark, "tracks_master_job", root)
    songs = stage(song_of_tracks(clean_tracks(spark, root)), "songs-of-tracks")
    songs.select(*TRACK, "song").write.mode("overwrite").parquet(os.path.join(target, "tracks"))
    merged = master_list(songs)
    merged.write.mode("overwrite").parquet(os.path.join(target, "songs"))
    return spark.read.schema(merged.schema).parquet(os.path.join(target, "songs")).drop("song")
