"""How tracks and artists of the catalogue belong together: songs that sound
alike, and circles of artists who record with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.operators.lookup import look_up
from quarry.operators.neighbours import nearest_neighbours
from quarry.plans.tracks import clean_tracks, credited_artists
from quarry.staging import stage

PROFILE = [
    "danceability_percent", "valence_percent", "energy_percent", "acousticness_percent",
    "instrumentalness_percent", "liveness_percent", "speechiness_percent",
]


def similar_tracks(tracks: DataFrame, count: int = 5) -> DataFrame:
    """For each track, ``count`` others that sound most like it, by Euclidean distance of their profiles.

    A track is a title with its artists; its profile holds the mean of each
    audio feature over its rows that have them all, and tracks without such a row
    are left out.  Distances are exact, and a track named is at most 1.1 times as
    far as an exhaustive search would find at its rank.

    Only distinct profiles are searched.  Each stands for up to ``count + 1`` of
    its tracks, which is all that any list can need of them, so a profile that
    very many tracks share costs no more than another.
    """
    complete = tracks.where(" AND ".join(f"{c} IS NOT NULL" for c in PROFILE))
    profile = F.array(*[F.avg(c) for c in PROFILE]).alias("point")
    named = stage(complete.groupBy("track_name", "artists_name").agg(profile), "track-profiles")
    distinct = named.groupBy("point").agg(F.count("*").alias("copies"))
    distinct = stage(distinct.withColumn("id", F.monotonically_increasing_id()), "distinct-profiles")

    by_name = Window.partitionBy("point").orderBy("track_name", "artists_name")
    shown = named.withColumn("place", F.row_number().over(by_name)).where(F.col("place") <= count + 1)
    shown = shown.join(distinct, "point").select(F.col("id").alias("other"), "track_name", "artists_name")
    near = nearest_neighbours(distinct.select("id", "point"), count + 1).join(shown, "other")
    entry = F.struct("distance", "track_name", "artists_name")
    lists = near.groupBy("id").agg(F.slice(F.array_sort(F.collect_list(entry)), 1, count * 2 + 1).alias("near"))
    lists = distinct.join(lists, "id").select("point", "copies", "near")

    # The track itself may stand anywhere among those at distance 0, or beyond the part kept of them.
    other = F.filter("near", lambda n: ~(n["track_name"].eqNullSafe(F.col("track_name")) & n["artists_name"].eqNullSafe(F.col("artists_name"))))
    ranked = look_up(named, stage(lists, "near-tracks"), "point").select(
        "track_name", "artists_name", F.posexplode(F.slice(other, 1, count)).alias("place", "found")
    )
    return ranked.select(
        "track_name", "artists_name", (F.col("place") + 1).alias("rank"),
        F.col("found.track_name").alias("similar_track_name"), F.col("found.artists_name").alias("similar_artists_name"),
        F.col("found.distance").alias("distance"),
    )


def artist_network(tracks: DataFrame) -> DataFrame:
    """Per artist: ``collaborators, joint_tracks``, and the ``circle`` of connected artists with its ``circle_size``.

    Artists are linked when one row credits both; a circle is named after its
    least name.  Equal credits are counted once before anything is joined.  Only
    artists with several different credits need their partners compared, so a
    long credit list of people who appear nowhere else stays as long as it is.
    """
    credits = F.array_sort(credited_artists(F.col("artists_name"))).alias("artists")
    lists = tracks.where("artists_name IS NOT NULL").select(credits).groupBy("artists").agg(F.count("*").alias("rows"))
    lists = stage(lists.withColumn("credit", F.monotonically_increasing_id()), "artist-credits")
    size = F.size("artists")
    credited = lists.select(F.explode("artists").alias("artist"), "credit", "rows", size.alias("size"))
    joint = F.col("size") > 1
    artists = credited.groupBy("artist").agg(
        F.coalesce(F.sum(F.when(joint, F.col("rows"))), F.lit(0)).alias("joint_tracks"),
        F.count_if(joint).alias("credits"), F.max("size").alias("size"),
    )
    artists = stage(artists, "credited-artists")
    several = credited.where(joint).join(artists.where("credits > 1").select("artist"), "artist")
    partners = several.select("artist", "credit").join(lists.select("credit", "artists"), "credit")
    partners = partners.select("artist", F.explode("artists").alias("other")).where("artist != other").distinct()
    partners = partners.groupBy("artist").agg(F.count("*").alias("partners"))

    # Linking each name of a credit to its first one connects them all.
    links = lists.where(size > 1).select(F.explode("artists").alias("a"), F.col("artists")[0].alias("b"))
    circles = connected_components(links).select(F.col("node").alias("artist"), F.col("component").alias("circle"))
    circles = stage(artists.select("artist").join(circles, "artist", "left").withColumn("circle", F.coalesce("circle", "artist")), "circles")
    sizes = circles.groupBy("circle").agg(F.count("*").alias("copies")).withColumn("circle_size", F.col("copies"))
    return (
        artists.join(partners, "artist", "left")
        .join(look_up(circles, sizes, "circle"), "artist")
        .select(
            "artist", F.coalesce("partners", F.col("size") - 1).cast("long").alias("collaborators"),
            "joint_tracks", "circle", "circle_size",
        )
    )


def tracks_artist_network(spark: SparkSession, root: str) -> DataFrame:
    """For every artist, how many others they recorded with, and their circle of connected artists."""
    return artist_network(clean_tracks(spark, root))


def tracks_similar_tracks(spark: SparkSession, root: str) -> DataFrame:
    """For every track, the five others that sound most like it."""
    return similar_tracks(clean_tracks(spark, root))
