"""Music-track catalogue: header normalisation, typing, quarantine and reports.

The catalogue arrives as CSV text.  ``clean`` renames the headers (failing on
a collision), keeps the four text columns as given (empty text becomes null)
and converts every other column to a number, null where the cell is not one.
Reports are ``DataFrame -> DataFrame`` functions over the clean table; the
``tracks_*(spark, root)`` queries read the catalogue table first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import cells
from quarry.functions.bands import bucketize
from quarry.operators.ranking import one_row_per_group, top_groups, top_rows
from quarry.sources.tables import read_track_catalog

TEXT_COLUMNS = ["track_name", "artists_name", "key", "mode"]
BIGINT_COLUMNS = ["streams"]

# Tempo bands: (label, lower bound inclusive, upper bound exclusive).
BPM_BANDS = [
    ("Slow (< 90)", None, 90),
    ("Medium (90-120)", 90, 120),
    ("Fast (120-150)", 120, 150),
    ("Very Fast (150+)", 150, None),
]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("track_name", T.StringType()),
        T.StructField("artists_name", T.StringType()),
        T.StructField("artist_count", T.IntegerType()),
        T.StructField("released_year", T.IntegerType()),
        T.StructField("released_month", T.IntegerType()),
        T.StructField("released_day", T.IntegerType()),
        T.StructField("in_playlists", T.IntegerType()),
        T.StructField("in_charts", T.IntegerType()),
        T.StructField("streams", T.LongType()),
        T.StructField("bpm", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("danceability_percent", T.IntegerType()),
        T.StructField("valence_percent", T.IntegerType()),
        T.StructField("energy_percent", T.IntegerType()),
        T.StructField("acousticness_percent", T.IntegerType()),
        T.StructField("instrumentalness_percent", T.IntegerType()),
        T.StructField("liveness_percent", T.IntegerType()),
        T.StructField("speechiness_percent", T.IntegerType()),
    ]
)


def _numeric_type(name: str) -> str:
    return "bigint" if name in BIGINT_COLUMNS else "int"


# ---------------------------------------------------------------- cleaning


def header_map(raw: DataFrame) -> DataFrame:
    """One row per raw column: position, raw_name, clean_name (raises on collision)."""
    names = raw.columns
    clean = cells.normalized_headers(names)
    spark = raw.sparkSession
    rows = [(i + 1, r, c) for i, (r, c) in enumerate(zip(names, clean))]
    schema = "position INT, raw_name STRING, clean_name STRING"
    return spark.createDataFrame(rows, schema)


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Rename every column to its clean name in one projection."""
    return raw.toDF(*cells.normalized_headers(raw.columns))


def clean(raw: DataFrame) -> DataFrame:
    """Typed catalogue: text columns as given (empty -> null), the rest numeric."""
    df = normalize_columns(raw)
    cols = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        if name in TEXT_COLUMNS:
            cols.append(cells.text_or_null(c).alias(name))
        else:
            cols.append(cells.parse_integer(c, _numeric_type(name)).alias(name))
    return df.select(*cols)


def rejects(raw: DataFrame) -> DataFrame:
    """One row per numeric cell that holds text that is not a number (or does not fit).

    The numeric columns are unpivoted into (column, raw_value, value) rows in
    one projection; blank and valid cells are then filtered out.
    """
    df = normalize_columns(raw)
    numeric = [c for c in df.columns if c not in TEXT_COLUMNS]
    cells_array = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"`{c}`").alias("raw_value"),
                cells.parse_integer(F.col(f"`{c}`"), _numeric_type(c)).isNull().alias("bad"),
            )
            for c in numeric
        ]
    )
    bad = F.filter(cells_array, lambda s: s["bad"] & ~cells.is_blank(s["raw_value"]))
    return (
        df.select(
            cells.text_or_null(F.col("track_name")).alias("track_name"),
            cells.text_or_null(F.col("artists_name")).alias("artists_name"),
            F.explode(bad).alias("cell"),
        )
        .select("track_name", "artists_name", "cell.column", "cell.raw_value")
    )


# ---------------------------------------------------------------- reports


def top_songs(tracks: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with most streams (nulls last), with audio features."""
    order = [
        F.col("streams").desc_nulls_last(),
        F.col("track_name").asc_nulls_first(),
        F.col("artists_name").asc_nulls_first(),
        F.col("danceability_percent").asc_nulls_first(),
        F.col("energy_percent").asc_nulls_first(),
        F.col("valence_percent").asc_nulls_first(),
    ]
    cols = ["track_name", "artists_name", "streams", "danceability_percent", "energy_percent", "valence_percent"]
    return top_rows(tracks.select(*cols), order, k)


def _mean_half_up(col: str) -> F.Column:
    """Exact mean of an integer column, rounded half up to 2 places (DOUBLE).

    Computed in exact integer arithmetic: for a sum p over n values,
    round(p / n, 2) half up (away from zero) is sign(p) * ((200|p| + n) div 2n) / 100.
    So a mean of exactly 1.005 gives 1.01, and no binary rounding creeps in.
    """
    p = f"sum(cast(`{col}` as decimal(38,0)))"
    n = f"count(`{col}`)"
    return F.expr(
        f"case when {n} > 0 then cast(signum({p}) * ((abs({p}) * 200 + {n}) div ({n} * 2)) / 100 as double) end"
    )


def yearly_trends(tracks: DataFrame) -> DataFrame:
    """Per release year: rounded means of danceability, energy, valence and the row count."""
    return (
        tracks.groupBy("released_year")
        .agg(
            _mean_half_up("danceability_percent").alias("avg_danceability"),
            _mean_half_up("energy_percent").alias("avg_energy"),
            _mean_half_up("valence_percent").alias("avg_valence"),
            F.count(F.lit(1)).alias("number_of_songs"),
        )
        .orderBy(F.col("released_year").asc_nulls_first())
    )


def top_artists(tracks: DataFrame, k: int = 5) -> DataFrame:
    """The k artist strings with most rows, with their total streams."""
    return top_groups(
        tracks,
        ["artists_name"],
        [F.count(F.lit(1)).alias("song_count"), F.sum("streams").cast("bigint").alias("total_streams")],
        [F.col("song_count").desc(), F.col("artists_name").asc_nulls_first()],
        k,
    )


def bpm_band(bpm: F.Column) -> F.Column:
    """Tempo band label; null tempo gives a null band."""
    return bucketize(bpm, BPM_BANDS)


def bpm_distribution(tracks: DataFrame) -> DataFrame:
    """Rows per tempo band, by band label ascending, null first."""
    return (
        tracks.groupBy(bpm_band(F.col("bpm")).alias("bpm_range"))
        .agg(F.count(F.lit(1)).alias("song_count"))
        .orderBy(F.col("bpm_range").asc_nulls_first())
    )


def club_songs(tracks: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the highest mean of danceability and energy."""
    scored = tracks.select(
        "track_name",
        "artists_name",
        "danceability_percent",
        "energy_percent",
        ((F.col("danceability_percent") + F.col("energy_percent")) / F.lit(2.0)).alias("club_score"),
    )
    order = [
        F.col("club_score").desc_nulls_last(),
        F.col("track_name").asc_nulls_first(),
        F.col("artists_name").asc_nulls_first(),
        F.col("danceability_percent").asc_nulls_first(),
        F.col("energy_percent").asc_nulls_first(),
    ]
    return top_rows(scored, order, k)


def avg_streams(tracks: DataFrame) -> DataFrame:
    """One row: mean streams rounded half up to 2 places (null when there are none)."""
    return tracks.agg(_mean_half_up("streams").alias("average_streams"))


def dedup(tracks: DataFrame) -> DataFrame:
    """One row per (track_name, artists_name): greatest streams and listing count."""
    return tracks.groupBy("track_name", "artists_name").agg(
        F.max("streams").alias("streams"), F.count(F.lit(1)).alias("listings")
    )


def duplicates(tracks: DataFrame) -> DataFrame:
    """Tracks listed twice or more: listings, distinct stream values, exact copies.

    Complete rows are grouped first (null equals null in grouping), so exact
    copies are listings minus distinct complete rows.
    """
    all_cols = tracks.columns
    per_row = tracks.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("n"))
    per_track = per_row.groupBy("track_name", "artists_name").agg(
        F.sum("n").cast("bigint").alias("listings"),
        F.count_distinct("streams").alias("distinct_streams"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_track.filter(F.col("listings") >= 2).select(
        "track_name",
        "artists_name",
        "listings",
        "distinct_streams",
        (F.col("listings") - F.col("distinct_rows")).alias("exact_copies"),
    )


def credited_artists(names: F.Column) -> F.Column:
    """The different artists of a credit, split at commas and trimmed; empty parts are dropped."""
    trimmed = F.transform(F.split(names, ","), lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(trimmed, lambda s: s != ""))


def artist_split_stats(tracks: DataFrame) -> DataFrame:
    """Per individual artist (collaborations split at commas): tracks, solo tracks, streams."""
    exploded = (
        tracks.filter(F.col("artists_name").isNotNull())
        .select(credited_artists(F.col("artists_name")).alias("artists"), "streams")
        .select(F.explode("artists").alias("artist"), F.size("artists").alias("n_artists"), "streams")
    )
    return exploded.groupBy("artist").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count_if(F.col("n_artists") == 1).alias("solo_tracks"),
        F.sum("streams").cast("bigint").alias("total_streams"),
    )


def key_mode_counts(tracks: DataFrame) -> DataFrame:
    """Per key: rows in Major, in Minor, and the rest."""
    mode = F.col("mode")
    return tracks.groupBy("key").agg(
        F.count_if(mode == "Major").alias("major"),
        F.count_if(mode == "Minor").alias("minor"),
        F.count_if(mode.isNull() | ~mode.isin("Major", "Minor")).alias("other"),
    )


def monthly_releases(tracks: DataFrame) -> DataFrame:
    """Per (year, month 1-12): rows and unrounded mean streams."""
    return (
        tracks.filter(
            F.col("released_year").isNotNull() & F.col("released_month").between(1, 12)
        )
        .groupBy("released_year", "released_month")
        .agg(F.count(F.lit(1)).alias("tracks"), F.avg("streams").alias("avg_streams"))
    )


def decade(year: F.Column) -> F.Column:
    """Year rounded down to a multiple of 10."""
    return (F.floor(year / 10) * 10).cast("int")


def decade_summary(tracks: DataFrame) -> DataFrame:
    """Per decade: rows, total streams, mean tempo and share in Major mode."""
    return tracks.groupBy(decade(F.col("released_year")).alias("decade")).agg(
        F.count(F.lit(1)).alias("tracks"),
        F.sum("streams").cast("bigint").alias("total_streams"),
        F.avg("bpm").alias("avg_bpm"),
        (F.count_if(F.col("mode") == "Major") / F.count(F.lit(1))).alias("major_share"),
    )


def top_song_per_year(tracks: DataFrame) -> DataFrame:
    """The most streamed row of each release year (ties by name, then artists)."""
    candidates = tracks.filter(F.col("released_year").isNotNull() & F.col("streams").isNotNull()).select(
        "released_year", "track_name", "artists_name", "streams"
    )
    return one_row_per_group(
        candidates,
        ["released_year"],
        [
            F.col("streams").desc(),
            F.col("track_name").asc_nulls_first(),
            F.col("artists_name").asc_nulls_first(),
        ],
    )


def playlist_reach(tracks: DataFrame, k: int = 10) -> DataFrame:
    """The k rows in most playlists, with streams per playlist."""
    staged = tracks.filter(F.col("in_playlists").isNotNull()).select(
        "track_name",
        "artists_name",
        "in_playlists",
        "streams",
        F.when(F.col("in_playlists") != 0, F.col("streams") / F.col("in_playlists")).alias(
            "streams_per_playlist"
        ),
    )
    order = [
        F.col("in_playlists").desc(),
        F.col("streams").desc_nulls_last(),
        F.col("track_name").asc_nulls_first(),
        F.col("artists_name").asc_nulls_first(),
    ]
    return top_rows(staged, order, k)


def chart_presence(tracks: DataFrame) -> DataFrame:
    """Per release year: rows, charted rows, rows with unknown chart status, charted share."""
    return tracks.groupBy("released_year").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count_if(F.col("in_charts") > 0).alias("charted"),
        F.count_if(F.col("in_charts").isNull()).alias("unknown"),
        (F.count_if(F.col("in_charts") > 0) / F.count(F.lit(1))).alias("charted_share"),
    )


def streams_quantiles_approx(tracks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per decade: rows with streams and approximate median / 90th percentile."""
    q = F.percentile_approx("streams", [0.5, 0.9], accuracy)
    return (
        tracks.filter(F.col("streams").isNotNull())
        .groupBy(decade(F.col("released_year")).alias("decade"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("decade", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


# ---------------------------------------------------------------- queries


def clean_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The typed catalogue read from ``root``."""
    return clean(read_track_catalog(spark, root))


def tracks_header_map(spark: SparkSession, root: str) -> DataFrame:
    """Raw catalogue headers mapped to clean names."""
    return header_map(read_track_catalog(spark, root))


def tracks_clean(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with clean headers, text kept as given and numbers typed (bad cells null)."""
    return clean_tracks(spark, root)


def tracks_top_songs(spark: SparkSession, root: str) -> DataFrame:
    """The ten rows with most streams, with their audio features (null streams last)."""
    return top_songs(clean_tracks(spark, root))


def tracks_yearly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Audio-feature means per release year."""
    return yearly_trends(clean_tracks(spark, root))


def tracks_top_artists(spark: SparkSession, root: str) -> DataFrame:
    """The five artist strings with most rows and their total streams; a collaboration is its own string."""
    return top_artists(clean_tracks(spark, root))


def tracks_bpm_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per tempo band (slow, medium, fast, very fast), null tempo as its own band."""
    return bpm_distribution(clean_tracks(spark, root))


def tracks_club_songs(spark: SparkSession, root: str) -> DataFrame:
    """The ten rows with the highest mean of danceability and energy."""
    return club_songs(clean_tracks(spark, root))


def tracks_avg_streams(spark: SparkSession, root: str) -> DataFrame:
    """Average streams per track."""
    return avg_streams(clean_tracks(spark, root))


def tracks_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct title plus artists."""
    return dedup(clean_tracks(spark, root))


def tracks_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Tracks listed more than once."""
    return duplicates(clean_tracks(spark, root))


def tracks_artist_split_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per individual artist, collaborations split."""
    return artist_split_stats(clean_tracks(spark, root))


def tracks_key_mode_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per musical key: rows in major, in minor and the rest."""
    return key_mode_counts(clean_tracks(spark, root))


def tracks_monthly_releases(spark: SparkSession, root: str) -> DataFrame:
    """Tracks and mean streams per release month."""
    return monthly_releases(clean_tracks(spark, root))


def tracks_decade_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per release decade: rows, total streams, mean tempo and share in major mode."""
    return decade_summary(clean_tracks(spark, root))


def tracks_top_song_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Most streamed track of each year."""
    return top_song_per_year(clean_tracks(spark, root))


def tracks_playlist_reach(spark: SparkSession, root: str) -> DataFrame:
    """Ten tracks in most playlists."""
    return playlist_reach(clean_tracks(spark, root))


def tracks_chart_presence(spark: SparkSession, root: str) -> DataFrame:
    """Per release year: rows, rows in the charts, rows with unknown chart status, charted share."""
    return chart_presence(clean_tracks(spark, root))


def tracks_streams_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate stream percentiles per decade."""
    return streams_quantiles_approx(clean_tracks(spark, root))

