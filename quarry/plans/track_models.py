"""Statistical views of the catalogue: sound-profile clusters, a linear model
of streams and feature correlations.

All three reduce the catalogue with distributed aggregates: k-means collapses
repeated vectors and iterates on the distinct ones, least squares is Spark
ML's normal-equation solver (one pass builds X'X and X'y), and correlations
are native ``corr`` aggregates.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.kmeans import assign_clusters
from quarry.plans.tracks import clean_tracks

SOUND_FEATURES = [
    "danceability_percent",
    "energy_percent",
    "valence_percent",
    "acousticness_percent",
    "speechiness_percent",
]
REGRESSION_COLUMNS = [
    "in_charts",
    "danceability_percent",
    "energy_percent",
    "valence_percent",
    "acousticness_percent",
    "bpm",
]
CORRELATED_FEATURES = [
    "bpm",
    "danceability_percent",
    "energy_percent",
    "valence_percent",
    "acousticness_percent",
    "in_playlists",
    "in_charts",
]


def feature_clusters(tracks: DataFrame, k: int = 6) -> DataFrame:
    """Rows with all five sound features, each with its k-means cluster (unscaled percents)."""
    staged = tracks.select("track_name", "artists_name", *SOUND_FEATURES)
    return assign_clusters(staged, SOUND_FEATURES, k).select(
        "track_name", "artists_name", *SOUND_FEATURES, "cluster"
    )


def streams_regression(tracks: DataFrame) -> DataFrame:
    """Ordinary least squares of log10(streams) on log10(1 + in_playlists) and six columns."""
    complete = tracks.filter((F.col("streams") > 0) & (F.col("in_playlists") >= 0))
    for c in REGRESSION_COLUMNS:
        complete = complete.filter(F.col(c).isNotNull())
    terms = ["log_playlists", *REGRESSION_COLUMNS]
    staged = complete.select(
        F.log10(F.col("streams").cast("double")).alias("y"),
        F.log10(F.col("in_playlists").cast("double") + 1).alias("log_playlists"),
        *[F.col(c).cast("double").alias(c) for c in REGRESSION_COLUMNS],
    )
    assembled = VectorAssembler(inputCols=terms, outputCol="features").transform(staged)
    model = LinearRegression(
        featuresCol="features", labelCol="y", regParam=0.0, solver="normal", standardization=False
    ).fit(assembled)
    rows_used = model.summary.numInstances
    coefficients = [("intercept", float(model.intercept))] + [
        (t, float(v)) for t, v in zip(terms, model.coefficients.toArray())
    ]
    spark = tracks.sparkSession
    return spark.createDataFrame(
        [(t, v, int(rows_used)) for t, v in coefficients], "term STRING, coefficient DOUBLE, rows_used BIGINT"
    )


def feature_correlations(tracks: DataFrame) -> DataFrame:
    """Pearson correlation of streams with each feature over rows where both are present."""
    streams = F.col("streams").cast("double")
    aggs = []
    for f in CORRELATED_FEATURES:
        both = F.col("streams").isNotNull() & F.col(f).isNotNull()
        x = F.when(both, streams)
        y = F.when(both, F.col(f).cast("double"))
        aggs += [
            F.count_if(both).alias(f"n_{f}"),
            F.corr(x, y).alias(f"r_{f}"),
            F.stddev_pop(x).alias(f"sx_{f}"),
            F.stddev_pop(y).alias(f"sy_{f}"),
        ]
    wide = tracks.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"n_{f}").alias("pairs"),
                F.when(
                    (F.col(f"n_{f}") >= 2) & (F.col(f"sx_{f}") > 0) & (F.col(f"sy_{f}") > 0),
                    F.col(f"r_{f}"),
                ).alias("correlation"),
            )
            for f in CORRELATED_FEATURES
        ]
    )
    return wide.select(F.inline(rows))


def tracks_feature_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Six sound profiles by k-means on audio features."""
    return feature_clusters(clean_tracks(spark, root))


def tracks_streams_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares model of log streams."""
    return streams_regression(clean_tracks(spark, root))


def tracks_feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of streams with each feature."""
    return feature_correlations(clean_tracks(spark, root))
