"""k-means run to an exact fixed point.

Points are first collapsed to distinct vectors with a weight (how many rows
share the vector), so equal vectors always share a cluster and the iterated
table is no larger than the number of distinct vectors.  Spark ML's k-means
(k-means|| seeding) gives the starting centres; Lloyd steps then repeat until
no vector changes its cluster, so every vector sits in the cluster whose centroid
(the weighted mean of its members) is nearest, ties to the lower number.

Each Lloyd step is one distributed aggregate: the assignment is a native
column expression over the k centres (k * d literals), and only the k new
centres (k * d numbers) come back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centers = list[list[float]]


def _distance_columns(features: Sequence[str], centers: Centers) -> list[Column]:
    out = []
    for c in centers:
        d = F.lit(0.0)
        for name, v in zip(features, c):
            diff = F.col(name).cast("double") - F.lit(float(v))
            d = d + diff * diff
        out.append(d)
    return out


def nearest_center(features: Sequence[str], centers: Centers) -> Column:
    """0-based index of the nearest centre (squared Euclidean), ties to the lower index."""
    dists = F.array(*_distance_columns(features, centers))
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def _weighted_means(
    vectors: DataFrame, features: Sequence[str], centers: Centers, before: Centers | None
) -> tuple[dict[int, list[float]], bool]:
    """Mean of each centre's members, and whether any vector changed its centre since ``before``."""
    own = nearest_center(features, centers)
    moved = own != nearest_center(features, before) if before else F.lit(True)
    assigned = vectors.withColumn("__c", own).withColumn("__moved", moved)
    rows = assigned.groupBy("__c").agg(
        F.sum("__w").alias("__w"),
        F.max("__moved").alias("__moved"),
        *[F.sum(F.col(f).cast("double") * F.col("__w")).alias(f) for f in features],
    ).collect()
    return {r["__c"]: [r[f] / r["__w"] for f in features] for r in rows}, any(r["__moved"] for r in rows)


def _farthest_vector(vectors: DataFrame, features: Sequence[str], centers: Centers) -> list[float]:
    dists = F.array(*_distance_columns(features, centers))
    own = F.element_at(dists, nearest_center(features, centers) + 1)
    row = vectors.select(*features, own.alias("__d")).orderBy(
        F.col("__d").desc(), *[F.col(f).asc() for f in features]
    ).first()
    return [float(row[f]) for f in features]


def fit_fixed_point(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    weight: str | None = None,
    seed: int = 7,
    max_steps: int = 500,
) -> Centers:
    """Centres of a k-means fixed point over ``points`` (rows with null features ignored).

    ``k`` is lowered to the number of distinct vectors when that is smaller.
    Stops when no vector changes its cluster; raises if that takes more than
    ``max_steps``.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    complete = points
    for f in features:
        complete = complete.filter(F.col(f).isNotNull())
    vectors = (
        complete.groupBy(*[F.col(f).cast("double").alias(f) for f in features])
        .agg(F.sum(w).alias("__w"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        n_distinct = vectors.count()
        if n_distinct == 0:
            return []
        if n_distinct <= k:
            rows = vectors.orderBy(*features).collect()
            return [[float(r[f]) for f in features] for r in rows]

        assembled = VectorAssembler(inputCols=list(features), outputCol="__v").transform(vectors)
        model = KMeans(k=k, seed=seed, featuresCol="__v", weightCol="__w", maxIter=50, tol=1e-9).fit(assembled)
        centers: Centers = [list(map(float, c)) for c in model.clusterCenters()]
        while len(centers) < k:
            centers.append(_farthest_vector(vectors, features, centers))

        before: Centers | None = None
        for _ in range(max_steps):
            means, moved = _weighted_means(vectors, features, centers, before)
            if len(means) < len(centers):
                # A centre lost all members: restart it at the worst-served vector.
                centers, before = [means[i] for i in sorted(means)], None
                while len(centers) < k:
                    centers.append(_farthest_vector(vectors, features, centers))
            elif moved:
                centers, before = [means[i] for i in range(len(centers))], centers
            else:
                return centers
        raise RuntimeError(f"vectors still change clusters after {max_steps} steps")
    finally:
        vectors.unpersist()


def assign_clusters(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    weight: str | None = None,
    seed: int = 7,
    cluster_col: str = "cluster",
) -> DataFrame:
    """``points`` with complete feature vectors, plus the fixed-point cluster number."""
    centers = fit_fixed_point(points, features, k, weight, seed)
    complete = points
    for f in features:
        complete = complete.filter(F.col(f).isNotNull())
    if not centers:
        return complete.withColumn(cluster_col, F.lit(None).cast("int"))
    return complete.withColumn(cluster_col, nearest_center(features, centers))
