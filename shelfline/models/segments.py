"""Market segments: k-means on price, discount, rating and popularity."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.models.training import MAX_ITERATIONS, log_convergence
from shelfline.operators.unique import build_rated_catalogue
from shelfline.sources.parquet import store
from shelfline.sources.tables import empty_table
from shelfline.workspace import checkpoint_dataframe

Point = list[float]

_FEATURE_COLUMNS = ("log_price", "discount_percentage", "rating", "log_rating_count")
_POINTS_PER_TASK = 2_000_000
_MIN_TASKS = 8


def segment_products(
    products: DataFrame, model_path: str, n_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return each rated product's 1-based ``segment_no`` and its distance to the centroid.

    Price and rating count are log-transformed, and all four features are standardised. Overwrites
    the ``scaling`` and ``centres`` tables under ``model_path``.
    """
    features = checkpoint_dataframe(
        build_rated_catalogue(products)
        .withColumn("log_price", F.log("discounted_price"))
        .withColumn("log_rating_count", F.log("rating_count"))
        .select("product_id", *_FEATURE_COLUMNS)
    )
    size = features.count()
    if size == 0:
        schema = "product_id string, segment_no int, centre_distance double"
        return empty_table(products.sparkSession, schema)

    points = _standardise(features, f"{model_path}/scaling")
    assignments = _assign_clusters(
        points, _fit_centroids(points, size, n_segments, seed), n_segments
    )
    segment_means = assignments.groupBy("segment_no").agg(
        F.count("*").alias("products"),
        F.struct(*(F.avg(name).alias(name) for name in _FEATURE_COLUMNS)).alias(
            "centre"
        ),
    )
    # Small enough to broadcast: one row per segment.
    centroids = F.broadcast(store(segment_means, f"{model_path}/centres"))
    distance = F.sqrt(
        _squared_distance([F.col("centre")[name] for name in _FEATURE_COLUMNS])
    )
    return assignments.join(centroids, "segment_no").select(
        "product_id", "segment_no", distance.alias("centre_distance")
    )


def _standardise(features: DataFrame, scaling_path: str) -> DataFrame:
    """Z-score each feature and save its mean and standard deviation. Constant features become 0."""

    def build_scaling_stats(name: str, max_abs: float) -> Column:
        # Divide by the maximum absolute value so that squaring cannot overflow.
        scale = max_abs or 1.0
        value = F.col(name) / scale
        stddev = F.when(
            F.min(name) < F.max(name), F.stddev_pop(value) * scale
        ).otherwise(0.0)
        return F.struct(
            (F.avg(value) * scale).alias("mean"), stddev.alias("spread")
        ).alias(name)

    max_abs_values = features.agg(
        *(F.max(F.abs(name)) for name in _FEATURE_COLUMNS)
    ).first()
    scaling = store(
        features.agg(*map(build_scaling_stats, _FEATURE_COLUMNS, max_abs_values)),
        scaling_path,
    ).first()
    return features.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(_FEATURE_COLUMNS, scaling)
        }
    )


def _squared_distance(centroid: Point | list[Column]) -> Column:
    return sum(
        (F.col(name) - value) ** 2 for name, value in zip(_FEATURE_COLUMNS, centroid)
    )


def _fit_centroids(
    points: DataFrame, size: int, n_segments: int, seed: int
) -> list[Point]:
    if size <= n_segments:
        return [
            list(point)
            for point in sorted(points.select(*_FEATURE_COLUMNS).distinct().collect())
        ]
    # K-means initialisation samples by row position, so partition and sort by id for determinism.
    vectors = (
        points.repartition(
            max(_MIN_TASKS, math.ceil(size / _POINTS_PER_TASK)), "product_id"
        )
        .sortWithinPartitions("product_id")
        .select(array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features"))
    )
    kmeans = KMeans(k=n_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=0.02)
    model = kmeans.fit(checkpoint_dataframe(vectors))
    log_convergence("segmentation", model.summary.numIter, MAX_ITERATIONS)
    return sorted(centroid.round(9).tolist() for centroid in model.clusterCenters())


def _assign_clusters(
    points: DataFrame, centroids: list[Point], n_segments: int
) -> DataFrame:
    """Assign points to their nearest centroid, reseeding empty clusters at the farthest point."""
    point = F.array(*_FEATURE_COLUMNS)
    while True:
        distances = (
            F.struct(
                _squared_distance(centroid).alias("gap"),
                F.lit(segment_no).alias("segment_no"),
            )
            for segment_no, centroid in enumerate(centroids, start=1)
        )
        nearest = points.withColumn("nearest", F.array_min(F.array(*distances)))
        assignments = nearest.select(*points.columns, "nearest.*")
        cluster_stats = (
            assignments.groupBy("segment_no")
            .agg(
                (F.min(point) < F.max(point)).alias("can_split"),
                F.max(F.struct("gap", point.alias("point"))).alias("worst"),
            )
            .collect()
        )
        farthest_points = [
            row.worst for row in cluster_stats if row.can_split and row.worst.gap > 0
        ]
        if len(cluster_stats) == n_segments or not farthest_points:
            return assignments
        centroids = sorted(
            [
                *(centroids[row.segment_no - 1] for row in cluster_stats),
                max(farthest_points).point,
            ]
        )
