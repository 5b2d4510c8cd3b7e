"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tidemart.catalog import job
from tidemart.defaults import REPORT_DAY
from tidemart.functions.numbers import total
from tidemart.functions.times import to_epoch_day
from tidemart.plans.orders import get_placed_orders
from tidemart.session import materialize
from tidemart.sources.tables import load

NUM_RESTARTS = 48
# Centroid initialization runs on points binned into a grid with this many steps per feature.
GRID_STEPS = 32

_RFM_COLUMNS = ("recency_days", "orders", "amount")
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.002


def with_scaled_features(buyers: DataFrame) -> DataFrame:
    """Add ``point``, the log RFM features standardized to mean 0 and variance 1, and its grid ``cell``."""
    log_features = [log1p(greatest(column, lit(0))) for column in _RFM_COLUMNS]
    stats = buyers.select(
        *(struct(avg(x), stddev_pop(x), F.min(x), F.max(x)) for x in log_features)
    ).first()
    point, cell = [], []
    for feature, (mean, stddev, low, high) in zip(log_features, stats):
        point.append((feature - mean) / stddev if low != high else lit(0.0))
        cell.append(
            floor((feature - low) / (high - low) * GRID_STEPS)
            if low != high
            else lit(0)
        )
    return buyers.withColumns({"point": array(*point), "cell": array(*cell)})


def assign_segments(points: DataFrame, num_clusters: int) -> DataFrame:
    """Add the k-means ``segment`` of each point.

    A single run may converge to a poor local optimum, so k-means is restarted many times on the grid
    cells, which summarize all points and are bounded in number. The best centroids are then refined
    on the full dataset.
    """
    mean_point = array(*(avg(col("point")[axis]) for axis in range(len(_RFM_COLUMNS))))
    cells = sorted(points.groupBy("cell").agg(mean_point, count("*")).collect())
    if not cells:
        return points.withColumn("segment", lit(0))
    _, means, counts = map(np.array, zip(*cells))
    runs = (
        _fit_weighted_kmeans(means, counts, min(num_clusters, len(cells)), seed)
        for seed in range(NUM_RESTARTS)
    )
    _, centroids = min(runs, key=lambda run: round(run[0], 6))
    for _ in range(_MAX_ITERATIONS):
        cluster_stats = (
            _assign_nearest_centroid(points, centroids)
            .groupBy("segment")
            .agg(mean_point, F.max(struct("distance", "point")))
        )
        _, new_centroids, farthest_per_cluster = zip(*sorted(cluster_stats.collect()))
        max_distance, farthest_point = max(farthest_per_cluster)
        if len(new_centroids) < num_clusters and max_distance > 1e-20:
            new_centroids = (*new_centroids, farthest_point)
        elif (
            len(new_centroids) == len(centroids)
            and np.abs(centroids - new_centroids).max() < _CONVERGENCE_TOLERANCE
        ):
            break
        centroids = np.array(new_centroids)
    return _assign_nearest_centroid(points, centroids).drop("distance")


def _assign_nearest_centroid(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    distances = (
        " + ".join(f"pow(point[{n}] - {x!r}D, 2)" for n, x in enumerate(row))
        for row in centroids.tolist()
    )
    candidates_sql = ", ".join(
        f"struct({distance} AS distance, {n} AS segment)"
        for n, distance in enumerate(distances)
    )
    return points.selectExpr("*", f"inline(array(array_min(array({candidates_sql}))))")


def _fit_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd's algorithm with k-means++ initialization and return the cost and centroids."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    centroids = rng.choice(cells, 1, p=weights / weights.sum())
    while len(centroids) < num_clusters:
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
    labels = None
    while not np.array_equal(
        labels, labels := squared_distances(centroids).argmin(axis=1)
    ):
        for label in np.unique(labels):
            centroids[label] = np.average(
                cells[labels == label], axis=0, weights=weights[labels == label]
            )
    return weights @ squared_distances(centroids).min(axis=1), centroids


@job
def buyer_segments(
    spark: SparkSession, data_dir: str, last_day: str = REPORT_DAY, segments: int = 5
) -> DataFrame:
    """Return each buyer's days since last order, order count, total spend and k-means segment."""
    buyers = materialize(
        get_placed_orders(load(spark, data_dir, "order_info"))
        .filter(col("user_id").isNotNull() & (col("create_date") <= last_day))
        .groupBy("user_id")
        .agg(
            expr(
                f"{to_epoch_day(last_day)} - max(unix_date(date(create_date))) AS recency_days"
            ),
            expr("count(*) AS orders"),
            total("total_amount").alias("amount"),
        )
    )
    return assign_segments(with_scaled_features(buyers), segments).drop("point", "cell")
