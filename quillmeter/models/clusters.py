"""K-means clustering of trips on log-transformed distance, duration and amount."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmeter.functions.times import SECONDS_PER_MINUTE
from quillmeter.operators.trips import filter_plausible_trips
from quillmeter.scratch import materialize

FEATURE_COLUMNS = ("log_miles", "log_minutes", "log_amount")

# Bin each feature in steps of about 5%, so the number of grid cells doesn't grow with the trips.
CELL_WIDTH = 0.05
KMEANS_RUNS = 2
MAX_DRIFT = 0.015
ROUNDING_ERROR = 1e-16

Point = tuple[float, ...]


def cluster_trips(raw_df: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """Return `k` centres, numbered by trip distance, with their `trips` count and `squared_error`.

    The k-means iterations run on grid cells of similar trips. The centres are then refined against
    all plausible trips until each is within `MAX_DRIFT` of its cluster mean, which usually takes
    one pass. Fewer than `k` centres are returned only if there are fewer than `k` distinct trips.
    """
    minutes = F.col("duration_seconds") / SECONDS_PER_MINUTE
    points_df = (
        filter_plausible_trips(raw_df)
        .select(F.log("trip_distance"), F.log(minutes), F.log("total_amount"))
        .toDF(*FEATURE_COLUMNS)
    )
    centres = _fit_initial_centres(points_df, k, seed)
    while True:
        assigned_df = _assign_clusters(points_df, centres)
        clusters_df = materialize(_summarize_clusters(assigned_df, centres), "clusters")
        means = [tuple(row.mean) for row in sorted(clusters_df.collect())]
        extra_centres = _find_farthest_point(assigned_df) if len(means) < k else []
        drift = max(map(math.dist, centres, means), default=0.0)
        if len(means) == len(centres) and drift <= MAX_DRIFT and not extra_centres:
            return clusters_df.drop("mean")
        centres = sorted(means + extra_centres)


def _fit_initial_centres(points_df: DataFrame, k: int, seed: int) -> list[Point]:
    """Fit k-means on the grid cell means, weighted by trip count, and return the sorted centres."""
    cells_df = materialize(
        points_df.groupBy(
            *[F.floor(F.col(feature) / CELL_WIDTH) for feature in FEATURE_COLUMNS]
        )
        .agg(
            F.array(*map(F.avg, FEATURE_COLUMNS)).alias("point"),
            F.count("*").alias("trips"),
        )
        .select(array_to_vector("point").alias("features"), "trips"),
        "cells",
    )
    if cells_df.isEmpty():
        return []
    # Spark's default k-means|| initialization ignores weights and would waste centres on outliers.
    kmeans = KMeans(
        k=k, initMode="random", maxIter=100, tol=MAX_DRIFT / 3, weightCol="trips"
    )
    models = [
        kmeans.setSolver("row").setSeed(seed + run).fit(cells_df)
        for run in range(KMEANS_RUNS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(tuple(centre.tolist()) for centre in best_model.clusterCenters())


def _assign_clusters(points_df: DataFrame, centres: Sequence[Point]) -> DataFrame:
    """Add each point's nearest `cluster_no` (the first on ties) and its squared `error`."""
    squared_distances = F.array(
        *[
            sum(
                (F.col(feature) - coord) ** 2
                for feature, coord in zip(FEATURE_COLUMNS, centre)
            )
            for centre in centres
        ]
    )
    return (
        points_df.withColumn("errors", squared_distances.cast("array<double>"))
        .withColumn("error", F.array_min("errors"))
        .withColumn(
            "cluster_no", F.array_position("errors", F.col("error")).cast("int")
        )
    )


def _summarize_clusters(assigned_df: DataFrame, centres: Sequence[Point]) -> DataFrame:
    coordinates = F.lit([list(centre) for centre in centres]).cast(
        "array<array<double>>"
    )
    centre = F.element_at(coordinates, F.col("cluster_no"))
    return assigned_df.groupBy("cluster_no").agg(
        *[
            centre[index].alias(feature)
            for index, feature in enumerate(FEATURE_COLUMNS)
        ],
        F.count("*").alias("trips"),
        F.sum("error").alias("squared_error"),
        F.array(*map(F.avg, FEATURE_COLUMNS)).alias("mean"),
    )


def _find_farthest_point(assigned_df: DataFrame) -> list[Point]:
    """Return a list with the point farthest from its centre, or [] if all points lie on centres."""
    candidates_df = assigned_df.filter(F.col("error") > ROUNDING_ERROR)
    return [
        tuple(row)
        for row in candidates_df.orderBy(F.desc("error"))
        .select(*FEATURE_COLUMNS)
        .take(1)
    ]
