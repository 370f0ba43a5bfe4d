"""Standard reports over curated trips.

Each is one scan and one low-cardinality aggregation, so each task shuffles only a few rows.
Sums and means are exact and independent of row order and partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmeter.functions.amounts import (
    exact_sum,
    unrounded_mean,
    rounded_mean,
    rounded_ratio,
    sum_as_double,
)

# Sort columns for trips with equal amounts, in priority order.
TIE_BREAKERS = ("pickup_time", "dropoff_time", "passenger_count", "trip_distance")


def summary(trips: DataFrame) -> DataFrame:
    """Return one row with the trip count, mean distance, mean amount and total revenue."""
    return trips.agg(
        F.count("*").alias("total_trips"),
        rounded_mean("trip_distance").alias("avg_distance"),
        rounded_mean("total_amount").alias("avg_amount"),
        F.round(exact_sum("total_amount"), 2).cast("double").alias("total_revenue"),
    )


def compute_subtotals(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `trips` and the exact `amount` per group, safe to store and re-aggregate."""
    return trips.groupBy(*keys).agg(
        F.count("*").alias("trips"), exact_sum("total_amount").alias("amount")
    )


def trip_count_sort_order(key: str) -> list[Column]:
    """Return the report sort order: trip count descending, with ties broken by `key`."""
    return [F.desc("trips"), F.asc_nulls_last(key)]


def traffic_from_subtotals(hourly_subtotals: DataFrame) -> DataFrame:
    """Build the `traffic_by_hour` report from subtotals at pickup-hour grain or finer."""
    return (
        hourly_subtotals.groupBy("pickup_hour")
        .agg(
            F.sum("trips").alias("trips"),
            rounded_ratio(F.sum("amount"), F.sum("trips")).alias("avg_amount"),
        )
        .orderBy(trip_count_sort_order("pickup_hour"))
    )


def traffic_by_hour(trips: DataFrame) -> DataFrame:
    """Return the trip count and mean amount for each hour of the day, busiest first."""
    return traffic_from_subtotals(compute_subtotals(trips, "pickup_hour"))


def count_trips_by_payment(trips: DataFrame) -> DataFrame:
    """Count trips per payment type, including null. Also supports streaming DataFrames."""
    return trips.groupBy("payment_type").agg(F.count("*").alias("trips"))


def shares_from_counts(counts: DataFrame) -> DataFrame:
    """Build the `payment_shares` report from the output of `count_trips_by_payment`."""
    total_trips = counts.agg(F.sum("trips")).scalar()
    return (
        counts.withColumn("all_trips", total_trips)
        .withColumn(
            "percentage", rounded_ratio(F.col("trips") * 100, F.col("all_trips"))
        )
        .drop("all_trips")
        .orderBy(trip_count_sort_order("payment_type"))
    )


def payment_shares(trips: DataFrame) -> DataFrame:
    """Return the trip count and percentage of all trips per payment type, most used first."""
    return shares_from_counts(count_trips_by_payment(trips))


def get_top_trips_by_amount(trips: DataFrame, k: int) -> DataFrame:
    """Return the top `k` trips by amount, unrounded. Each task emits only its local top `k`."""
    order_by = [F.desc("total_amount"), *map(F.asc_nulls_last, TIE_BREAKERS)]
    return trips.select(*TIE_BREAKERS, "total_amount").orderBy(order_by).limit(k)


def costliest(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` trips by amount, highest first."""
    return get_top_trips_by_amount(trips, k).select(
        "pickup_time",
        "dropoff_time",
        "passenger_count",
        F.round("trip_distance", 2).alias("distance_miles"),
        F.round("total_amount", 2).alias("total_usd"),
    )


def hourly_average(trips: DataFrame, year: int | str) -> DataFrame:
    """Return the unrounded mean amount per hour of the day, reading one year's partitions."""
    return (
        trips.filter(F.col("year") == str(year))
        .groupBy("pickup_hour")
        .agg(unrounded_mean("total_amount").alias("avg_amount"))
    )


def pickup_range_aggregates() -> list[Column]:
    """Return aggregate expressions for `first_pickup` and `last_pickup`."""
    # Min/max on strings would force a sort aggregate; timestamps allow a hash aggregate.
    pickup_ts = F.col("pickup_time").cast("timestamp_ntz")
    return [
        F.min(pickup_ts).cast("string").alias("first_pickup"),
        F.max(pickup_ts).cast("string").alias("last_pickup"),
    ]


def compute_monthly_totals(
    trips: DataFrame, *extra_aggs: Column, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute `trips`, `revenue` and any `extra_aggs` per month, for post-load validation."""
    return trips.groupBy(*by, "year", "month").agg(
        F.count("*").alias("trips"),
        sum_as_double("total_amount").alias("revenue"),
        *extra_aggs
    )
