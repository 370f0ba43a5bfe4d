"""One-week forecast of hourly pickups per zone."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillmeter.functions.times import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    SECONDS_PER_HOUR,
    start_of_day_seconds,
    format_timestamp,
    floor_div,
)
from quillmeter.operators.trips import filter_valid_trips
from quillmeter.scratch import materialize

HALF_LIFE_DAYS = 84
# Smoothing strength: at this many expected pickups for an hour, a zone's own history has the same
# weight as the global weekly profile.
PRIOR_WEIGHT = 50


def forecast_week(
    raw_df: DataFrame, zones_df: DataFrame, start_date: date
) -> DataFrame:
    """Return the `forecast` and actual `trips` per zone for the 168 hours from `start_date`.

    Only trips picked up before `start_date` are used for training.
    """
    hour = floor_div(
        F.col("pickup_second") - start_of_day_seconds(start_date), SECONDS_PER_HOUR
    )
    counts_df = materialize(
        filter_valid_trips(raw_df)
        .groupBy(F.col("pulocationid").alias("locationid"), hour.alias("hour"))
        .agg(F.count("*").alias("trips")),
        "hourly_pickups",
    ).dropna()
    rates_df = _estimate_weekly_rates(
        _compute_weighted_history(counts_df.filter(F.col("hour") < 0))
    )
    window_start = F.col("hour") * SECONDS_PER_HOUR + start_of_day_seconds(start_date)
    return (
        _explode_week_hours(zones_df)
        .join(counts_df, ["locationid", "hour"], "left")
        .join(rates_df, ["locationid", "hour"], "left")
        .select(
            "locationid",
            format_timestamp(window_start).alias("window_start"),
            "trips",
            "forecast",
        )
        .fillna(0)
    )


def _explode_week_hours(zones_df: DataFrame) -> DataFrame:
    hours = F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)).cast("array<long>")
    return zones_df.select("locationid", F.explode(hours).alias("hour"))


def _compute_weighted_history(counts_df: DataFrame) -> DataFrame:
    """Convert historical counts to exponentially decayed `pickups` by `hour` of the week.

    `days` is the total weight of all observed days with the same weekday; a day with no trips is
    treated as missing data. Trips are not deduplicated.
    """
    day = floor_div(F.col("hour"), HOURS_PER_DAY)
    dated_df = counts_df.withColumns(
        {
            "day": day,
            "weekday": F.pmod(day, F.lit(7)),
            "recency": F.pow(2.0, day / HALF_LIFE_DAYS),
            "hour": F.pmod("hour", F.lit(HOURS_PER_WEEK)),
        }
    )
    weekday_weights_df = (
        dated_df.select("day", "weekday", "recency")
        .distinct()
        .groupBy("weekday")
        .agg(F.sum("recency").alias("days"))
    )
    pickups = F.col("trips") * F.col("recency")
    return materialize(
        dated_df.join(weekday_weights_df, "weekday").withColumn("pickups", pickups),
        "history",
    )


def _estimate_weekly_rates(history_df: DataFrame) -> DataFrame:
    """Estimate the expected pickups per zone and `hour` of the week.

    The baseline is the zone's share of all pickups times the global weekly profile. It is adjusted
    towards the zone's own history, more strongly the more data the zone has.
    """
    profile_df = history_df.groupBy("hour", "days").agg(
        F.sum("pickups").alias("all_zones")
    )
    observed_df = (
        _explode_week_hours(history_df.select("locationid").distinct())
        .unionByName(history_df, allowMissingColumns=True)
        .groupBy("locationid", "hour")
        .agg(F.coalesce(F.sum("pickups"), F.lit(0.0)).alias("seen"))
        .withColumn("zone_total", F.sum("seen").over(Window.partitionBy("locationid")))
    )
    expected = (
        F.col("all_zones")
        * F.col("zone_total")
        / history_df.agg(F.sum("pickups")).scalar()
    )
    correction = (F.col("seen") + PRIOR_WEIGHT) / (expected + PRIOR_WEIGHT)
    return observed_df.join(profile_df, "hour").select(
        "locationid", "hour", (expected * correction / F.col("days")).alias("forecast")
    )
