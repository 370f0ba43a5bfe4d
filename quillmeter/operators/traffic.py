"""Demand, revenue and speed statistics computed from raw trip records.

Window functions here run only on pre-aggregated rows with bounded cardinality, such as days per
zone or seconds per day, and never on individual trips.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillmeter.functions.amounts import (
    exact_sum,
    is_positive,
    unrounded_mean,
    sum_as_double,
)
from quillmeter.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    epoch_to_date,
    format_timestamp,
    iso_weekday,
    floor_div,
)
from quillmeter.operators.ranking import compute_exact_percentiles, top_k_per_group
from quillmeter.operators.reports import compute_subtotals
from quillmeter.operators.trips import (
    CARD_PAYMENT,
    dropoff_time,
    pickup_month,
    pickup_time,
    filter_plausible_trips,
    filter_valid_trips,
)
from quillmeter.scratch import materialize
from quillmeter.session import tuned

PERCENTILES = (50, 90, 99)

_SORT_FALLBACK_THRESHOLD_KEY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)


def roll_up(raw: DataFrame) -> DataFrame:
    """Roll up trip metrics by year, month, hour and payment type; `depth` 0 is the grand total."""
    levels = ("year", "month", "pickup_hour", "payment_type")
    # Pre-aggregate to the finest grain, because a rollup duplicates its input once per level.
    pre_aggregated = (
        filter_valid_trips(raw)
        .groupBy(*pickup_month(), "pickup_hour", "payment_type")
        .agg(
            F.count("*").alias("trips"),
            exact_sum("trip_distance").alias("miles"),
            exact_sum("total_amount").alias("amount"),
        )
    )
    miles, revenue = (F.sum(name).cast("double") for name in ("miles", "amount"))
    return (
        pre_aggregated.rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("trips").alias("trips"),
            (miles / F.sum("trips")).alias("avg_distance"),
            (revenue / F.sum("trips")).alias("avg_amount"),
            revenue.alias("revenue"),
        )
        .select("depth", *levels, "trips", "avg_distance", "avg_amount", "revenue")
    )


def compute_revenue_trend(raw: DataFrame) -> DataFrame:
    """Compute daily revenue per pickup zone, with its rolling 7-day total and 7-day lag."""
    daily_totals = compute_subtotals(
        filter_valid_trips(raw),
        "pulocationid",
        epoch_to_date(F.col("pickup_second")).alias("pickup_date"),
    ).filter(F.col("pickup_date").isNotNull())
    zone_window = Window.partitionBy("pulocationid").orderBy(F.unix_date("pickup_date"))
    rolling_revenue, lagged_revenue = (
        F.sum("amount").over(zone_window.rangeBetween(*frame))
        for frame in ((-6, 0), (-7, -7))
    )
    return daily_totals.select(
        "pulocationid",
        "pickup_date",
        "trips",
        F.col("amount").cast("double").alias("revenue"),
        rolling_revenue.cast("double").alias("week_revenue"),
        lagged_revenue.cast("double").alias("revenue_week_before"),
    )


def compute_weekly_pattern(raw: DataFrame) -> DataFrame:
    """Compute count and mean duration, amount and speed of plausible trips by weekday and hour."""
    seconds = F.sum("duration_seconds")
    return (
        filter_plausible_trips(raw)
        .groupBy(iso_weekday(F.col("pickup_second")).alias("weekday"), "pickup_hour")
        .agg(
            F.count("*").alias("trips"),
            (seconds / (F.count("*") * SECONDS_PER_MINUTE)).alias("avg_minutes"),
            unrounded_mean("total_amount").alias("avg_amount"),
            (sum_as_double("trip_distance") / (seconds / SECONDS_PER_HOUR)).alias(
                "miles_per_hour"
            ),
        )
    )


def get_top_trips_per_zone(raw: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` trips by total amount in each pickup zone, including ties.

    Distinct amounts are ranked and then joined back to the trips, so no task has to sort tied rows.
    """
    # Wrap the join key in a struct so that null zones also match.
    trips = filter_valid_trips(raw).withColumn("zone", F.struct("pulocationid"))
    amount_counts = trips.groupBy("pulocationid", "total_amount").count()
    top_amounts = top_k_per_group(
        amount_counts, ["pulocationid"], [F.desc("total_amount")], k
    )
    running_count = F.sum("count").over(
        Window.partitionBy("pulocationid").orderBy("place")
    )
    ranks = top_amounts.select(
        F.struct("pulocationid").alias("zone"),
        "total_amount",
        (running_count - F.col("count") + 1).alias("place"),
    ).filter(F.col("place") <= k)
    return trips.join(materialize(ranks, "places"), ["zone", "total_amount"]).select(
        "pulocationid",
        F.col("place").cast("int"),
        pickup_time(),
        dropoff_time(),
        "trip_distance",
        "total_amount",
    )


def compute_percentiles_by_hour(
    raw: DataFrame, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact percentiles of the total amount per pickup hour, without interpolation."""
    return compute_exact_percentiles(
        filter_valid_trips(raw),
        ["pickup_hour"],
        "total_amount",
        percents,
        block_width=1.0,
    ).withColumnRenamed("row_count", "trips")


def estimate_percentiles_by_zone(
    raw: DataFrame, percents: Sequence[int] = PERCENTILES, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate total amount percentiles per pickup zone, within `rank_error` of the true rank."""
    estimates = F.percentile_approx(
        "total_amount", [percent / 100 for percent in percents], round(1 / rank_error)
    )
    zone_percentiles = (
        filter_valid_trips(raw)
        .groupBy("pulocationid")
        .agg(
            F.count("*").alias("trips"),
            *[
                estimates[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ],
        )
    )
    # Above this many groups (128 by default), a task falls back to sort-based aggregation.
    with tuned(raw.sparkSession, {_SORT_FALLBACK_THRESHOLD_KEY: 1_024}):
        return materialize(zone_percentiles, "zone_percentiles")


def compute_zone_flows(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trips, revenue and percentage of the origin's trips per origin-destination pair."""
    flows = compute_subtotals(filter_valid_trips(raw), "pulocationid", "dolocationid")
    departures = F.sum("trips").over(Window.partitionBy("pulocationid"))
    flows = flows.withColumn("percentage", F.col("trips") * 100 / departures)
    for join_key, label in (
        ("pulocationid", "pickup_zone"),
        ("dolocationid", "dropoff_zone"),
    ):
        lookup = zones.select(
            F.col("locationid").alias(join_key), F.col("zone_name").alias(label)
        )
        flows = flows.join(lookup, join_key, "left")
    return flows.select(
        "pulocationid",
        "dolocationid",
        "pickup_zone",
        "dropoff_zone",
        "trips",
        F.col("amount").cast("double").alias("revenue"),
        "percentage",
    )


def compute_tips_by_borough(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute tipped trip counts and tip percentage of card payments by pickup borough and hour."""
    has_tip = is_positive("tip_amount")
    zone_totals = (
        filter_valid_trips(raw)
        .filter((F.col("payment_type") == CARD_PAYMENT) & is_positive("fare_amount"))
        .filter(has_tip | (F.col("tip_amount") == 0))
        .groupBy(F.col("pulocationid").alias("locationid"), "pickup_hour")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(has_tip).alias("tipped_trips"),
            exact_sum("tip_amount").alias("tips"),
            exact_sum("fare_amount").alias("fares"),
        )
    )
    tips, fares = (F.sum(name).cast("double") for name in ("tips", "fares"))
    return (
        zone_totals.join(zones, "locationid", "left")
        .groupBy("borough", "pickup_hour")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("tipped_trips").alias("tipped_trips"),
            F.try_divide(tips * 100, fares).alias("tip_percentage"),
        )
    )


def compute_daily_peak_concurrency(raw: DataFrame) -> DataFrame:
    """Compute the daily peak of concurrent plausible trips, measured at pickups, and its time.

    Uses a sweep line: each trip emits +1 at pickup and -1 at drop-off. A trip that crosses midnight
    emits another +1 at midnight, so each day is processed independently, over at most 86,400 rows.
    """
    pickup = F.col("pickup_second")
    dropoff = F.col("dropoff_second")
    midnight = floor_div(dropoff, SECONDS_PER_DAY) * SECONDS_PER_DAY
    events = [
        (pickup, 1, 1),
        (dropoff, -1, 0),
        (F.when(midnight > pickup, midnight), 1, 0),
    ]
    event_structs = [
        F.struct(
            second.alias("second"),
            F.lit(delta).alias("change"),
            F.lit(pickups).alias("pickups"),
        )
        for second, delta, pickups in events
    ]
    day_window = Window.partitionBy("pickup_date").orderBy("second")
    concurrency_by_second = (
        filter_plausible_trips(raw)
        .select(F.inline(F.array(*event_structs)))
        .filter(F.col("second").isNotNull())
        .groupBy("second")
        .agg(F.sum("change").alias("change"), F.sum("pickups").alias("pickups"))
        .withColumn("pickup_date", epoch_to_date(F.col("second")))
        .withColumn("under_way", F.sum("change").over(day_window))
    )
    earliest_peak = F.min(F.struct(-F.col("under_way"), "second"))["second"]
    return (
        concurrency_by_second.filter(F.col("pickups") > 0)
        .groupBy("pickup_date")
        .agg(
            F.sum("pickups").alias("trips"),
            F.max("under_way").alias("peak_trips"),
            format_timestamp(earliest_peak).alias("peak_time"),
        )
    )
