"""Trip timing analysis: shareable rides and wait times until the next pickup.

Both operators avoid a self-join. They aggregate trips to one row per location and second, then
partition by day, so a window holds at most about a day of seconds however busy the location is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmeter.functions.amounts import exact_sum
from quillmeter.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    hour_of_day,
    floor_div,
)
from quillmeter.operators.ranking import compute_exact_percentiles
from quillmeter.scratch import materialize

_ROUTE_KEYS = ("pulocationid", "dolocationid")


def count_shareable_trips(trips: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Count the plausible `trips` that could have shared a taxi, per pickup zone and hour.

    A trip's partners are the other trips on the same route that start at most `within_seconds`
    before or after it, including its duplicates. `shareable` counts the trips with a partner,
    `shareable_miles` is their total distance, and `partners` sums the partner counts of all trips.
    Trips with a null zone are excluded.
    """
    if not 0 <= within_seconds <= SECONDS_PER_DAY:
        raise ValueError(
            f"within_seconds must be from 0 to a day, got {within_seconds}"
        )
    second = F.col("pickup_second")
    departures = (
        trips.dropna(subset=_ROUTE_KEYS)
        .groupBy(*_ROUTE_KEYS, second)
        .agg(F.count("*").alias("trips"), exact_sum("trip_distance").alias("miles"))
    )
    # Replicate departures near midnight into the adjacent day's partition so they count there too.
    overlapping_days = F.sequence(
        _to_epoch_day(second - within_seconds), _to_epoch_day(second + within_seconds)
    )
    route_day_window = Window.partitionBy(*_ROUTE_KEYS, "day").orderBy(second)

    def count_trips_until(offset: int) -> Column:
        frame = route_day_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.zeroifnull(F.sum("trips").over(frame))

    # Two running totals take one pass; Spark would recompute a sliding frame for every row.
    partner_count = (
        count_trips_until(within_seconds) - count_trips_until(-within_seconds - 1) - 1
    )
    has_partner = F.col("others") > 0
    return (
        departures.withColumn("day", F.explode(overlapping_days))
        .withColumn("others", partner_count)
        .filter(F.col("day") == _to_epoch_day(second))
        .groupBy("pulocationid", hour_of_day(second).alias("pickup_hour"))
        .agg(
            F.sum("trips").alias("trips"),
            _sum_if(has_partner, "trips").alias("shareable"),
            _sum_if(has_partner, "miles").cast("double").alias("shareable_miles"),
            F.sum(F.col("others") * F.col("trips")).alias("partners"),
        )
    )


def compute_pickup_waits(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90)
) -> DataFrame:
    """Compute the wait until the next pickup, per drop-off zone and hour of the plausible `trips`.

    Each drop-off is matched to the earliest strictly later pickup in its zone, with no time limit.
    `followed` counts the `dropoffs` that have a match. Columns such as `p50_seconds` hold the exact
    percentiles of their wait times, or null if there are no matches.
    """
    keys = ["dolocationid", "dropoff_hour"]
    events = materialize(_count_zone_events(trips), "zone_moments")

    def get_dropoffs(df: DataFrame) -> DataFrame:
        return df.filter(F.col("dropoffs") > 0).withColumns(
            {
                "dolocationid": F.col("zone"),
                "dropoff_hour": hour_of_day(F.col("second")),
            }
        )

    totals = (
        get_dropoffs(events).groupBy(*keys).agg(F.sum("dropoffs").alias("dropoffs"))
    )
    waits = get_dropoffs(_with_wait_time(events)).filter(F.col("wait").isNotNull())
    wait_stats = compute_exact_percentiles(
        waits, keys, "wait", percentiles, SECONDS_PER_HOUR, F.col("dropoffs")
    )
    return totals.join(wait_stats, keys, "left").select(
        *totals.columns,
        F.zeroifnull("row_count").alias("followed"),
        *[F.col(f"p{percent}").alias(f"p{percent}_seconds") for percent in percentiles],
    )


def _count_zone_events(trips: DataFrame) -> DataFrame:
    """Count `pickups` and `dropoffs` per `zone` and `second`, omitting seconds with no events."""
    events = F.stack(
        F.lit(2),
        *("pulocationid", "pickup_second", F.lit(True)),
        *("dolocationid", "dropoff_second", F.lit(False)),
    )
    return (
        trips.select(events.alias("zone", "second", "starts"))
        .filter(F.col("zone").isNotNull())
        .groupBy("zone", "second")
        .agg(
            F.count_if("starts").alias("pickups"),
            F.count_if(~F.col("starts")).alias("dropoffs"),
        )
    )


def _with_wait_time(events: DataFrame) -> DataFrame:
    """Add the `wait` from each event until the next pickup in its zone, or null if there is none.

    Each day gets an extra row for the first pickup after it, so days can be windowed independently.
    """
    pickup_second = F.when(F.col("pickups") > 0, F.col("second"))
    zone_window = Window.partitionBy("zone").orderBy(F.desc("day"))
    zone_day_window = Window.partitionBy("zone", "day").orderBy(F.desc("second"))
    preceding_rows = Window.unboundedPreceding, -1
    dated_events = events.withColumn("day", _to_epoch_day(F.col("second")))
    boundary_rows = (
        dated_events.groupBy("zone", "day")
        .agg(F.min(pickup_second).alias("second"))
        .withColumn(
            "second", F.min("second").over(zone_window.rowsBetween(*preceding_rows))
        )
        .withColumns({"pickups": F.lit(1), "dropoffs": F.lit(0)})
    )
    next_pickup = F.min(pickup_second).over(
        zone_day_window.rowsBetween(*preceding_rows)
    )
    return dated_events.unionByName(boundary_rows).withColumn(
        "wait", next_pickup - F.col("second")
    )


def _to_epoch_day(epoch_seconds: Column) -> Column:
    return floor_div(epoch_seconds, SECONDS_PER_DAY)


def _sum_if(condition: Column, value_col: str) -> Column:
    return F.sum(F.when(condition, F.col(value_col)).otherwise(0))
