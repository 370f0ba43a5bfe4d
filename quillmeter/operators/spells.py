"""Sessionization of demand: a session (spell) is a series of pickups in a zone with no long gap.

A session is a row of `pulocationid`, `first_second`, `last_second`, `trips` and exact `amount`.
Pickups are aggregated per second and sessionized within each day before being merged across days.
However busy a zone is, its task therefore processes at most about one row per inactivity gap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmeter.functions.amounts import DECIMAL_TYPE
from quillmeter.functions.times import SECONDS_PER_DAY, format_timestamp, floor_div
from quillmeter.operators.reports import compute_subtotals
from quillmeter.operators.trips import filter_valid_trips

MAX_PAUSE_SECONDS = 600


def _with_session_ids(
    intervals: DataFrame, max_gap: int, *partition_cols: str
) -> DataFrame:
    """Add a session ID, `run`, shared by a zone's intervals that overlap or are within `max_gap`."""
    window = Window.partitionBy("pulocationid", *partition_cols).orderBy("first_second")
    previous_end = F.max("last_second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = F.when(
        F.col("first_second") - previous_end > max_gap, 1
    ).otherwise(0)
    return intervals.withColumn("run", starts_session).withColumn(
        "run", F.sum("run").over(window)
    )


def _session_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that merge a session's intervals into one row."""
    return {
        "first_second": F.min("first_second"),
        "last_second": F.max("last_second"),
        "trips": F.sum("trips"),
        "amount": F.sum("amount"),
    }


def _sessionize_by_day(raw_trips: DataFrame, max_gap: int) -> DataFrame:
    zone = F.col("pulocationid").cast("long").alias("pulocationid")
    per_second_totals = (
        compute_subtotals(
            filter_valid_trips(raw_trips),
            zone,
            F.col("pickup_second").alias("first_second"),
        )
        .dropna(subset=["pulocationid", "first_second"])
        .withColumn("last_second", F.col("first_second"))
        .withColumn("day", floor_div(F.col("first_second"), SECONDS_PER_DAY))
    )
    return (
        _with_session_ids(per_second_totals, max_gap, "day")
        .groupBy("pulocationid", "day", "run")
        .agg(*[expr.alias(name) for name, expr in _session_aggregates().items()])
        .drop("day", "run")
    )


def _find_nearby_sessions(
    existing: DataFrame, raw_trips: DataFrame, max_gap: int
) -> DataFrame:
    """Return existing sessions within `max_gap` seconds of a day with a pickup in `raw_trips`."""
    pickup_day = floor_div(F.col("pickup_second"), SECONDS_PER_DAY)
    pickup_days = (
        filter_valid_trips(raw_trips).select(pickup_day.alias("day")).distinct()
    )
    session_days = F.sequence(
        floor_div(F.col("first_second") - max_gap, SECONDS_PER_DAY),
        floor_div(F.col("last_second") + max_gap, SECONDS_PER_DAY),
    )
    return existing.filter(
        F.arrays_overlap(session_days, pickup_days.agg(F.collect_list("day")).scalar())
    )


def compute_session_changes(
    existing: DataFrame, raw_trips: DataFrame, max_gap: int = MAX_PAUSE_SECONDS
) -> DataFrame:
    """Compute the changes needed to merge the valid `raw_trips` into the `existing` sessions.

    The result has a row for each new or updated session, and a row flagged `absorbed` for each
    existing session that was merged into an earlier one.
    """
    nearby = _find_nearby_sessions(existing, raw_trips, max_gap).withColumn(
        "is_new", F.lit(False)
    )
    intervals = nearby.unionByName(
        _sessionize_by_day(raw_trips, max_gap).withColumn("is_new", F.lit(True))
    )
    session_window = Window.partitionBy("pulocationid", "run")
    # The earliest interval represents the session: it keeps its start and gets the other aggregates.
    aggregates = {
        name: expr.over(session_window) for name, expr in _session_aggregates().items()
    }
    del aggregates["first_second"]
    return (
        _with_session_ids(intervals, max_gap)
        .withColumns(
            {
                **aggregates,
                "absorbed": F.row_number().over(
                    session_window.orderBy("first_second", "is_new")
                )
                > 1,
                "is_touched": F.max("is_new").over(session_window),
            }
        )
        .filter(F.col("is_touched") & ~(F.col("absorbed") & F.col("is_new")))
        .withColumn("amount", F.col("amount").cast(DECIMAL_TYPE))
        .select(*existing.columns, "absorbed")
    )


def format_sessions(sessions: DataFrame) -> DataFrame:
    """Format sessions for reporting, with timestamps as strings."""
    return sessions.select(
        "pulocationid",
        format_timestamp(F.col("first_second")).alias("spell_start"),
        format_timestamp(F.col("last_second")).alias("spell_end"),
        "trips",
        F.col("amount").cast("double").alias("revenue"),
    )
