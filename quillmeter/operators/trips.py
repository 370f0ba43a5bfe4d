"""Validation, time parsing, plausibility checks and curation of raw trip records."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmeter.functions.amounts import is_positive
from quillmeter.functions.times import (
    FRACTION_DIGITS,
    SECONDS_PER_HOUR,
    to_epoch_seconds,
    infer_epoch_unit,
    hour_of_day,
    parse_epoch_with_unit,
    format_timestamp,
    year_and_month,
)
from quillmeter.sources.raw_trips import TIME_COLUMNS, require_needed_columns

CARD_PAYMENT = 1
MAX_TRIP_SECONDS = 6 * SECONDS_PER_HOUR
MAX_MILES_PER_HOUR = 100


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid trip must meet, keyed by rejection reason."""
    return {
        "no_pickup": F.col("tpep_pickup_datetime").isNotNull(),
        "bad_distance": is_positive("trip_distance"),
        "bad_amount": is_positive("total_amount"),
    }


def is_valid_trip() -> Column:
    """Check for a non-null pickup time (parseable or not) and a positive distance and amount."""
    return reduce(lambda left, right: left & right, _validation_rules().values())


def rejection_reason() -> Column:
    """Return the reason for the first failed validation rule, or null for a valid trip."""
    return F.coalesce(
        *[
            F.when(rule, None).otherwise(reason)
            for reason, rule in _validation_rules().items()
        ]
    )


def implausibility_reason() -> Column:
    """Return why a trip is implausible given its `duration_seconds` and distance, or null."""
    duration = F.col("duration_seconds")
    min_duration = F.col("trip_distance") * (SECONDS_PER_HOUR // MAX_MILES_PER_HOUR)
    return (
        F.when(duration.isNull(), "no_time")
        .when(duration < 1, "not_after")
        .when(duration > MAX_TRIP_SECONDS, "too_long")
        .when(duration < min_duration, "too_fast")
    )


def with_seconds(raw: DataFrame) -> DataFrame:
    """Add `pickup_second` and `dropoff_second` as epoch seconds, or null if unparseable."""

    def parse_time(name: str) -> Column:
        return to_epoch_seconds(F.col(name), raw.select(name).schema[0].dataType)

    return raw.withColumns(
        {
            f"{event}_second": parse_time(f"tpep_{event}_datetime")
            for event in ("pickup", "dropoff")
        }
    )


def with_whole_second_epochs(raw: DataFrame, unit: str | None = None) -> DataFrame:
    """Normalize both time columns to epoch seconds, inferring `unit` from length if not given.

    Curation reads ten digits as seconds, which parses a sub-second epoch from the year 2000 as
    centuries later. Run this first to avoid that. Other strings and timestamps are left unchanged.
    """
    if unit is not None and unit not in FRACTION_DIGITS:
        raise ValueError(
            f"unknown unit {unit!r}; choose from {', '.join(FRACTION_DIGITS)}"
        )

    def normalize_epoch(name: str) -> Column:
        text = F.col(name).cast("string")
        seconds = parse_epoch_with_unit(
            text, F.lit(unit) if unit else infer_epoch_unit(text)
        )
        return F.coalesce(seconds.cast("string"), text)

    epoch_cols = [
        name
        for name, dtype in raw.select(*TIME_COLUMNS).dtypes
        if "timestamp" not in dtype
    ]
    return raw.withColumns({name: normalize_epoch(name) for name in epoch_cols})


def filter_valid_trips(raw: DataFrame) -> DataFrame:
    """Return valid records with all input columns, plus epoch-second times and `pickup_hour`."""
    require_needed_columns(raw)
    return with_seconds(raw.filter(is_valid_trip())).withColumn(
        "pickup_hour", hour_of_day(F.col("pickup_second"))
    )


def get_trips_with_duration(raw: DataFrame) -> DataFrame:
    """Return valid trips with a `duration_seconds` column."""
    # The generator blocks predicate pushdown, which would re-parse the times for each filter term.
    duration = F.explode(F.array(F.col("dropoff_second") - F.col("pickup_second")))
    return filter_valid_trips(raw).withColumn("duration_seconds", duration)


def filter_plausible_trips(raw: DataFrame) -> DataFrame:
    """Return valid trips that last between one second and six hours and average at most 100 mph."""
    return get_trips_with_duration(raw).filter(implausibility_reason().isNull())


def pickup_time() -> Column:
    """Format `pickup_second` as the string column `pickup_time`."""
    return format_timestamp(F.col("pickup_second")).alias("pickup_time")


def dropoff_time() -> Column:
    """Format `dropoff_second` as the string column `dropoff_time`."""
    return format_timestamp(F.col("dropoff_second")).alias("dropoff_time")


def pickup_month() -> list[Column]:
    """Return the `year` and `month` columns derived from the pickup time."""
    return year_and_month(F.col("pickup_second"))


def curate(raw: DataFrame, *extra: Column | str) -> DataFrame:
    """Select the ten curated columns, followed by `extra`, from valid trips. Supports streaming.

    Duplicates, outliers and out-of-range dates are retained. An unparseable pickup time yields a
    null time, hour, year and month.
    """
    return filter_valid_trips(raw).select(
        F.col("vendorid").try_cast("int").alias("vendor_id"),
        pickup_time(),
        dropoff_time(),
        F.col("passenger_count").try_cast("int"),
        F.col("trip_distance").cast("double"),
        F.col("payment_type").try_cast("int"),
        F.col("total_amount").cast("double"),
        "pickup_hour",
        *pickup_month(),
        *extra,
    )


def curate_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Curate each source using its own time data type, add `source_table` and union the results."""
    return reduce(
        DataFrame.unionByName,
        [
            curate(raw, F.lit(name).alias("source_table"))
            for name, raw in sources.items()
        ],
    )
