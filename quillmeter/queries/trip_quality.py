"""Queries that detect data quality issues in the raw trips and measure their impact."""

from pyspark.sql import DataFrame, SparkSession

from quillmeter.operators import quality
from quillmeter.plans.trip_loads import quarantine_rejects
from quillmeter.queries import sql
from quillmeter.scratch import new_scratch_path
from quillmeter.sources.raw_trips import TRIP_COLUMNS
from quillmeter.sources.tables import load_table

DECODE_EPOCH_UNITS_SQL = f"""
WITH texts AS (
    SELECT tpep_pickup_datetime AS raw_time, count(*) AS row_count,
           CASE WHEN regexp_full_match(raw_time, '[0-9]{{1,19}}')
                THEN greatest(length(raw_time) - 8, 0) // 3 + 1 END AS unit_no
    FROM raw_trips WHERE raw_time IS NOT NULL GROUP BY raw_time)
SELECT raw_time, row_count, ['s', 'ms', 'us', 'ns'][unit_no] AS epoch_unit,
       {sql.format_timestamp("try_cast(raw_time AS HUGEINT) // (1000 ** (unit_no - 1))::BIGINT")}
           AS unit_time,
       {sql.format_timestamp(sql.seconds("raw_time"))} AS cut_time
FROM texts"""


def decode_epoch_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pickup epochs by inferred unit and by ten-digit prefix to expose parsing errors."""
    return quality.compare_timestamp_parsing(load_table(spark, data_dir, "raw_trips"))


_QUARANTINE_COLUMNS = (
    "delivery_date",
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "total_amount",
)
TRIP_QUARANTINE_SQL = f"""
SELECT CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
            WHEN coalesce(trip_distance, 0) <= 0 THEN 'bad_distance'
            WHEN coalesce(total_amount, 0) <= 0 THEN 'bad_amount' END AS reason,
       {", ".join(_QUARANTINE_COLUMNS)}
FROM raw_trips WHERE reason IS NOT NULL"""


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail validation and return them with their rejection reason."""
    raw_df = load_table(spark, data_dir, "raw_trips")
    quarantined_df = quarantine_rejects(raw_df, new_scratch_path(spark, "quarantine"))
    return quarantined_df.select("reason", *_QUARANTINE_COLUMNS)


RAW_TRIP_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
       count(DISTINCT {name}) AS distinct_count,
       min({"NULL" if data_type == "string" else name})::DOUBLE AS min_value,
       max({"NULL" if data_type == "string" else name})::DOUBLE AS max_value
FROM raw_trips""" for name, data_type in TRIP_COLUMNS.items())


def raw_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column in the trip schema: null count, distinct count and numeric min/max."""
    return quality.profile_columns(
        load_table(spark, data_dir, "raw_trips"), list(TRIP_COLUMNS)
    )


REPEATED_TRIPS_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT pickup_time, pulocationid, total_amount, count(*) AS copies,
       min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
FROM trips GROUP BY pickup_time, {", ".join(TRIP_COLUMNS)} HAVING copies > 1"""


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips that inflate the reports, with their first and last delivery dates."""
    return quality.find_duplicate_trips(load_table(spark, data_dir, "raw_trips"))


NET_REVENUE_AFTER_VOIDS_SQL = f"""
WITH {sql.TRIPS_CTES},
voids AS (
    SELECT row({", ".join(quality.VOID_MATCH_KEYS)}, -total_amount) AS trip,
           row_number() OVER (PARTITION BY trip) AS copy, true AS cancelled
    FROM raw_trips WHERE total_amount < 0),
charges AS (
    SELECT *, row({", ".join(quality.VOID_MATCH_KEYS)}, total_amount) AS trip,
           row_number() OVER (PARTITION BY trip) AS copy
    FROM trips)
SELECT year, month, count(*) AS trips, sum(amount)::DOUBLE AS gross_revenue,
       count(cancelled) AS cancelled_trips,
       coalesce(sum(amount) FILTER (cancelled IS NULL), 0)::DOUBLE AS net_revenue
FROM charges LEFT JOIN voids ON charges.trip IS NOT DISTINCT FROM voids.trip
                            AND charges.copy = voids.copy
GROUP BY year, month"""


def net_revenue_after_voids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue net of voided charges."""
    return quality.compute_net_revenue(load_table(spark, data_dir, "raw_trips"))


FARE_RECONCILIATION_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT vendor_id,
       (round(total_amount * 100) - list_sum(list_transform(
           [{", ".join(quality.FARE_COMPONENTS)}], lambda part: coalesce(round(part * 100), 0))
       ))::BIGINT AS gap_cents,
       count(*) AS trips, 100 * count(*) / sum(count(*)) OVER (PARTITION BY vendor_id) AS percentage
FROM trips GROUP BY vendor_id, gap_cents"""


def fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile totals with fare components, counting trips by vendor and discrepancy in cents."""
    return quality.reconcile_fares(load_table(spark, data_dir, "raw_trips"))


IMPLAUSIBLE_TRIPS_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT CASE WHEN duration_seconds IS NULL THEN 'no_time'
            WHEN duration_seconds < 1 THEN 'not_after'
            WHEN duration_seconds > 21600 THEN 'too_long'
            WHEN duration_seconds < 36 * trip_distance THEN 'too_fast' END AS reason,
       pickup_time, dropoff_time, duration_seconds, trip_distance, total_amount
FROM trips WHERE reason IS NOT NULL"""


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that pass validation but have a missing or implausible duration."""
    return quality.find_implausible_trips(load_table(spark, data_dir, "raw_trips"))
