"""Queries that load additional trip deliveries into the curated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.operators.quality import compare_deliveries
from quillmeter.operators.reports import compute_monthly_totals, pickup_range_aggregates
from quillmeter.operators.trips import curate, curate_sources
from quillmeter.plans.trip_catalog import TripCatalogJob
from quillmeter.plans.trip_loads import DeliveryLoader, HourlyTrafficReport
from quillmeter.queries import sql
from quillmeter.queries.trip_reports import HOURLY_FIGURES
from quillmeter.scratch import create_scratch_database, new_scratch_path
from quillmeter.sources.monthly import CURATED_SCHEMA, MonthlyTable
from quillmeter.sources.raw_trips import read_trips
from quillmeter.sources.tables import load_table, get_table_path

# Expected trips after the reissued delivery overwrites the monthly partitions it has trips in.
_AFTER_REISSUE = f"""{sql.TRIPS_CTES},
reissue AS {sql.valid_trips("reissued_trips")},
remaining AS (
    SELECT *, true AS reissued FROM reissue
    UNION ALL
    SELECT *, false FROM trips ANTI JOIN reissue
        ON trips.year IS NOT DISTINCT FROM reissue.year
        AND trips.month IS NOT DISTINCT FROM reissue.month)"""

READ_TRIPS_BY_POSITION_SQL = """
SELECT try_cast(provider AS INTEGER) AS vendorid, started_at AS tpep_pickup_datetime,
       ended_at AS tpep_dropoff_datetime, try_cast(trunc(riders) AS INTEGER) AS passenger_count,
       miles AS trip_distance, try_cast(rate_code AS INTEGER) AS ratecodeid,
       stored_flag AS store_and_fwd_flag, try_cast(start_zone AS INTEGER) AS pulocationid,
       try_cast(end_zone AS INTEGER) AS dolocationid, try_cast(pay_code AS INTEGER) AS payment_type,
       fare AS fare_amount, extras AS extra, tax AS mta_tax, tip AS tip_amount,
       tolls AS tolls_amount, improvement AS improvement_surcharge, charged AS total_amount,
       congestion AS congestion_surcharge
FROM fleet_trips"""


def read_trips_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read another fleet's records into the trip schema, mapping and casting columns by position."""
    return read_trips(
        spark, [get_table_path(data_dir, "fleet_trips")], by_position=True
    )


REPLACE_TRIP_MONTHS_SQL = f"""
WITH {_AFTER_REISSUE}
SELECT year, month, {sql.TRIPS_AND_REVENUE}, reissued FROM remaining GROUP BY ALL"""


def replace_trip_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the partitions covered by a corrected delivery and return totals for all months."""
    table = MonthlyTable(
        spark, new_scratch_path(spark, "curated"), f"{CURATED_SCHEMA}, reissued boolean"
    )
    original_df, reissued_df = (
        load_table(spark, data_dir, name) for name in ("raw_trips", "reissued_trips")
    )
    table.replace(curate(original_df, F.lit(False).alias("reissued")))
    table.replace_partitions(curate(reissued_df, F.lit(True).alias("reissued")))
    return compute_monthly_totals(table.read(), F.bool_or("reissued").alias("reissued"))


REFRESH_HOURLY_TRAFFIC_SQL = f"""
WITH {_AFTER_REISSUE} SELECT {HOURLY_FIGURES} FROM remaining GROUP BY pickup_hour"""


def refresh_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly report, then refresh it incrementally from only the reissued months."""
    report = HourlyTrafficReport(spark, new_scratch_path(spark, "hourly_traffic"))
    report.refresh(curate(load_table(spark, data_dir, "raw_trips")))
    report.refresh(curate(load_table(spark, data_dir, "reissued_trips")))
    return report.read()


LOAD_TRIP_DELIVERIES_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT delivery_date, raw_rows, count(amount) AS loaded_trips,
       count(*) FILTER (delivery_date - pickup_date >= 2) AS late_trips,
       count(DISTINCT [year, month]) FILTER (amount IS NOT NULL) AS months_touched
FROM (SELECT delivery_date, count(*) AS raw_rows FROM raw_trips GROUP BY delivery_date)
LEFT JOIN trips USING (delivery_date) GROUP BY ALL"""


def load_trip_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier half of the deliveries, rerun on the full input, and return the ledger."""
    raw_df = load_table(spark, data_dir, "raw_trips")
    median_date = raw_df.agg(F.percentile_approx("delivery_date", 0.5, 100)).first()[0]
    loader = DeliveryLoader(spark, new_scratch_path(spark, "deliveries"))
    loader.load(raw_df.filter(F.col("delivery_date") < F.lit(median_date)))
    loader.load(raw_df)
    return loader.ledger.read()


CURATE_MIXED_FLEETS_SQL = f"""
WITH {sql.TRIPS_CTES},
both_fleets AS (
    SELECT 'raw_trips' AS source_table, pickup_time, amount FROM trips
    UNION ALL
    SELECT 'fleet_trips', strftime(started_at, '%Y-%m-%d %H:%M:%S'), {sql.to_decimal("charged")}
    FROM fleet_trips WHERE started_at IS NOT NULL AND miles > 0 AND charged > 0)
SELECT source_table, pickup_time[:4] AS year, pickup_time[6:7] AS month, {sql.TRIPS_AND_REVENUE},
       min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup
FROM both_fleets GROUP BY ALL"""


def curate_mixed_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate two fleets with different time formats into one table and return monthly totals."""
    sources = {
        "raw_trips": read_trips(spark, [get_table_path(data_dir, "raw_trips")]),
        "fleet_trips": read_trips_by_position(spark, data_dir),
    }
    schema = f"{CURATED_SCHEMA}, source_table string"
    table = MonthlyTable(spark, new_scratch_path(spark, "curated"), schema)
    table.replace(curate_sources(sources))
    return compute_monthly_totals(
        table.read(), *pickup_range_aggregates(), by=["source_table"]
    )


REISSUE_CHANGES_SQL = f"""
WITH {sql.TRIPS_CTES},
counted AS (
    SELECT {sql.CURATED_COLUMNS}, amount, count(*) FILTER (old) AS a, count(*) FILTER (NOT old) AS b
    FROM (SELECT *, true AS old FROM trips
          UNION ALL SELECT *, false FROM {sql.valid_trips("reissued_trips")})
    GROUP BY ALL)
SELECT year, month, sum(least(a, b))::BIGINT AS unchanged,
       sum(greatest(a - b, 0))::BIGINT AS removed, sum(greatest(b - a, 0))::BIGINT AS added,
       sum(amount * (b - a)::INTEGER)::DOUBLE AS revenue_change
FROM counted GROUP BY year, month HAVING sum(b) > 0"""


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per month that a corrected delivery would leave unchanged, remove or add."""
    return compare_deliveries(
        load_table(spark, data_dir, "raw_trips"),
        load_table(spark, data_dir, "reissued_trips"),
    )


TRIP_CATALOG_JOB_SQL = f"""
WITH records AS (
    SELECT {sql.format_timestamp(sql.seconds("tpep_pickup_datetime"))} AS pickup_time,
           try_cast(pulocationid AS INTEGER) AS zone,
           CASE WHEN tpep_pickup_datetime IS NOT NULL AND trip_distance > 0 AND total_amount > 0
                THEN {sql.to_decimal("total_amount")} END AS amount
    FROM raw_trips)
SELECT pickup_time[:4] AS year, pickup_time[6:7] AS month, count(*) AS raw_rows,
       count(DISTINCT zone) AS pickup_zones, count(amount) AS trips,
       coalesce(sum(amount), 0)::DOUBLE AS revenue, count(amount) > 0 AS listed
FROM records GROUP BY ALL"""


def trip_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two successive deliveries to the same catalog tables, then reconcile the tables."""
    database = create_scratch_database(spark, "trips")
    for source_table in ("reissued_trips", "raw_trips"):
        source_path = get_table_path(data_dir, source_table)
        job = TripCatalogJob(
            spark, source_path, f"{database}.raw_trips", f"{database}.trips"
        )
        job.run()
    return job.reconcile()
