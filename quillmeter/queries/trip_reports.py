"""Queries that curate the raw trips and build the standard reports from the curated table."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.operators.reports import compute_monthly_totals
from quillmeter.operators.trips import curate, with_whole_second_epochs
from quillmeter.plans.trip_analytics import TripAnalyticsJob
from quillmeter.queries import sql
from quillmeter.scratch import create_scratch_database, new_scratch_path
from quillmeter.sources.monthly import MonthlyTable
from quillmeter.sources.tables import load_table, repartition_small_scan, get_table_path

REPORT_YEAR = 2026


def _create_job(spark: SparkSession, source: str) -> TripAnalyticsJob:
    output_dir = new_scratch_path(spark, "trips")
    database = create_scratch_database(spark, "trips")
    return TripAnalyticsJob(
        spark,
        source,
        f"{output_dir}/curated",
        database,
        f"{output_dir}/export",
        REPORT_YEAR,
    )


def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    job = _create_job(spark, get_table_path(data_dir, "raw_trips"))
    job.curate()
    return job.build_report(name)


CURATE_TRIPS_SQL = f"WITH {sql.TRIPS_CTES} SELECT {sql.CURATED_COLUMNS} FROM trips"


def curate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid trips as tab-separated files by year and month, and read them back."""
    table = MonthlyTable(spark, new_scratch_path(spark, "curated"), storage="tsv")
    table.replace(
        curate(repartition_small_scan(load_table(spark, data_dir, "raw_trips")))
    )
    return table.read()


CURATE_TRIPS_BY_UNIT_SQL = f"""
WITH in_seconds AS (
    SELECT * REPLACE ({sql.truncate_epoch_to_seconds("tpep_pickup_datetime")} AS tpep_pickup_datetime,
                      {sql.truncate_epoch_to_seconds("tpep_dropoff_datetime")} AS tpep_dropoff_datetime)
    FROM raw_trips)
SELECT {sql.CURATED_COLUMNS} FROM {sql.valid_trips("in_seconds")}"""


def curate_trips_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate trips with epochs normalized to seconds, so year-2000 timestamps parse correctly."""
    table = MonthlyTable(spark, new_scratch_path(spark, "curated"))
    raw_df = repartition_small_scan(load_table(spark, data_dir, "raw_trips"))
    table.replace(curate(with_whole_second_epochs(raw_df)))
    return table.read()


TRIP_SUMMARY_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT count(*) AS total_trips, {sql.round_quotient("sum(miles)", "count(*)")} AS avg_distance,
       {sql.round_quotient("sum(amount)", "count(*)")} AS avg_amount,
       {sql.round_quotient("sum(amount)", "1")} AS total_revenue
FROM trips"""


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall trip count, average distance, average amount and total revenue."""
    return _report(spark, data_dir, "trip_summary")


HOURLY_FIGURES = f"""pickup_hour, count(*) AS trips,
    {sql.round_quotient("sum(amount)", "count(*)")} AS avg_amount"""
HOURLY_TRAFFIC_SQL = (
    f"WITH {sql.TRIPS_CTES} SELECT {HOURLY_FIGURES} FROM trips GROUP BY pickup_hour"
)


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and average amount by pickup hour."""
    return _report(spark, data_dir, "hourly_traffic")


PAYMENT_SHARE_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT payment_type, count(*) AS trips,
       {sql.round_quotient("100 * count(*)", "sum(count(*)) OVER ()")} AS percentage
FROM trips GROUP BY payment_type"""


def payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of trips by payment type."""
    return _report(spark, data_dir, "payment_share")


COSTLIEST_TRIPS_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT pickup_time, dropoff_time, passenger_count,
       round(miles, 2)::DOUBLE AS distance_miles, round(amount, 2)::DOUBLE AS total_usd
FROM trips
ORDER BY total_amount DESC, pickup_time, dropoff_time, passenger_count, trip_distance LIMIT 10"""


def costliest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 trips by total amount, including outliers."""
    return _report(spark, data_dir, "costliest_trips")


HOURLY_AVERAGE_FOR_YEAR_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT pickup_hour, avg(total_amount) AS avg_amount
FROM trips WHERE year = '{REPORT_YEAR}' GROUP BY pickup_hour"""


def hourly_average_for_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average amount by pickup hour for the report year, using partition pruning."""
    return _report(spark, data_dir, "hourly_average_for_year")


TRIP_ANALYTICS_JOB_SQL = f"""
SELECT 'trip_summary' AS report, * FROM ({TRIP_SUMMARY_SQL})
UNION ALL BY NAME SELECT 'hourly_traffic' AS report, * FROM ({HOURLY_TRAFFIC_SQL})
UNION ALL BY NAME SELECT 'payment_share' AS report, * FROM ({PAYMENT_SHARE_SQL})
UNION ALL BY NAME SELECT 'costliest_trips' AS report, * FROM ({COSTLIEST_TRIPS_SQL})
UNION ALL BY NAME SELECT 'hourly_average_for_year' AS report, *
    FROM ({HOURLY_AVERAGE_FOR_YEAR_SQL})"""


def trip_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analytics job and union its five exports, labeled by a `report` column."""
    job = _create_job(spark, get_table_path(data_dir, "raw_trips"))
    job.run()
    export_dfs = [
        job.read_export(name).select(F.lit(name).alias("report"), "*")
        for name in job.report_names
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), export_dfs)


TRIP_FULL_REFRESH_RESTART_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT year, month, {sql.TRIPS_AND_REVENUE}, (sum(count(*)) OVER ())::BIGINT AS exported_trips
FROM trips GROUP BY year, month"""


def trip_full_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a full refresh of existing output that stops after curation and is restarted.

    Returns the final table's monthly totals along with the trip count from the final export.
    """
    previous_job = _create_job(spark, get_table_path(data_dir, "reissued_trips"))
    previous_job.run()
    job = replace(previous_job, source=get_table_path(data_dir, "raw_trips"))
    job.curate()
    job.run()
    exported_count = job.read_export("trip_summary").select("total_trips").scalar()
    return compute_monthly_totals(job.trips.read()).withColumn(
        "exported_trips", exported_count
    )
