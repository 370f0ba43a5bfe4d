"""Queries that replay a table through a streaming job and return the job's persisted output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.operators.reports import compute_monthly_totals
from quillmeter.queries import sql, trip_reports, word_counts
from quillmeter.scratch import new_scratch_path
from quillmeter.sources.raw_trips import TRIP_COLUMNS
from quillmeter.sources.tables import load_table
from quillmeter.streaming import text, trips
from quillmeter.streaming.feeds import replay_as_stream
from quillmeter.streaming.job import StreamingJob


def _run_replay(job_class: type[StreamingJob], df: DataFrame) -> DataFrame:
    base_path = new_scratch_path(df.sparkSession, "stream")
    job = job_class(df.sparkSession, f"{base_path}/result")
    job.catch_up(replay_as_stream(df, f"{base_path}/feed"), f"{base_path}/checkpoint")
    return job.read()


STREAM_WORD_COUNT_SQL = word_counts.WORD_COUNT_FOLDED_SQL


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words incrementally over a stream of lines."""
    lines_df = load_table(spark, data_dir, "book_lines").select(
        F.col("line_text").alias("line")
    )
    return _run_replay(text.LiveWordTotals, lines_df)


STREAM_INVERTED_INDEX_SQL = f"""
WITH {sql.LATEST_DROPS_CTES}
SELECT word, document, count(*) AS occurrences
FROM (SELECT unnest({sql.tokenize("content")}) AS word, {sql.DOCUMENT} AS document FROM latest_drops)
GROUP BY ALL"""


def stream_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an inverted index from file upserts and deletes that may arrive out of order."""
    return _run_replay(text.LiveIndex, load_table(spark, data_dir, "file_drops"))


STREAM_CURATE_TRIPS_SQL = trip_reports.CURATE_TRIPS_SQL


def stream_curate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate a stream of trip files into the partitioned table."""
    return _run_replay(trips.LiveCuratedTrips, load_table(spark, data_dir, "raw_trips"))


STREAM_HOURLY_TRAFFIC_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT pickup_time[:13] || ':00:00' AS window_start, {sql.TRIPS_AND_REVENUE},
       avg(total_amount) AS avg_amount
FROM trips WHERE pickup_time IS NOT NULL GROUP BY window_start"""


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue in hourly tumbling windows, updating them for late data."""
    return _run_replay(
        trips.LiveHourlyTraffic, load_table(spark, data_dir, "raw_trips")
    )


STREAM_PAYMENT_SHARE_SQL = trip_reports.PAYMENT_SHARE_SQL


def stream_payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the payment share report after each micro-batch."""
    return _run_replay(trips.LivePaymentShare, load_table(spark, data_dir, "raw_trips"))


STREAM_COSTLIEST_TRIPS_SQL = trip_reports.COSTLIEST_TRIPS_SQL


def stream_costliest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the running top 10 trips by total amount after each micro-batch."""
    return _run_replay(
        trips.LiveCostliestTrips, load_table(spark, data_dir, "raw_trips")
    )


STREAM_DISTINCT_TRIPS_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT year, month, {sql.TRIPS_AND_REVENUE}
FROM (SELECT DISTINCT {", ".join(TRIP_COLUMNS)}, year, month, amount FROM trips) GROUP BY ALL"""


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and curate a stream of trips, and return monthly totals."""
    raw_df = load_table(spark, data_dir, "raw_trips")
    return compute_monthly_totals(_run_replay(trips.LiveDistinctTrips, raw_df))


STREAM_ZONE_BUSY_SPELLS_SQL = f"""
WITH {sql.TRIPS_CTES},
pauses AS (
    SELECT *, pickup_second - lag(pickup_second) OVER (
        PARTITION BY pulocationid ORDER BY pickup_second) AS pause
    FROM trips WHERE pickup_second IS NOT NULL AND pulocationid IS NOT NULL)
SELECT pulocationid, min(pickup_time) AS spell_start, max(pickup_time) AS spell_end,
       {sql.TRIPS_AND_REVENUE}
FROM (SELECT *, count(*) FILTER (pause > 600) OVER (
          PARTITION BY pulocationid ORDER BY pickup_second) AS spell
      FROM pauses)
GROUP BY pulocationid, spell"""


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pickups per zone, starting a new session after a gap of over ten minutes."""
    return _run_replay(trips.LiveBusySpells, load_table(spark, data_dir, "raw_trips"))
