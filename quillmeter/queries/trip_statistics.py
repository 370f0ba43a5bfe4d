"""Queries that aggregate demand, revenue and speed by time and location."""

from pyspark.sql import DataFrame, SparkSession

from quillmeter.operators import traffic
from quillmeter.operators.encounters import compute_pickup_waits, count_shareable_trips
from quillmeter.operators.trips import filter_plausible_trips
from quillmeter.queries import sql
from quillmeter.sources.tables import load_table

TRIP_ROLLUP_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT (4 - bit_count(grouping(year, month, pickup_hour, payment_type)))::INTEGER AS depth,
       year, month, pickup_hour, payment_type, count(*) AS trips,
       avg(trip_distance) AS avg_distance, avg(total_amount) AS avg_amount,
       sum(amount)::DOUBLE AS revenue
FROM trips GROUP BY ROLLUP (year, month, pickup_hour, payment_type) HAVING count(*) > 0"""


def trip_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trip metrics by year, month, pickup hour and payment type, with a grand total."""
    return traffic.roll_up(load_table(spark, data_dir, "raw_trips"))


DAILY_REVENUE_TREND_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT pulocationid, pickup_date, {sql.TRIPS_AND_REVENUE},
       (sum(sum(amount)) OVER (days RANGE INTERVAL 6 DAY PRECEDING))::DOUBLE AS week_revenue,
       (sum(sum(amount)) OVER (days RANGE BETWEEN INTERVAL 7 DAY PRECEDING
                                              AND INTERVAL 7 DAY PRECEDING))::DOUBLE
           AS revenue_week_before
FROM trips WHERE pickup_date IS NOT NULL GROUP BY pulocationid, pickup_date
WINDOW days AS (PARTITION BY pulocationid ORDER BY pickup_date)"""


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per zone, with a 7-day rolling sum and the value one week earlier."""
    return traffic.compute_revenue_trend(load_table(spark, data_dir, "raw_trips"))


WEEKDAY_HOUR_TRAFFIC_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT isodow(pickup_date)::INTEGER AS weekday, pickup_hour, count(*) AS trips,
       avg(duration_seconds) / 60 AS avg_minutes, avg(total_amount) AS avg_amount,
       sum(trip_distance) * 3600 / sum(duration_seconds) AS miles_per_hour
FROM plausible GROUP BY ALL"""


def weekday_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and average speed by weekday and pickup hour."""
    return traffic.compute_weekly_pattern(load_table(spark, data_dir, "raw_trips"))


COSTLIEST_TRIPS_PER_ZONE_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT pulocationid,
       (rank() OVER (PARTITION BY pulocationid ORDER BY total_amount DESC))::INTEGER AS place,
       pickup_time, dropoff_time, trip_distance, total_amount
FROM trips QUALIFY place <= 10"""


def costliest_trips_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips ranked in the top 10 by total amount per pickup zone; ties share a rank."""
    return traffic.get_top_trips_per_zone(load_table(spark, data_dir, "raw_trips"))


AMOUNT_PERCENTILES_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT pickup_hour, n AS trips, amounts[(50 * n + 99) // 100] AS p50,
       amounts[(90 * n + 99) // 100] AS p90, amounts[(99 * n + 99) // 100] AS p99
FROM (SELECT pickup_hour, count(*) AS n, list(total_amount ORDER BY total_amount) AS amounts
      FROM trips GROUP BY pickup_hour)"""


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 amounts by pickup hour, which are robust to outliers."""
    return traffic.compute_percentiles_by_hour(load_table(spark, data_dir, "raw_trips"))


ZONE_FLOWS_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT pulocationid, dolocationid, a.zone_name AS pickup_zone, b.zone_name AS dropoff_zone,
       {sql.TRIPS_AND_REVENUE},
       100 * count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS percentage
FROM trips
LEFT JOIN taxi_zones a ON a.locationid = pulocationid
LEFT JOIN taxi_zones b ON b.locationid = dolocationid
GROUP BY pulocationid, dolocationid, pickup_zone, dropoff_zone"""


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and revenue for each origin-destination zone pair."""
    return traffic.compute_zone_flows(
        load_table(spark, data_dir, "raw_trips"),
        load_table(spark, data_dir, "taxi_zones"),
    )


TIP_RATES_SQL = f"""
WITH {sql.TRIPS_CTES}
SELECT borough, pickup_hour, count(*) AS trips, count(*) FILTER (tip_amount > 0) AS tipped_trips,
       100 * sum(tip_amount) / sum(fare_amount) AS tip_percentage
FROM trips LEFT JOIN taxi_zones ON locationid = pulocationid
WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0 GROUP BY ALL"""


def tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip rates by borough and hour for card payments, the only type that records tips."""
    return traffic.compute_tips_by_borough(
        load_table(spark, data_dir, "raw_trips"),
        load_table(spark, data_dir, "taxi_zones"),
    )


PEAK_CONCURRENT_TRIPS_SQL = f"""
WITH {sql.TRIPS_CTES},
events AS (
    SELECT pickup_second AS second, 1 AS change, pickup_date, pickup_time FROM plausible
    UNION ALL SELECT dropoff_second, -1, NULL, NULL FROM plausible)
SELECT pickup_date, count(*) AS trips, max(under_way)::BIGINT AS peak_trips,
       first(pickup_time ORDER BY under_way DESC, second) AS peak_time
FROM (SELECT *, sum(change) OVER (ORDER BY second) AS under_way FROM events)
WHERE change = 1 GROUP BY pickup_date"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips for each day."""
    return traffic.compute_daily_peak_concurrency(
        load_table(spark, data_dir, "raw_trips")
    )


SHAREABLE_TRIPS_SQL = f"""
WITH {sql.TRIPS_CTES},
partnered AS (
    SELECT *, count(*) OVER (PARTITION BY pulocationid, dolocationid ORDER BY pickup_second
                             RANGE BETWEEN 300 PRECEDING AND 300 FOLLOWING) - 1 AS nearby
    FROM plausible WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL)
SELECT pulocationid, pickup_hour, count(*) AS trips, count(*) FILTER (nearby > 0) AS shareable,
       coalesce(sum(miles) FILTER (nearby > 0), 0)::DOUBLE AS shareable_miles,
       sum(nearby)::BIGINT AS partners
FROM partnered GROUP BY ALL"""


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with another pickup on the same route within five minutes, by zone and hour."""
    return count_shareable_trips(
        filter_plausible_trips(load_table(spark, data_dir, "raw_trips"))
    )


ZONE_PICKUP_WAITS_SQL = f"""
WITH {sql.TRIPS_CTES},
waits AS (
    SELECT d.dolocationid, d.dropoff_time[12:13]::INTEGER AS dropoff_hour,
           p.pickup_second - d.dropoff_second AS wait
    FROM plausible d ASOF LEFT JOIN plausible p
        ON p.pulocationid = d.dolocationid AND d.dropoff_second < p.pickup_second
    WHERE d.dolocationid IS NOT NULL)
SELECT dolocationid, dropoff_hour, count(*) AS dropoffs, count(wait) AS followed,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) * 50 + 99) // 100] AS p50_seconds,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) * 90 + 99) // 100] AS p90_seconds
FROM waits GROUP BY dolocationid, dropoff_hour"""


def zone_pickup_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50 and p90 waits from a drop-off to the zone's next pickup, by zone and hour."""
    return compute_pickup_waits(
        filter_plausible_trips(load_table(spark, data_dir, "raw_trips"))
    )
