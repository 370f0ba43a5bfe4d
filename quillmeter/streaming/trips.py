"""Streaming jobs that maintain curated trips and reports from raw trip records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quillmeter.functions.amounts import DECIMAL_TYPE, unrounded_mean, sum_as_double
from quillmeter.functions.times import SECONDS_PER_HOUR, format_timestamp, floor_div
from quillmeter.operators import reports, skew, spells
from quillmeter.operators.trips import curate, filter_valid_trips
from quillmeter.scratch import temporarily
from quillmeter.sources.keyed import KeyedTable
from quillmeter.sources.monthly import CURATED_SCHEMA, MONTH_KEYS, MonthlyTable
from quillmeter.sources.raw_trips import TRIP_COLUMNS
from quillmeter.streaming.job import StreamingJob


class LiveCuratedTrips(StreamingJob):
    """Append every valid trip to the curated table exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        self._trips = MonthlyTable(spark, folder)

    def read(self) -> DataFrame:
        """Return the curated trips written so far."""
        return self._trips.read()

    def _writer(self, raw_trips: DataFrame) -> DataStreamWriter:
        return self._trips.append_stream(curate(raw_trips))


def _fingerprint() -> Column:
    """Return a SHA-256 digest of all `TRIP_COLUMNS`, used as the deduplication key."""
    # Adding zero normalizes -0.0 to 0.0; the two are equal but would serialize differently.
    values = [
        (F.col(name) + 0.0 if dtype == "double" else F.col(name)).alias(str(position))
        for position, (name, dtype) in enumerate(TRIP_COLUMNS.items())
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256)).alias("fingerprint")


class LiveDistinctTrips(StreamingJob):
    """Append only the first occurrence of each valid trip to a curated table.

    Each micro-batch is deduplicated against the fingerprints already in the table. No streaming
    state accumulates, and replaying input is idempotent even with a new checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._trips = MonthlyTable(
            spark, folder, f"{CURATED_SCHEMA}, fingerprint binary"
        )

    def read(self) -> DataFrame:
        """Return the deduplicated curated trips written so far."""
        return self._trips.read().drop("fingerprint")

    def _writer(self, raw_trips: DataFrame) -> DataStreamWriter:
        return raw_trips.writeStream.foreachBatch(
            lambda batch_df, _: self._add_unseen(batch_df)
        )

    def _add_unseen(self, raw_trips: DataFrame) -> None:
        with temporarily(curate(raw_trips, _fingerprint()), "arrived") as incoming:
            candidates = incoming.withColumn("is_new", F.lit(True))
            if self._trips.exists():
                candidates = candidates.unionByName(
                    self._known(incoming), allowMissingColumns=True
                )
            # One shuffle deduplicates within the batch and against the table, and sets file layout.
            dedup_window = Window.partitionBy(*MONTH_KEYS, "fingerprint").orderBy(
                "is_new"
            )
            new_trips = (
                candidates.repartitionByRange(*MONTH_KEYS, "fingerprint")
                .withColumn("place", F.row_number().over(dedup_window))
                .filter((F.col("place") == 1) & F.col("is_new"))
            )
            self._trips.append(new_trips, balanced=True)

    def _known(self, incoming: DataFrame) -> DataFrame:
        """Return the stored fingerprints that may have duplicates in `incoming`."""
        # Duplicates share a pickup time, so only the batch's month partitions need to be read.
        month_counts = (
            incoming.groupBy(*MONTH_KEYS).agg(F.count("*").alias("trips")).collect()
        )
        existing = self._trips.read_months(
            (row.year, row.month) for row in month_counts
        )
        if sum(row.trips for row in month_counts) <= skew.MAX_BROADCAST_ROWS:
            incoming_keys = F.broadcast(incoming.select("fingerprint"))
            existing = existing.join(incoming_keys, "fingerprint", "left_semi")
        return existing.select(*MONTH_KEYS, "fingerprint", F.lit(False).alias("is_new"))


class LiveHourlyTraffic(StreamingJob):
    """Aggregate trips and revenue by clock hour. Late trips update their hour's state row."""

    state_partitions = 4

    def __init__(self, spark: SparkSession, folder: str):
        schema = "window_start string, trips long, revenue double, avg_amount double"
        self._hours = KeyedTable(spark, folder, schema, ("window_start",))

    def read(self) -> DataFrame:
        """Return the current hourly aggregates."""
        return self._hours.read()

    def _writer(self, raw_trips: DataFrame) -> DataStreamWriter:
        hourly_traffic = (
            filter_valid_trips(raw_trips)
            .groupBy(floor_div(F.col("pickup_second"), SECONDS_PER_HOUR).alias("hour"))
            .agg(
                F.count("*").alias("trips"),
                sum_as_double("total_amount").alias("revenue"),
                unrounded_mean("total_amount").alias("avg_amount"),
            )
            .filter(F.col("hour").isNotNull())
            .withColumn(
                "window_start", format_timestamp(F.col("hour") * SECONDS_PER_HOUR)
            )
        )
        return hourly_traffic.writeStream.outputMode("update").foreachBatch(
            self._hours.merge
        )


class LivePaymentShare(StreamingJob):
    """Overwrite the payment report on each batch, since one trip changes every percentage."""

    state_partitions = 2

    def __init__(self, spark: SparkSession, folder: str):
        self._report = KeyedTable(
            spark, folder, "payment_type int, trips long, percentage double"
        )

    def read(self) -> DataFrame:
        """Return the latest payment report."""
        return self._report.read()

    def _writer(self, raw_trips: DataFrame) -> DataStreamWriter:
        counts = reports.count_trips_by_payment(curate(raw_trips))
        return counts.writeStream.outputMode("complete").foreachBatch(self._publish)

    def _publish(self, counts: DataFrame, batch_id: int) -> None:
        # Materialize the counts: they are read more than once, but state must be updated only once.
        with temporarily(counts, "payment_counts") as materialized_counts:
            self._report.replace(
                reports.shares_from_counts(materialized_counts), batch_id
            )


class LiveCostliestTrips(StreamingJob):
    """Maintain the top `k` trips by amount, storing only those and re-ranking with each batch."""

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        self._leaders = KeyedTable(
            spark,
            folder,
            "pickup_time string, dropoff_time string, passenger_count int, "
            "trip_distance double, total_amount double",
        )
        self._k = k

    def read(self) -> DataFrame:
        """Return the current top trips, ordered by amount descending."""
        return reports.costliest(self._leaders.read(), self._k)

    def _writer(self, raw_trips: DataFrame) -> DataStreamWriter:
        return raw_trips.writeStream.foreachBatch(self._publish)

    def _publish(self, raw_trips: DataFrame, batch_id: int) -> None:
        previous_top = self._leaders.read(as_of=batch_id - 1)
        candidates = curate(raw_trips).select(previous_top.columns).union(previous_top)
        self._leaders.replace(
            reports.get_top_trips_by_amount(candidates, self._k), batch_id
        )


class LiveBusySpells(StreamingJob):
    """Sessionize trips into periods of continuous demand per zone.

    A late trip may extend a stored session or merge two, so sessions are never finalized. They are
    stored in the table rather than in streaming state, and each batch rewrites those it affects.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: int = spells.MAX_PAUSE_SECONDS
    ):
        self._spells = KeyedTable(
            spark,
            folder,
            "pulocationid long, first_second long, last_second long, trips long, "
            f"amount {DECIMAL_TYPE}",
            ("pulocationid", "first_second"),
        )
        self._max_pause = max_gap

    def read(self) -> DataFrame:
        """Return the current demand sessions."""
        return spells.format_sessions(self._spells.read())

    def _writer(self, raw_trips: DataFrame) -> DataStreamWriter:
        return raw_trips.writeStream.foreachBatch(self._extend)

    def _extend(self, raw_trips: DataFrame, batch_id: int) -> None:
        changes = spells.compute_session_changes(
            self._spells.read(as_of=batch_id - 1), raw_trips, self._max_pause
        )
        self._spells.merge(changes, batch_id, delete_if=F.col("absorbed"))
