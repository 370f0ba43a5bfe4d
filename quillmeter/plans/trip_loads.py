"""Incremental loads of curated trips and their reports."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quillmeter.functions.amounts import DECIMAL_TYPE
from quillmeter.functions.times import epoch_to_date
from quillmeter.operators.reports import compute_subtotals, traffic_from_subtotals
from quillmeter.operators.trips import (
    curate,
    is_valid_trip,
    pickup_month,
    rejection_reason,
    with_seconds,
)
from quillmeter.scratch import temporarily
from quillmeter.sources.files import require_safe_to_overwrite
from quillmeter.sources.keyed import KeyedTable
from quillmeter.sources.monthly import CURATED_SCHEMA, MONTH_KEYS, MonthlyTable
from quillmeter.sources.tsv import read_tsv, write_tsv

LATE_AFTER_DAYS = 2


class DeliveryLoader:
    """Loads each day's delivery of raw trips into a curated table exactly once.

    Each delivery has its own partition within a month, and is recorded in the ledger only after
    all its trips are written. After an interruption, the next run finds it missing from the ledger
    and overwrites the same partitions, so no trip is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.trips = MonthlyTable(
            spark,
            f"{folder}/trips",
            f"{CURATED_SCHEMA}, delivery_date date",
            partition_keys=(*MONTH_KEYS, "delivery_date"),
        )
        self.ledger = KeyedTable(
            spark,
            f"{folder}/ledger",
            "delivery_date date, raw_rows long, loaded_trips long, late_trips long, "
            "months_touched long",
            ("delivery_date",),
        )

    def load(self, deliveries: DataFrame) -> int:
        """Load the deliveries not yet in the ledger, and return how many were loaded."""
        # There is only one delivery a day. Literal dates let the scan skip those already loaded.
        loaded_dates = [entry.delivery_date for entry in self.ledger.read().collect()]
        pending = deliveries.filter(~F.col("delivery_date").isin(loaded_dates))
        with temporarily(self._ledger_entries(pending), "ledger_entries") as entries:
            if delivery_count := entries.count():
                self.trips.replace_partitions(curate(pending, "delivery_date"))
                self.ledger.merge(entries, self.ledger.latest_version() + 1)
        return delivery_count

    @staticmethod
    def _ledger_entries(raw: DataFrame) -> DataFrame:
        days_late = F.datediff("delivery_date", epoch_to_date(F.col("pickup_second")))
        month = F.concat_ws("-", *pickup_month())
        return (
            with_seconds(raw)
            .groupBy("delivery_date")
            .agg(
                F.count("*").alias("raw_rows"),
                F.count_if(is_valid_trip()).alias("loaded_trips"),
                F.count_if(is_valid_trip() & (days_late >= LATE_AFTER_DAYS)).alias(
                    "late_trips"
                ),
                F.count_distinct(F.when(is_valid_trip(), month)).alias(
                    "months_touched"
                ),
            )
        )


class HourlyTrafficReport:
    """The hourly report, stored with monthly subtotals so months can be refreshed individually."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._report = f"{folder}/report"
        self._subtotals = MonthlyTable(
            spark,
            f"{folder}/subtotals",
            f"pickup_hour int, trips long, amount {DECIMAL_TYPE}, year string, month string",
        )

    def refresh(self, trips: DataFrame) -> None:
        """Recompute the months present in the curated `trips`. No other trips are read."""
        self._subtotals.replace_partitions(
            compute_subtotals(trips, *MONTH_KEYS, "pickup_hour")
        )
        write_tsv(traffic_from_subtotals(self._subtotals.read()), self._report)

    def read(self) -> DataFrame:
        """Read the stored report."""
        return read_tsv(
            self._spark, self._report, "pickup_hour int, trips long, avg_amount double"
        )


def quarantine_rejects(raw: DataFrame, target: str) -> DataFrame:
    """Overwrite `target` with the rejected records, keeping all columns and adding a `reason`.

    Raises unless the quarantined and valid row counts add up to the input count. The input and
    valid counts are observed during the write, so they need no extra scan.
    """
    observation = Observation()
    metrics = F.count("*").alias("rows"), F.count_if(is_valid_trip()).alias("kept")
    observed = raw.observe(observation, *metrics)
    rejected = observed.withColumn("reason", rejection_reason()).filter(
        F.col("reason").isNotNull()
    )
    rejected.write.parquet(
        require_safe_to_overwrite(raw.sparkSession, target), mode="overwrite"
    )

    quarantined = raw.sparkSession.read.schema(rejected.schema).parquet(target)
    input_count = observation.get["rows"]
    valid_count = observation.get["kept"]
    rejected_count = quarantined.count()
    if valid_count + rejected_count != input_count:
        raise RuntimeError(
            f"of {input_count} records, {valid_count} are kept but {rejected_count} quarantined"
        )
    return quarantined
