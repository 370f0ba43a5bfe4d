"""Compaction of the small files that daily and late deliveries leave in a curated trips table."""

import math
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quillmeter.functions.amounts import exact_sum
from quillmeter.plans.steps import log
from quillmeter.session import get_shuffle_partitions, tuned
from quillmeter.sources.files import (
    exists,
    literal,
    resolve_hadoop_path,
    glob_paths,
    qualify_path,
)
from quillmeter.sources.monthly import MONTH_KEYS, MonthlyTable, parse_month_partition

DEFAULT_ROW_LIMIT = 1_000_000

_REPORT_SCHEMA = (
    "year string, month string, files_before long, files_after long, rewritten boolean, "
    "trips long, revenue double"
)
# Marker files for a staging copy: passed validation, and no longer needed for recovery.
_CHECKED, _SETTLED = "_CHECKED", "_SETTLED"
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": 1 << 40,
    "spark.sql.files.openCostInBytes": 1 << 40,
    "spark.sql.files.minPartitionNum": 1,
}

MonthlyStats = Mapping[tuple[str | None, str | None], Row]


@dataclass(frozen=True)
class TripCompactionJob:
    """Rewrites only those month partitions of the Parquet table `curated` that need compaction.

    A month of n trips is skipped if no file has more than `row_limit` rows and there are at most
    1 + 2n / `row_limit` files. All rows are preserved, including duplicates and extra columns.

    The new files are staged next to the table and validated against the old ones. The staging copy
    is kept until Spark has overwritten the partitions, so a restart can restore any rows lost to an
    interruption. No other job may write to the table from the start of a run until a run completes.
    """

    spark: SparkSession
    curated: str
    row_limit: int = DEFAULT_ROW_LIMIT

    def __post_init__(self):
        if self.row_limit < 1:
            raise ValueError(f"row_limit must be positive, got {self.row_limit}")

    def run(self) -> DataFrame:
        """Compact the table. Return file counts before and after, trips and revenue per month."""
        self._recover()
        table = MonthlyTable.of_curated_files(self.spark, self.curated)
        before = _collect_monthly_stats(table, table.read())
        to_compact = {
            month: stats for month, stats in before.items() if not self._is_tidy(stats)
        }
        after = before | (self._rewrite(table, to_compact) if to_compact else {})
        report = [
            (
                *month,
                before[month].files,
                stats.files,
                month in to_compact,
                stats.trips,
                stats.revenue,
            )
            for month, stats in after.items()
        ]
        return self.spark.createDataFrame(report, _REPORT_SCHEMA)

    @property
    def _copy_prefix(self) -> str:
        parent, _, name = qualify_path(self.spark, self.curated).rpartition("/")
        return f"{parent}/{name}.compacting-"

    def _is_tidy(self, stats: Row) -> bool:
        within_file_limit = (stats.files - 1) * self.row_limit <= 2 * stats.trips
        return within_file_limit and stats.largest <= self.row_limit

    def _rewrite(self, table: MonthlyTable, to_compact: MonthlyStats) -> MonthlyStats:
        staging = replace(table, path=self._copy_prefix + uuid.uuid4().hex)
        file_system, staging_path = resolve_hadoop_path(self.spark, staging.path)
        original_df = table.read_months(to_compact)
        self._write(
            self._dealt_into_files(original_df, to_compact),
            staging.path,
            "errorifexists",
        )
        if _compute_monthly_checksums(staging.read()) != _compute_monthly_checksums(
            original_df
        ):
            file_system.delete(staging_path, True)
            raise RuntimeError(
                f"the rewritten trips differ from {self.curated}, which is kept"
            )
        self._mark(staging.path, _CHECKED)
        with tuned(self.spark, _ONE_FILE_PER_TASK):
            self._write(staging.read(), table.path, "overwrite")
        self._mark(staging.path, _SETTLED)
        file_system.delete(staging_path, True)
        return _collect_monthly_stats(table, table.read_months(to_compact))

    def _dealt_into_files(
        self, df: DataFrame, monthly_stats: MonthlyStats
    ) -> DataFrame:
        """Repartition by month and a salt, with one salt value per file the month needs.

        Each task writes at most one partial file per month, so any distribution meets the file
        limit. The salt hashes the source file and row index, which spreads out duplicates and is
        deterministic across task retries.
        """
        file_counts = {
            "-".join(filter(None, month)): math.ceil(stats.trips / self.row_limit)
            for month, stats in monthly_stats.items()
        }
        salt_counts = F.map_from_arrays(
            F.lit(list(file_counts)), F.lit(list(file_counts.values()))
        )
        position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        salt = F.pmod(position_hash, salt_counts[F.concat_ws("-", *MONTH_KEYS)])
        num_partitions = max(
            sum(file_counts.values()) - len(file_counts),
            get_shuffle_partitions(self.spark),
        )
        return df.repartition(num_partitions, *MONTH_KEYS, salt).select(df.columns)

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        options = {
            "maxRecordsPerFile": self.row_limit,
            "partitionOverwriteMode": "dynamic",
        }
        df.write.save(path, "parquet", mode, list(MONTH_KEYS), **options)

    def _recover(self) -> None:
        """Restore missing trips from the validated staging copy of any interrupted run."""
        for marker_path in glob_paths(
            self.spark, f"{literal(self._copy_prefix)}*/{_CHECKED}"
        ):
            folder = marker_path.rpartition("/")[0]
            if not exists(self.spark, f"{folder}/{_SETTLED}"):
                staging = MonthlyTable.of_curated_files(self.spark, folder)
                months = staging.read().select(*MONTH_KEYS).distinct().collect()
                table = replace(staging, path=self.curated)
                table.append(staging.read().exceptAll(table.read_months(months)))
                self._mark(folder, _SETTLED)
                log.info("%s, left by a stopped run, is no longer needed", folder)

    def _mark(self, folder: str, marker: str) -> None:
        file_system, marker_path = resolve_hadoop_path(self.spark, f"{folder}/{marker}")
        file_system.createNewFile(marker_path)


def _collect_monthly_stats(table: MonthlyTable, df: DataFrame) -> MonthlyStats:
    """Return `files`, `trips`, `revenue` and `largest` (max rows in a file) per month of `df`."""
    file_stats = df.groupBy(*MONTH_KEYS, "_metadata.file_path").agg(
        F.count("*").alias("trips"), exact_sum("total_amount").alias("revenue")
    )
    # Count files from the listing, since a scan misses those with no rows.
    file_listing = table.files().select(*parse_month_partition("path"), "path")
    monthly_stats = (
        file_stats.unionByName(file_listing, allowMissingColumns=True)
        .groupBy(*MONTH_KEYS)
        .agg(
            F.count("path").alias("files"),
            F.max("trips").alias("largest"),
            F.sum("trips").alias("trips"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )
    return {(row.year, row.month): row for row in monthly_stats.collect() if row.trips}


def _compute_monthly_checksums(df: DataFrame) -> set[Row]:
    """Return each month's row count and sum of row hashes, an order-independent checksum."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast(
        "decimal(20, 0)"
    )
    return set(df.groupBy(*MONTH_KEYS).agg(F.count("*"), F.sum(row_hash)).collect())
