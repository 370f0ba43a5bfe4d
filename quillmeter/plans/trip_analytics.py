"""Trip analytics job: builds a curated table, five report tables and exports from raw Parquet."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from quillmeter.operators import reports
from quillmeter.operators.trips import curate
from quillmeter.plans.steps import JobRun, run_concurrently
from quillmeter.sources.catalog import get_database_location, replace_table
from quillmeter.sources.files import require_disjoint_folders
from quillmeter.sources.monthly import MonthlyTable
from quillmeter.sources.raw_trips import (
    bind_by_position,
    register_raw_trips,
    read_by_layout,
)
from quillmeter.sources.tsv import read_tsv, write_tsv


def standard_reports(
    year: int | str, k: int = 10
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return the five report functions for curated trips, keyed by table name."""
    return {
        "trip_summary": reports.summary,
        "hourly_traffic": reports.traffic_by_hour,
        "payment_share": reports.payment_shares,
        "costliest_trips": partial(reports.costliest, k=k),
        "hourly_average_for_year": partial(reports.hourly_average, year=year),
    }


@dataclass(frozen=True)
class TripAnalyticsJob:
    """A full refresh from the Parquet files in `source`, with columns mapped by position.

    The curated table is written to the `curated` folder, the reports to tables in `database`, and
    each export to its own folder under `export`. Every step fully overwrites its previous output,
    and a scheduler can run the steps individually.
    """

    spark: SparkSession
    source: str
    curated: str
    database: str
    export: str
    year: int | str
    costliest: int = 10
    storage: str = "parquet"

    def __post_init__(self):
        database_path = get_database_location(self.spark, self.database)
        table_paths = {name: f"{database_path}/{name}" for name in self.report_names}
        require_disjoint_folders(
            self.spark,
            source=self.source,
            curated=self.curated,
            export=self.export,
            **table_paths,
        )

    @property
    def report_names(self) -> list[str]:
        """The names of the report tables and their export folders."""
        return list(standard_reports(self.year))

    @property
    def trips(self) -> MonthlyTable:
        """The curated table."""
        return MonthlyTable(self.spark, self.curated, storage=self.storage)

    def run(self) -> JobRun:
        """Run all steps. A failure raises `JobFailed` and skips later steps, including exports."""
        run = JobRun("trip analytics")
        with run.step("curate"):
            self.curate()
        with run.step("declare"):
            self.declare()
        with run.step("report"):
            run_concurrently(self.spark, self.build_report, self.report_names)
        with run.step("export"):
            run_concurrently(self.spark, self.export_report, self.report_names)
        return run

    def curate(self) -> None:
        """Rebuild the curated table from the source files, validating each schema separately."""
        raw_dfs = map(bind_by_position, read_by_layout(self.spark, self.source))
        self.trips.replace(reduce(DataFrame.union, map(curate, raw_dfs)))

    def declare(self) -> None:
        """Register the source files and the curated table in the database for SQL access.

        `raw_files` is an external table over the unmodified files, `raw_trips` is a view with the
        18 declared columns, and `trips` is the partitioned curated table.
        """
        raw_dfs = read_by_layout(self.spark, self.source)
        register_raw_trips(
            raw_dfs, self.source, self._table("raw_files"), self._table("raw_trips")
        )
        self.trips.declare(self._table("trips"))

    def build_report(self, name: str) -> DataFrame:
        """Rebuild a tab-separated report table from the curated table and return it."""
        report = standard_reports(self.year, self.costliest)[name](self.trips.read())
        # Reports have only a few dozen rows, and a single file preserves their order on read.
        return replace_table(report.coalesce(1), self._table(name))

    def export_report(self, name: str) -> None:
        """Export a report table as TSV, overwriting the previous export."""
        write_tsv(self.spark.table(self._table(name)), f"{self.export}/{name}")

    def read_export(self, name: str) -> DataFrame:
        """Read an export using the schema of its report table."""
        schema = self.spark.table(self._table(name)).schema
        return read_tsv(self.spark, f"{self.export}/{name}", schema)

    def _table(self, name: str) -> str:
        return f"{self.database}.{name}"
