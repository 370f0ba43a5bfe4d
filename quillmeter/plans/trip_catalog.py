"""Catalog registration of raw trip files and curated trips for SQL users."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.operators.reports import compute_monthly_totals
from quillmeter.operators.trips import curate, pickup_month, with_seconds
from quillmeter.plans.steps import JobRun
from quillmeter.sources.catalog import require_safe_to_drop, get_table_location
from quillmeter.sources.files import require_disjoint_folders
from quillmeter.sources.monthly import MONTH_KEYS, MonthlyTable, parse_month_partition
from quillmeter.sources.raw_trips import (
    bind_by_position,
    register_raw_trips,
    read_by_layout,
)


@dataclass(frozen=True)
class TripCatalogJob:
    """Publishes the Parquet files in `source` to the catalog, with columns mapped by position.

    `raw` exposes the files in place with the 18 declared columns. It is a view over the external
    table `<raw>_files`, and dropping either leaves the files intact. `curated` is a table of valid
    trips, partitioned by year and month. Each run fully overwrites the previous output.
    """

    spark: SparkSession
    source: str
    raw: str
    curated: str

    def run(self) -> JobRun:
        """Publish `raw` and `curated`, rejecting invalid files or names before making changes."""
        run = JobRun("trip catalog")
        files_table = f"{self.raw}_files"
        trips = MonthlyTable(self.spark, get_table_location(self.spark, self.curated))
        with run.step("check"):
            tables = {"raw": self.raw, "files": files_table, "curated": self.curated}
            paths = {
                role: get_table_location(self.spark, name)
                for role, name in tables.items()
            }
            require_disjoint_folders(self.spark, **paths)
            require_disjoint_folders(self.spark, source=self.source, curated=trips.path)
            for name in tables.values():
                require_safe_to_drop(self.spark, name)
            raw_dfs = read_by_layout(self.spark, self.source)
            curated_dfs = [curate(bind_by_position(df)) for df in raw_dfs]
        with run.step("curate"):
            trips.replace(reduce(DataFrame.union, curated_dfs))
        with run.step("declare"):
            register_raw_trips(raw_dfs, self.source, files_table, self.raw)
            trips.declare(self.curated)
        return run

    def reconcile(self) -> DataFrame:
        """Compare raw and curated totals by pickup month; `listed` flags registered partitions."""
        raw_totals = (
            with_seconds(self.spark.table(self.raw))
            .groupBy(*pickup_month(), "pulocationid")
            .count()
            .groupBy(*MONTH_KEYS)
            .agg(
                F.sum("count").alias("raw_rows"),
                F.count("pulocationid").alias("pickup_zones"),
            )
        )
        curated_totals = compute_monthly_totals(self.spark.table(self.curated))
        partitions = self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", {"name": self.curated}
        )
        listed = partitions.select(
            *parse_month_partition("partition"), F.lit(True).alias("listed")
        )
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            [raw_totals, curated_totals, listed],
        )
        metric_cols = ("raw_rows", "pickup_zones", "trips", "revenue")
        return combined.groupBy(*MONTH_KEYS).agg(
            *[F.zeroifnull(F.max(name)).alias(name) for name in metric_cols],
            (F.count("listed") > 0).alias("listed"),
        )
