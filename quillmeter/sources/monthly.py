"""Tables partitioned by year and month, above all the table of curated trips."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quillmeter.sources.catalog import register_partitioned_table
from quillmeter.sources.files import exists, require_safe_to_overwrite
from quillmeter.sources.tsv import FORMATS

MONTH_KEYS = ("year", "month")
CURATED_SCHEMA = (
    "vendor_id int, pickup_time string, dropoff_time string, passenger_count int, "
    "trip_distance double, payment_type int, total_amount double, pickup_hour int, "
    "year string, month string"
)

# The partition value that Spark writes for a null partition key.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parse_month_partition(path_col: str) -> list[Column]:
    """The `year` and `month` that a column of paths such as 'year=2026/month=01' names."""
    pattern = "^(?:.*/)?year=([^/]*)/month=([^/]*)"
    return [
        F.nullif(
            F.regexp_extract(path_col, pattern, group), F.lit(_NULL_PARTITION)
        ).alias(key)
        for group, key in enumerate(MONTH_KEYS, 1)
    ]


@dataclass(frozen=True)
class MonthlyTable:
    """A Parquet or TSV table stored in `year=/month=` partitions.

    The schema is explicit, so month '01' is read as a string and an empty table still has columns.
    Rows with a null month go to a separate partition.
    """

    spark: SparkSession
    path: str
    schema: str = CURATED_SCHEMA
    storage: str = "parquet"
    partition_keys: tuple[str, ...] = MONTH_KEYS

    @classmethod
    def of_curated_files(cls, spark: SparkSession, path: str) -> "MonthlyTable":
        """Open the curated trips table at `path`, using the merged schema of its Parquet files.

        Raises on unrelated data, additional partition levels or streaming sink output.
        """
        table = cls(spark, path)
        if exists(spark, f"{path}/_spark_metadata"):
            raise ValueError(
                f"{path} belongs to a stream, which keeps its own list of the files"
            )
        is_valid_path = F.col("path").rlike(r"/year=[^/]*/month=[^/]*/[^/]*\.parquet$")
        num_files, num_valid = (
            table.files().agg(F.count("*"), F.count_if(is_valid_path)).first()
        )
        if num_valid < num_files:
            raise ValueError(f"{path} holds more than Parquet files by year and month")
        if not num_files:
            return table
        stored_df = spark.read.parquet(path, mergeSchema=True, recursiveFileLookup=True)
        if missing := set(table.columns) - {*stored_df.columns, *MONTH_KEYS}:
            raise ValueError(
                f"{path} lacks the curated columns: {', '.join(sorted(missing))}"
            )
        return cls(
            spark, path, f"{stored_df.schema.toDDL()}, year string, month string"
        )

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).fieldNames()

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table. Filters on year and month use partition pruning."""
        source, options = FORMATS[self.storage]
        return self.spark.read.load(self.path, source, self.schema, **options).select(
            self.columns
        )

    def files(self) -> DataFrame:
        """Return the `path` of every data file."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return files_df.select("path")

    def declare(self, name: str) -> DataFrame:
        """Register the table and its current partitions in the catalog so SQL can prune them."""
        table_spec = self.storage, self.schema, self.partition_keys
        return register_partitioned_table(self.spark, name, self.path, *table_spec)

    def read_months(self, months: Iterable[tuple[str | None, str | None]]) -> DataFrame:
        """Read only the partitions for the given (year, month) pairs."""
        labels = ["-".join(key for key in month if key is not None) for month in months]
        return self.read().filter(F.concat_ws("-", *MONTH_KEYS).isin(labels))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table, removing any partitions not present in `df`."""
        folder = require_safe_to_overwrite(self.spark, self.path)
        self._writer(df).save(folder, mode="overwrite", partitionOverwriteMode="static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others untouched."""
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def append(self, df: DataFrame, balanced: bool = False) -> None:
        """Append `df`. Set `balanced` to skip the shuffle if range-partitioned by partition key."""
        self._writer(df, balanced).save(self.path, mode="append")

    def append_stream(self, df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends exactly once using Spark's file sink log."""
        source, options = FORMATS[self.storage]
        writer = self._balanced(df).writeStream.format(source)
        return writer.options(path=self.path, **options).partitionBy(
            *self.partition_keys
        )

    def _writer(self, df: DataFrame, balanced: bool = False) -> DataFrameWriter:
        source, options = FORMATS[self.storage]
        df = df.select(self.columns) if balanced else self._balanced(df)
        writer = df.write.format(source)
        return writer.options(**options).partitionBy(*self.partition_keys)

    def _balanced(self, df: DataFrame) -> DataFrame:
        # Rebalancing splits skewed months across tasks and coalesces sparse months,
        # for which every input task would otherwise write a small file.
        return df.select(self.columns).hint("rebalance", *self.partition_keys)
