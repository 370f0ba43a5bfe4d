"""Ingestion of a folder of trip files, some of which may be corrupt or missing columns."""

import shutil
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.functions.amounts import sum_as_double
from quillmeter.operators.trips import curate
from quillmeter.scratch import temporarily
from quillmeter.session import add_package_to_worker_path, get_shuffle_partitions
from quillmeter.sources.files import (
    literal,
    resolve_hadoop_path,
    published,
    qualify_path,
    require_safe_to_overwrite,
    require_disjoint_folders,
    resolve,
)
from quillmeter.sources.monthly import CURATED_SCHEMA, MonthlyTable
from quillmeter.sources.raw_trips import (
    NEEDED_COLUMNS,
    bind_by_name,
    get_layout_signature,
)

LOADED = "loaded"
INCOMPLETE = "incomplete"
UNREADABLE = "unreadable"

_VALIDATION_SCHEMA = "status string, missing_columns string, raw_rows long"
_MANIFEST_SCHEMA = f"file_name string, {_VALIDATION_SCHEMA}, trips long, revenue double"
_VALIDATION_ARROW_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "layout": pa.string(),
        "status": pa.string(),
        "missing_columns": pa.string(),
        "raw_rows": pa.int64(),
    }
)


@dataclass(frozen=True)
class TripIntakeJob:
    """Validates each file under `source` independently, resolving columns by name.

    Valid trips from the accepted files overwrite the table `curated`, each with its `file_name`,
    the path relative to `source`. The folder `quarantine` is overwritten with a list of rejected
    files and a copy of each in its subfolder `refused`. The manifest is written last and replaced
    together with the trips, so it exists only for a complete result. `source` is never modified.
    """

    spark: SparkSession
    source: str
    curated: str
    quarantine: str

    def __post_init__(self):
        require_disjoint_folders(
            self.spark,
            source=self.source,
            curated=self.curated,
            quarantine=self.quarantine,
        )

    @property
    def trips(self) -> MonthlyTable:
        """The curated table."""
        return MonthlyTable(
            self.spark, self.curated, f"{CURATED_SCHEMA}, file_name string"
        )

    def run(self) -> int:
        """Load the valid files and quarantine the rest. Return the number of rejected files."""
        for target in (self.curated, self.quarantine):
            require_safe_to_overwrite(self.spark, target)
        with temporarily(self._inspect(), "trip_files") as validation_results:
            trips, files = self._bind(validation_results)
            rejected_files = files.filter(F.col("status") != LOADED)
            self.trips.replace(trips)
            rejected_count = self._set_aside(rejected_files)
            self._write_manifest(files)
        return rejected_count

    def manifest(self) -> DataFrame:
        """Return each file's `status`, `missing_columns`, `raw_rows`, `trips` and `revenue`."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.curated}/_manifest"
        )

    def _inspect(self) -> DataFrame:
        add_package_to_worker_path(self.spark)
        # Use the file listing, since a scan would skip zero-byte files.
        files = self.spark.read.load(
            self.source, "binaryFile", recursiveFileLookup=True
        )
        listing = pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
        return (
            self.spark.createDataFrame(listing)
            .repartition(get_shuffle_partitions(self.spark), "uri")
            .mapInArrow(
                _validate_files, f"uri string, layout string, {_VALIDATION_SCHEMA}"
            )
            .withColumn("file_name", self._name_of("uri"))
        )

    def _bind(self, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the curated trips and `files`, marking those of incompatible types unreadable."""
        valid_files = files.filter(F.col("status") == LOADED)
        trip_dfs = [self.spark.createDataFrame([], self.trips.schema).limit(0)]
        failed_layouts = []
        for layout, uris in (
            valid_files.groupBy("layout").agg(F.collect_list("uri")).collect()
        ):
            try:
                raw = self.spark.read.parquet(*[literal(unquote(uri)) for uri in uris])
                file_name = self._name_of("_metadata.file_path").alias("file_name")
                trip_dfs.append(
                    curate(bind_by_name(raw).select("*", file_name), "file_name")
                )
            except AnalysisException:
                failed_layouts.append(layout)
        is_compatible = ~F.coalesce(F.col("layout").isin(failed_layouts), F.lit(False))
        updated_columns = {
            "status": F.when(is_compatible, F.col("status")).otherwise(UNREADABLE),
            "raw_rows": F.when(is_compatible, F.col("raw_rows")),
        }
        return reduce(DataFrame.union, trip_dfs), files.withColumns(updated_columns)

    def _set_aside(self, rejected_files: DataFrame) -> int:
        reasons = rejected_files.select("file_name", "status", "missing_columns")
        reasons.hint("rebalance").write.json(self.quarantine, mode="overwrite")
        copy = partial(
            _copy_files, folder=qualify_path(self.spark, f"{self.quarantine}/refused")
        )
        repartitioned = rejected_files.repartition(
            get_shuffle_partitions(self.spark), "uri"
        )
        return repartitioned.mapInArrow(copy, repartitioned.schema).count()

    def _write_manifest(self, files: DataFrame) -> None:
        aggregations = F.count("*").alias("trips"), sum_as_double("total_amount").alias(
            "revenue"
        )
        file_totals = self.trips.read().groupBy("file_name").agg(*aggregations)
        manifest = files.drop("uri", "layout").join(file_totals, "file_name", "left")
        manifest.fillna(0, ["trips", "revenue"]).write.parquet(
            f"{self.curated}/_manifest"
        )

    def _name_of(self, uri_column: str) -> Column:
        """Convert a percent-encoded file URI to a path relative to `source`."""
        file_system, source = resolve_hadoop_path(self.spark, self.source)
        folder = source.getParent() if file_system.isFile(source) else source
        path = F.regexp_replace(uri_column, "^[^:/]+:(//[^/]*)?", "")
        decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
        return F.substr(decoded, F.lit(len(folder.toUri().getPath().rstrip("/")) + 2))


def _validate_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            {"uri": uri, **_validate_file(uri)} for uri in batch["uri"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(results, _VALIDATION_ARROW_SCHEMA)


def _validate_file(uri: str) -> dict[str, str | int]:
    """Validate a file by decoding every batch, since a valid footer can hide corrupt data pages.

    A file that cannot be opened fails the task, since that error is unrelated to its content.
    """
    file_system, path = resolve(unquote(uri))
    with file_system.open_input_file(path) as stream:
        try:
            file = pq.ParquetFile(stream, page_checksum_verification=True)
            row_count = sum(
                batch.num_rows for batch in file.iter_batches(use_threads=False)
            )
        except (ValueError, OSError, pa.ArrowNotImplementedError):
            return {"status": UNREADABLE}
    schema = file.schema_arrow
    if missing := sorted(set(NEEDED_COLUMNS) - {name.lower() for name in schema.names}):
        return {
            "status": INCOMPLETE,
            "raw_rows": row_count,
            "missing_columns": ",".join(missing),
        }
    return {
        "status": LOADED,
        "raw_rows": row_count,
        "layout": get_layout_signature(schema),
    }


def _copy_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            parent, _, name = f"{folder}/{file['file_name']}".rpartition("/")
            target_fs, target = resolve(parent)
            target_fs.create_dir(target)
            source_fs, source = resolve(unquote(file["uri"]))
            with source_fs.open_input_file(source) as src, published(
                parent, name
            ) as dst:
                shutil.copyfileobj(src, dst)
        yield batch
