"""Read raw trip deliveries and conform them to the 18-column trip schema."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from os.path import commonprefix
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from quillmeter.session import add_package_to_worker_path
from quillmeter.sources.catalog import register_external_table, register_view
from quillmeter.sources.files import get_input_files, literal, resolve

# The trip schema: column names and types, in source file order.
TRIP_COLUMNS = {
    "vendorid": "int",
    "tpep_pickup_datetime": "string",
    "tpep_dropoff_datetime": "string",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecodeid": "int",
    "store_and_fwd_flag": "string",
    "pulocationid": "int",
    "dolocationid": "int",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}
TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")

# The source file schema: location IDs arrive as long rather than int.
DELIVERED_SCHEMA = ", ".join(
    f"{name} {'long' if name.endswith('locationid') else data_type}"
    for name, data_type in TRIP_COLUMNS.items()
)

# The columns required to curate a trip.
NEEDED_COLUMNS = (
    "vendorid",
    *TIME_COLUMNS,
    "passenger_count",
    "trip_distance",
    "payment_type",
    "total_amount",
)

_EPOCH_SECONDS_SQL = {
    TimestampType(): "unix_seconds({})",
    TimestampNTZType(): "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {})",
}


class TripLayoutError(ValueError):
    """The columns of a delivery cannot be read as trips."""


def require_needed_columns(delivery: DataFrame) -> None:
    """Raise `TripLayoutError` listing any required columns missing from `delivery`."""
    present = {name.lower() for name in delivery.columns}
    missing = [name for name in NEEDED_COLUMNS if name not in present]
    if missing:
        raise TripLayoutError(f"the delivery lacks the columns: {', '.join(missing)}")


def _conform_column_sql(
    field: StructField | None, name: str, times_as_text: bool = False
) -> str:
    """Build SQL that casts `field` to the trip column `name`, or null if missing or invalid.

    Timestamp-typed time columns are left as they are unless `times_as_text` is set.
    """
    if field is None:
        return f"CAST(NULL AS {TRIP_COLUMNS[name]}) AS {name}"
    expr = "`" + field.name.replace("`", "``") + "`"
    if name in TIME_COLUMNS and field.dataType in _EPOCH_SECONDS_SQL:
        if not times_as_text:
            return f"{expr} AS {name}"
        expr = _EPOCH_SECONDS_SQL[field.dataType].format(expr)
    return f"TRY_CAST({expr} AS {TRIP_COLUMNS[name]}) AS {name}"


def bind_by_name(delivery: DataFrame) -> DataFrame:
    """Map columns to the trip schema by name, ignoring case. Missing optional columns are null."""
    require_needed_columns(delivery)
    fields = {field.name.lower(): field for field in delivery.schema}
    return delivery.selectExpr(
        [_conform_column_sql(fields.get(name), name) for name in TRIP_COLUMNS]
    )


def bind_by_position(delivery: DataFrame) -> DataFrame:
    """Map the first 18 columns to the trip schema by position, ignoring their names."""
    fields = delivery.schema.fields
    if len(fields) < len(TRIP_COLUMNS):
        raise TripLayoutError(
            f"binding by position needs {len(TRIP_COLUMNS)} columns, found {len(fields)}"
        )
    return delivery.selectExpr(*map(_conform_column_sql, fields, TRIP_COLUMNS))


def read_by_layout(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read the Parquet files under `path` as one DataFrame per layout (ordered names and types).

    Spark would apply one file's schema to all files, returning nulls or the wrong column where
    they differ, so the executors read every footer first. File paths are collected to the driver
    only if there are multiple layouts.
    """
    delivery = spark.read.parquet(path, recursiveFileLookup=True)
    if len(get_input_files(delivery)) == 1:
        return [delivery]
    add_package_to_worker_path(spark)
    paths_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "path"
    )
    files_df = paths_df.mapInArrow(_with_layouts, "path string, layout string")
    if files_df.select("layout").distinct().count() == 1:
        return [delivery]
    paths_by_layout = (
        files_df.groupBy("layout").agg(F.sort_array(F.collect_list("path"))).collect()
    )
    return [
        spark.read.parquet(*map(literal, paths)) for _, paths in sorted(paths_by_layout)
    ]


def get_layout_signature(schema: pa.Schema) -> str:
    """Return a string that identifies the schema's column names, types and order."""
    return repr([(field.name, str(field.type)) for field in schema])


def _with_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = []
        for file_system, path in map(resolve, batch["path"].to_pylist()):
            signatures.append(
                get_layout_signature(pq.read_schema(path, filesystem=file_system))
            )
        yield batch.append_column("layout", pa.array(signatures, pa.string()))


def declared_trips_sql(layout_dfs: Sequence[DataFrame], table: str) -> str:
    """Build a query that maps each layout by position to exactly the trip columns and types.

    `table` covers all the files in `layout_dfs` and is queried only if there is a single layout.
    """

    def build_source_sql(df: DataFrame) -> str:
        paths = sorted(map(unquote, df.inputFiles()))
        folder = commonprefix(paths).rpartition("/")[0]
        patterns = [
            literal(path[len(folder) + 1 :]).replace(",", "\\,") for path in paths
        ]
        return (
            "parquet.`"
            + f"{literal(folder)}/{{{','.join(patterns)}}}".replace("`", "``")
            + "`"
        )

    def build_select_sql(df: DataFrame) -> str:
        columns = map(
            partial(_conform_column_sql, times_as_text=True), df.schema, TRIP_COLUMNS
        )
        return f"SELECT {', '.join(columns)} FROM {build_source_sql(df) if layout_dfs[1:] else table}"

    return " UNION ALL ".join(map(build_select_sql, layout_dfs))


def register_raw_trips(
    layout_dfs: Sequence[DataFrame], folder: str, table: str, view: str
) -> None:
    """Register `folder` as a raw external `table` and as a `view` conformed to the trip schema."""
    spark = layout_dfs[0].sparkSession
    register_external_table(spark, table, folder, "parquet", layout_dfs[0].schema)
    register_view(spark, view, declared_trips_sql(layout_dfs, table))


def read_trips(
    spark: SparkSession, paths: Sequence[str], by_position: bool = False
) -> DataFrame:
    """Read Parquet deliveries with possibly mixed layouts into one DataFrame of conformed trips.

    Each layout is validated and mapped separately, so one incompatible file fails the whole read.
    """
    bind = bind_by_position if by_position else bind_by_name
    conformed_dfs = [bind(df) for path in paths for df in read_by_layout(spark, path)]
    if len({tuple(df.dtypes) for df in conformed_dfs}) != 1:
        raise TripLayoutError(
            "the files store their times in different types; curate them apart"
        )
    return reduce(DataFrame.union, conformed_dfs)
