"""Helpers for managing tables and views in the session catalog."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quillmeter.sources.files import exists, qualify_path, require_safe_to_overwrite
from quillmeter.sources.tsv import FORMATS, validate_tsv_values


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
        raise ValueError(
            f"expected a name such as 'table' or 'database.table', got {name!r}"
        )
    return name


def get_database_location(spark: SparkSession, database: str) -> str:
    """Return the root storage location of `database`."""
    return dict(spark.sql(f"DESCRIBE DATABASE {_validate_name(database)}").collect())[
        "Location"
    ]


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the location where `replace_table` stores the table `name`."""
    database, _, table = _validate_name(name).rpartition(".")
    database_location = get_database_location(
        spark, database or spark.catalog.currentDatabase()
    )
    return f"{database_location}/{table.lower()}"


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    source: str,
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Create or replace an external table that reads the files under `path` recursively.

    Dropping the table keeps the files. A managed table with the same name is never replaced,
    because dropping it would delete its data.
    """
    # Spark would treat a missing folder as an empty table, and a job would publish empty output.
    if not exists(spark, path):
        raise FileNotFoundError(f"there is nothing at {path}")
    _drop_if_exists(spark, name)
    options["recursiveFileLookup"] = "true"
    return spark.catalog.createTable(
        name, qualify_path(spark, path), source, schema, **options
    )


def register_partitioned_table(
    spark: SparkSession,
    name: str,
    path: str,
    storage: str,
    schema: str,
    keys: Sequence[str],
) -> DataFrame:
    """Create or replace an external table partitioned by `keys`, and recover its partitions."""
    _drop_if_exists(spark, name)
    source, options = FORMATS[storage]
    options = options | {"path": qualify_path(spark, path)}
    options_sql = ", ".join(f"{key} {{{key}}}" for key in options)
    storage_sql = (
        f"USING {source} OPTIONS ({options_sql}) PARTITIONED BY ({', '.join(keys)})"
    )
    spark.sql(f"CREATE TABLE {name} ({schema}) {storage_sql}", **options)
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def register_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create a view for `query`, replacing any view or external table with the same name."""
    _drop_if_exists(spark, name)
    spark.sql(f"CREATE VIEW {name} AS {query}")
    return spark.table(name)


def require_safe_to_drop(spark: SparkSession, name: str) -> None:
    """Raise if `name` exists and is not an external table or view, as dropping it loses data."""
    if _get_table_type(spark, name) not in (None, "EXTERNAL", "VIEW"):
        raise ValueError(f"{name} exists and is not an external table")


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    table_exists = spark.catalog.tableExists(_validate_name(name))
    return spark.catalog.getTable(name).tableType if table_exists else None


def _drop_if_exists(spark: SparkSession, name: str) -> None:
    if table_type := _get_table_type(spark, name):
        require_safe_to_drop(spark, name)
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def replace_table(df: DataFrame, name: str, storage: str = "tsv") -> DataFrame:
    """Create or overwrite the table `name` with `df` and return it.

    The location is set explicitly. Otherwise, Spark would refuse to create the table over files
    left behind by an interrupted run.
    """
    spark = df.sparkSession
    source, options = FORMATS[storage]
    location = require_safe_to_overwrite(spark, get_table_location(spark, name))
    df = validate_tsv_values(df) if storage == "tsv" else df
    df.write.saveAsTable(name, source, "overwrite", path=location, **options)
    return spark.table(name)


def append_to_table(df: DataFrame, name: str) -> DataFrame:
    """Append `df` to the managed table `name`, creating it if needed, and return the full table."""
    df.write.saveAsTable(_validate_name(name), "parquet", "append")
    return df.sparkSession.table(name)
