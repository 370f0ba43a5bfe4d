"""Scratch storage for intermediate results that must survive executor loss.

All data is written under the shared directory configured by `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from quillmeter.session import is_local
from quillmeter.sources.files import resolve_hadoop_path

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


@cache
def _get_process_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary directory, which Python removes on exit."""
    return tempfile.TemporaryDirectory(prefix="quillmeter-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    return _get_process_temp_folder().name


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create an empty database under the shared directory and return its name."""
    name = f"{label}_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{location}}",
        location=new_scratch_path(spark, label),
    )
    return name


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as Parquet to avoid recomputation.

    Downstream reads get column pruning, and the planner gets the actual size for join selection.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def temporarily(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit so long-running streams don't leak storage."""
    temp_path = new_scratch_path(rows.sparkSession, label)
    materialized_df = _write_and_read_back(rows, temp_path)
    try:
        yield materialized_df
    finally:
        file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, temp_path)
        file_system.delete(hadoop_path, True)


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` as Parquet to `folder`, which must not exist yet, and read them back."""
    rows.write.parquet(folder, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage in iterative algorithms."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()
