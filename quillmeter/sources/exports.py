"""Export completed job output to another folder."""

from collections.abc import Iterator
from functools import partial
from shutil import copyfileobj

import pyarrow as pa
from pyspark.sql import SparkSession

from quillmeter.session import add_package_to_worker_path
from quillmeter.sources.files import (
    resolve_hadoop_path,
    published,
    qualify_path,
    require_safe_to_overwrite,
    resolve,
)

COPY_BUFFER_BYTES = 4 << 20


def export_files(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite `target` with exact copies of the part files in `source`, keeping their names.

    Executors copy whole files, which preserves file boundaries and row order without a shuffle.
    As with any Spark output, a `_SUCCESS` marker is written once all files are in place.
    """
    add_package_to_worker_path(spark)
    paths_df = spark.read.load(source, "binaryFile", pathGlobFilter="part-*").select(
        "path"
    )
    target = qualify_path(spark, require_safe_to_overwrite(spark, target))
    # An empty partitioned write clears the previous export without creating any part files.
    empty_writer = (
        spark.range(0).selectExpr("id", "id AS part").write.partitionBy("part")
    )
    empty_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    empty_writer.save(target, "parquet", "overwrite", partitionOverwriteMode="static")

    paths_df.mapInArrow(partial(_copy_files, target), paths_df.schema).write.save(
        format="noop", mode="append"
    )
    file_system, success_marker = resolve_hadoop_path(spark, f"{target}/_SUCCESS")
    file_system.createNewFile(success_marker)


def _copy_files(
    target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_system, path in map(resolve, batch["path"].to_pylist()):
            file_name = path.rpartition("/")[2]
            with file_system.open_input_file(path) as src, published(
                target, file_name
            ) as dst:
                copyfileobj(src, dst, COPY_BUFFER_BYTES)
        yield batch
