"""File-based streaming sources."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quillmeter.sources.files import get_input_files

FILES_PER_BATCH = 1_000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream files from `folder` and its subdirectories using an explicit schema."""
    return spark.readStream.load(
        folder,
        file_format,
        schema,
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
    )


def replay_as_stream(df: DataFrame, folder: str, batches: int = 3) -> DataFrame:
    """Write `df` to a new `folder` and stream it back in roughly `batches` micro-batches."""
    spark = df.sparkSession
    target_num_files = batches * max(df.rdd.getNumPartitions(), 2)
    df.write.option(
        "maxRecordsPerFile", math.ceil(df.count() / target_num_files)
    ).parquet(folder)
    num_files = len(get_input_files(spark.read.schema(df.schema).parquet(folder)))
    return read_file_stream(
        spark, folder, df.schema, files_per_batch=math.ceil(num_files / batches)
    )
