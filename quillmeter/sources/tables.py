"""Input tables for the built-in queries, each stored as `<name>.parquet` in a shared folder."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.functions.paths import document_name
from quillmeter.sources.files import get_input_files, resolve_hadoop_path

# Co-locate adjacent lines so that partial aggregation per document still reduces shuffle size.
LINES_PER_CHUNK = 256
SMALL_SCAN_BYTES = 256 << 20


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `name` from a single Parquet file or a folder of Parquet files."""
    return spark.read.parquet(get_table_path(folder, name))


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the table `name`."""
    return f"{folder}/{name}.parquet"


def repartition_small_scan(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition `df` across all cores if it reads only a few small files; otherwise do nothing.

    Tokenizing and curating cost far more than reading, so shuffling a few row groups is worth it.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = get_input_files(df)
    if len(files) > cores / 2:
        return df
    hadoop_paths = [resolve_hadoop_path(spark, unquote(file)) for file in files]
    scan_bytes = sum(
        file_system.getFileStatus(path).getLen() for file_system, path in hadoop_paths
    )
    return df.repartition(cores, *keys) if scan_bytes <= SMALL_SCAN_BYTES else df


def load_book_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read `book_lines` as a corpus with columns `file_path`, `document`, `line_no` and `line`."""
    chunk_id = F.floor(F.col("line_no") / LINES_PER_CHUNK)
    return repartition_small_scan(
        load_table(spark, folder, "book_lines"), "file_path", chunk_id
    ).select(
        "file_path",
        document_name("file_path").alias("document"),
        "line_no",
        F.col("line_text").alias("line"),
    )
