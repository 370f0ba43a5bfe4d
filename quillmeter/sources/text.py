"""Read and write folders of UTF-8 text files as a corpus with one row per line."""

from contextlib import AbstractContextManager

from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quillmeter.functions.paths import UNKNOWN_DOCUMENT, is_hidden
from quillmeter.session import tuned
from quillmeter.sources.catalog import register_external_table
from quillmeter.sources.files import (
    create_folder,
    qualify_path,
    require_safe_to_overwrite,
    resolve,
)
from quillmeter.sources.tsv import require_no_separators

LINE_SCHEMA = StructType([StructField("line", StringType())])
LINES_PER_VOLUME = 65_536


def _batched_listing_config(spark: SparkSession) -> AbstractContextManager:
    """Cap file listing at a few tasks per core; Spark would otherwise start one task per folder."""
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    return tuned(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def _require_readable_names(spark: SparkSession, folder: str) -> None:
    """Raise on file names that Hadoop cannot open or would silently skip."""
    file_system, path = resolve(qualify_path(spark, folder))
    if file_system.get_file_info(path).type == FileType.Directory:
        for file in file_system.get_file_info(FileSelector(path, recursive=True)):
            is_data_file = file.is_file and not file.base_name.startswith(("_", "."))
            if is_data_file and (
                ":" in file.base_name or file.base_name.endswith("._COPYING_")
            ):
                raise ValueError(f"{file.path} cannot be read under this name")


def _file_metadata_column(name: str) -> Column:
    # Spark percent-encodes paths but leaves "+" unescaped, which would decode to a space.
    return F.url_decode(F.replace(F.col(f"_metadata.{name}"), F.lit("+"), F.lit("%2B")))


def _with_document_name(lines_df: DataFrame, *extra_cols: Column) -> DataFrame:
    visible_df = lines_df.filter(~is_hidden(F.col("_metadata.file_name")))
    return visible_df.select(
        _file_metadata_column("file_name").alias("document"), "line", *extra_cols
    )


def read_corpus(
    spark: SparkSession, folder: str, with_paths: bool = False
) -> DataFrame:
    """Read the files under `folder` recursively into one (`document`, `line`) row per line.

    Lines end at LF, CRLF or CR. A byte-order mark is dropped, and files whose name starts with
    '_' or '.' are skipped. `with_paths` adds each line's `file_path`, relative to `folder`.
    Files with a compression extension must use that codec. Names that contain ':' or end in
    '._COPYING_' (an incomplete copy) raise an error.
    """
    _require_readable_names(spark, folder)
    with _batched_listing_config(spark):
        lines_df = spark.read.schema(LINE_SCHEMA).text(folder, recursiveFileLookup=True)
    if not with_paths:
        return _with_document_name(lines_df)
    start_pos = len(qualify_path(spark, folder).rstrip("/") + "/") + 1
    relative_path = F.substr(_file_metadata_column("file_path"), F.lit(start_pos))
    return _with_document_name(lines_df, relative_path.alias("file_path"))


def register_corpus_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Register a single-column external table over `folder` and read it like `read_corpus`."""
    _require_readable_names(spark, folder)
    with _batched_listing_config(spark):
        return _with_document_name(
            register_external_table(spark, name, folder, "text", LINE_SCHEMA)
        )


def write_lines(lines_df: DataFrame, target: str) -> None:
    """Overwrite `target` with the first column as text, preserving partitioning and row order."""
    lines_df = lines_df.select(require_no_separators(lines_df[0], "\n"))
    lines_df.write.mode("overwrite").text(
        require_safe_to_overwrite(lines_df.sparkSession, target)
    )


def write_named_files(chunks_df: DataFrame, folder: str) -> None:
    """Write each `file_path` under `folder` by concatenating its `text` in `piece_no` order.

    Spark's writers generate their own file names, so the executors write these files directly. Each
    is streamed to a hidden temporary file and renamed when complete, so retries are idempotent.
    """
    create_folder(chunks_df.sparkSession, folder)
    root = qualify_path(chunks_df.sparkSession, folder).replace("s3a://", "s3://", 1)

    # Nested so that it is pickled by value and the executors do not need this package.
    def write_partition(batches):
        import itertools
        import posixpath
        import urllib.parse
        import uuid

        import pyarrow.fs

        file_system, base = pyarrow.fs.FileSystem.from_uri(
            urllib.parse.quote(root, safe="/:@")
        )
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, file_rows in itertools.groupby(rows, key=lambda row: row[0]):
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"not a plain relative path: {path!r}")
            parent = posixpath.dirname(f"{base}/{path}")
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            file_system.create_dir(parent)
            with file_system.open_output_stream(
                temp_path, buffer_size=1 << 16
            ) as stream:
                for _, text in file_rows:
                    stream.write(text)
            file_system.move(temp_path, f"{base}/{path}")
        yield from ()

    (
        chunks_df.repartition("file_path")
        .sortWithinPartitions("file_path", "piece_no")
        .select("file_path", F.col("text").cast("binary"))
        .mapInArrow(write_partition, "file_path string")
        .write.save(format="noop", mode="append")
    )


def write_corpus(
    lines_df: DataFrame, folder: str, lines_per_volume: int = LINES_PER_VOLUME
) -> None:
    """Write (`file_path`, `line_no`, `line`) rows as text files under `folder`.

    To bound task size, large files are split and continue under the same name in `volume-1/`,
    `volume-2/` and so on. Readers treat these volumes as a single document.
    """
    path = F.coalesce("file_path", F.lit(UNKNOWN_DOCUMENT))
    volume = F.floor(F.col("line_no") / lines_per_volume)
    volume_path = F.format_string("volume-%d/%s", volume, path)
    chunks_df = lines_df.select(
        F.when(volume == 0, path).otherwise(volume_path).alias("file_path"),
        F.col("line_no").alias("piece_no"),
        F.concat_ws("", "line", F.lit("\n")).alias("text"),
    )
    write_named_files(chunks_df, folder)
