"""Path and folder utilities for the file systems that Spark uses."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import permutations
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

# Entries that a completed or interrupted write by this library can leave in an output folder.
_OUTPUT_ENTRIES_GLOB = "{part-*,.part-*,year=*,refused,_manifest,_SUCCESS,_temporary,.*.crc,.spark-staging-*}"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and fully qualified Path for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path with a scheme, so it resolves the same on every node."""
    return resolve_hadoop_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create the folder `path` if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def get_input_files(df: DataFrame) -> Sequence[str]:
    """Return the percent-encoded input paths of `df`, countable without fetching from the JVM."""
    return df._jdf.inputFiles()


def literal(path: str) -> str:
    """Escape glob metacharacters in `path` so that it matches only itself."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def require_disjoint_folders(spark: SparkSession, **folders: str) -> None:
    """Raise if any folders are equal or nested, since overwriting one would destroy the other."""
    prefixes = {
        role: qualify_path(spark, path).rstrip("/") + "/"
        for role, path in folders.items()
    }
    for inner, outer in permutations(prefixes, 2):
        if prefixes[inner].startswith(prefixes[outer]):
            raise ValueError(
                f"{inner} ({folders[inner]}) must lie outside {outer} ({folders[outer]})"
            )


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> str:
    """Return `folder` if it is missing, empty or holds only previous output; otherwise raise.

    A mistyped target therefore fails the job instead of deleting unrelated files. Output folders
    are identified by a hidden sibling marker, which is created here and survives a failed write.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    parent, _, name = hadoop_path.toString().rpartition("/")
    _, marker = resolve_hadoop_path(spark, f"{parent}/.{name}.quillmeter")
    if file_system.exists(hadoop_path) and (
        num_entries := len(file_system.listStatus(hadoop_path))
    ):
        _, pattern = resolve_hadoop_path(
            spark, f"{literal(hadoop_path.toString())}/{_OUTPUT_ENTRIES_GLOB}"
        )
        if not file_system.exists(marker) or num_entries > len(
            file_system.globStatus(pattern) or []
        ):
            raise ValueError(
                f"{folder} holds files that are no earlier result; not replacing it"
            )
    file_system.createNewFile(marker)
    return folder


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a qualified `location`. Usable on executors."""
    uri_match = re.fullmatch(
        r"([a-z][a-z0-9]+):(?://([^/]*))?(.*)", location, re.DOTALL
    )
    if not uri_match or uri_match[1] == "file":
        return fs.LocalFileSystem(), str(
            Path(uri_match[3] if uri_match else location).absolute()
        )
    scheme = "s3" if uri_match[1] in ("s3a", "s3n") else uri_match[1]
    file_system, root = fs.FileSystem.from_uri(f"{scheme}://{uri_match[2] or ''}/")
    return file_system, root.rstrip("/") + uri_match[3]


@contextmanager
def published(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing and rename it to `name` on success.

    Readers never see a partial file, and a retried task overwrites its previous attempt's output.
    """
    file_system, path = resolve(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")
