"""The `warc` Spark data source, which reads and writes web archives with one row per record.

Filters on the record type or any other header column are pushed down and evaluated on the parsed
headers before the payload is read. Filters on `file` prune files during partition planning.
"""

import io
import operator
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from quillmeter.llm.arrays import slice_by_size, slice_texts
from quillmeter.llm.warc_records import (
    Headers,
    build_gzip_member,
    serialize_record,
    scan_records,
    parse_http_message,
)
from quillmeter.sources.files import resolve

BATCH_BYTES = 4 << 20
BUFFER_BYTES = 256 << 10
FILE_BYTES = 128 << 20
OPEN_COST_BYTES = 4 << 20

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


class WarcSource(ds.DataSource):
    """Data source for WARC files.

    Read options:

    - `path`: a file, or a directory searched recursively for `.warc` and `.warc.gz` files.
    - `headers`: comma-separated extra headers to expose as columns; `X-Id` becomes `x_id`.
    - `payloads`: if `false`, skip reading blocks and leave `http_status` and `payload` null.
    - `partitionBytes`, `minPartitions`: control how files are packed into partitions. Files are
      never split.

    Write options: `path`, `fileBytes` and the gzip `level` (0 writes uncompressed files). Rows
    must have a binary `block`, and may have any of `HEADER_COLUMNS` and a map of extra `headers`.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        fields = {
            "file": pa.string(),
            "offset": pa.int64(),
            **dict.fromkeys(self._header_columns(), pa.string()),
            "content_length": pa.int64(),
            "headers": pa.map_(pa.string(), pa.string()),
            "http_status": pa.int32(),
            "payload": pa.binary(),
        }
        return from_arrow_schema(pa.schema(fields))

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, self._header_columns(), to_arrow_schema(schema))

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to: write with mode 'append'"
            )
        return WarcWriter(self.options)

    def _header_columns(self) -> dict[str, str]:
        extra_headers = filter(
            None, self.options.get("headers", "").lower().replace(" ", "").split(",")
        )
        columns = HEADER_COLUMNS | {
            name.replace("-", "_"): name for name in extra_headers
        }
        return {column: name.lower() for column, name in columns.items()}


@dataclass
class FileGroup(ds.InputPartition, ds.WriterCommitMessage):
    """The files read or written by a single task."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    """Reads whole files per task, loading blocks only for records that match the pushed filters."""

    def __init__(
        self, options: dict, header_columns: dict[str, str], schema: pa.Schema
    ):
        self.options = options
        self.header_columns = header_columns
        self.schema = schema
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        pushdown_columns = {"file", "offset", "content_length", *self.header_columns}
        self.filters = [
            condition
            for condition in filters
            if _get_filter_column(condition) in pushdown_columns
        ]
        return [condition for condition in filters if condition not in self.filters]

    def partitions(self) -> list[FileGroup]:
        file_filters = [
            condition
            for condition in self.filters
            if _get_filter_column(condition) == "file"
        ]
        files = [
            file
            for file in _list_archives(self.options["path"])
            if all(
                _evaluate_filter(condition, {"file": file.path})
                for condition in file_filters
            )
        ]
        costs = np.array([file.size + OPEN_COST_BYTES for file in files])
        bytes_per_partition = costs.sum() // int(self.options.get("minPartitions", 1))
        max_bytes = min(
            int(self.options.get("partitionBytes", FILE_BYTES)), bytes_per_partition
        )
        groups = [
            files[file_slice] for file_slice in slice_by_size(costs, max_bytes)
        ] or [[]]
        return [FileGroup([file.path for file in group]) for group in groups]

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._wanted_records, partition.paths)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + sum(
                map(len, row["headers"].values())
            )
            if batch_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _wanted_records(self, path: str) -> Iterator[dict]:
        file_system, _ = resolve(self.options["path"])
        with_payloads = self.options.get("payloads", "true").lower() == "true"
        with io.BufferedReader(
            file_system.open_input_file(path), BUFFER_BYTES
        ) as stream:
            try:
                for offset, headers, read_block in scan_records(stream):
                    row = self._described(path, offset, headers)
                    if all(
                        _evaluate_filter(condition, row) for condition in self.filters
                    ):
                        yield (
                            row | _read_payload(row, read_block)
                            if with_payloads
                            else row
                        )
            except (ValueError, zlib.error) as exc:
                raise ValueError(f"{path} is damaged: {exc}") from exc

    def _described(self, path: str, offset: int, headers: Headers) -> dict:
        """Return the metadata columns that are available before the record's block is read."""
        return {
            "file": path,
            "offset": offset,
            **{
                column: headers.get(name)
                for column, name in self.header_columns.items()
            },
            "content_length": int(headers["content-length"]),
            "headers": headers,
        }


class WarcWriter(ds.DataSourceArrowWriter):
    """Stages task output in hidden files and renames those of accepted attempts on commit."""

    def __init__(self, options: dict):
        self.folder = options["path"]
        self.level = int(options.get("level", 3))
        self.file_bytes = int(options.get("fileBytes", FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FileGroup:
        file_system, output_dir = resolve(self.folder)
        file_system.create_dir(output_dir)
        records = (self._record(row) for batch in iterator for row in _iter_rows(batch))
        partition_id = TaskContext.get().partitionId()
        suffix = ".warc.gz" if self.level else ".warc"
        file_names = []
        for first_record in records:
            file_names.append(f"part-{partition_id:05d}-{uuid.uuid4().hex}{suffix}")
            staging_path = f"{output_dir}/.{file_names[-1]}"
            with file_system.open_output_stream(
                staging_path, None, BUFFER_BYTES
            ) as out:
                bytes_written = out.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += out.write(record)
        return FileGroup(file_names)

    def commit(self, messages: list[FileGroup]) -> None:
        file_system, output_dir = resolve(self.folder)
        file_system.create_dir(output_dir)
        for name in chain.from_iterable(message.paths for message in messages):
            file_system.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

    def _record(self, row: dict) -> bytes:
        headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
        headers |= dict(row.get("headers") or [])
        non_null_headers = {
            name: value for name, value in headers.items() if value is not None
        }
        record = serialize_record(non_null_headers, row["block"] or b"")
        return build_gzip_member(record, self.level) if self.level else record


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for row_slice in slice_texts(batch["block"].fill_null(b""), BATCH_BYTES):
        yield from batch[row_slice].to_pylist()


def _list_archives(location: str) -> list[fs.FileInfo]:
    file_system, path = resolve(location)
    if (file_info := file_system.get_file_info(path)).is_file:
        return [file_info]
    archives = [
        file
        for file in file_system.get_file_info(fs.FileSelector(path, recursive=True))
        if file.is_file
        and file.path.endswith((".warc", ".warc.gz"))
        and not re.search("/[._]", file.path.removeprefix(path.rstrip("/")))
    ]
    return sorted(archives, key=lambda file: file.path)


def _read_payload(row: dict, read_block: Callable[[], bytes]) -> dict:
    is_http = (row["content_type"] or "").lower().startswith("application/http")
    status, payload = (
        parse_http_message(read_block()) if is_http else (None, read_block())
    )
    return {"http_status": status, "payload": payload}


def _get_filter_column(condition: ds.Filter) -> str:
    if isinstance(condition, ds.Not):
        return _get_filter_column(condition.child)
    return ".".join(condition.attribute)


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null returns None."""
    if isinstance(condition, ds.Not):
        return (
            None
            if (result := _evaluate_filter(condition.child, row)) is None
            else not result
        )
    value = row[_get_filter_column(condition)]
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
