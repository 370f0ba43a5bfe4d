"""Shared test helpers."""

import io
import math
from collections.abc import Iterable
from contextlib import AbstractContextManager, redirect_stdout
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession

from quillmeter.functions.paths import document_name
from quillmeter.sources.raw_trips import DELIVERED_SCHEMA, TRIP_COLUMNS

RAW_COLUMNS = [*TRIP_COLUMNS, "delivery_date"]
RAW_SCHEMA = f"{DELIVERED_SCHEMA}, delivery_date date"
SEARCH_SCHEMA = "search_id long, search_text string, exclude_text string"
ZONE_SCHEMA = "locationid long, borough string, zone_name string, service_zone string"


def to_epoch_micros(timestamp: str) -> str:
    """Convert an ISO timestamp to the raw meter format: epoch microseconds as a string."""
    return str(
        round(datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp() * 1e6)
    )


def make_trip(
    pickup: str = "2026-01-05 18:10:00", minutes: float = 10, **columns
) -> tuple:
    """Build a raw trip row from valid defaults, overriding the given columns."""
    values = {
        "vendorid": 1,
        "tpep_pickup_datetime": to_epoch_micros(pickup),
        "tpep_dropoff_datetime": str(
            int(to_epoch_micros(pickup)) + round(minutes * 60) * 10**6
        ),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 10.0,
        "delivery_date": date(2026, 1, 6),
        **columns,
    }
    assert values.keys() <= set(RAW_COLUMNS)
    return tuple(values.get(name) for name in RAW_COLUMNS)


def raw_trips(spark: SparkSession, *trips: tuple) -> DataFrame:
    """Create a raw trips DataFrame from rows built by `make_trip`."""
    return spark.createDataFrame(list(trips), RAW_SCHEMA)


def make_corpus(
    spark: SparkSession, files: dict[str | None, list[str | None]]
) -> DataFrame:
    """Create a corpus DataFrame from a mapping of file paths to lines."""
    rows = [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    lines_df = spark.createDataFrame(
        rows, "file_path string, line_no long, line string"
    )
    return lines_df.withColumn("document", document_name("file_path"))


def write_files(folder: Path, files: dict[str, str]) -> str:
    """Write each text to its path under `folder` as UTF-8, without newline translation."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def part_files(folder: Path | str) -> list[list[str]]:
    """Return the lines of each part file in `folder`, ordered by file name."""
    return [
        path.read_text().splitlines() for path in sorted(Path(folder).glob("part-*"))
    ]


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under `folder`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        floats = [float(f"{value:.9g}") for value in row if isinstance(value, float)]
        return (
            repr([0.0 if isinstance(value, float) else value for value in row]),
            floats,
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_rows(actual: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that the rows match in any order, comparing doubles with a small tolerance."""
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the columns and rows match DuckDB's result for `query`."""
    relation = database(data_dir).sql(query)
    assert actual.columns == list(relation.columns)
    assert_rows(actual, relation.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


class Stop(Exception):
    """Raised to simulate a job being killed."""


def inject_crash(
    target_class: type, method_name: str, after_calls: int = 1
) -> AbstractContextManager:
    """Patch a method to run normally, then raise `Stop` from call `after_calls` onward."""
    original = getattr(target_class, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) >= after_calls:
            raise Stop
        return result

    return patch.object(target_class, method_name, wrapper)
