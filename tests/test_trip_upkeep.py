"""Tests for trip file ingestion, publishing and compaction, including crashes and reruns."""

from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quillmeter.operators.trips import curate
from quillmeter.plans.steps import JobFailed
from quillmeter.plans.trip_catalog import TripCatalogJob
from quillmeter.plans.trip_compaction import TripCompactionJob
from quillmeter.plans.trip_intake import TripIntakeJob
from quillmeter.plans.trip_loads import DeliveryLoader
from quillmeter.sources.monthly import CURATED_SCHEMA, MonthlyTable
from quillmeter.sources.raw_trips import TRIP_COLUMNS
from tests.support import (
    Stop,
    assert_rows,
    get_file_mtimes,
    get_physical_plan,
    raw_trips,
    inject_crash,
    make_trip,
)


def to_parquet_bytes(table):
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink)
    return sink.getvalue().to_pybytes()


def write_delivery(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        data = content if isinstance(content, bytes) else to_parquet_bytes(content)
        (folder / name).write_bytes(data)
    return str(folder)


def read_folder_contents(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in get_file_mtimes(folder)
    }


@pytest.fixture
def records(spark):
    return raw_trips(
        spark,
        make_trip(),
        make_trip(),
        make_trip("2025-11-02 08:00:00", total_amount=0.0),
    ).toArrow()


@pytest.fixture
def intake(spark, tmp_path):
    return TripIntakeJob(
        spark, *(str(tmp_path / name) for name in ("in", "curated", "aside"))
    )


def test_intake_validates_each_file_independently(intake, records, tmp_path):
    valid_bytes = to_parquet_bytes(records)
    names = records.column_names
    # The corruption in these files is synthetic.
    invalid_files = {
        "half.parquet": valid_bytes[: len(valid_bytes) // 2],
        "late/nothing.parquet": b"",
        "sound footer.parquet": valid_bytes[:4] + b"\xff" * 200 + valid_bytes[204:],
        "nested.parquet": to_parquet_bytes(
            records.set_column(0, "vendorid", [[[1], [1], [1]]])
        ),
        "short.parquet": to_parquet_bytes(
            records.drop_columns(["vendorid", "total_amount"])
        ),
    }
    valid_files = {
        "a+b %20[1].parquet": records,
        "late/half.parquet": records.drop_columns("tip_amount"),
        "other.bin": records.select(names[::-1]).rename_columns(
            [n.upper() for n in names[::-1]]
        ),
    }
    source_mtimes = get_file_mtimes(
        write_delivery(tmp_path / "in", invalid_files | valid_files)
    )
    assert intake.run() == 5
    expected = [(name, "loaded", None, 3, 2, 20.0) for name in valid_files]
    expected += [
        (name, "unreadable", None, None, 0, 0.0) for name in list(invalid_files)[:4]
    ]
    expected += [("short.parquet", "incomplete", "total_amount,vendorid", 3, 0, 0.0)]
    assert_rows(intake.manifest(), expected)
    assert read_folder_contents(tmp_path / "aside/refused") == invalid_files
    assert get_file_mtimes(tmp_path / "in") == source_mtimes


def test_intake_rerun_after_crash_leaves_no_duplicate_or_stale_output(
    intake, records, tmp_path
):
    write_delivery(
        tmp_path / "in", {"a.parquet": records, "b.parquet": b"made-up damage"}
    )
    assert intake.run() == 1
    write_delivery(tmp_path / "in", {"b.parquet": records})
    with inject_crash(MonthlyTable, "replace"), pytest.raises(Stop):
        intake.run()
    assert not (tmp_path / "curated/_manifest").exists()
    assert intake.run() == 0
    assert_rows(intake.manifest().select("status", "trips"), [("loaded", 2)] * 2)
    assert intake.trips.read().count() == 4
    assert read_folder_contents(tmp_path / "aside/refused") == {}


def test_republishing_removes_stale_partitions(spark, catalog, records, tmp_path):
    tables = f"{catalog}.raw", f"{catalog}.trips"
    previous_files = {
        "a.parquet": raw_trips(spark, make_trip("2019-05-01 10:00:00")).toArrow()
    }
    TripCatalogJob(
        spark, write_delivery(tmp_path / "earlier", previous_files), *tables
    ).run()
    malformed = raw_trips(
        spark, make_trip(tpep_pickup_datetime="N/A", pulocationid=2**40)
    ).toArrow()
    files = {
        "a.parquet": records,
        "b.parquet": malformed.rename_columns(malformed.column_names[::-1]),
    }
    job = TripCatalogJob(spark, write_delivery(tmp_path / "later", files), *tables)
    job.run()
    expected = [
        ("2026", "01", 2, 1, 2, 20.0, True),
        ("2025", "11", 1, 1, 0, 0.0, False),
        (None, None, 1, 0, 1, 10.0, True),
    ]
    assert_rows(job.reconcile(), expected)
    assert spark.table(job.raw).dtypes == list(TRIP_COLUMNS.items())
    year_df = spark.sql(f"SELECT * FROM {job.curated} WHERE year = '2026'")
    assert "PartitionFilters" in get_physical_plan(year_df)
    assert [Path(file).parent.name for file in year_df.inputFiles()] == ["month=01"]

    bad_source = write_delivery(
        tmp_path / "short", files | {"c.parquet": records.select(range(17))}
    )
    with pytest.raises(JobFailed, match="needs 18 columns"):
        TripCatalogJob(spark, bad_source, *tables).run()
    assert_rows(job.reconcile(), expected)
    spark.sql(f"DROP VIEW {job.raw}")
    assert read_folder_contents(tmp_path / "later").keys() == files.keys()


@pytest.fixture
def cluttered(spark, tmp_path):
    """Return a table that needs compaction at a limit of 10 rows per file.

    Two partitions have too many small files, one has an oversized file, and one needs no rewrite.
    """
    table = MonthlyTable(
        spark, str(tmp_path / "curated"), f"{CURATED_SCHEMA}, note string"
    )
    small_batch = [make_trip(), make_trip(tpep_pickup_datetime="N/A")]
    large_batch = [
        *small_batch,
        *[make_trip("2026-02-01 10:00:00")] * 35,
        make_trip("2026-03-01 10:00:00"),
    ]
    for trips in (small_batch, large_batch):
        table.append(curate(raw_trips(spark, *trips), F.lit("kept").alias("note")))
    return table


def test_compaction_skips_compact_partitions_and_is_idempotent(
    spark, cluttered, tmp_path
):
    rows = cluttered.read().collect()
    march_path = f"{cluttered.path}/year=2026/month=03"
    march_mtimes = get_file_mtimes(march_path)
    job = TripCompactionJob(spark, cluttered.path, row_limit=10)
    report = job.run()
    expected = [
        (None, None, 2, True, 2, 20.0),
        ("2026", "01", 2, True, 2, 20.0),
        ("2026", "02", 1, True, 35, 350.0),
        ("2026", "03", 1, False, 1, 10.0),
    ]
    assert_rows(report.drop("files_after"), expected)
    assert report.filter("files_after > 1 + 2 * trips / 10").isEmpty()
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert (
        max(row_counts) <= 10
        and len(row_counts) == report.agg(F.sum("files_after")).first()[0]
    )
    assert_rows(cluttered.read(), rows)
    assert get_file_mtimes(march_path) == march_mtimes

    compacted_mtimes = get_file_mtimes(tmp_path)
    assert job.run().filter("rewritten OR files_before <> files_after").isEmpty()
    assert get_file_mtimes(tmp_path) == compacted_mtimes


@pytest.mark.parametrize("method, calls", [("_write", 1), ("_mark", 1), ("_write", 2)])
def test_compaction_recovers_from_crash(spark, cluttered, method, calls):
    rows = cluttered.read().collect()
    job = TripCompactionJob(spark, cluttered.path, row_limit=10)
    original_files = sorted(
        Path(cluttered.path).glob("year=2026/month=0[12]/*.parquet")
    )
    with inject_crash(TripCompactionJob, method, calls), pytest.raises(Stop):
        job.run()
    if method == "_mark":
        # Simulate a crash during Spark's commit, with half of January and all of February deleted.
        for file in original_files[1:]:
            file.unlink()
    job.run()
    assert_rows(cluttered.read(), rows)
    assert not any(file.exists() for file in original_files)


def test_compaction_leaves_table_unchanged_on_data_mismatch(spark, cluttered, tmp_path):
    def corrupt_rows(job, rows, months):
        return rows.withColumn("passenger_count", F.lit(9))

    mtimes_before = get_file_mtimes(tmp_path)
    with patch.object(TripCompactionJob, "_dealt_into_files", corrupt_rows):
        with pytest.raises(RuntimeError, match="differ"):
            TripCompactionJob(spark, cluttered.path, row_limit=10).run()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_compaction_rejects_incompatible_partitioning_or_schema(spark, tmp_path):
    loader = DeliveryLoader(spark, str(tmp_path / "store"))
    other_path = str(tmp_path / "other")
    loader.load(raw_trips(spark, make_trip()))
    with pytest.raises(ValueError, match="by year and month"):
        TripCompactionJob(spark, loader.trips.path).run()
    spark.range(3).write.parquet(f"{other_path}/year=2026/month=01")
    with pytest.raises(ValueError, match="lacks the curated columns"):
        TripCompactionJob(spark, other_path).run()
