"""Tests for trip reports against hand-calculated values, and for trip job failure handling."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quillmeter.operators import reports
from quillmeter.operators.trips import curate, with_whole_second_epochs
from quillmeter.plans import trip_loads
from quillmeter.plans.steps import JobFailed
from quillmeter.plans.trip_analytics import TripAnalyticsJob
from quillmeter.session import tuned
from quillmeter.sources.monthly import MonthlyTable
from quillmeter.sources.raw_trips import TRIP_COLUMNS, read_trips
from tests.support import (
    Stop,
    assert_rows,
    get_file_mtimes,
    part_files,
    get_physical_plan,
    raw_trips,
    inject_crash,
    make_trip,
)

TRIPS = [
    make_trip("2026-01-05 18:10:00.9"),
    make_trip(
        "2026-01-06 18:20:00",
        30,
        trip_distance=4.0,
        total_amount=30.0,
        passenger_count=None,
    ),
    make_trip(
        "2026-02-01 00:00:00", trip_distance=1.0, total_amount=30.0, payment_type=0
    ),
    make_trip(
        "2025-12-31 23:59:59", trip_distance=9.0, total_amount=50.0, payment_type=2
    ),
    make_trip(
        "2026-01-07 07:00:00", trip_distance=0.5, total_amount=5.5, payment_type=None
    ),
    make_trip(tpep_pickup_datetime=None),
    make_trip(trip_distance=float("nan")),
    make_trip(total_amount=-12.0),
]
EXPECTED_EXPORTS = {
    "trip_summary": ["5\t3.3\t25.1\t125.5"],
    "hourly_traffic": ["18\t2\t20.0", "0\t1\t30.0", "7\t1\t5.5", "23\t1\t50.0"],
    "payment_share": ["1\t2\t40.0", "0\t1\t20.0", "2\t1\t20.0", "\\N\t1\t20.0"],
    "costliest_trips": [
        "2025-12-31 23:59:59\t2026-01-01 00:09:59\t1\t9.0\t50.0",
        "2026-01-06 18:20:00\t2026-01-06 18:50:00\t\\N\t4.0\t30.0",
    ],
}


def write_trip_delivery(df, folder):
    df.write.parquet(str(folder))
    return str(folder)


@pytest.fixture
def job(spark, tmp_path, catalog):
    raw = raw_trips(spark, *TRIPS)
    source = write_trip_delivery(
        raw.toDF(*[f"c.{n}" for n in range(len(raw.columns))]), tmp_path / "raw"
    )
    targets = str(tmp_path / "curated"), catalog, str(tmp_path / "export")
    return TripAnalyticsJob(spark, source, *targets, year=2026, costliest=2)


def test_rerun_after_failure_overwrites_all_previous_output(spark, job, tmp_path):
    old_source = write_trip_delivery(
        raw_trips(spark, make_trip("2019-04-01 10:00:00")), tmp_path / "other"
    )
    replace(job, source=old_source).run()
    export_mtimes = get_file_mtimes(job.export)
    source_mtimes = get_file_mtimes(job.source)

    expect_failure = pytest.raises(JobFailed, match="step 'report'")
    with expect_failure, inject_crash(TripAnalyticsJob, "build_report"):
        job.run()
    assert get_file_mtimes(job.export) == export_mtimes

    assert list(job.run().seconds) == ["curate", "declare", "report", "export"]
    assert {
        name: part_files(f"{job.export}/{name}")[0] for name in EXPECTED_EXPORTS
    } == EXPECTED_EXPORTS
    assert_rows(
        job.read_export("hourly_average_for_year"), [(0, 30.0), (7, 5.5), (18, 20.0)]
    )
    assert not (tmp_path / "curated/year=2019").exists()
    partitions = [
        row[0] for row in spark.sql(f"SHOW PARTITIONS {job.database}.trips").collect()
    ]
    assert partitions == [
        "year=2025/month=12",
        "year=2026/month=01",
        "year=2026/month=02",
    ]
    assert get_file_mtimes(job.source) == source_mtimes


@pytest.mark.parametrize("unit", ["us", None])
def test_epoch_unit_normalization_preserves_year_of_old_timestamp(spark, unit):
    raw = raw_trips(spark, make_trip("2000-12-31 23:59:59.9"))
    assert curate(raw).first().year == "2280"
    assert (
        curate(with_whole_second_epochs(raw, unit)).first().pickup_time
        == "2000-12-31 23:59:59"
    )


def test_source_files_may_differ_in_column_names_and_types(spark, job, tmp_path):
    raw = raw_trips(spark, make_trip())
    pickup = F.expr("TIMESTAMP_NTZ '2026-01-05 18:10:00'")
    schema_variants = [
        raw,
        raw.toDF(*[f"other_{name}" for name in raw.columns]),
        raw.withColumns(
            {"passenger_count": F.lit(1.0), "tpep_pickup_datetime": pickup}
        ),
    ]
    for month, df in enumerate(schema_variants):
        write_trip_delivery(df.coalesce(1), tmp_path / f"all months/month={month}")
    replace(job, source=str(tmp_path / "all months")).run()
    assert_rows(job.trips.read(), curate(raw).collect() * 3)
    assert_rows(curate(spark.table(f"{job.database}.raw_trips")), job.trips.read())


@pytest.mark.parametrize("storage", ["parquet", "tsv"])
def test_raw_and_curated_trips_can_be_queried_by_name(spark, job, storage):
    replace(job, storage=storage).run()
    raw = spark.table(f"{job.database}.raw_trips")
    assert raw.dtypes == list(TRIP_COLUMNS.items()) and raw.count() == len(TRIPS)
    year_df = spark.sql(
        f"SELECT month, payment_type FROM {job.database}.trips WHERE year = '2026'"
    )
    assert_rows(year_df, [("01", 1), ("01", 1), ("01", None), ("02", 0)])
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(year_df)


@pytest.mark.parametrize("ansi", [True, False])
def test_large_values_sum_exactly_or_raise(spark, ansi):
    def compute_summary(miles):
        return reports.summary(
            curate(raw_trips(spark, make_trip(), make_trip(trip_distance=miles)))
        ).first()

    with tuned(spark, {"spark.sql.ansi.enabled": ansi}):
        assert compute_summary(1e19).avg_distance == 5e18
        assert compute_summary(2e12 + 0.02).avg_distance == 1e12 + 1.01
        with pytest.raises(PySparkException, match="too large to be added exactly"):
            compute_summary(1e23)


def test_job_rejects_source_with_too_few_columns(spark, job, tmp_path):
    bad_source = write_trip_delivery(
        raw_trips(spark, make_trip()).drop("extra", "mta_tax"), tmp_path / "narrow"
    )
    with pytest.raises(JobFailed, match="needs 18 columns, found 17"):
        replace(job, source=bad_source).run()


def test_scans_use_predicate_pushdown_and_pruning(spark, job):
    curate_plan = get_physical_plan(
        curate(read_trips(spark, [job.source], by_position=True))
    )
    assert "GreaterThan(`c.4`,0.0)" in curate_plan and "Output [7]" in curate_plan
    job.curate()
    report_plan = get_physical_plan(reports.hourly_average(job.trips.read(), 2026))
    assert "PartitionFilters: [isnotnull(year" in report_plan
    assert "ReadSchema: struct<total_amount:double,pickup_hour:int>" in report_plan
    assert "TakeOrderedAndProject" in get_physical_plan(
        reports.costliest(job.trips.read())
    )


def test_retry_after_crash_before_ledger_write_creates_no_duplicates(spark, tmp_path):
    first_batch = [make_trip(), make_trip(), make_trip(trip_distance=0.0)]
    second_batch = [
        make_trip(day, delivery_date=date(2026, 2, 2))
        for day in ("2026-02-01", "2026-01-05")
    ]
    loader = trip_loads.DeliveryLoader(spark, str(tmp_path))
    assert loader.load(raw_trips(spark, *first_batch)) == 1
    initial_mtimes = get_file_mtimes(tmp_path / "trips/year=2026")

    all_trips = raw_trips(spark, *first_batch, *second_batch)
    with pytest.raises(Stop), inject_crash(MonthlyTable, "replace_partitions"):
        loader.load(all_trips)
    assert [loader.load(all_trips), loader.load(all_trips)] == [1, 0]
    assert_rows(loader.trips.read().drop("delivery_date"), curate(all_trips))
    expected_ledger = [(date(2026, 1, 6), 3, 2, 0, 1), (date(2026, 2, 2), 2, 2, 1, 2)]
    assert_rows(loader.ledger.read(), expected_ledger)
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_incremental_hourly_report_refresh_matches_full_rebuild(spark, tmp_path):
    report = trip_loads.HourlyTrafficReport(spark, str(tmp_path))
    report.refresh(curate(raw_trips(spark, *TRIPS)))
    january = make_trip("2026-01-20 23:00:00", total_amount=0.01)
    for _ in range(2):
        report.refresh(curate(raw_trips(spark, january)))
        assert_rows(report.read(), [(23, 2, 25.01), (0, 1, 30.0)])


def test_quarantine_preserves_all_columns_and_reconciles_row_counts(
    spark, tmp_path, monkeypatch
):
    raw = raw_trips(spark, *TRIPS)
    quarantined_df = trip_loads.quarantine_rejects(raw, str(tmp_path))
    assert quarantined_df.columns == [*raw.columns, "reason"]
    assert_rows(
        quarantined_df.select("reason"),
        [("no_pickup",), ("bad_distance",), ("bad_amount",)],
    )

    negative_amount_rule = F.when(F.col("total_amount") < 0, "void")
    monkeypatch.setattr(trip_loads, "rejection_reason", lambda: negative_amount_rule)
    with pytest.raises(
        RuntimeError, match="of 8 records, 5 are kept but 1 quarantined"
    ):
        trip_loads.quarantine_rejects(raw, str(tmp_path))
