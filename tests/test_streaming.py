"""Tests for streaming jobs with late data and a crash between a write and its commit."""

from datetime import date, datetime

import pytest

from quillmeter.operators import reports, skew
from quillmeter.operators.trips import curate
from quillmeter.plans.corpus_refresh import FILE_DROP_SCHEMA
from quillmeter.streaming import text, trips
from quillmeter.streaming.feeds import read_file_stream, replay_as_stream
from tests.shuffles import count_shuffled_rows
from tests.support import RAW_SCHEMA, assert_rows, raw_trips, make_trip


@pytest.fixture
def run_with_a_stop(spark, tmp_path):
    """Return a runner that feeds batches to a job, deleting the second commit to force a replay."""

    def run(job_type, schema, batches):
        for batch_id, batch in enumerate(batches):
            batch_df = spark.createDataFrame(batch, schema).coalesce(1)
            batch_df.write.parquet(str(tmp_path / "feed"), mode="append")
            job = job_type(spark, str(tmp_path / "result"))
            stream_df = read_file_stream(spark, str(tmp_path / "feed"), schema)
            job.catch_up(stream_df, str(tmp_path / "checkpoint"))
            if batch_id == 1:
                for commit_file in ("1", ".1.crc"):
                    (tmp_path / "checkpoint/commits" / commit_file).unlink()
        return job.read()

    return run


TRIP_BATCHES = [
    [
        make_trip("2026-01-05 18:00:00"),
        make_trip("2026-01-05 18:20:00"),
        make_trip("2033-08-01 00:00:00"),
    ],
    [
        make_trip("2026-01-05 18:10:00", total_amount=5.0, payment_type=None),
        make_trip("2026-01-06 00:05:00"),
    ],
    [
        make_trip("2026-01-05 18:00:00", delivery_date=date(2026, 3, 1)),
        make_trip("2026-01-05 23:55:00"),
    ],
]


def test_word_totals(run_with_a_stop):
    batches = [[("el sol",)], [("El mar",), (None,)], [("el sol",)]]
    totals = run_with_a_stop(text.LiveWordTotals, "line string", batches)
    assert_rows(totals, [("el", 3), ("sol", 2), ("mar", 1)])


def test_late_upload_does_not_overwrite_newer_file_or_undo_delete(run_with_a_stop):
    old = datetime(2026, 1, 1)
    new = datetime(2026, 1, 2)
    batches = [
        [(1, "a/x", old, "sol mar"), (2, "b/x", new, "sol"), (3, "gone", new, None)],
        [(4, "a/x", new, "sol sol")],
        [(5, "b/x", old, "tarde"), (6, "gone", old, "tarde")],
    ]
    assert_rows(
        run_with_a_stop(text.LiveIndex, FILE_DROP_SCHEMA, batches), [("sol", "x", 3)]
    )


@pytest.mark.parametrize(
    ("job_type", "report"),
    [
        (trips.LiveCuratedTrips, lambda curated: curated),
        (trips.LivePaymentShare, reports.payment_shares),
        (trips.LiveCostliestTrips, reports.costliest),
    ],
)
def test_streaming_result_matches_batch_result(
    spark, run_with_a_stop, job_type, report
):
    expected = report(curate(raw_trips(spark, *sum(TRIP_BATCHES, []))))
    assert_rows(run_with_a_stop(job_type, RAW_SCHEMA, TRIP_BATCHES), expected)


def test_late_trips_update_past_hours_despite_future_event_time(run_with_a_stop):
    single_trip_hours = [
        "2026-01-05 23:00:00",
        "2026-01-06 00:00:00",
        "2033-08-01 00:00:00",
    ]
    assert_rows(
        run_with_a_stop(trips.LiveHourlyTraffic, RAW_SCHEMA, TRIP_BATCHES),
        [
            ("2026-01-05 18:00:00", 4, 35.0, 8.75),
            *[(hour, 1, 10.0, 10.0) for hour in single_trip_hours],
        ],
    )


def test_late_trips_merge_into_sessions_including_across_midnight(run_with_a_stop):
    assert_rows(
        run_with_a_stop(trips.LiveBusySpells, RAW_SCHEMA, TRIP_BATCHES),
        [
            (1, "2026-01-05 18:00:00", "2026-01-05 18:20:00", 4, 35.0),
            (1, "2026-01-05 23:55:00", "2026-01-06 00:05:00", 2, 20.0),
            (1, "2033-08-01 00:00:00", "2033-08-01 00:00:00", 1, 10.0),
        ],
    )


def test_deduplication_survives_checkpoint_reset(spark, run_with_a_stop, tmp_path):
    assert (
        run_with_a_stop(trips.LiveDistinctTrips, RAW_SCHEMA, TRIP_BATCHES).count() == 6
    )
    job = trips.LiveDistinctTrips(spark, str(tmp_path / "result"))
    stream_df = read_file_stream(spark, str(tmp_path / "feed"), RAW_SCHEMA)
    job.catch_up(stream_df, str(tmp_path / "new checkpoint"))
    assert job.read().count() == 6


def test_replay_as_stream_splits_table_into_micro_batches(spark, tmp_path):
    batch_sizes = []
    stream_df = replay_as_stream(spark.range(600), str(tmp_path / "feed"), batches=3)
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 600


def test_replay_as_stream_stages_table_without_shuffling_it(spark, tmp_path):
    assert (
        count_shuffled_rows(
            spark, lambda: replay_as_stream(spark.range(600), str(tmp_path / "feed"))
        )
        < 10
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_deduplication_shuffles_batch_once(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = [
        make_trip(tpep_pickup_datetime="N/A"),
        *[make_trip(extra=float(i)) for i in range(500)],
    ]
    job = trips.LiveDistinctTrips(spark, str(tmp_path / "result"))
    job._add_unseen(raw_trips(spark, *rows[:20]))
    assert (
        count_shuffled_rows(
            spark, lambda: job._add_unseen(raw_trips(spark, *rows, rows[-1]))
        )
        < 600
    )
    assert_rows(job.read(), curate(raw_trips(spark, *rows)))
