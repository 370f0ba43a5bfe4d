"""Tests for shareable trips and pickup wait times, using hand-computed expected values."""

from quillmeter.operators.encounters import compute_pickup_waits, count_shareable_trips
from quillmeter.operators.trips import filter_plausible_trips
from tests.support import assert_rows, get_physical_plan, raw_trips, make_trip


def test_sharing_window_is_five_minutes_inclusive_and_spans_midnight(spark):
    raw_df = raw_trips(
        spark,
        make_trip("2026-01-05 23:57:00", trip_distance=1.0),
        make_trip("2026-01-06 00:02:00", trip_distance=2.5),
        make_trip("2026-01-06 00:02:00", trip_distance=2.5),
        make_trip("2026-01-06 00:07:01"),
        make_trip("2026-01-06 00:02:00", dolocationid=3),
        make_trip("2026-01-06 00:02:00", dolocationid=None),
        make_trip("2026-01-06 00:07:00", minutes=0),
        make_trip("2026-01-06 00:02:00", pulocationid=2, dolocationid=1),
    )
    expected = [(1, 23, 1, 1, 1.0, 2), (1, 0, 4, 2, 5.0, 4), (2, 0, 1, 0, 0.0, 0)]
    assert_rows(count_shareable_trips(filter_plausible_trips(raw_df)), expected)


def test_duplicate_trips_are_counted_without_a_join(spark):
    num_trips = 100_000
    raw_df = raw_trips(spark, make_trip()).selectExpr(
        "*", f"explode(sequence(1, {num_trips}))"
    )
    shareable_df = count_shareable_trips(filter_plausible_trips(raw_df))
    assert_rows(
        shareable_df,
        [(1, 18, num_trips, num_trips, 2.0 * num_trips, num_trips * (num_trips - 1))],
    )
    assert "Join" not in get_physical_plan(shareable_df)


def test_wait_ends_at_first_strictly_later_pickup_with_no_time_limit(spark):
    raw_df = raw_trips(
        spark,
        *[make_trip("2026-01-05 18:00:00")] * 3,
        make_trip("2026-01-05 18:01:00"),
        make_trip("2026-01-09 18:00:00"),
        make_trip("2026-01-05 18:11:00", pulocationid=2, dolocationid=None),
        make_trip("2026-01-05 18:12:00", pulocationid=2, minutes=0),
        make_trip("2026-01-08 18:11:00", pulocationid=2, dolocationid=9),
    )
    expected = [(2, 18, 5, 4, 60, 3 * 86_400), (9, 18, 1, 0, None, None)]
    assert_rows(compute_pickup_waits(filter_plausible_trips(raw_df)), expected)
