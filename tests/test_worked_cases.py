"""Test queries against expected results calculated by hand, independently of their SQL."""

from datetime import date
from math import log

import pytest

from quillmeter.plans import search_index
from quillmeter.queries.registry import QUERIES
from tests.odd_tables import write_tables
from tests.support import assert_rows, get_physical_plan, make_trip

BOOK_LINES = [
    ("x/a.txt", 1, "Sol, sól y mar"),
    ("y/a.txt", 1, "luz"),
    ("b.txt", 1, "mar y"),
    ("c.txt", 1, "y y"),
    ("d.txt", 1, "42"),
]
SEARCHES = [
    (1, "MAR sol sol", None),
    (2, "y mar", "luz"),
    (3, "y", "?"),
    (4, "?", None),
]


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_tables(tmp_path, **tables)
    )


def test_void_cancels_only_one_trip_matching_all_join_keys(answer):
    mismatched_values = {
        "vendorid": 2,
        "tpep_pickup_datetime": "1767636600",
        "tpep_dropoff_datetime": "1767637200",
        "pulocationid": 9,
        "dolocationid": None,
        "trip_distance": 2.5,
        "total_amount": -10.01,
    }
    unmatched_voids = [
        make_trip(**{"total_amount": -10.0, key: value})
        for key, value in mismatched_values.items()
    ]
    february_fields = {"pickup": "2026-02-01 10:00:00", "vendorid": None}
    duplicate_trips = [make_trip(**february_fields, total_amount=7.5)] * 2
    void = make_trip(
        **february_fields, total_amount=-7.5, payment_type=4, passenger_count=3
    )
    assert_rows(
        answer(
            "net_revenue_after_voids",
            raw_trips=[void, make_trip(), *unmatched_voids, *duplicate_trips],
        ),
        [("2026", "01", 1, 10.0, 0, 10.0), ("2026", "02", 2, 15.0, 1, 7.5)],
    )


def test_fare_reconciliation_includes_all_seven_components(answer):
    components = {
        "extra": 0.01,
        "mta_tax": 0.02,
        "tip_amount": 0.04,
        "tolls_amount": 0.08,
        "improvement_surcharge": 0.16,
        "congestion_surcharge": 0.32,
    }
    trips = [
        make_trip(**components, total_amount=total) for total in (10.63, 10.63, 10.0)
    ]
    trips += [make_trip(), make_trip(vendorid=None, total_amount=12.5)]
    assert_rows(
        answer("fare_reconciliation", raw_trips=trips),
        [(1, 0, 3, 75.0), (1, -63, 1, 25.0), (None, 250, 1, 100.0)],
    )


def test_reissue_diff_counts_duplicates_and_covers_only_reissued_months(answer):
    before = [
        make_trip(),
        make_trip(),
        make_trip(),
        make_trip(total_amount=4.0),
        make_trip("2026-03-01 00:00:00"),
    ]
    after = [
        make_trip(pulocationid=9),
        make_trip(total_amount=4.25),
        make_trip("2025-11-30 00:00:00"),
    ]
    assert_rows(
        answer("reissue_changes", raw_trips=before, reissued_trips=after),
        [("2026", "01", 1, 3, 1, -19.75), ("2025", "11", 0, 0, 1, 10.0)],
    )


def test_trip_is_active_past_midnight_but_not_at_dropoff(answer):
    times = [
        ("05 23:30", 20),
        ("05 23:50", 30),
        ("06 00:10", 10),
        ("06 00:20", 5),
        ("06 00:21", 5),
    ]
    trips = [make_trip(f"2026-01-{pickup}:00", minutes) for pickup, minutes in times]
    too_fast_trip = make_trip("2026-01-06 00:10:00", minutes=1)
    assert_rows(
        answer("peak_concurrent_trips", raw_trips=[*trips, too_fast_trip]),
        [
            (date(2026, 1, 5), 2, 1, "2026-01-05 23:30:00"),
            (date(2026, 1, 6), 3, 2, "2026-01-06 00:10:00"),
        ],
    )


@pytest.mark.parametrize("pushed_words", [0, 10])
def test_search_matches_documents_with_all_required_and_no_excluded_words(
    answer, monkeypatch, pushed_words
):
    monkeypatch.setattr(search_index, "MAX_PUSHED_KEYS", pushed_words)
    result_df = answer(
        "search_all_words", book_lines=BOOK_LINES, saved_searches=SEARCHES
    )
    assert_rows(
        result_df,
        [(1, "a.txt"), (2, "b.txt"), (3, "a.txt"), (3, "b.txt"), (3, "c.txt")],
    )
    assert ("PushedFilters: [In(word" in get_physical_plan(result_df)) == bool(
        pushed_words
    )


def test_documents_are_ranked_by_bm25(answer):
    # Three documents contain words, with an average length of three: a.txt has five and b.txt has two.
    top_score = log(4 / 1.5) * 4.4 / (2.3 + 1.5) + log(4 / 2.5) * 2.2 / (1.3 + 1.5)
    assert_rows(
        answer("search_ranked", book_lines=BOOK_LINES, saved_searches=SEARCHES[::3]),
        [(1, 1, "a.txt", top_score), (1, 2, "b.txt", log(4 / 2.5) * 2.2 / (1.3 + 0.6))],
    )


def test_keywords_are_ranked_by_score_then_word(answer):
    assert_rows(
        answer("document_keywords", book_lines=BOOK_LINES).filter("document = 'a.txt'"),
        [
            ("a.txt", 1, "sol", 2, 2 * log(3)),
            ("a.txt", 2, "luz", 1, log(3)),
            ("a.txt", 3, "mar", 1, log(1.5)),
            ("a.txt", 4, "y", 1, 0.0),
        ],
    )


def test_collocations_stay_within_lines_and_marginal_counts_include_rare_pairs(answer):
    texts = ["El 7 sol"] * 5 + ["el mar"] * 4 + ["al sol sol"]
    lines = [("a.txt", line_no, text) for line_no, text in enumerate(texts)]
    assert_rows(
        answer("word_collocations", book_lines=lines), [("el", "sol", 5, log(55 / 63))]
    )


def test_phrase_search_reads_pretokenized_lines(answer):
    result_df = answer(
        "search_phrase", book_lines=BOOK_LINES, saved_searches=SEARCHES[1:2]
    )
    assert_rows(result_df, [(2, "x/a.txt", 1, 1)])
    assert "line_text" not in get_physical_plan(result_df)
