"""Tests for the models against reference computations and on held-out data."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, islice, product

import numpy as np
import pandas as pd
import pytest

from quillmeter.models.clusters import cluster_trips
from quillmeter.models.demand import HALF_LIFE_DAYS, forecast_week
from quillmeter.models.fares import fit_fares
from quillmeter.models.subjects import predict_subjects, train_subject_model
from quillmeter.models.topics import assign_topics, compute_topic_purity
from quillmeter.models.word_vectors import find_nearest_words, train_word_vectors
from quillmeter.operators.documents import find_similar_documents
from quillmeter.operators.index import build_postings
from quillmeter.operators.neighbours import find_nearest_neighbours
from quillmeter.queries import learning, sql
from tests import brute_force
from tests.shuffles import count_shuffled_rows
from tests.support import (
    ZONE_SCHEMA,
    assert_matches_sql,
    make_corpus,
    raw_trips,
    make_trip,
)

LATER_TRIPS_FILTER = "pickup_time >= '2026-03-01'"


def generate_topic_files(topics="bcdfgh", files_per_topic=15):
    """Generate files that mix common words with words prefixed by the file's topic letter."""
    rng = random.Random(5)
    common_words = [f"x{first}{second}" for first in "aeiou" for second in "lmnrs"]
    return {
        f"{topic}/{i}.txt": [
            " ".join(
                rng.choices(
                    common_words + [topic + word for word in common_words[:12]], k=12
                )
            )
            for _ in range(10)
        ]
        for topic in topics
        for i in range(files_per_topic)
    }


def test_fare_model_matches_reference_least_squares_fit(spark, tables):
    trips = brute_force.run_query(tables, "SELECT * FROM plausible")
    design_matrix = np.column_stack(
        [np.ones(len(trips)), trips.trip_distance, trips.duration_seconds / 60]
    )
    coefficients = np.linalg.lstsq(design_matrix, trips.total_amount)[0]
    rmse = math.sqrt(np.mean((design_matrix @ coefficients - trips.total_amount) ** 2))
    [row] = learning.fare_model(spark, tables).collect()
    assert tuple(row) == pytest.approx((len(trips), *coefficients, rmse), rel=1e-9)


@pytest.mark.parametrize(
    "points",
    [
        [(0.1, 5), (0.1, 6), (0.1, 9)],
        [(0.1, 1), (0.2, 2), (0.7, 7)],
        [(1.0, 5), (2.0, 7)],
    ],
    ids=["equal distances", "proportional", "two trips"],
)
def test_fare_coefficients_are_null_without_a_unique_fit(spark, points):
    trips = [
        make_trip(minutes=minutes, trip_distance=miles) for miles, minutes in points
    ]
    assert fit_fares(raw_trips(spark, *trips)).collect() == [
        (len(points), None, None, None, None)
    ]


def test_cluster_statistics_match_nearest_centroid_assignment(spark, tables):
    features_sql = "ln(trip_distance), ln(duration_seconds / 60), ln(total_amount)"
    points = brute_force.run_query(
        tables, f"SELECT {features_sql} FROM plausible"
    ).to_numpy()
    rows = sorted(learning.trip_clusters(spark, tables).collect())
    centroids = np.array([row[1:4] for row in rows])
    assert [row.cluster_no for row in rows] == [1, 2, 3, 4, 5, 6]
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for index, row in enumerate(rows):
        in_cluster = squared_distances.argmin(axis=1) == index
        assert row.trips == in_cluster.sum() > 0
        assert row.squared_error == pytest.approx(
            squared_distances[in_cluster, index].sum()
        )
        assert math.dist(centroids[index], points[in_cluster].mean(axis=0)) <= 0.02
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.15 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 4, 6])
def test_nearly_identical_distinct_trips_get_separate_centroids(spark, kinds):
    trips = [make_trip(total_amount=100 + i / 100) for i in range(kinds)] * 3
    assert [row.trips for row in cluster_trips(raw_trips(spark, *trips)).collect()] == [
        3
    ] * kinds


def test_duration_model_beats_constant_speed_baseline_on_holdout(spark, tables):
    result_df = learning.trip_duration_model(spark, tables)
    holdout_df = result_df.drop("predicted_seconds")
    holdout_sql = f"WITH {sql.TRIPS_CTES} SELECT {', '.join(holdout_df.columns)} FROM plausible WHERE {LATER_TRIPS_FILTER}"
    assert_matches_sql(holdout_df, holdout_sql, tables)
    trips = result_df.toPandas()
    assert (trips.predicted_seconds > 0).all()
    training = brute_force.run_query(
        tables, f"SELECT * FROM plausible WHERE NOT {LATER_TRIPS_FILTER}"
    )
    if len(training) >= 1_000:
        seconds_per_mile = (
            training.duration_seconds.sum() / training.trip_distance.sum()
        )
        baseline_mae = (
            (trips.trip_distance * seconds_per_mile - trips.duration_seconds)
            .abs()
            .mean()
        )
        assert (
            trips.predicted_seconds - trips.duration_seconds
        ).abs().mean() <= 0.6 * baseline_mae


def test_tip_classifier_beats_constant_probability_baseline_on_holdout(spark, tables):
    card_trips_sql = """(SELECT *, tip_amount > 0 AS tipped FROM trips
                WHERE payment_type = 1 AND tip_amount IS NOT NULL)"""
    result_df = learning.tip_classifier(spark, tables)
    holdout_df = result_df.drop("probability")
    holdout_sql = f"WITH {sql.TRIPS_CTES} SELECT {', '.join(holdout_df.columns)} FROM {card_trips_sql} WHERE {LATER_TRIPS_FILTER}"
    assert_matches_sql(holdout_df, holdout_sql, tables)
    trips = result_df.toPandas()
    assert trips.probability.between(0, 1).all()
    training = brute_force.run_query(
        tables, f"SELECT tipped FROM {card_trips_sql} WHERE NOT {LATER_TRIPS_FILTER}"
    )
    if len(training) >= 1_000:
        baseline_brier_score = ((training.tipped.mean() - trips.tipped) ** 2).mean()
        assert (
            (trips.probability - trips.tipped) ** 2
        ).mean() <= 0.9 * baseline_brier_score


def test_forecast_beats_previous_week_baseline(spark, tables):
    trips = brute_force.run_query(
        tables, "SELECT * FROM trips WHERE pickup_time IS NOT NULL"
    )
    pickups = Counter(zip(trips.pulocationid, trips.pickup_time.str[:13] + ":00:00"))
    zones = brute_force.run_query(
        tables, "SELECT locationid FROM taxi_zones"
    ).locationid
    hours = [datetime(2026, 3, 1) + timedelta(hours=hour) for hour in range(168)]
    zone_hours = [(zone, hour) for zone in sorted(zones) for hour in hours]

    rows = sorted(learning.zone_demand_forecast(spark, tables).collect())
    assert [row[:3] for row in rows] == [
        (z, str(h), pickups[z, str(h)]) for z, h in zone_hours
    ]
    actual, forecast = np.array([row[2:] for row in rows]).T
    assert forecast.min() >= 0
    mse = np.mean((forecast - actual) ** 2)
    training_size = (trips.pickup_time < "2026-03").sum()
    if training_size >= 1_000:
        last_week = [
            pickups[zone, str(hour - timedelta(days=7))] for zone, hour in zone_hours
        ]
        assert mse <= 0.75 * np.mean((last_week - actual) ** 2)
    if training_size >= 100_000:
        february_counts = Counter(
            trips.pulocationid[trips.pickup_time.str[:7] == "2026-02"]
        )
        assert mse <= 0.85 * np.mean(
            ([february_counts[zone] / 672 for zone, _ in zone_hours] - actual) ** 2
        )


def test_forecast_continues_steady_pattern_without_data_leakage(spark):
    monday_trips = [
        make_trip(f"2026-02-{day:02d} 08:15:00") for day in (2, 9, 16, 23)
    ] * 3
    raw_df = raw_trips(spark, *monday_trips, *[make_trip("2026-03-03 09:00:00")] * 50)
    zones_df = spark.createDataFrame([(1, "North", "Park", "core")], ZONE_SCHEMA)
    rows = (
        forecast_week(raw_df, zones_df, date(2026, 3, 1))
        .where("forecast > 0")
        .collect()
    )
    assert rows == [(1, "2026-03-02 08:00:00", 0, pytest.approx(3))]


def test_forecast_counts_duplicate_trips(spark):
    days = (2, 9, 16, 23)
    monday_trips = [make_trip(f"2026-02-{day:02d} 08:15:00") for day in days]
    zones_df = spark.createDataFrame([(1, "North", "Park", "core")], ZONE_SCHEMA)
    forecast_df = forecast_week(
        raw_trips(spark, *monday_trips, *monday_trips[-1:] * 400),
        zones_df,
        date(2026, 3, 1),
    )
    recency_weights = [2 ** (day / HALF_LIFE_DAYS) for day in days]
    expected = np.average([1, 1, 1, 401], weights=recency_weights)
    assert max(row.forecast for row in forecast_df.collect()) == pytest.approx(expected)


def test_forecast_beats_baselines_on_synthetic_rush_hours(spark):
    hours = [datetime(2026, 2, 1) + timedelta(hours=hour) for hour in range(5 * 168)]
    rates = np.outer(
        [1, 2], [3.0 if hour.hour in (8, 17, 18) else 0.3 for hour in hours]
    )
    counts = np.random.default_rng(1).poisson(rates)
    trips = [
        make_trip(str(hours[hour]), pulocationid=zone)
        for (zone, hour), count in np.ndenumerate(counts)
        for _ in range(count)
    ]
    zones_df = spark.createDataFrame(
        [(zone, None, None, None) for zone in (0, 1)], ZONE_SCHEMA
    )
    rows = sorted(
        forecast_week(raw_trips(spark, *trips), zones_df, date(2026, 3, 1)).collect()
    )
    february_counts = counts[:, :-168]
    actual = counts[:, -168:]
    mse = np.mean((np.reshape([row.forecast for row in rows], (2, 168)) - actual) ** 2)
    assert mse <= 0.85 * np.mean(
        (february_counts.mean(axis=1, keepdims=True) - actual) ** 2
    )
    assert mse <= 0.75 * np.mean((february_counts[:, -168:] - actual) ** 2)


def test_subject_model_generalizes_to_unlabelled_synthetic_files(spark, tmp_path):
    files = generate_topic_files()
    training = [(path, path[0]) for path in files if len(path) == len("b/0.txt")]
    labels_df = spark.createDataFrame(
        [*training, ("b/0.txt", "c")], ["file_path", "subject"]
    )
    postings_df = build_postings(make_corpus(spark, files), unit="file_path")
    model_path = str(tmp_path / "model")
    train_subject_model(postings_df, labels_df, model_path)
    predictions_df = predict_subjects(postings_df, model_path).drop("word_count")
    assert len(training) == 60 and dict(predictions_df.collect()) == {
        path: path[0] for path in files
    }


def test_subject_classifier_uses_training_labels_and_is_accurate_on_holdout(
    spark, tables
):
    counts_by_file = {
        path: word_counts
        for path, word_counts in brute_force.count_words_by_unit(
            tables, "file_path"
        ).items()
        if path
    }
    labels = brute_force.run_query(
        tables, "SELECT * FROM book_subjects WHERE subject IS NOT NULL"
    )
    labels = labels[labels.file_path.isin(counts_by_file)]
    holdout = labels[labels.entry_id % 5 == 0]
    training = labels[labels.entry_id % 5 != 0]
    rows = learning.subject_classifier(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (p, word_counts.total()) for p, word_counts in counts_by_file.items()
    )
    predictions = {row.file_path: row.predicted_subject for row in rows}
    assert set(predictions.values()) <= set(training.subject)
    if len(training) >= 100:
        accuracy = (holdout.file_path.map(predictions) == holdout.subject).mean()
        assert accuracy >= (0.85 if len(training) >= 1_000 else 0.6)


def test_topic_words_come_from_assigned_files_and_purity_matches_reference(
    spark, tables
):
    counts_by_file = {
        path: word_counts
        for path, word_counts in brute_force.count_words_by_unit(
            tables, "file_path"
        ).items()
        if path
    }
    assignments = learning.document_topics(spark, tables).toPandas()
    assert sorted(zip(assignments.file_path, assignments.word_count)) == sorted(
        (path, word_counts.total()) for path, word_counts in counts_by_file.items()
    )
    for topic, group in assignments.groupby("topic"):
        [words] = {tuple(text.split(" ")) for text in group.topic_words}
        assert 1 <= topic <= 6 and 1 <= len(words) == len(set(words)) <= 10
        assert set(words) <= set().union(
            *[counts_by_file[path] for path in group.file_path]
        )
    labels = (
        brute_force.run_query(tables, "SELECT * FROM book_subjects")
        .dropna()
        .merge(assignments)
    )
    purity = pd.crosstab(labels.topic, labels.subject).max(axis=1).sum() / len(labels)
    assert list(assignments.purity) == pytest.approx([purity] * len(assignments))
    assert purity >= 0.7 or len(labels) < 1_000


def test_recovers_synthetic_topics_including_files_with_only_rare_words(spark):
    files = generate_topic_files()
    for topic in "bcdfgh":
        files[f"{topic}/0.txt"].append(f"rare{topic}")
        files[f"{topic}/rare.txt"] = [f"rare{topic}"]
    topics_df = assign_topics(
        build_postings(make_corpus(spark, files), unit="file_path")
    )
    assert len({(row.file_path[0], row.topic) for row in topics_df.collect()}) == 6
    assert {row.topic for row in topics_df.collect()} == {1, 2, 3, 4, 5, 6}
    labels = (
        [(path, path[0]) for path in files]
        + [("b/1.txt", "c")] * 4
        + [("b/2.txt", None)]
    )
    labels_df = spark.createDataFrame(labels, "file_path string, subject string")
    assert compute_topic_purity(topics_df, labels_df).first().purity == 0.96


def test_nearest_words_are_exact_and_share_a_topic(spark):
    vectors_df = train_word_vectors(
        make_corpus(spark, generate_topic_files()), dimensions=8
    )
    embeddings = {word: np.array(vector) for word, vector in vectors_df.collect()}
    rows = find_nearest_words(vectors_df).collect()
    assert Counter(row.word for row in rows) == dict.fromkeys(embeddings, 5)
    for word, rank, neighbour, similarity in rows:
        cosines = sorted(
            embeddings[word] @ embeddings[other]
            for other in embeddings
            if other != word
        )
        assert (
            similarity
            == pytest.approx(cosines[-rank])
            == embeddings[word] @ embeddings[neighbour]
        )
        assert word[0] in ("x", neighbour[0])


def test_only_words_meeting_min_count_get_a_vector(spark):
    files = generate_topic_files("b", 4) | {
        "rare.txt": ["twice xal", "twice xal", "once xal"]
    }
    embeddings = dict(
        train_word_vectors(make_corpus(spark, files), 2, dimensions=2).collect()
    )
    assert "twice" in embeddings and "once" not in embeddings


def test_rare_word_contexts_are_filtered_before_shuffle(spark):
    rare_words = [
        "".join(letters) for letters in islice(product("abcdefghij", repeat=4), 2_000)
    ]
    lines_df = make_corpus(
        spark, {"a.txt": [f"el sol y {word} la luna es" for word in rare_words]}
    )
    assert count_shuffled_rows(
        spark, lambda: train_word_vectors(lines_df, dimensions=2)
    ) < 3 * len(rare_words)


def test_nearest_words_have_high_recall_with_small_cells(spark):
    points = np.random.default_rng(1).normal(size=(3_000, 6))
    points /= np.linalg.norm(points, axis=1)[:, None]
    rows = [(str(i), point.tolist()) for i, point in enumerate(points)]
    vectors_df = spark.createDataFrame(rows, "word string, vector array<double>")
    approx_neighbours = find_nearest_words(vectors_df, cell_size=100).collect()
    exact_neighbours = np.argsort(-points @ points.T)[:, 1:6]
    assert (
        sum(
            int(row.neighbour) in exact_neighbours[int(row.word)]
            for row in approx_neighbours
        )
        >= 0.95 * exact_neighbours.size
    )


def assert_neighbour_quality(rows, weights, min_quality):
    shared_weights = weights[:, (weights > 0).sum(axis=0) > 1]
    norms = np.linalg.norm(weights, axis=1).clip(min=1e-300)[:, None]
    cosines = (shared_weights / norms) @ (shared_weights / norms).T
    np.fill_diagonal(cosines, 0)
    items, neighbours, similarities = map(list, zip(*rows))
    assert (
        len(set(zip(items, neighbours))) == len(rows)
        and max(Counter(items).values()) <= 5
    )
    assert min(similarities) > 0
    assert similarities == pytest.approx(cosines[items, neighbours], rel=1e-9)
    assert sum(similarities) >= min_quality * np.sort(cosines)[:, -5:].sum()


def test_related_documents_have_exact_cosines_and_meet_quality_target(spark, tables):
    postings = brute_force.run_query(tables, "SELECT * FROM postings")
    (doc_ids, doc_names), (word_ids, _) = pd.factorize(postings.document), pd.factorize(
        postings.word
    )
    weights = np.zeros((len(doc_names), word_ids.max() + 1))
    weights[doc_ids, word_ids] = postings.occurrences * np.log(
        len(doc_names) / postings.document_count
    )
    rows = learning.related_documents(spark, tables).collect()
    indexed_rows = [
        (doc_names.get_loc(doc), doc_names.get_loc(neighbour), cosine)
        for doc, neighbour, cosine in rows
    ]
    assert_neighbour_quality(indexed_rows, weights, 0.9)


def test_neighbour_search_expands_until_quality_target_is_met(spark):
    weights = np.random.default_rng(1).uniform(0.1, 1, (60, 3))
    entries = [
        (*position, float(weight)) for position, weight in np.ndenumerate(weights)
    ]
    vectors_df = spark.createDataFrame(
        entries, "item long, feature long, weight double"
    )
    neighbours_df = find_nearest_neighbours(vectors_df, 5, quality=1.0)
    assert_neighbour_quality(neighbours_df.collect(), weights, 1 - 1e-9)


def test_finds_neighbours_deep_in_posting_lists_and_among_duplicates(spark):
    # Single-word files rank first in each shared word's posting list, masking the duplicates below.
    overlapping_docs = [[word] for word in range(8)] * 20 + list(
        combinations(range(8), 4)
    )[::3] * 6
    weights = np.zeros((len(overlapping_docs) + 1_500, 1_508))
    for item, words in enumerate(
        overlapping_docs + [[word] for word in range(8, 1_508)]
    ):
        weights[item, list(words)] = 1 + (item // 8 if len(words) == 1 else 0)
    weights = np.vstack([weights, weights[[len(overlapping_docs) - 1] * 9]])
    entries = [
        (int(i), int(word), float(weights[i, word])) for i, word in np.argwhere(weights)
    ]
    vectors_df = spark.createDataFrame(
        entries, "item long, feature long, weight double"
    )
    assert_neighbour_quality(
        find_nearest_neighbours(vectors_df, 5, quality=0.99).collect(), weights, 0.99
    )


def test_finds_neighbours_for_hard_cases_among_many_isolated_documents(spark):
    shared_words = [f"s{letter}" for letter in "abcdefgh"]
    overlapping_docs = [[word] for word in shared_words] * 6 + list(
        combinations(shared_words, 4)
    )[::3] * 6
    unique_words = map("".join, islice(product("abcdefghijklm", repeat=4), 28_000))
    files = {str(i): [" ".join(words)] for i, words in enumerate(overlapping_docs)}
    rows = find_similar_documents(
        make_corpus(spark, files | {word: [word] for word in unique_words})
    ).collect()
    has_word = np.array(
        [[word in words for word in shared_words] for words in overlapping_docs]
    )
    weights = has_word * np.log(28_192 / has_word.sum(axis=0))
    indexed_rows = [
        (int(doc), int(neighbour), cosine) for doc, neighbour, cosine in rows
    ]
    assert_neighbour_quality(indexed_rows, weights, 0.85)
