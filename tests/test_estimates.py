"""Tests that approximate queries and samples stay within their documented error bounds."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillmeter.operators import sketches
from quillmeter.operators.sampling import stratified_sample
from quillmeter.queries import estimates
from tests import brute_force
from tests.support import SEARCH_SCHEMA, assert_rows, make_corpus, get_physical_plan

TOP_FOLDER_SQL = "CASE WHEN file_path LIKE '%/%' THEN split_part(file_path, '/', 1) END"
FOUR_LETTER_WORDS = ["".join(letters) for letters in product("abcdefghijklm", repeat=4)]


def test_vocabulary_sizes_are_within_five_percent(spark, tables):
    counts_by_group = {
        (False, folder): word_counts
        for folder, word_counts in brute_force.count_words_by_unit(
            tables, TOP_FOLDER_SQL
        ).items()
    }
    counts_by_group[True, None] = brute_force.count_words(tables)
    rows = estimates.approx_vocabulary_size(spark, tables).collect()
    assert Counter(row[:2] for row in rows) == Counter(counts_by_group.keys())
    for row in rows:
        word_counts = counts_by_group[row.is_total, row.shelf]
        assert row.word_count == word_counts.total()
        assert abs(row.distinct_words - len(word_counts)) <= max(
            2, 0.05 * len(word_counts)
        )


def assert_frequent_words(rows, word_counts, one_in):
    max_error = word_counts.total() / one_in / 2
    assert {word for word in word_counts if word_counts[word] >= 2 * max_error} <= {
        row.word for row in rows
    }
    for row in rows:
        assert row.corpus_total == word_counts.total()
        assert (
            word_counts[row.word]
            >= max_error
            >= abs(row.estimate - word_counts[row.word])
        )


def test_frequent_words_include_all_heavy_hitters_and_exclude_rare_words(spark, tables):
    rows = estimates.approx_frequent_words(spark, tables).collect()
    assert_frequent_words(rows, brute_force.count_words(tables), 1_000)


@pytest.mark.parametrize("order", ["first", "last", "mixed"])
def test_frequent_words_are_found_among_many_rare_words(spark, order):
    repeated_words = ["border"] * 301 + ["below"] * 149 + ["common"] * 1_000
    words = (
        repeated_words + FOUR_LETTER_WORDS
        if order == "first"
        else FOUR_LETTER_WORDS + repeated_words
    )
    if order == "mixed":
        random.Random(1).shuffle(words)
    lines = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    ]
    rows = sketches.find_frequent_words(
        make_corpus(spark, {"a": lines}), one_in=100
    ).collect()
    assert_frequent_words(rows, Counter(words), 100)


def test_word_lookup_never_underestimates_and_rarely_exceeds_error_bound(spark, tables):
    word_counts = brute_force.count_words(tables)
    rows = estimates.approx_word_lookup(spark, tables).collect()
    search_terms = set().union(*brute_force.get_search_terms(tables).values())
    assert sorted(row.word for row in rows) == sorted(search_terms)
    assert {row.corpus_total for row in rows} == {word_counts.total()}
    errors = np.array([row.estimate - word_counts[row.word] for row in rows])
    assert errors.min() >= 0
    assert np.mean(errors <= word_counts.total() / 10_000) >= 0.99


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark, tables):
    counts_by_document = brute_force.count_words_by_unit(tables)
    terms_by_search = brute_force.get_search_terms(tables)
    pairs = set(product(terms_by_search, counts_by_document))
    matches = {
        (search_id, document)
        for search_id, document in pairs
        if terms_by_search[search_id] <= counts_by_document[document].keys()
    }
    rows = estimates.approx_document_filter(spark, tables).collect()
    assert matches <= set(rows) <= pairs
    assert len(rows) - len(matches) <= 0.02 * len(pairs - matches)


def test_bloom_filter_for_large_document_is_split_into_pages(spark):
    filters_df = sketches.build_bloom_filters(
        make_corpus(spark, {"big": [" ".join(FOUR_LETTER_WORDS)]})
    )
    page_sizes = [len(row.blocks) for row in filters_df.collect()]
    assert len(page_sizes) > 1 and max(page_sizes) <= sketches.BLOCKS_PER_PAGE
    searches_df = spark.createDataFrame(
        [(1, "aaaa mmmm", None), (2, "aaaa zz", None)], SEARCH_SCHEMA
    )
    assert_rows(
        sketches.find_candidate_documents(filters_df, searches_df), [(1, "big")]
    )


def test_approx_percentiles_are_within_rank_error(spark, tables):
    trips = brute_force.run_query(
        tables, "SELECT coalesce(pulocationid, -1) AS id, * FROM trips"
    )
    amounts_by_zone = {
        zone: group.to_numpy() for zone, group in trips.groupby("id").total_amount
    }
    rows = estimates.approx_amount_percentiles(spark, tables).fillna(-1).collect()
    assert {row.pulocationid: row.trips for row in rows} == {
        z: len(a) for z, a in amounts_by_zone.items()
    }
    for row in rows:
        amounts = amounts_by_zone[row.pulocationid]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts
            assert np.mean(amounts < estimate) <= quantile + 0.005
            assert np.mean(amounts <= estimate) >= quantile - 0.005


def test_sample_is_a_representative_subset_of_trips(spark, tables):
    trips = brute_force.run_query(
        tables,
        """SELECT coalesce(pickup_hour, -1) AS pickup_hour,
                  coalesce(pickup_time, '') AS pickup_time,
                  trip_distance, total_amount FROM trips""",
    )
    sample = (
        estimates.sample_trips_by_hour(spark, tables).fillna(-1).fillna("").toPandas()
    )
    assert Counter(map(tuple, sample[trips.columns].values)) <= Counter(
        map(tuple, trips.values)
    )
    for hour, population in trips.groupby("pickup_hour"):
        stratum_sample = sample[sample.pickup_hour == hour]
        assert len(stratum_sample) == min(100, len(population))
        assert set(stratum_sample.weight) == {len(population) / len(stratum_sample)}
        for column in ("total_amount", "pickup_time"):
            population_values, sample_values = np.sort(population[column]), np.sort(
                stratum_sample[column]
            )
            cdfs = [
                v.searchsorted(population_values, "right") / len(v)
                for v in (population_values, sample_values)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.25


def test_duplicates_are_sampled_as_separate_rows_regardless_of_partitioning(spark):
    # In each of the 40 strata, a third of the rows share the same value (null).
    df = spark.range(36_000).select(
        "id",
        (F.col("id") % 40).alias("stratum"),
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("value"),
    )
    sample_df = stratified_sample(df, ["stratum"], "id", size=60, seed=7)
    sampled_rows = sample_df.collect()
    assert np.mean([row.value is None for row in sampled_rows]) == pytest.approx(
        1 / 3, abs=0.035
    )
    assert_rows(
        stratified_sample(df.repartition(7), ["stratum"], "id", size=60, seed=7),
        sampled_rows,
    )
    assert set(
        stratified_sample(df, ["stratum"], "id", size=60, seed=8).collect()
    ) != set(sampled_rows)


def test_sampling_shuffles_only_sampled_trips_and_counts(spark, sample_tables):
    sample_df = estimates.sample_trips_by_hour(spark, sample_tables)
    plan = get_physical_plan(sample_df)
    assert "row_number(), 100, Partial" in plan
    shuffle_keys = re.findall(r"hashpartitioning\((.+)#\d+, \d+\)", plan)
    assert shuffle_keys and set(shuffle_keys) <= {"pickup_hour", "stratum"}
    assert_rows(sample_df, estimates.sample_trips_by_hour(spark, sample_tables))
