"""Approximate queries that accept a known error bound in exchange for much less state."""

from pyspark.sql import DataFrame, SparkSession

from quillmeter.operators import sketches
from quillmeter.operators.sampling import physical_row_id, stratified_sample
from quillmeter.operators.traffic import estimate_percentiles_by_zone
from quillmeter.operators.trips import pickup_time, filter_valid_trips
from quillmeter.scratch import materialize
from quillmeter.sources.tables import load_book_lines, load_table


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per top-level folder, and estimate distinct word counts to within 5%."""
    vocabulary_sketches = sketches.build_vocabulary_sketches(
        load_book_lines(spark, data_dir)
    )
    return sketches.estimate_vocabulary_sizes(
        materialize(vocabulary_sketches, "shelf_summaries")
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that account for at least 0.1% of all tokens, in bounded memory."""
    return sketches.find_frequent_words(load_book_lines(spark, data_dir))


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a count-min sketch of all words, and estimate the frequency of each search term."""
    sketch = sketches.build_count_min_sketch(load_book_lines(spark, data_dir))
    return sketches.estimate_frequencies(
        materialize(sketch, "frequency_summary"),
        load_table(spark, data_dir, "saved_searches"),
    )


def approx_document_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter per document, and return the candidate documents for each search."""
    bloom_filters = sketches.build_bloom_filters(load_book_lines(spark, data_dir))
    return sketches.find_candidate_documents(
        materialize(bloom_filters, "document_filters"),
        load_table(spark, data_dir, "saved_searches"),
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amount of each pickup zone in one pass."""
    return estimate_percentiles_by_zone(load_table(spark, data_dir, "raw_trips"))


def sample_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample of 100 trips per pickup hour, with sampling weights."""
    raw = load_table(spark, data_dir, "raw_trips").withColumn(
        "stored_at", physical_row_id()
    )
    trips = filter_valid_trips(raw).select(
        "pickup_hour", "pickup_second", "trip_distance", "total_amount", "stored_at"
    )
    return stratified_sample(
        trips, ["pickup_hour"], "stored_at", size=100, seed=1
    ).select("pickup_hour", pickup_time(), "trip_distance", "total_amount", "weight")
