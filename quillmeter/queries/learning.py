"""Machine learning queries over trips and text."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.models import clusters, demand, durations, fares, subjects, tips, topics
from quillmeter.models.word_vectors import find_nearest_words, train_word_vectors
from quillmeter.operators.documents import find_similar_documents
from quillmeter.operators.index import build_postings
from quillmeter.scratch import materialize, new_scratch_path
from quillmeter.sources.tables import load_book_lines, load_table

# Trip models train on pickups before this date and predict those on or after it.
FIRST_PREDICTED_DAY = date(2026, 3, 1)


def _build_file_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_with_path = load_book_lines(spark, data_dir).dropna(subset=["file_path"])
    return materialize(
        build_postings(lines_with_path, unit="file_path"), "file_postings"
    )


def trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trips into six clusters by distance, duration and amount, and summarize each."""
    return clusters.cluster_trips(load_table(spark, data_dir, "raw_trips"))


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fare model to the trips: a base fare, a per-mile rate and a per-minute rate."""
    return fares.fit_fares(load_table(spark, data_dir, "raw_trips"))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a trip duration model, and score the trips from the cutoff date onward."""
    raw = load_table(spark, data_dir, "raw_trips")
    model_path = new_scratch_path(spark, "duration_model")
    durations.train_duration_model(raw, FIRST_PREDICTED_DAY, model_path)
    return durations.predict_durations(raw, FIRST_PREDICTED_DAY, model_path)


def tip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tip classifier, and predict the tip probability of held-out card trips."""
    raw = load_table(spark, data_dir, "raw_trips")
    zones = load_table(spark, data_dir, "taxi_zones")
    model_path = new_scratch_path(spark, "tip_model")
    tips.train_tip_model(raw, zones, FIRST_PREDICTED_DAY, model_path)
    return tips.predict_tips(raw, zones, FIRST_PREDICTED_DAY, model_path)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of hourly pickups per zone, alongside the actual counts."""
    raw = load_table(spark, data_dir, "raw_trips")
    zones = load_table(spark, data_dir, "taxi_zones")
    return demand.forecast_week(raw, zones, FIRST_PREDICTED_DAY)


def subject_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a subject classifier, holding out 20% of the labels, and label every file."""
    postings = _build_file_postings(spark, data_dir)
    model_path = new_scratch_path(spark, "subject_model")
    training_labels = load_table(spark, data_dir, "book_subjects").filter(
        ~subjects.is_held_out()
    )
    subjects.train_subject_model(postings, training_labels, model_path)
    return subjects.predict_subjects(postings, model_path)


def document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the files into six topics; subject labels are used only to evaluate purity."""
    postings = _build_file_postings(spark, data_dir)
    assignments = topics.assign_topics(postings)
    purity = topics.compute_topic_purity(
        assignments, load_table(spark, data_dir, "book_subjects")
    )
    topic_descriptions = F.broadcast(topics.describe_topics(postings, assignments))
    return assignments.join(topic_descriptions, "topic").select(
        "file_path",
        "word_count",
        "topic",
        "topic_words",
        purity.scalar().alias("purity"),
    )


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five documents with similar vocabulary for each document."""
    return find_similar_documents(load_book_lines(spark, data_dir))


def word_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frequent word's five nearest neighbours by embedding, for query expansion."""
    return find_nearest_words(train_word_vectors(load_book_lines(spark, data_dir)))
