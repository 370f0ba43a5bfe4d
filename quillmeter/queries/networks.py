"""Queries over the word adjacency graph and the zone-to-zone trip graph."""

from pyspark.sql import DataFrame, SparkSession

from quillmeter.graphs import words, zones
from quillmeter.sources.tables import load_book_lines, load_table


def word_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every word by PageRank on the word adjacency graph."""
    return words.rank_words(load_book_lines(spark, data_dir))


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every zone by PageRank on the trip graph."""
    return zones.rank_zones(load_table(spark, data_dir, "raw_trips"))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-pairs shortest travel times between zones, in seconds, using typical durations."""
    return zones.compute_travel_times(load_table(spark, data_dir, "raw_trips"))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the zones into service areas with a higher share of internal trips than boroughs."""
    return zones.find_service_areas(
        load_table(spark, data_dir, "raw_trips"),
        load_table(spark, data_dir, "taxi_zones"),
    )
