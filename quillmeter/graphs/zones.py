"""Graph analytics on taxi zones connected by trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmeter.functions.times import SECONDS_PER_HOUR
from quillmeter.graphs.communities import find_communities
from quillmeter.graphs.edges import directed_edges, undirected_edges
from quillmeter.graphs.pagerank import pagerank
from quillmeter.graphs.paths import shortest_paths
from quillmeter.operators.ranking import compute_exact_percentiles
from quillmeter.operators.trips import filter_plausible_trips, filter_valid_trips

ENDPOINT_COLUMNS = ("pulocationid", "dolocationid")


def rank_zones(raw_trips: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Return the PageRank `score` of each zone in the directed pickup-to-dropoff graph."""
    return pagerank(
        directed_edges(filter_valid_trips(raw_trips), *ENDPOINT_COLUMNS), tolerance
    ).select(
        F.col("node").alias("zone_id"),
        F.col("out_weight").alias("departures"),
        F.col("in_weight").alias("arrivals"),
        "score",
    )


def compute_travel_times(raw_trips: DataFrame) -> DataFrame:
    """Compute the shortest travel times between zones, weighting edges by median trip duration."""
    medians = compute_exact_percentiles(
        filter_plausible_trips(raw_trips),
        ENDPOINT_COLUMNS,
        "duration_seconds",
        [50],
        block_width=SECONDS_PER_HOUR,
    )
    edges = medians.select(*ENDPOINT_COLUMNS, "p50").toDF("source", "target", "weight")
    return shortest_paths(edges).toDF(
        "from_zone", "to_zone", "best_seconds", "links", "direct_seconds"
    )


def find_service_areas(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Cluster zones into service areas by community detection on trips, seeded with boroughs."""
    boroughs = zones.select(
        F.col("locationid").alias("node"), F.col("borough").alias("group")
    )
    communities = find_communities(
        undirected_edges(filter_valid_trips(raw_trips), *ENDPOINT_COLUMNS), boroughs
    )
    return communities.toDF("zone_id", "trips", "area", "modularity")
