"""All-pairs shortest paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmeter.operators.skew import broadcast_if_small
from quillmeter.scratch import checkpoint, materialize
from quillmeter.session import iterative_config

PASSES_PER_CHECK = 3


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum path `weight` from each `source` to every other reachable `target`.

    `hops` is the minimum edge count among paths of that weight, and `direct_weight` is the weight
    of the direct edge, if any. Weights must be positive integers. Each iteration extends only the
    paths improved by the previous one, until none improves. If the edges are small enough to
    broadcast, paths remain partitioned by source and iterations need no shuffle.
    """
    edges = materialize(edges.filter(F.col("source") != F.col("target")), "edges")
    edge_count, source_count = edges.agg(
        F.count("*"), F.count_distinct("source")
    ).first()
    # Pack weight and hop count into one integer so that `min` breaks ties by fewest hops.
    radix = source_count + 1
    edge_costs = edges.select(
        "source", "target", (F.col("weight") * radix + 1).alias("cost")
    )

    with iterative_config(edges.sparkSession, edge_count * source_count):
        transitions = materialize(_build_transitions(edge_costs), "moves")
        transitions = broadcast_if_small(transitions, transitions.count())
        best_paths = edge_costs.withColumn("improved", F.lit(True)).repartition(
            "source"
        )
        while not best_paths.filter("improved").isEmpty():
            for _ in range(PASSES_PER_CHECK):
                best_paths = _relax_paths(best_paths, transitions)
            best_paths = checkpoint(best_paths)

    direct_edges = edges.withColumnRenamed("weight", "direct_weight")
    return best_paths.join(direct_edges, ["source", "target"], "left").select(
        "source",
        "target",
        F.call_function("div", F.col("cost"), F.lit(radix)).alias("weight"),
        F.pmod("cost", F.lit(radix)).cast("int").alias("hops"),
        "direct_weight",
    )


def _build_transitions(edge_costs: DataFrame) -> DataFrame:
    """Build the transitions available to a path that ends at `via`.

    Every path has a zero-cost self-loop. Improved paths can also follow an outgoing edge.
    """
    outgoing_edges = edge_costs.select("source", F.lit(True), "target", "cost")
    improved_flags = F.explode(F.lit([True, False]))
    self_loops = (
        edge_costs.select("target")
        .distinct()
        .select("target", improved_flags, "target", F.lit(0))
    )
    return outgoing_edges.union(self_loops).toDF(
        "via", "improved", "target", "move_cost"
    )


def _relax_paths(best_paths: DataFrame, transitions: DataFrame) -> DataFrame:
    new_cost = F.min(F.col("cost") + F.col("move_cost"))
    old_cost = F.min(F.when(F.col("move_cost") == 0, F.col("cost")))
    return (
        best_paths.withColumnRenamed("target", "via")
        .join(transitions, ["via", "improved"])
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(new_cost.alias("cost"), (~new_cost.eqNullSafe(old_cost)).alias("improved"))
    )
