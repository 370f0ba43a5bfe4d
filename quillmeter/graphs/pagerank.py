"""Weighted PageRank, iterated until every score converges within a relative tolerance."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmeter.operators.tiles import TiledMatrix, tiled
from quillmeter.scratch import checkpoint, materialize
from quillmeter.session import iterative_config

STEPS_PER_CHECK = 10


def pagerank(
    edges: DataFrame, tolerance: float, damping: float = 0.85, symmetric: bool = False
) -> DataFrame:
    """Return each `node` with its `score`, out-degree (`out_edges`), `out_weight` and `in_weight`.

    With probability `damping`, the random walk follows an edge chosen in proportion to its weight.
    Otherwise, and always from a dangling node, it teleports to a random node. Scores sum to 1, and
    each has a relative error of at most `tolerance`. Set `symmetric` if every edge has a reverse
    edge of equal weight; this enables Chebyshev acceleration, which converges several times faster.
    """
    edges = materialize(edges.select("source", "target", "weight"), "edges")
    # Keep the edges partitioned by tile so that only the scores are shuffled.
    with tiled(edges.toDF("feature", "item", "weight")) as matrix:
        nodes = materialize(
            _compute_node_degrees(matrix, edges.select(F.sum("weight")).dtypes[0][1]),
            "nodes",
        )
        node_tile_count = nodes.agg(F.sum(F.array_size("tiles"))).first()[0]
        if not node_tile_count:
            return nodes.drop("tiles").withColumn("score", F.lit(0.0))
        with iterative_config(edges.sparkSession, node_tile_count):
            senders = checkpoint(
                nodes.select("node", "tiles", "out_weight").repartition("node")
            )
            step_fn = partial(_propagate_scores, matrix, senders, damping)
            scores = _iterate_until_converged(
                nodes, step_fn, tolerance, damping, symmetric
            )
    return nodes.join(scores, "node").drop("tiles")


def _iterate_until_converged(
    nodes: DataFrame,
    step_fn: Callable,
    tolerance: float,
    damping: float,
    symmetric: bool,
) -> DataFrame:
    """Apply `step_fn` until every `score` converges. Scores have mean 1 until normalized."""
    node_count, total_weight = nodes.agg(F.count("*"), F.sum("in_weight")).first()
    initial_score = (
        1 - damping + damping * node_count * F.col("in_weight") / total_weight
    )
    scores = nodes.select("node", "out_edges", initial_score.alias("score"))

    # A change that is small relative to every score can only accumulate for a bounded number of
    # iterations, until damping has reduced the total mass to below the smallest score.
    horizon = math.log(node_count / (1 - damping), 1 / damping) + 1 / (1 - damping)
    convergence_threshold = tolerance / (2 * horizon)
    residual = 1.0
    while True:
        for step_size in _compute_step_sizes(
            convergence_threshold / residual, damping, symmetric
        ):
            scores = checkpoint(step_fn(scores, step_size))
        scores, residual, total_mass = _rescale_scores(scores, node_count, damping)
        if residual <= convergence_threshold:
            return scores.select("node", (F.col("score") / total_mass).alias("score"))


def _compute_node_degrees(matrix: TiledMatrix, weight_type: str) -> DataFrame:
    """Return each node's degrees and the `tiles` that contain its outgoing edges."""
    sources = matrix.margins("feature").toDF("node", "tiles", "out_edges", "out_weight")
    targets = matrix.margins("item").select("item", "total").toDF("node", "in_weight")
    column_types = {
        "out_edges": "long",
        "out_weight": weight_type,
        "in_weight": weight_type,
    }
    return sources.join(targets, "node", "full").withColumns(
        {
            name: F.coalesce(name, F.lit(0)).cast(dtype)
            for name, dtype in column_types.items()
        }
    )


def _compute_step_sizes(
    reduction: float, damping: float, symmetric: bool
) -> list[float]:
    """Return the next step sizes, chosen to shrink the residual by the factor `reduction`.

    Standard power iteration uses a step size of 1. The transition matrix of a symmetric graph has
    real eigenvalues, so the roots of a Chebyshev polynomial give the optimal step sizes. The last
    step size is always 1, because that step is used to measure convergence.
    """
    rate = (1 - math.sqrt(1 - damping**2)) / damping if symmetric else damping
    step_count = min(math.ceil(math.log(reduction / 2, rate)), STEPS_PER_CHECK - 1)
    if not symmetric:
        return [1.0] * (step_count + 1)
    roots = [
        damping * math.cos((step + 0.5) * math.pi / step_count)
        for step in range(step_count)
    ]
    return [*(1 / (1 - root) for root in reversed(roots)), 1.0]


def _propagate_scores(
    matrix: TiledMatrix,
    senders: DataFrame,
    damping: float,
    scores: DataFrame,
    stride: float,
) -> DataFrame:
    """Propagate `scores` along the edges for one iteration with step size `stride`."""
    contributions = senders.join(scores.hint("shuffle_hash"), "node").select(
        F.col("node").alias("feature"),
        "tiles",
        F.try_divide("score", "out_weight").alias("inflow"),
    )
    inflows = matrix.partial_sums("item", contributions).withColumnRenamed(
        "item", "node"
    )
    score, out_edges = (F.max(name).alias(name) for name in ("score", "out_edges"))
    change = 1 - damping + damping * F.coalesce(F.sum("inflow"), F.lit(0.0)) - score
    return (
        inflows.unionByName(scores, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            out_edges, (score + stride * change).alias("score"), change.alias("change")
        )
    )


def _rescale_scores(
    scores: DataFrame, node_count: int, damping: float
) -> tuple[DataFrame, float, float]:
    """Rescale the scores to balance the mass entering and leaving the graph.

    Iteration alone reaches this balance slowly. Returns the rescaled scores, the maximum relative
    change in the last iteration, and the sum of the rescaled scores.
    """
    residual, total_mass, non_dangling_mass = scores.agg(
        F.max(F.abs(F.try_divide("change", "score"))),
        F.sum("score"),
        F.sum(F.when(F.col("out_edges") > 0, F.col("score"))),
    ).first()
    factor = (1 - damping) * node_count / (total_mass - damping * non_dangling_mass)
    return (
        scores.withColumn("score", F.col("score") * factor),
        residual,
        total_mass * factor,
    )
