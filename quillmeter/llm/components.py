"""Distributed connected components for graphs too large for a single task.

Two steps alternate until the graph is a star forest. Local contraction links each node to the
smallest node of its component within a batch, then pointer jumping redirects each edge to the
node's grandparent. Both steps preserve the components, and each iteration halves path lengths.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmeter.scratch import materialize
from quillmeter.session import add_package_to_worker_path

EDGE_SCHEMA = "node long, parent long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` must have two non-null integer columns. Edge direction and duplicates are ignored.
    """
    add_package_to_worker_path(edges.sparkSession)
    endpoints = [F.col(name).cast("long") for name in edges.columns]
    edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    while True:
        partitioned = edges.hint("rebalance", "node").sortWithinPartitions("node")
        edges = materialize(
            partitioned.mapInArrow(_contract_edges, EDGE_SCHEMA), "links"
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges = edges.join(grandparents, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    parents = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        src, dst = parents[src], parents[dst]
    is_child = parents != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_child], "parent": nodes[parents[is_child]]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield build_star_edges(batch["node"].to_numpy(), batch["parent"].to_numpy())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    roles = edges.select(
        "node", F.lit(1).alias("parents"), F.lit(0).alias("is_parent")
    ).union(edges.select("parent", F.lit(0), F.lit(1)))
    role_counts = roles.groupBy("node").agg(
        (F.sum("parents") + F.max("is_parent")).alias("ties")
    )
    return role_counts.filter(F.col("ties") > 1).isEmpty()
