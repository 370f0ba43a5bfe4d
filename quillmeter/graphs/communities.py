"""Communities of high modularity, found by moving nodes and merging groups."""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmeter.operators.ranking import top_per_group
from quillmeter.scratch import checkpoint, materialize
from quillmeter.session import iterating


class _Grouping(NamedTuple):
    """A grouping, as the `share` of all edge ends from each `node` to each `other` group."""

    ties: DataFrame
    modularity: float

    @property
    def members(self) -> DataFrame:
        """Each `node` with its `group`, its `strength` and the part of that which is `inside`."""
        inside = F.when(F.col("group") == F.col("other"), F.col("share")).otherwise(0.0)
        return self.ties.groupBy("node", "group").agg(
            F.sum("share").alias("strength"), F.sum(inside).alias("inside")
        )

    def volumes(self, key: str) -> DataFrame:
        """Each group's share of the edge ends, in the columns `<key>` and `<key>_volume`."""
        return self.ties.groupBy("group").agg(F.sum("share")).toDF(key, f"{key}_volume")


def find_communities(
    edges: DataFrame, start: DataFrame, min_gain: float = 0.0005
) -> DataFrame:
    """Each `node` of a symmetric graph with its `weight`, `community` and the overall `modularity`.

    The search begins with the `group` that `start` gives each `node`; nodes without one begin
    together. Modularity only rises, and the search ends when neither moving a node nor merging
    two groups would gain more than `min_gain`. A community is named after its smallest node.
    """
    edges = materialize(edges, "edges")
    nodes = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("weight")
    )
    edge_count, total_weight = edges.agg(F.count("*"), F.sum("weight")).first()
    shares = edges.withColumn("share", F.col("weight") / total_weight)
    first_group = F.concat_ws(":", F.lit("start"), "group").alias("group")

    with iterating(edges.sparkSession, edge_count):
        grouping = _grouping(
            shares, nodes.join(start, "node", "left").select("node", first_group)
        )
        for attempt in count():
            better = _move_nodes(shares, grouping, min_gain, attempt)
            better = better or _merge_groups(shares, grouping, min_gain)
            if better is None:
                break
            grouping = better

    names = grouping.members.groupBy("group").agg(F.min("node").alias("community"))
    return (
        grouping.members.join(names, "group")
        .join(nodes, "node")
        .select(
            "node",
            "weight",
            "community",
            F.lit(grouping.modularity).alias("modularity"),
        )
    )


def _grouping(shares: DataFrame, groups: DataFrame) -> _Grouping:
    # A checkpoint would keep the planner's size estimate, which these joins square on every pass.
    ties = materialize(
        shares.join(groups.toDF("target", "other"), "target")
        .groupBy(F.col("source").alias("node"), "other")
        .agg(F.sum("share").alias("share"))
        .join(groups, "node"),
        "ties",
    )
    inside = F.sum(
        F.when(F.col("group") == F.col("other"), F.col("share")).otherwise(0.0)
    )
    terms = ties.groupBy("group").agg((inside - F.sum("share") ** 2).alias("term"))
    return _Grouping(ties, terms.agg(F.sum("term")).first()[0] or 0.0)


def _move_nodes(
    shares: DataFrame, grouping: _Grouping, min_gain: float, attempt: int
) -> _Grouping | None:
    """Move nodes to their best neighbouring group or a new one; None if no move gains enough."""
    members = grouping.members
    alone = members.select(
        "node",
        F.concat_ws(":", F.lit(attempt), "node").alias("other"),
        F.lit(0.0).alias("share"),
    )
    left_behind = F.col("group_volume") - F.col("strength")
    volume_change = F.coalesce("other_volume", F.lit(0.0)) - left_behind
    gain = 2 * (F.col("share") - F.col("inside") - F.col("strength") * volume_change)
    options = (
        grouping.ties.filter(F.col("group") != F.col("other"))
        .drop("group")
        .unionByName(alone)
        .join(members, "node")
        .join(grouping.volumes("group"), "group")
        .join(grouping.volumes("other"), "other", "left")
        .select("node", "other", gain.alias("gain"))
        .filter(F.col("gain") > min_gain)
    )
    moves = checkpoint(top_per_group(options, ["node"], [F.desc("gain"), "other"], 1))

    # Moves made together can spoil one another. The best one alone cannot, so halving must end.
    budget = moves.count()
    while budget:
        chosen = moves.orderBy(F.desc("gain"), "node").limit(budget)
        groups = members.join(chosen, "node", "left").select(
            "node", F.coalesce("other", "group").alias("group")
        )
        moved = _grouping(shares, groups)
        if budget == 1 or moved.modularity > grouping.modularity + min_gain:
            return moved
        budget //= 2
    return None


def _merge_groups(
    shares: DataFrame, grouping: _Grouping, min_gain: float
) -> _Grouping | None:
    """Merge the two groups that gain most by it; None if no merge gains enough."""
    gain = 2 * (F.col("share") - F.col("group_volume") * F.col("other_volume"))
    best = (
        grouping.ties.filter(F.col("group") < F.col("other"))
        .groupBy("group", "other")
        .agg(F.sum("share").alias("share"))
        .join(grouping.volumes("group"), "group")
        .join(grouping.volumes("other"), "other")
        .filter(gain > min_gain)
        .orderBy(gain.desc(), "group", "other")
        .first()
    )
    if best is None:
        return None
    groups = grouping.members.select("node", "group").replace(
        best["other"], best["group"], "group"
    )
    return _grouping(shares, groups)
