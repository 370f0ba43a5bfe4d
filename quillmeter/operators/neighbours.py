"""Approximate nearest neighbours of sparse vectors by cosine similarity, with a quality audit.

Vectors are rows of `item`, `feature` and a positive `weight`. Each feature has a posting list
sorted by weight, and candidate pairs from the top of those lists are scored exactly. The longest
vectors and a random sample of the rest are compared with all items. The sample estimates how much
similarity candidate generation misses.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmeter.operators.cosines import cosines
from quillmeter.operators.ranking import top_k_per_group
from quillmeter.operators.skew import join_group_aggregates, materialize_for_join
from quillmeter.scratch import materialize
from quillmeter.session import bounded_task_config, compute_task_count

FIRST_DEPTH = 64
FIRST_AUDIT = 1_024
DEEPENING = 4
DEPTH_PER_SPARE_CANDIDATE = 20
# Long vectors match many others through low-weight entries, which truncated posting lists omit.
LONGEST = 32
# Probability that an audit accepts a result below the requested quality.
AUDIT_RISK = 0.001


def find_nearest_neighbours(
    vectors: DataFrame, k: int, quality: float = 0.85
) -> DataFrame:
    """Return up to `k` rows per `item`, each with a `neighbour` and the exact cosine `similarity`.

    The similarities sum to at least `quality` times the total for the true nearest neighbours.
    The search depth and audit sample grow until the audit confirms this or covers every item. The
    cost is therefore linear when neighbours are well separated from other items, and approaches
    quadratic when all items are roughly equidistant.
    """
    unit_vectors = materialize(_pack_unit_vectors(vectors), "unit_vectors")
    items = unit_vectors.select("item", "content", "number")
    # `k` + 1 copies of a vector suffice for any top-k result. The search uses `number` as the ID.
    search_items = materialize(
        top_k_per_group(items, ["content"], ["item"], k + 1), "items"
    )
    excluded_ids = materialize_for_join(
        items.join(search_items, "number", "left_anti").select("number"), "copies"
    )
    neighbours = _search_neighbours(
        unit_vectors.join(excluded_ids, "number", "left_anti").drop("item", "content"),
        k,
        quality,
    )
    for side in ("item", "neighbour"):
        names = search_items.select("number", "item").toDF(side, f"{side}_name")
        neighbours = join_group_aggregates(neighbours, names, side)
    named_neighbours = neighbours.select("item_name", "neighbour_name", "similarity")
    return _match_excluded_duplicates(items, search_items, k).union(named_neighbours)


def _pack_unit_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per `item`, with sorted 64-bit hashed `features` and unit-norm `weights`."""
    checksums = [
        F.bit_xor(F.xxhash64(F.lit(seed), "feature", "weight")) for seed in (1, 2)
    ]
    return (
        vectors.select("item", F.xxhash64("feature").alias("feature"), "weight")
        .repartition("item")
        .groupBy("item")
        .agg(
            F.array(*checksums).alias("content"),
            F.sort_array(F.collect_list(F.struct("feature", "weight"))).alias(
                "entries"
            ),
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
        )
        .select(
            "item",
            "content",
            F.monotonically_increasing_id().alias("number"),
            F.size("entries").alias("size"),
            F.col("entries.feature").alias("features"),
            F.transform("entries.weight", lambda weight: weight / F.col("norm")).alias(
                "weights"
            ),
        )
    )


def _match_excluded_duplicates(
    items: DataFrame, search_items: DataFrame, k: int
) -> DataFrame:
    """Match each duplicate excluded from the search to `k` identical vectors that were included."""
    duplicate_groups = search_items.groupBy("content").agg(
        F.sort_array(F.collect_list("item")).alias("twins")
    )
    return (
        join_group_aggregates(
            items, duplicate_groups.filter(F.size("twins") > k), "content"
        )
        .filter(~F.array_contains("twins", F.col("item")))
        .select("item", F.explode(F.slice("twins", 1, k)).alias("neighbour"))
        .withColumn("similarity", F.lit(1.0))
    )


def _search_neighbours(unit_vectors: DataFrame, k: int, quality: float) -> DataFrame:
    item_count, entry_count = unit_vectors.agg(F.count("*"), F.sum("size")).first()
    ids_by_size = unit_vectors.orderBy(F.desc("size"), "number").select("number")
    is_long = F.col("number").isin([row.number for row in ids_by_size.take(LONGEST)])
    sample_bucket = F.pmod(F.xxhash64("number"), F.lit(max(item_count, 1)))
    depth = max(FIRST_DEPTH, k + 1)
    sample_size = FIRST_AUDIT
    while sample_size < item_count:
        with bounded_task_config(
            unit_vectors.sparkSession, min(entry_count, item_count * depth)
        ):
            pairs = materialize(
                _generate_candidate_pairs(unit_vectors, item_count, depth, k),
                "candidates",
            )
        audit_ids = unit_vectors.filter((sample_bucket < sample_size) | is_long).select(
            "number"
        )
        scored = materialize(cosines(unit_vectors, audit_ids, k, pairs), "cosines")
        neighbours = materialize(_get_top_neighbours(scored, k), "neighbours")

        audit_join_args = audit_ids.toDF("item"), "item", "left_semi"
        approx_neighbours = _get_top_neighbours(
            scored.filter(~F.col("is_exhaustive")).join(*audit_join_args), k
        )
        missed = max(
            _total(neighbours.join(*audit_join_args)) - _total(approx_neighbours), 0.0
        )
        total = _total(neighbours)
        if total >= quality * (
            total + _missed_similarity_bound(missed, sample_size / item_count, k)
        ):
            return neighbours
        depth = depth * DEEPENING
        sample_size = sample_size * DEEPENING
    return materialize(
        _get_top_neighbours(cosines(unit_vectors, unit_vectors.select("number"), k), k),
        "neighbours",
    )


def _generate_candidate_pairs(
    unit_vectors: DataFrame, item_count: int, depth: int, k: int
) -> DataFrame:
    """Return each item's top candidates, using the `depth` highest-weight entries of every item.

    Each entry scans its feature's posting list to a depth proportional to its weight.
    """
    top_entry_array = F.slice(
        F.sort_array(F.arrays_zip("weights", "features"), asc=False), 1, depth
    )
    top_entries = unit_vectors.select("number", F.inline(top_entry_array)).toDF(
        "item", "weight", "feature"
    )
    top_entries = materialize(top_entries, "heaviest_entries")
    entry = F.struct(
        F.col("weight").cast("float").alias("other"), F.col("item").alias("neighbour")
    )
    posting_lists = (
        top_k_per_group(top_entries, ["feature"], [F.desc("weight"), "item"], depth)
        .groupBy("feature")
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("list"))
        .filter(F.size("list") > 1)
    )
    list_prefix = F.slice("list", 1, F.ceil(F.col("weight") * depth).cast("int"))
    # Any `depth` weights of a unit vector sum to at most sqrt(depth).
    num_tasks = compute_task_count(
        unit_vectors.sparkSession, int(item_count * min(depth**1.5, item_count))
    )
    partial_scores = (
        top_entries.join(posting_lists, "feature")
        .select("item", "weight", list_prefix.alias("read"))
        .repartition(num_tasks, "item")
        .select("item", "weight", F.inline("read"))
        .filter(F.col("item") != F.col("neighbour"))
        .groupBy("item", "neighbour")
        .agg(F.sum(F.col("weight") * F.col("other")).alias("shared"))
    )
    num_candidates = k + depth // DEPTH_PER_SPARE_CANDIDATE
    ranked = top_k_per_group(
        partial_scores, ["item"], [F.desc("shared"), "neighbour"], num_candidates
    )
    return ranked.select("item", "neighbour")


def _get_top_neighbours(scored: DataFrame, k: int) -> DataFrame:
    deduped = scored.repartition("item").groupBy("item", "neighbour")
    deduped = deduped.agg(F.max("similarity").alias("similarity"))
    return top_k_per_group(
        deduped, ["item"], [F.desc("similarity"), "neighbour"], k
    ).drop("place")


def _total(neighbours: DataFrame) -> float:
    return neighbours.agg(F.sum("similarity")).first()[0] or 0.0


def _missed_similarity_bound(missed: float, sample_fraction: float, k: int) -> float:
    """Return an upper bound on the similarity missed for items outside the audit sample.

    `missed` is the similarity missed in a random `sample_fraction` of all items. No item can miss
    more than `k`, so the Chernoff bound holds even if the error is concentrated in a few items.
    """
    observed = missed / k
    log_term = -math.log(AUDIT_RISK)
    return (
        k
        * (observed + log_term + math.sqrt(log_term**2 + 2 * observed * log_term))
        / sample_fraction
        - missed
    )
