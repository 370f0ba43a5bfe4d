"""Exact cosine similarity of sparse unit vectors, without exploding each pair into its entries.

A vector is a row of `number` (its ID), `size`, its sorted `features` and their `weights`. The
vectors are hash-partitioned into blocks, which form the build side ("host"). The shorter vector of
a pair is the probe ("guest"): it is sent to the longer one's block, once for all its pairs there.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from quillmeter.scratch import materialize
from quillmeter.session import add_package_to_worker_path, compute_task_count

GUEST_ENTRIES_PER_TASK = 4_000_000

_END = "struct<size: int, number: long>"
_SCHEMA = "item long, neighbour long, similarity double, is_exhaustive boolean"


def cosines(
    units: DataFrame, asking: DataFrame, k: int, pairs: DataFrame | None = None
) -> DataFrame:
    """Return rows of `item`, `neighbour` and their positive `similarity`, possibly with duplicates.

    The result covers the candidate `pairs` of `item` and `neighbour` in both directions, and each
    vector's `k` nearest among the query IDs in `asking`. Query vectors are compared with all
    vectors, and their own `k` nearest are among the rows marked `is_exhaustive`.
    """
    spark = units.sparkSession
    add_package_to_worker_path(spark)
    sizes = units.select("number", "size")
    num_blocks = compute_task_count(spark, sizes.agg(F.sum("size")).first()[0] or 0)

    def assign_block(id_col: str) -> Column:
        return F.pmod(F.hash(id_col), F.lit(num_blocks)).alias("block")

    assignments = sizes.join(asking, "number", "left_semi").select(
        "*",
        _explode_range(F.lit(num_blocks)).alias("block"),
        F.lit(None).cast("array<long>").alias("partners"),
    )
    if pairs is not None:
        sides = pairs.columns
        endpoints = [F.struct(f"{side}_size", side).cast(_END) for side in sides]
        for side in sides:
            pairs = pairs.join(sizes.toDF(side, f"{side}_size"), side)
        assignments = assignments.unionByName(
            pairs.select(
                F.least(*endpoints).alias("guest"),
                F.greatest(*endpoints)["number"].alias("host"),
            )
            .select("guest.*", "host", assign_block("host"))
            .groupBy("number", "size", "block")
            .agg(F.collect_set("host").alias("partners"))
        )
    assignments = materialize(assignments, "visits")

    # Salt blocks that have too many probe entries for one task; `turn` is the salt.
    num_salts = F.ceil(F.sum("size") / GUEST_ENTRIES_PER_TASK).alias("turns")
    salt_counts = materialize(assignments.groupBy("block").agg(num_salts), "turns")
    num_tasks = salt_counts.agg(F.sum("turns")).first()[0] or 1
    probe_df = (
        assignments.join(F.broadcast(salt_counts), "block")
        .withColumn("turn", F.pmod(F.xxhash64("block", "number"), "turns"))
        .join(units.drop("size"), "number")
    )
    build_df = units.select("*", assign_block("number")).join(
        F.broadcast(salt_counts), "block"
    )
    build_df = build_df.withColumn("turn", _explode_range(F.col("turns")))

    def group_by_task(df: DataFrame, *columns: str) -> GroupedData:
        task_id = (F.col("turn") * num_blocks + F.col("block")).alias("task")
        partition_id = (
            F.pmod(F.col("block") + F.col("turn"), F.lit(num_tasks))
            .cast("int")
            .alias("place")
        )
        keyed = df.select(
            partition_id, task_id, *[F.col(name).alias(name) for name in columns]
        )
        return keyed.repartitionById(num_tasks, "place").groupBy("place", "task")

    def score_block(build_table: pa.Table, probe_table: pa.Table) -> pa.Table:
        return _compute_block_similarities(build_table, probe_table, k)

    vector_cols = "number", "features", "weights"
    cogrouped = group_by_task(build_df, *vector_cols).cogroup(
        group_by_task(probe_df, *vector_cols, "partners")
    )
    return cogrouped.applyInArrow(score_block, _SCHEMA).filter(F.col("similarity") > 0)


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _iter_sparse_vectors(
    table: pa.Table,
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    for vector_id, features, weights in zip(
        table["number"], table["features"], table["weights"]
    ):
        yield vector_id.as_py(), (features.values.to_numpy(), weights.values.to_numpy())


def _compute_block_similarities(
    build_table: pa.Table, probe_table: pa.Table, k: int
) -> pa.Table:
    build_vectors = dict(_iter_sparse_vectors(build_table))
    candidate_ids = probe_table["partners"]
    rows = [
        *_score_candidate_pairs(
            build_vectors, probe_table.filter(candidate_ids.is_valid())
        ),
        *_score_all_pairs(
            build_vectors, probe_table.filter(candidate_ids.is_null()), k
        ),
    ]
    fields = {
        "item": "int64",
        "neighbour": "int64",
        "similarity": "double",
        "is_exhaustive": "bool",
    }
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields.items())))


def _score_candidate_pairs(
    build_vectors: dict, probe_table: pa.Table
) -> Iterator[tuple]:
    for (probe_id, (features, weights)), candidate_ids in zip(
        _iter_sparse_vectors(probe_table), probe_table["partners"]
    ):
        for build_id in candidate_ids.as_py():
            build_features, build_weights = build_vectors[build_id]
            idx = build_features[:-1].searchsorted(features)
            similarity = (weights * build_weights[idx]) @ (
                build_features[idx] == features
            )
            yield probe_id, build_id, similarity, False
            yield build_id, probe_id, similarity, False


def _score_all_pairs(
    build_vectors: dict, probe_table: pa.Table, k: int
) -> Iterator[tuple]:
    if not build_vectors:
        return
    build_ids = np.array(list(build_vectors))
    row_idx = np.repeat(
        np.arange(len(build_vectors)),
        [len(features) for features, _ in build_vectors.values()],
    )
    build_features, build_weights = map(np.concatenate, zip(*build_vectors.values()))
    order = np.argsort(build_features)
    build_features = build_features[order]
    build_weights = build_weights[order]
    row_idx = row_idx[order]

    top_scores = np.zeros((k, len(build_vectors)))
    top_probe_ids = np.zeros((k, len(build_vectors)), np.int64)
    for probe_id, (features, weights) in _iter_sparse_vectors(probe_table):
        starts = build_features.searchsorted(features)
        lengths = build_features.searchsorted(features, "right") - starts
        idx = np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(
            lengths.sum()
        )
        scores = np.bincount(
            row_idx[idx],
            build_weights[idx] * np.repeat(weights, lengths),
            len(build_vectors),
        )
        scores[build_ids == probe_id] = 0
        nonzero = np.flatnonzero(scores)
        for build_idx in nonzero[np.argsort(-scores[nonzero])[:k]]:
            yield probe_id, build_ids[build_idx], scores[build_idx], True
        improved = np.flatnonzero(scores > top_scores.min(axis=0))
        min_slots = top_scores[:, improved].argmin(axis=0)
        top_scores[min_slots, improved], top_probe_ids[min_slots, improved] = (
            scores[improved],
            probe_id,
        )
    for slot, build_idx in np.argwhere(top_scores).tolist():
        yield build_ids[build_idx], top_probe_ids[slot, build_idx], top_scores[
            slot, build_idx
        ], False
