"""Hamming-distance self-join of 64-bit fingerprints using pairwise binary trie traversal.

A pair of trie nodes represents all pairs of their leaves. The traversal descends both nodes
together, counts the bits where their paths differ, and prunes pairs over the maximum distance.

Fingerprints within distance d match exactly in at least one of d + 1 blocks. Each block therefore
has its own trie, with fingerprints rotated to make that block the prefix, and traversal starts
below the prefix at distance zero. Spark splits node pairs that are too large for one task, and
the smaller ones are traversed locally within tasks.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmeter.llm.arrays import slice_by_size
from quillmeter.llm.components import EDGE_SCHEMA, build_star_edges
from quillmeter.operators.skew import broadcast_if_small
from quillmeter.scratch import materialize
from quillmeter.session import add_package_to_worker_path

BITS = 64
BITS_PER_DESCENT = 6
# At distance 2, node pairs stay under this for up to ~60 billion uniformly distributed fingerprints.
MAX_LEAVES = 32_768

# A node pair is keyed by its trie, the smaller of its two paths, and the XOR of the paths.
_NODE_PAIR_KEYS = ["trie", "path", "difference"]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Return (`node`, `parent`) edges with the same components as all pairs within `max_distance`.

    `fingerprints` must have a `fingerprint` column of distinct values. Every pair is found, but
    tasks contract them locally to one edge per fingerprint. Node pairs with more than `max_leaves`
    leaves are split, no matter how many fingerprints are similar.
    """
    if not 0 <= max_distance < BITS or max_leaves < 2:
        raise ValueError(
            f"need a max_distance from 0 to {BITS - 1} and at least two max_leaves"
        )
    add_package_to_worker_path(fingerprints.sparkSession)
    depth = BITS // (max_distance + 1)
    rotations = [
        _rotate_left(F.col("fingerprint"), trie * depth)
        for trie in range(max_distance + 1)
    ]
    leaves = fingerprints.select(
        "fingerprint",
        F.posexplode(F.array(*rotations)).alias("trie", "leaf"),
        F.lit(0).cast("long").alias("difference"),
    )
    small_pairs = []
    while True:
        leaves = _assign_node_pairs(leaves, depth)
        large_pairs = leaves.groupBy(*_NODE_PAIR_KEYS).agg(
            F.count("*").alias("leaves"),
            (F.min("side") < F.max("side")).alias("has_both_sides"),
        )
        large_pairs = materialize(
            large_pairs.filter(F.col("leaves") > max_leaves), "large_node_pairs"
        )
        if not (count := large_pairs.count()):
            break
        joined = leaves.join(
            broadcast_if_small(large_pairs, count), _NODE_PAIR_KEYS, "left"
        )
        small_pairs.append(
            joined.filter(F.col("leaves").isNull()).select(*leaves.columns)
        )
        has_pairs = F.col("has_both_sides") | (F.col("difference") == 0)
        step = min(BITS_PER_DESCENT, BITS - depth)
        leaves = _descend_trie(
            joined.filter(F.col("leaves").isNotNull() & has_pairs), step
        )
        leaves = materialize(
            leaves.filter(F.bit_count("difference") <= max_distance), "leaves"
        )
        depth += step

    return (
        reduce(DataFrame.unionByName, small_pairs, leaves)
        .repartition("depth", *_NODE_PAIR_KEYS)
        .sortWithinPartitions("depth", *_NODE_PAIR_KEYS, "side", "leaf")
        .mapInArrow(partial(_link_node_pairs, max_distance, max_leaves), EDGE_SCHEMA)
    )


def find_close_leaf_pairs(
    leaves: np.ndarray, pairs: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of all leaf pairs within `max_distance` under the given node pairs.

    Each node is a range of the unsigned `leaves` array, sorted ascending. `pairs` has four rows:
    left start, left end, right start and right end. The result has two rows.
    """
    left_start, left_end, right_start, right_end = pairs
    distances = np.zeros_like(left_start)
    for bit in reversed(range(BITS)):
        cum_ones = np.concatenate([[0], np.cumsum((leaves >> bit) & 1, dtype=np.int64)])
        left_split = left_end - (cum_ones[left_end] - cum_ones[left_start])
        right_split = right_end - (cum_ones[right_end] - cum_ones[right_start])
        children = [
            (left_start, left_split, right_start, right_split, distances),
            (left_split, left_end, right_split, right_end, distances),
            (left_start, left_split, right_split, right_end, distances + 1),
            (left_split, left_end, right_start, right_split, distances + 1),
        ]
        candidates = [_prune_node_pairs(*child, max_distance) for child in children]
        left_start, left_end, right_start, right_end, distances = np.concatenate(
            candidates, axis=1
        )
        if not len(left_start):
            break
    return np.stack([left_start, right_start])


def _prune_node_pairs(
    left_start, left_end, right_start, right_end, distances, max_distance: int
) -> np.ndarray:
    """Keep node pairs within `max_distance` in which some left leaf precedes a right leaf."""
    has_leaves = (
        (left_start < left_end)
        & (right_start < right_end)
        & (left_start + 1 < right_end)
    )
    valid_indices = np.flatnonzero(has_leaves & (distances <= max_distance))
    return np.stack(
        [
            arr[valid_indices]
            for arr in (left_start, left_end, right_start, right_end, distances)
        ]
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(
        F.shiftrightunsigned(value, (BITS - bits) % BITS)
    )


def _assign_node_pairs(leaves: DataFrame, depth: int) -> DataFrame:
    """Add each row's node pair key at `depth` and the `side` of the pair containing its leaf."""
    leaf_path = F.shiftrightunsigned("leaf", BITS - depth)
    path = F.least(leaf_path, leaf_path.bitwiseXOR(F.col("difference")))
    side = (leaf_path != path).cast("int")
    return leaves.withColumns({"depth": F.lit(depth), "path": path, "side": side})


def _descend_trie(leaves: DataFrame, step: int) -> DataFrame:
    """Pair each leaf's node `step` levels down with every descendant of the opposite node."""
    flips = F.explode(F.sequence(F.lit(0), F.lit((1 << step) - 1))).alias("flips")
    difference = F.shiftleft("difference", step).bitwiseOR(F.col("flips"))
    return leaves.select("*", flips).select(
        "fingerprint", "trie", "leaf", difference.alias("difference")
    )


def _link_node_pairs(
    max_distance: int, max_leaves: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_node_pair(batches):
        bounds = _find_pair_bounds(table)
        leaves = table["leaf"].to_numpy().view(np.uint64)
        start, end = bounds[:-1], bounds[1:]
        split = end - np.add.reduceat(table["side"].to_numpy(), start)
        is_self_pair = table["difference"].to_numpy()[start] == 0
        pairs = np.stack([start, split, np.where(is_self_pair, start, split), end])
        for chunk in slice_by_size(end - start, max_leaves):
            close_pairs = find_close_leaf_pairs(leaves, pairs[:, chunk], max_distance)
            yield build_star_edges(*table["fingerprint"].to_numpy()[close_pairs])


def _rebatch_by_node_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no node pair crosses a batch boundary."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        if last_start := _find_pair_bounds(table)[-2]:
            yield table[:last_start]
        buffered = table[last_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_pair_bounds(table: pa.Table) -> np.ndarray:
    """Return the start offset of each node pair, followed by the end offset of the last."""
    keys = np.stack([table[name].to_numpy() for name in ("depth", *_NODE_PAIR_KEYS)])
    boundaries = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
    return np.concatenate([[0], boundaries, [len(table)]])
