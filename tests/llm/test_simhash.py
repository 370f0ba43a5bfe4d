"""Test SimHash near-duplicate detection against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from quillmeter.llm.components import connected_components
from quillmeter.llm.hamming_trie import find_spanning_edges, find_close_leaf_pairs
from quillmeter.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from quillmeter.operators import skew
from quillmeter.session import tuned
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_pairs_within_distance(values, distance):
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and (a ^ b).bit_count() <= distance
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def generate_clustered_values(seed):
    """Generate one large cluster of values differing in their low bits, and many small clusters."""
    rng = random.Random(seed)
    centers = [(rng.getrandbits(64), 64) for _ in range(40)] * 8 + [
        (2**63 + 5, 14)
    ] * 300
    flips = [rng.sample(range(num_bits), rng.randrange(6)) for _, num_bits in centers]
    return sorted(
        {
            center ^ sum(1 << bit for bit in flip)
            for (center, _), flip in zip(centers, flips)
        }
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_trie_traversal_finds_each_pair_within_distance_once(distance):
    values = generate_clustered_values(distance)
    leaves = np.array(values, np.uint64)
    root = np.array([[0], [len(values)]] * 2)
    pairs = leaves[find_close_leaf_pairs(leaves, root, distance)].T.tolist()
    assert sorted(map(tuple, pairs)) == find_pairs_within_distance(values, distance)


@pytest.mark.parametrize(("distance", "max_leaves"), [(2, 40), (3, 1_000)])
def test_splitting_large_trie_nodes_preserves_connectivity(spark, distance, max_leaves):
    values = generate_clustered_values(7)
    signed_rows = np.array(values, np.uint64).view(np.int64)[:, None].tolist()
    fingerprints = spark.createDataFrame(signed_rows, "fingerprint long")
    with tuned(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 97}):
        edges = find_spanning_edges(fingerprints, distance, max_leaves).collect()
    unsigned_edges = [(src % 2**64, dst % 2**64) for src, dst in edges]
    assert reference_components(values, unsigned_edges) == reference_components(
        values, find_pairs_within_distance(values, distance)
    )


def test_connected_components_merges_long_chains_across_partitions(spark):
    nodes = random.Random(3).sample(range(-200, 200), 400)
    edges = [pair for i, pair in enumerate(zip(nodes, nodes[1:])) if i % 150] + [(7, 7)]
    small_task_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 20,
    }
    with tuned(spark, small_task_conf):
        result = connected_components(
            spark.createDataFrame(edges * 2, "a long, b long")
        )
    roots = {
        node: min(group) for node, group in reference_components(nodes, edges).items()
    }
    assert_rows(result, [(node, root) for node, root in roots.items() if node != root])


@pytest.fixture(scope="module")
def grouped_rows():
    """Return (row, fingerprint, group) tuples, including a chain of incrementally edited texts."""
    words = generate_text(600, 1).split()
    variants = [
        " ".join(["new"] * num_edits + words[num_edits:])
        for num_edits in range(0, 120, 2)
    ]
    texts = [
        *variants,
        "One",
        "ONE",
        "one two",
        "É",
        "é",
        *[generate_text(50, i) for i in range(20)],
    ]
    rows = [(500 - i, text) for i, text in enumerate(texts)] + make_edge_case_rows()
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 2)
    )
    assert any(
        (a ^ b).bit_count() > 2
        for group in groups.values()
        for a in group
        for b in group
    )
    return [
        (row, fingerprint, groups[fingerprint])
        for row, fingerprint in zip(rows, fingerprints)
    ]


def min_id_in_group(grouped_rows, group):
    ids = [
        row[0]
        for row, _, row_group in grouped_rows
        if row_group == group and row[0] is not None
    ]
    return min(ids, default=None)


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_near_duplicate_groups_match_brute_force(
    spark, grouped_rows, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    result = find_near_duplicate_groups(
        documents(spark, [row for row, *_ in grouped_rows])
    )
    expected = [
        (row[0], f"{v:016x}", min_id_in_group(grouped_rows, g))
        for row, v, g in grouped_rows
    ]
    assert_rows(result, expected)


def test_deduplication_keeps_one_row_per_group(spark, grouped_rows):
    docs = documents(spark, [row for row, *_ in grouped_rows])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = {
        row
        for row, _, group in grouped_rows
        if row[0] == min_id_in_group(grouped_rows, group)
    }
    assert_rows(deduplicated.select("doc_id", "text"), expected)
