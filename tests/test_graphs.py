"""Tests for the graph algorithms against in-memory reference implementations."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from quillmeter import session
from quillmeter.graphs.communities import find_communities
from quillmeter.graphs.pagerank import pagerank
from quillmeter.graphs.paths import shortest_paths
from quillmeter.operators import tiles
from quillmeter.queries import networks
from tests import brute_force
from tests.shuffles import count_shuffled_rows
from tests.support import assert_rows

EDGE_SCHEMA = "source long, target long, weight long"
ZONES_NOT_NULL = "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"


def query_edges(tables, query):
    return list(brute_force.run_query(tables, query).itertuples(index=False, name=None))


def symmetrize_edges(edges):
    weights = Counter()
    for source, target, weight in edges:
        if source != target:
            weights[source, target] += weight
            weights[target, source] += weight
    return [(*endpoints, weight) for endpoints, weight in weights.items()]


def index_edges(edges):
    nodes = pd.Index(sorted({node for edge in edges for node in edge[:2]}))
    sources, targets, weights = zip(*edges)
    return (
        nodes,
        nodes.get_indexer(sources),
        nodes.get_indexer(targets),
        np.array(weights),
    )


def compute_reference_scores(edges):
    nodes, sources, targets, weights = index_edges(edges)
    transition_probs = weights / np.bincount(sources, weights)[sources]
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(250):
        scores = 0.85 * np.bincount(
            targets, transition_probs * scores[sources], len(nodes)
        )
        scores += (1 - scores.sum()) / len(nodes)
    return dict(zip(nodes, scores))


def assert_scores_match_reference(rows, edges, tolerance):
    assert {row[0]: row.score for row in rows} == pytest.approx(
        compute_reference_scores(edges), rel=tolerance
    )
    assert sum(row.score for row in rows) == pytest.approx(1)


def test_word_centrality(spark, tables):
    bigrams_sql = "SELECT unnest(words[:-2]), unnest(words[2:]), 1 FROM lines WHERE len(words) > 1"
    edges = symmetrize_edges(query_edges(tables, bigrams_sql))
    rows = networks.word_centrality(spark, tables).collect()
    assert_scores_match_reference(rows, edges, 0.001)
    assert {row.word: row.neighbours for row in rows} == Counter(
        edge[0] for edge in edges
    )


def test_zone_rank(spark, tables):
    edges = query_edges(
        tables,
        f"SELECT pulocationid, dolocationid, 1 FROM trips WHERE {ZONES_NOT_NULL}",
    )
    rows = networks.zone_rank(spark, tables).collect()
    assert_scores_match_reference(rows, edges, 0.0001)
    departures, arrivals = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )
    assert all(
        row[1:3] == (departures[row.zone_id], arrivals[row.zone_id]) for row in rows
    )


def test_pagerank_splits_high_degree_node_and_converges_on_bipartite_graph(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "MIN_ROWS_PER_TASK", 10)
    edges = symmetrize_edges(
        [(0, leaf, leaf) for leaf in range(1, 60)] + [(70, 71, 1), (71, 72, 5)]
    )
    scores_df = pagerank(
        spark.createDataFrame(edges, EDGE_SCHEMA), 0.001, symmetric=True
    )
    assert_scores_match_reference(scores_df.collect(), edges, 0.001)


def test_pagerank_on_dense_graph_shuffles_each_score_to_a_subset_of_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "ENTRIES_PER_TILE", 5_000)
    edges = [
        (source, target, 1 + source * target % 7)
        for source in range(130)
        for target in range(130)
    ]
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA)
    original_partial_sums = tiles.TiledMatrix.partial_sums
    shuffled_row_counts = []

    def partial_sums_spy(*args):
        if not shuffled_row_counts:
            shuffled_row_counts.append(
                count_shuffled_rows(spark, original_partial_sums(*args).collect)
            )
        return original_partial_sums(*args)

    monkeypatch.setattr(tiles.TiledMatrix, "partial_sums", partial_sums_spy)
    assert_scores_match_reference(
        pagerank(edges_df, 0.001, symmetric=True).collect(), edges, 0.001
    )
    assert shuffled_row_counts[0] <= 4 * 130


def compute_all_shortest_paths(edges):
    nodes, sources, targets, weights = index_edges(edges)
    radix = len(nodes) + 1
    cost = np.full((len(nodes), len(nodes)), np.inf)
    cost[sources, targets] = weights * radix + 1
    for via in range(len(nodes)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via]])
    node_ids = nodes.tolist()
    direct_weights = {edge[:2]: edge[2] for edge in edges}
    return [
        (
            node_ids[i],
            node_ids[j],
            *divmod(int(cost[i, j]), radix),
            direct_weights.get((node_ids[i], node_ids[j])),
        )
        for i, j in np.argwhere(np.isfinite(cost))
        if i != j
    ]


def test_zone_travel_times(spark, tables):
    medians_sql = """SELECT pulocationid, dolocationid,
                        list(duration_seconds ORDER BY duration_seconds)[(count(*) + 1) // 2]
                 FROM plausible WHERE pulocationid <> dolocationid GROUP BY ALL"""
    expected = compute_all_shortest_paths(query_edges(tables, medians_sql))
    assert_rows(networks.zone_travel_times(spark, tables), expected)


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    edges = [
        (1, 2, 1),
        (2, 3, 1),
        (3, 4, 1),
        (1, 3, 2),
        (1, 4, 9),
        (4, 1, 1),
        (8, 9, 5),
    ]
    paths_df = shortest_paths(spark.createDataFrame(edges, EDGE_SCHEMA))
    assert (1, 4, 3, 2, 9) in paths_df.collect()
    assert_rows(paths_df, compute_all_shortest_paths(edges))


def assert_local_optimum(rows, edges):
    """Check community metrics and local optimality; return a modularity function for any assignment."""
    nodes, sources, targets, weights = index_edges(edges)
    adjacency = np.zeros((len(nodes), len(nodes)))
    adjacency[sources, targets] = weights
    strengths = adjacency.sum(axis=1)
    modularity_matrix = (
        adjacency - np.outer(strengths, strengths) / adjacency.sum()
    ) / adjacency.sum()

    def compute_modularity(assignment):
        membership = pd.get_dummies(
            [str(assignment.get(node)) for node in nodes]
        ).to_numpy(float)
        return np.trace(membership.T @ modularity_matrix @ membership)

    communities = {row[0]: row[2] for row in rows}
    assert {row[0]: row[1] for row in rows} == dict(zip(nodes, strengths))
    assert all(
        label == min(n for n in communities if communities[n] == label)
        for label in set(communities.values())
    )
    assert [row.modularity for row in rows] == pytest.approx(
        [compute_modularity(communities)] * len(nodes)
    )

    membership = pd.get_dummies([communities[node] for node in nodes]).to_numpy(float)
    affinities = (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ membership
    assert (
        2 * (affinities.max(axis=1, initial=0) - (affinities * membership).sum(axis=1))
    ).max() <= 0.001
    assert 2 * np.triu(membership.T @ modularity_matrix @ membership, 1).max() <= 0.001
    return compute_modularity


def test_zone_communities_are_locally_optimal_and_no_worse_than_boroughs(spark, tables):
    edges = query_edges(
        tables,
        f"SELECT pulocationid, dolocationid, 1 FROM trips WHERE {ZONES_NOT_NULL}",
    )
    rows = networks.zone_communities(spark, tables).collect()
    compute_modularity = assert_local_optimum(rows, symmetrize_edges(edges))
    boroughs = dict(query_edges(tables, "SELECT locationid, borough FROM taxi_zones"))
    assert rows[0].modularity >= compute_modularity(boroughs) - 1e-12


def test_recovers_synthetic_communities_from_singletons(spark):
    rng = random.Random(3)
    internal_edges = [
        (a, b, rng.randint(5, 9))
        for a in range(12)
        for b in range(a)
        if a // 4 == b // 4
    ]
    edges = symmetrize_edges([*internal_edges, (0, 4, 1), (5, 8, 1)])
    singletons_df = spark.createDataFrame(
        [(n, n) for n in range(12)], "node long, group long"
    )
    rows = find_communities(
        spark.createDataFrame(edges, EDGE_SCHEMA), singletons_df
    ).collect()
    assert_local_optimum(rows, edges)
    assert all(row.community == row.node // 4 * 4 for row in rows)
