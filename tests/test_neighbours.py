"""Tests for nearest-neighbour search on inputs too large for exhaustive comparison."""

from unittest.mock import patch

import numpy as np

from quillmeter.operators import cosines, neighbours
from tests.test_models import assert_neighbour_quality


def run_neighbour_search(spark, weights):
    """Return the neighbour rows and the number of items compared exhaustively in each pass."""
    entries = [
        (item, feature, float(weights[item, feature]))
        for item, feature in np.argwhere(weights).tolist()
    ]
    vectors_df = spark.createDataFrame(
        entries, "item long, feature long, weight double"
    )
    with patch.object(neighbours, "cosines", wraps=cosines.cosines) as cosines_spy:
        rows = neighbours.find_nearest_neighbours(vectors_df, 5).collect()
    return rows, [call.args[1].count() for call in cosines_spy.call_args_list]


def test_low_weight_common_features_do_not_increase_search_depth(spark, monkeypatch):
    monkeypatch.setattr(cosines, "GUEST_ENTRIES_PER_TASK", 10_000)
    rng = np.random.default_rng(1)
    weights = np.hstack(
        [np.eye(300).repeat(6, axis=0), rng.uniform(0.01, 0.2, (1_800, 12))]
    )
    rows, [audit_size] = run_neighbour_search(spark, weights)
    assert_neighbour_quality(rows, weights, 0.999)
    assert audit_size < 1_200


def test_audit_detects_neighbours_sharing_only_low_weight_features(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "FIRST_DEPTH", 6)
    monkeypatch.setattr(neighbours, "FIRST_AUDIT", 60)
    weights = np.hstack(
        [2 * np.eye(240).repeat(6, axis=1), np.eye(40).repeat(6, axis=0)]
    )
    rows, audit_sizes = run_neighbour_search(spark, weights)
    assert_neighbour_quality(rows, weights, 0.999)
    assert len(audit_sizes) == 2
