"""Tests that compare tiled matrix products and embeddings with dense NumPy results."""

import numpy as np
import pytest

from quillmeter.models.embedding import compute_embeddings
from quillmeter.operators import tiles


def create_entries_df(spark, weights):
    rows = [
        (item, feature, float(weights[item, feature]))
        for item, feature in np.argwhere(weights).tolist()
    ]
    return spark.createDataFrame(rows, "item long, feature long, weight double")


def test_tiled_products_match_dense_and_shuffle_far_fewer_rows_than_entries(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "ENTRIES_PER_TILE", 4_000)
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(200, 200)).clip(min=0)
    points = rng.normal(size=(190, 2))
    rows = [(i, *point) for i, point in enumerate(points.tolist())]
    with tiles.tiled(create_entries_df(spark, weights)) as matrix:
        assert matrix.tile_count == 6
        for axis, other_axis, power in [("item", "feature", 1), ("feature", "item", 2)]:
            vectors = spark.createDataFrame(rows, [other_axis, "x", "y"])
            product = np.array(sorted(matrix.sums(axis, vectors, power).collect()))[
                :, 1:
            ]
            dense = weights if axis == "item" else weights.T
            assert product == pytest.approx(dense[:, :190] ** power @ points)
            assert sum(len(row.tiles) for row in matrix.margins(axis).collect()) <= 600


def test_embeddings_match_svd_of_scaled_matrix(spark):
    weights = np.random.default_rng(1).normal(1, size=(40, 12)).clip(min=0)
    result = compute_embeddings(
        create_entries_df(spark, weights), 3, seed=1, rarity=lambda freq: 1 / freq
    )
    embeddings = np.array([embedding for _, embedding in sorted(result.collect())])
    scaled = weights / (weights > 0).sum(axis=0)
    left_vectors, singular_values, _ = np.linalg.svd(
        scaled / np.linalg.norm(scaled, axis=1)[:, None]
    )
    expected = left_vectors[:, :3] * singular_values[:3]
    expected /= np.linalg.norm(expected, axis=1)[:, None]
    assert embeddings @ embeddings.T == pytest.approx(expected @ expected.T, abs=1e-6)
