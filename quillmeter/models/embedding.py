"""Low-dimensional embeddings for the rows of a large sparse matrix, using randomized SVD.

The input matrix is in coordinate format: rows of `item`, `feature` and a positive `weight`. Item
and feature vectors are also DataFrames, with one column per dimension, and are shuffled to the
matrix tiles for each multiplication. Only the small Gram matrix is collected to the driver.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmeter.operators.tiles import TiledMatrix, tiled
from quillmeter.scratch import materialize

# Oversampling and power iterations improve the accuracy of subspace iteration
# (Halko, Martinsson and Tropp, 2011).
OVERSAMPLING_DIMENSIONS = 10
POWER_ITERATIONS = 4
# Eigenvalues this small relative to the largest are treated as rounding error.
EPSILON = 1e-12


def compute_embeddings(
    entries_df: DataFrame,
    dimensions: int,
    seed: int,
    rarity: Callable[[Column], Column] = lambda item_count: F.lit(1.0),
) -> DataFrame:
    """Return each `item` with `position`, its L2-normalized projection onto the top components.

    Each feature's weights are multiplied by `rarity`, a function of its item count (such as IDF).
    Each item's row is then L2-normalized. `entries_df` is scanned twice.
    """
    axes = [f"axis_{i}" for i in range(dimensions + OVERSAMPLING_DIMENSIONS)]
    with tiled(entries_df) as matrix:
        # Apply the scale factors to the vectors to avoid joining them to the matrix entries.
        features_df = matrix.margins("feature").withColumn(
            "scale", rarity(F.col("size"))
        )
        squared_norms_df = matrix.sums(
            "item", features_df.select("feature", F.pow("scale", 2).alias("sum")), 2
        )
        items_df = (
            matrix.margins("item")
            .join(squared_norms_df, "item")
            .withColumn("scale", 1 / F.sqrt("sum"))
        )
        items_df = materialize(items_df.select("item", "tiles", "scale"), "items")
        features_df = features_df.select("feature", "tiles", "scale")

        embeddings_df = items_df.withColumns(
            {axis: F.hash(F.lit(seed), F.lit(axis), "item") for axis in axes}
        )
        for _ in range(POWER_ITERATIONS):
            components_df = materialize(
                _sum_weighted_vectors(matrix, features_df, embeddings_df, axes),
                "directions",
            )
            embeddings_df = _sum_weighted_vectors(
                matrix, items_df, _orthonormalize(components_df, axes), axes
            )

        top_axes = [F.col(axis) for axis in axes[:dimensions]]
        normalized_columns = [
            F.coalesce(F.try_divide(axis, "length"), F.lit(0.0)) for axis in top_axes
        ]
        with_norm_df = embeddings_df.withColumn(
            "length", F.sqrt(sum(axis * axis for axis in top_axes))
        )
        return materialize(
            with_norm_df.select("item", F.array(*normalized_columns).alias("position")),
            "positions",
        )


def _sum_weighted_vectors(
    matrix: TiledMatrix, keys_df: DataFrame, vectors_df: DataFrame, axes: list[str]
) -> DataFrame:
    """Join each key to the weighted sum of its entries' vectors, applying both inputs' `scale`."""
    join_key = keys_df.columns[0]
    scaled_columns = {axis: F.col(axis) * F.col("scale") for axis in axes}
    partial_sums_df = matrix.partial_sums(
        join_key, vectors_df.withColumns(scaled_columns).drop("scale")
    )
    sums_df = partial_sums_df.groupBy(join_key).agg(
        *[F.sum(axis).alias(axis) for axis in axes]
    )
    return keys_df.join(sums_df, join_key).withColumns(scaled_columns)


def _orthonormalize(vectors_df: DataFrame, axes: list[str]) -> DataFrame:
    """Replace `axes` with an orthonormal basis of their span, by descending singular value."""
    products_df = vectors_df.mapInArrow(
        partial(_compute_inner_products, axes), "cell long, product double"
    )
    gram = np.zeros((len(axes), len(axes)))
    for flat_index, product in products_df.groupBy("cell").sum("product").collect():
        gram.flat[flat_index] = product
    eigenvectors, eigenvalues, _ = np.linalg.svd(gram)
    norms = np.where(
        eigenvalues > EPSILON * eigenvalues[0], np.sqrt(eigenvalues), np.inf
    )
    return vectors_df.mapInArrow(
        partial(_multiply_batches, axes, eigenvectors / norms), vectors_df.schema
    )


def _compute_inner_products(
    axes: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = np.array([batch[axis].to_numpy() for axis in axes])
        products = (columns @ columns.T).ravel()
        yield pa.record_batch({"cell": np.arange(len(products)), "product": products})


def _multiply_batches(
    axes: list[str], matrix: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = matrix.T @ np.array([batch[axis].to_numpy() for axis in axes])
        yield pa.record_batch(
            [*batch.drop_columns(axes).columns, *columns], batch.schema.names
        )
