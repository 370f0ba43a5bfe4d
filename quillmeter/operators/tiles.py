"""Multiplication of a large sparse matrix by tables of low-dimensional vectors.

The matrix is given as non-null rows of `item`, `feature` and `weight`. They are partitioned once
into persisted tiles of bounded size. A multiplication shuffles only vectors: each is sent to every
tile that has entries for it, and the tiles return partial sums.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmeter.scratch import materialize
from quillmeter.session import add_package_to_worker_path, compute_task_count

ENTRIES_PER_TILE = 2_000_000
# Minimum average entries per item per tile; limits how many tiles an item is split across.
ENTRIES_PER_CUT = 32
CELLS_PER_STEP = 1 << 17

_OTHER = {"item": "feature", "feature": "item"}
_PARTS = ("keys", "sizes", "totals", "partners", "weights")


@dataclass(frozen=True)
class TiledMatrix:
    """A block-partitioned matrix built by `tiled`. A `side` is either "item" or "feature"."""

    tiles: DataFrame
    tile_count: int
    _margins: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def margins(self, side: str) -> DataFrame:
        """Return the `tiles`, entry count (`size`) and `total` weight for each key of `side`."""
        if side not in self._margins:
            key_stats = F.inline(
                F.arrays_zip(f"{side}_keys", f"{side}_sizes", f"{side}_totals")
            )
            sums = [F.sum(name).alias(name) for name in ("size", "total")]
            partials = self.tiles.select("tile", key_stats).toDF(
                "tile", side, "size", "total"
            )
            margins = partials.groupBy(side).agg(
                F.collect_list("tile").alias("tiles"), *sums
            )
            self._margins[side] = materialize(margins, "margins")
        return self._margins[side]

    def sums(self, side: str, vectors: DataFrame, power: int = 1) -> DataFrame:
        """For each key of `side`, sum its entries' vectors, weighted by `weight ** power`.

        `vectors` has the other side's key and one column per dimension. Missing vectors are zero.
        """
        other_side = _OTHER[side]
        routed = vectors.join(
            self.margins(other_side).select(other_side, "tiles"), other_side, "right"
        )
        partials = self.partial_sums(side, routed, power)
        return partials.groupBy(side).agg(
            *[F.sum(dim).alias(dim) for dim in partials.columns[1:]]
        )

    def partial_sums(self, side: str, vectors: DataFrame, power: int = 1) -> DataFrame:
        """Compute per-tile partial `sums`. `vectors` must have the `tiles` column from `margins`."""
        other_side = _OTHER[side]
        dims = [name for name in vectors.columns if name not in (other_side, "tiles")]
        replicated = vectors.select(
            F.explode("tiles").alias("tile"),
            F.col(other_side).alias("key"),
            *[
                F.coalesce(F.col(dim).cast("double"), F.lit(0.0)).alias(dim)
                for dim in dims
            ],
        ).repartitionById(self.tile_count, "tile")
        side_cols = [
            F.col(f"{side}_{name}").alias(name) for name in _PARTS if name != "totals"
        ]
        tiles = self.tiles.select(
            "tile", F.col(f"{other_side}_keys").alias("partner_keys"), *side_cols
        )

        def multiply(tile: pa.Table, vectors: pa.Table) -> pa.Table:
            return _multiply_tile(tile, vectors, dims, power).rename_columns(
                [side, *dims]
            )

        key_type = self.tiles.schema[f"{side}_keys"].dataType.elementType.simpleString()
        schema = ", ".join([f"{side} {key_type}", *[f"{dim} double" for dim in dims]])
        return (
            tiles.groupBy("tile")
            .cogroup(replicated.groupBy("tile"))
            .applyInArrow(multiply, schema)
        )


@contextmanager
def tiled(entries: DataFrame) -> Iterator[TiledMatrix]:
    """Partition `entries` into tiles that stay persisted until the context exits.

    `entries` is scanned twice. If an executor is lost, its tiles are recomputed from `entries`.
    """
    spark = entries.sparkSession
    dtypes = dict(entries.dtypes)
    add_package_to_worker_path(spark)
    num_entries, num_items = entries.agg(
        F.count("*"), F.approx_count_distinct("item")
    ).first()
    target_tiles = compute_task_count(spark, num_entries, ENTRIES_PER_TILE)
    grid_cols = max(
        1,
        min(
            math.isqrt(target_tiles),
            num_entries // (ENTRIES_PER_CUT * max(num_items, 1)),
        ),
    )
    grid_rows = math.ceil(target_tiles / grid_cols)
    tile_id = F.pmod(F.xxhash64("item"), grid_rows) * grid_cols + F.pmod(
        F.xxhash64("feature"), grid_cols
    )
    schema_fields = [
        f"{side}_keys array<{dtypes[side]}>, {side}_sizes array<long>, "
        f"{side}_totals array<double>, {side}_partners binary, {side}_weights binary"
        for side in _OTHER
    ]
    tiles = (
        entries.select(tile_id.cast("int").alias("tile"), "item", "feature", "weight")
        .repartitionById(grid_rows * grid_cols, "tile")
        .groupBy("tile")
        .applyInArrow(_pack_tile, ", ".join(["tile int", *schema_fields]))
        .repartitionById(grid_rows * grid_cols, "tile")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # Materialize the cache so the planner knows the partitioning and avoids another shuffle.
        tiles.count()
        yield TiledMatrix(tiles, grid_rows * grid_cols)
    finally:
        tiles.unpersist()


def _pack_tile(entries: pa.Table) -> pa.Table:
    """Pack a tile's entries into one row, sorted by each side, with `partners` as local indices."""
    encoded = {
        side: entries[side].combine_chunks().dictionary_encode() for side in _OTHER
    }
    weights = entries["weight"].to_numpy().astype(np.float64)
    columns = {"tile": entries["tile"].slice(0, 1)}
    for side, other_side in _OTHER.items():
        key_idx, other_idx = (
            encoded[side].indices.to_numpy(),
            encoded[other_side].indices.to_numpy(),
        )
        order = np.argsort(key_idx)
        key_stats = (
            encoded[side].dictionary,
            np.bincount(key_idx),
            np.bincount(key_idx, weights),
        )
        arrays = [
            pa.ListArray.from_arrays([0, len(values)], values) for values in key_stats
        ]
        arrays += [
            pa.array([values[order].tobytes()]) for values in (other_idx, weights)
        ]
        columns |= {f"{side}_{name}": array for name, array in zip(_PARTS, arrays)}
    return pa.table(columns)


def _multiply_tile(
    tile: pa.Table, vectors: pa.Table, dims: list[str], power: int
) -> pa.Table:
    other_keys = tile["partner_keys"][0].values
    sizes = tile["sizes"][0].values.to_numpy()
    other_idx = np.frombuffer(tile["partners"][0].as_buffer(), np.int32)
    weights = np.frombuffer(tile["weights"][0].as_buffer()) ** power
    dense_vectors = np.zeros((len(other_keys), len(dims)))
    vector_idx = pc.index_in(vectors["key"], other_keys).to_numpy()
    dense_vectors[vector_idx] = np.array([vectors[dim].to_numpy() for dim in dims]).T

    # Batch keys with the same number of entries into a dense matrix multiplication.
    sums = np.empty((len(sizes), len(dims)))
    starts = sizes.cumsum() - sizes
    order = sizes.argsort()
    for size_group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        offsets = np.arange(sizes[size_group[0]])
        batch_size = CELLS_PER_STEP // (len(offsets) * len(dims)) + 1
        for batch_start in range(0, len(size_group), batch_size):
            batch = size_group[batch_start : batch_start + batch_size]
            entry_idx = starts[batch, None] + offsets
            sums[batch] = (
                weights[entry_idx][:, None]
                @ dense_vectors.take(other_idx[entry_idx], axis=0)
            )[:, 0]
    return pa.table([tile["keys"][0].values, *sums.T], ["key", *dims])
