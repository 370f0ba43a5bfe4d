"""Reproducible sampling of rows without a unique key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmeter.operators.ranking import top_k_per_group


def physical_row_id() -> Column:
    """Return a Parquet row's file name and row index, which distinguish even duplicate rows."""
    return F.struct("_metadata.file_name", "_metadata.row_index")


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to `size` rows per stratum, uniformly and without replacement.

    `id_col` must distinguish duplicate rows. It is replaced by `weight`, the number of input rows
    each sampled row represents. The sample depends only on the seed and the data, not on
    partitioning, and each task emits at most its local top `size` rows per stratum.
    """
    data_cols = [name for name in df.columns if name != id_col]
    hashed = df.select(*data_cols, F.xxhash64(F.lit(seed), *df.columns).alias("lot"))
    sampled = top_k_per_group(hashed, strata, ["lot", *data_cols], size)

    # Wrapping the stratum columns in a struct makes the join key null-safe.
    stratum = F.struct(*strata).alias("stratum")
    population = F.count("*")
    weights = (
        df.groupBy(*strata)
        .agg((population / F.least(population, F.lit(size))).alias("weight"))
        .select(stratum, "weight")
    )
    return sampled.select(stratum, *data_cols).join(weights, "stratum").drop("stratum")
