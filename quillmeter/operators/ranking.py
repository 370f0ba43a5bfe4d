"""Skew-resistant ranking, running totals and percentiles.

A plain window function processes each group in a single task. These operators avoid that.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmeter.scratch import materialize
from quillmeter.session import get_shuffle_partitions


def rounded_score_desc(col_name: str) -> Column:
    """Sort descending, rounded to nine decimals so floating-point error cannot break a tie."""
    return F.rint(F.col(col_name) * 1e9).desc()


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per group by `order_by`, with a 1-based rank in `place`.

    Each task keeps its local top `k` per group before the shuffle. Spark does this automatically
    up to a threshold; for a larger `k`, the groups are salted and ranked in two stages.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", rank).filter(F.col("place") <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(spark)))
        df = rank_and_limit(df, *keys, salt)
    return rank_and_limit(df, *keys)


def with_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a `block` column that range-partitions rows by `order_by` into similar-sized blocks.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "block", F.spark_partition_id()
    )
    return materialize(partitioned, "range_blocks")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a running total of each of `values` per group, ordered by `order_by`.

    A value passed as `x` produces the columns `x`, the running total including the current row,
    and `final_x`, the group total.

    `df` must have a `block` column that is non-decreasing along `order_by` within each group. Each
    block is summed independently, starting from an offset row holding the total of the preceding
    blocks. No join is needed, and null keys are grouped like any other value.
    """
    group_window = Window.partitionBy(*keys)
    preceding_blocks = group_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    data_rows = df.withColumns({**values, "is_data": F.lit(True)})
    block_offsets = (
        data_rows.groupBy(*keys, "block")
        .agg(*[F.sum(name).alias(name) for name in values])
        .select(
            *keys,
            "block",
            F.lit(False).alias("is_data"),
            *[F.sum(name).over(preceding_blocks).alias(name) for name in values],
            *[F.sum(name).over(group_window).alias(f"final_{name}") for name in values],
        )
    )
    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy("is_data", *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {name: F.sum(name).over(running_window) for name in values}
    group_totals = {
        f"final_{name}": F.first(f"final_{name}").over(running_window)
        for name in values
    }
    return (
        data_rows.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(running_totals | group_totals)
        .filter("is_data")
        .drop("is_data", "block")
    )


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    block_width: float,
    frequency: Column | int = 1,
) -> DataFrame:
    """Return each group's `row_count` and one column per percentile, such as `p50`.

    Percentile p is the smallest value of `value_col` with at least p percent of the rows at or
    below it. Rows are first aggregated into a count per distinct value, and the counts are
    accumulated in ranges of `block_width`. Each row is weighted by `frequency`.
    """
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(F.sum(F.lit(frequency)).alias("count"))
        .withColumn("block", F.floor(F.col(value_col) / block_width))
    )
    running_count = F.col("reached")
    total_count = F.col("final_reached")
    return (
        with_running_total(histogram, keys, [value_col], reached=F.col("count"))
        .groupBy(*keys)
        .agg(
            F.max(total_count).alias("row_count"),
            *[
                F.min(
                    F.when(running_count * 100 >= total_count * p, F.col(value_col))
                ).alias(f"p{p}")
                for p in percentiles
            ],
        )
    )
