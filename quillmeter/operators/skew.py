"""Join helpers for heavily skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quillmeter.scratch import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 << 20
MAX_HOT_KEYS = 10_000


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row `count` is within the limit."""
    return F.broadcast(df) if count <= MAX_BROADCAST_ROWS else df


def materialize_for_join(
    df: DataFrame, label: str, max_broadcast_rows: int | None = None
) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it is within both the row and byte limits."""
    materialized_df, row_count, size_bytes = _materialize_with_stats(df, label)
    is_small = (
        row_count <= (max_broadcast_rows or MAX_BROADCAST_ROWS)
        and size_bytes <= MAX_BROADCAST_BYTES
    )
    return F.broadcast(materialized_df) if is_small else materialized_df


def join_group_aggregates(
    df: DataFrame,
    agg_df: DataFrame,
    key: str,
    size: str | None = None,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Left join `df` to `agg_df`, which holds one row of aggregates per `key`.

    The aggregates are materialized once and broadcast if they are small enough. Otherwise, only
    the hot keys' aggregates are broadcast, size permitting. Rows with hot keys are salted to
    spread them across tasks, and the remaining keys are matched in a shuffle join.
    If `agg_df` has a column with each key's row count, pass its name as `size` to avoid a scan.
    For narrow aggregates, use `max_broadcast_rows` to raise the broadcast row limit.
    """
    agg_cols = [name for name in agg_df.columns if name != key]
    agg_df, row_count, agg_bytes = _materialize_with_stats(agg_df, "figures")
    if (
        row_count <= (max_broadcast_rows or MAX_BROADCAST_ROWS)
        and agg_bytes <= MAX_BROADCAST_BYTES
    ):
        return df.join(F.broadcast(agg_df), key, "left").select(*df.columns, *agg_cols)

    key_counts_df = agg_df.select(key, size) if size else df.groupBy(key).count()
    agg_struct_df = agg_df.select(key, F.struct(*agg_cols).alias("figures"))
    hot_agg_df = (
        _find_hot_keys(key_counts_df.toDF(key, "size"))
        .join(agg_struct_df, key, "left")
        .toDF(key, "hot_size", "hot")
    )
    hot_agg_df, _, hot_bytes = _materialize_with_stats(hot_agg_df, "hot_figures")
    hot_agg_df = (
        F.broadcast(hot_agg_df) if hot_bytes <= MAX_BROADCAST_BYTES else hot_agg_df
    )
    # Non-hot keys cannot use a literal salt: Spark would constant-fold it and shuffle by key alone.
    is_hot_or_null_key = F.col("hot_size").isNotNull() | F.col(key).isNull()
    salt = F.when(is_hot_or_null_key, _hash_row(df)).otherwise(F.xxhash64(key))
    return (
        df.join(hot_agg_df, key, "left")
        .withColumn("salt", salt)
        .join(agg_struct_df.withColumn("salt", F.xxhash64(key)), [key, "salt"], "left")
        .select(
            *df.columns,
            *[F.coalesce("hot", "figures")[name].alias(name) for name in agg_cols],
        )
    )


def _hash_row(df: DataFrame) -> Column:
    """Hash all columns, casting those containing maps to strings because Spark cannot hash maps."""
    return F.xxhash64(
        *[
            F.col(name).cast("string") if "map<" in dtype else name
            for name, dtype in df.dtypes
        ]
    )


def _find_hot_keys(key_counts_df: DataFrame) -> DataFrame:
    """Return the keys with over 1/MAX_HOT_KEYS of all rows (always fewer than MAX_HOT_KEYS keys)."""
    return key_counts_df.filter(
        F.col("size") > key_counts_df.agg(F.sum("size")).scalar() / MAX_HOT_KEYS
    )


def _materialize_with_stats(df: DataFrame, label: str) -> tuple[DataFrame, int, int]:
    """Return the materialized `df`, its row count and the estimated bytes in its non-numeric columns."""
    size_exprs = [
        F.sum(F.octet_length(F.col(field.name).cast("string")))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    materialized_df = materialize(df, label)
    row_count, *column_sizes = materialized_df.agg(F.count("*"), *size_exprs).first()
    return materialized_df, row_count, sum(size or 0 for size in column_sizes)
