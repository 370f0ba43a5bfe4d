"""Skew-aware operators match naive implementations without sending a whole group to one task."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quillmeter.operators import skew
from quillmeter.operators.ranking import (
    compute_exact_percentiles,
    top_k_per_group,
    with_range_blocks,
    with_running_total,
)
from quillmeter.session import tuned
from tests.support import assert_rows, get_physical_plan


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame (half the rows share one key) under cluster-like settings."""
    cluster_like_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") > 50, F.col("id") % 601)
    with tuned(spark, cluster_like_conf):
        yield spark.range(6_000).select(
            "id", key.alias("key"), (F.hash("id") % 50).alias("value")
        )


def largest_task_share(df):
    partition_ids = [row[0] for row in df.select(F.spark_partition_id(), "*").collect()]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_running_total_matches_window_sum_with_less_skew(rows):
    blocked_df = with_range_blocks(rows, ["key", "id"])
    result = with_running_total(blocked_df, ["key"], ["id"], sum=F.col("value"))
    window = Window.partitionBy("key")
    expected = rows.select(
        "*", *[F.sum("value").over(w) for w in (window.orderBy("id"), window)]
    )
    assert_rows(result, expected)
    assert largest_task_share(result) < 0.25 < largest_task_share(expected)


@pytest.mark.parametrize(
    "hot_key", [0, 7, None], ids=["known", "without figures", "null"]
)
def test_aggregate_join_matches_left_join_and_distributes_hot_key(
    rows, monkeypatch, hot_key
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 100)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 10)
    rows = rows.replace(0, hot_key, "key")
    aggregates = (
        rows.filter("key != 7").groupBy("key").agg(F.max("value").alias("highest"))
    )
    result = skew.join_group_aggregates(rows, aggregates, "key")
    expected = rows.join(aggregates, "key", "left").select(result.columns)
    assert_rows(result, expected)
    assert largest_task_share(result) < 0.15 < largest_task_share(expected)


def test_aggregates_over_byte_limit_are_not_broadcast(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)
    narrow = (
        rows.filter("key < 5").groupBy("key").agg(F.array(F.max("id")).alias("ids"))
    )
    wide = rows.filter("key < 5").groupBy("key").agg(F.collect_list("id").alias("ids"))
    assert "BroadcastExchange" in get_physical_plan(
        skew.join_group_aggregates(rows, narrow, "key")
    )
    assert "BroadcastExchange" not in get_physical_plan(
        skew.join_group_aggregates(rows, wide, "key")
    )


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_k_per_group_matches_row_number_window(rows, k):
    order = [F.desc("value"), F.asc("id")]
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(order))
    expected = rows.withColumn("place", row_number).filter(F.col("place") <= k)
    assert_rows(top_k_per_group(rows, ["key"], order, k), expected)


def test_top_k_per_group_applies_partial_limit_before_shuffle(rows):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_k_per_group(rows, ["key"], ["value"], 3)
    )


def test_exact_percentiles_match_percentile_disc(rows):
    result = compute_exact_percentiles(rows, ["key"], "value", [25, 50], block_width=10)
    percentile_sql = "CAST(percentile_disc({}) WITHIN GROUP (ORDER BY value) AS INT)"
    percentiles = [F.expr(percentile_sql.format(quantile)) for quantile in (0.25, 0.5)]
    expected = rows.groupBy("key").agg(F.count("*"), *percentiles)
    assert_rows(result, expected)
