"""Build weighted edge lists from DataFrames of node pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def directed_edges(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Return one edge per non-null node pair, including self-loops, weighted by row count."""
    endpoints = df.select(
        F.col(source_col).alias("source"), F.col(target_col).alias("target")
    ).dropna()
    return endpoints.groupBy("source", "target").agg(F.count("*").alias("weight"))


def undirected_edges(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Return symmetric edges without self-loops, weighted by row count across both directions."""
    canonical_pairs = df.filter(F.col(source_col) != F.col(target_col)).select(
        F.least(source_col, target_col).alias("low"),
        F.greatest(source_col, target_col).alias("high"),
    )
    symmetric_pairs = F.stack(F.lit(2), "source", "target", "target", "source")
    return directed_edges(canonical_pairs, "low", "high").select(
        symmetric_pairs.alias("source", "target"), "weight"
    )
