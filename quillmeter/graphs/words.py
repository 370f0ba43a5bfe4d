"""Co-occurrence graph of adjacent words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmeter.graphs.edges import undirected_edges
from quillmeter.graphs.pagerank import pagerank
from quillmeter.operators.counts import extract_word_pairs


def rank_words(corpus: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return the PageRank `score` and degree (`neighbours`) per `word` in the adjacency graph."""
    edges = undirected_edges(extract_word_pairs(corpus), "first_word", "second_word")
    return pagerank(edges, tolerance, symmetric=True).select(
        F.col("node").alias("word"), F.col("out_edges").alias("neighbours"), "score"
    )
