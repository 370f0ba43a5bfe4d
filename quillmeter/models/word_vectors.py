"""Word embeddings for frequent words, where words with similar contexts get similar vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmeter.graphs.edges import undirected_edges
from quillmeter.models.embedding import compute_embeddings
from quillmeter.operators.counts import word_counts, extract_word_pairs
from quillmeter.operators.ranking import (
    top_k_per_group,
    with_range_blocks,
    with_running_total,
)
from quillmeter.operators.skew import join_group_aggregates, materialize_for_join
from quillmeter.scratch import materialize
from quillmeter.session import add_package_to_worker_path

# Raising context counts to this power keeps rare contexts from dominating a vector.
CONTEXT_SMOOTHING = 0.75
SIGNATURE_BITS = 48
# A frequent word has hundreds of contexts, so broadcasting even a large vocabulary is cheaper
# than a shuffle join.
MAX_BROADCAST_WORDS = 2_000_000


def train_word_vectors(
    corpus: DataFrame,
    min_count: int = 20,
    window_size: int = 3,
    dimensions: int = 16,
    seed: int = 1,
) -> DataFrame:
    """Train a unit `vector` for each `word` with at least `min_count` occurrences and a context.

    Builds a positive pointwise mutual information (PPMI) matrix over frequent words at most
    `window_size` positions apart, then reduces it with SVD. This matches skip-gram training (Levy,
    Goldberg and Dagan, 2015), but scans the corpus only twice.
    """
    frequent_words = (
        word_counts(corpus).filter(F.col("total") >= min_count).select("word")
    )
    vocabulary = materialize_for_join(frequent_words, "vocabulary", MAX_BROADCAST_WORDS)
    pairs = extract_word_pairs(corpus, window_size)
    # Pairs with a rare word seldom repeat, so aggregating before filtering would not reduce them.
    for side in pairs.columns:
        pairs = pairs.join(vocabulary, F.col(side) == F.col("word"), "left_semi")
    cooccurrences = undirected_edges(pairs, *pairs.columns).toDF(
        "item", "feature", "count"
    )
    ppmi = _compute_ppmi(materialize(cooccurrences, "contexts"))
    return compute_embeddings(ppmi, dimensions, seed).toDF("word", "vector")


def _compute_ppmi(cooccurrences: DataFrame) -> DataFrame:
    # Co-occurrence is symmetric, so a word has the same count as an item and as a context.
    totals = materialize(
        cooccurrences.groupBy("item").agg(F.sum("count").alias("own")), "company"
    )
    smoothed_total = totals.agg(F.sum(F.col("own") ** CONTEXT_SMOOTHING)).scalar()
    expected = F.col("own") * F.col("other") ** CONTEXT_SMOOTHING / smoothed_total
    for side, total_col in (("item", "own"), ("feature", "other")):
        marginals = totals.toDF(side, total_col)
        cooccurrences = join_group_aggregates(
            cooccurrences, marginals, side, total_col, MAX_BROADCAST_WORDS
        )
    weight = F.log(F.col("count") / expected).alias("weight")
    return cooccurrences.select("item", "feature", weight).filter(F.col("weight") > 0)


def find_nearest_words(
    vectors: DataFrame,
    k: int = 5,
    num_orderings: int = 12,
    cell_size: int = 512,
    seed: int = 1,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each `word` from `train_word_vectors`.

    Each neighbour has its rank in `place` and its exact cosine `similarity`. Words are sorted by
    random-hyperplane LSH signature, which groups similar vectors (Charikar, 2002), and split into
    cells of `cell_size`. Only words in the same cell are compared. A neighbour is missed if it
    shares no cell with its word in any ordering, so increasing `num_orderings` improves recall.
    """
    add_package_to_worker_path(vectors.sparkSession)

    @F.arrow_udf("array<long>")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        matrix = _to_matrix(batch)
        shape = num_orderings, matrix.shape[1], SIGNATURE_BITS
        sign_bits = matrix @ np.random.default_rng(seed).normal(size=shape) > 0
        return pa.array((sign_bits @ (1 << np.arange(SIGNATURE_BITS))).T.tolist())

    def search_cell(cell: pa.Table) -> pa.Table:
        return _find_nearest_in_cell(cell, k)

    sort_keys = ["signature", "word"]
    hashed = vectors.select(
        "*", F.posexplode(compute_signatures("vector")).alias("ordering", "signature")
    )
    range_blocks = with_range_blocks(hashed, ["ordering", *sort_keys])
    candidates = (
        with_running_total(range_blocks, ["ordering"], sort_keys, rank=F.lit(1))
        .withColumn("cell", F.floor((F.col("rank") - 1) / cell_size))
        .groupBy("ordering", "cell")
        .applyInArrow(search_cell, "word string, neighbour string, cosine double")
        .groupBy("word", "neighbour")
        .agg(F.max("cosine").alias("similarity"))
    )
    return top_k_per_group(
        candidates, ["word"], [F.desc("similarity"), "neighbour"], k
    ).select("word", "place", "neighbour", "similarity")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _find_nearest_in_cell(cell: pa.Table, k: int) -> pa.Table:
    matrix = _to_matrix(cell["vector"])
    k = min(k, len(cell) - 1)
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, -np.inf)
    word_idx = np.repeat(np.arange(len(cell)), k)
    top_idx = np.argpartition(-cosines, k)[:, :k].ravel()
    words = cell["word"]
    return pa.table(
        {
            "word": words.take(word_idx),
            "neighbour": words.take(top_idx),
            "cosine": cosines[word_idx, top_idx],
        }
    )
