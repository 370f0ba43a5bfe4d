"""Word counts and vocabulary statistics.

A corpus is any DataFrame with a text column `line`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmeter.functions.words import TOKENIZERS, explode_words, tokenize
from quillmeter.operators.ranking import (
    top_k_per_group,
    with_range_blocks,
    with_running_total,
)
from quillmeter.operators.skew import join_group_aggregates
from quillmeter.scratch import materialize


def frequency_sort_order() -> list[Column]:
    """Return the sort order for word counts: `total` descending, with ties broken by `word`."""
    return [F.desc("total"), F.asc("word")]


def _count_chunks(corpus: DataFrame) -> DataFrame:
    """Return the `count` of each space-delimited `chunk` of text.

    Every tokenizer treats a space as a word boundary, and splitting is far cheaper than tokenizing.
    Chunks repeat so often that tokenizing each only once makes counting about three times faster.
    The trade-off is that text without spaces is shuffled as whole lines.
    """
    return (
        corpus.select(F.explode(F.split("line", " ")).alias("chunk"))
        .groupBy("chunk")
        .count()
    )


def word_counts(corpus: DataFrame, tokenizer: str = "folded") -> DataFrame:
    """Return the `total` occurrences of each `word`.

    With map-side aggregation, each task shuffles one row even for the most frequent word.
    """
    tokens = _count_chunks(corpus).select(explode_words("chunk", tokenizer), "count")
    return tokens.groupBy("word").agg(F.sum("count").alias("total"))


def tokenize_lines(corpus: DataFrame) -> DataFrame:
    """Replace `line` with one column per tokenizer, holding its words joined by spaces."""
    return corpus.withColumns(
        {name: F.concat_ws(" ", tokenize("line", name)) for name in TOKENIZERS}
    ).drop("line")


def compare_tokenizers(corpus: DataFrame) -> DataFrame:
    """Count each word with every tokenizer in a single scan and flag whether the totals `agree`."""
    tokenizations = F.array(*[tokenize("chunk", name) for name in TOKENIZERS])
    totals = {
        f"{name}_total": F.sum(F.when(F.col("way") == idx, F.col("count")).otherwise(0))
        for idx, name in enumerate(TOKENIZERS)
    }
    return (
        _count_chunks(corpus)
        .select(F.posexplode(tokenizations).alias("way", "words"), "count")
        .select("way", F.explode("words").alias("word"), "count")
        .groupBy("word")
        .agg(*[total.alias(name) for name, total in totals.items()])
        .withColumn("agree", F.least(*totals) == F.greatest(*totals))
    )


def rank_vocabulary(counts: DataFrame) -> DataFrame:
    """Rank words by frequency, with their individual and cumulative percentage of occurrences."""
    sort_keys = frequency_sort_order()
    ranked = with_running_total(
        with_range_blocks(counts, sort_keys),
        [],
        sort_keys,
        place=F.lit(1),
        covered=F.col("total"),
    )
    return ranked.select(
        "word",
        "total",
        "place",
        (F.col("total") * 100 / F.col("final_covered")).alias("percentage"),
        (F.col("covered") * 100 / F.col("final_covered")).alias("running_percentage"),
    )


def get_top_words_per_group(
    df: DataFrame, text_col: str, group_col: str, k: int
) -> DataFrame:
    """Return the `k` most frequent words per group and how many of its rows contain each."""
    # Emit each row's distinct words as a second list to count rows without shuffling a row ID.
    all_words = tokenize(text_col)
    word_lists = df.select(
        group_col,
        F.posexplode(F.array(all_words, F.array_distinct(all_words))).alias(
            "list", "words"
        ),
    )
    counts = (
        word_lists.select(group_col, "list", F.explode("words").alias("word"))
        .groupBy(group_col, "word")
        .agg(
            F.count_if(F.col("list") == 0).alias("total"),
            F.count_if(F.col("list") == 1).alias("document_count"),
        )
    )
    return top_k_per_group(counts, [group_col], frequency_sort_order(), k).select(
        group_col, "place", "word", "total", "document_count"
    )


def extract_word_pairs(corpus: DataFrame, window_size: int = 1) -> DataFrame:
    """Pair each `first_word` with each `second_word` up to `window_size` words later in a line."""
    # posexplode_outer stops Spark from inferring a non-empty filter that would tokenize again.
    positions = corpus.select(tokenize("line").alias("words")).select(
        "words", F.posexplode_outer("words").alias("position", "first_word")
    )
    next_words = F.array(
        *[
            F.get("words", F.col("position") + offset + 1)
            for offset in range(window_size)
        ]
    )
    return positions.select(
        "first_word", F.explode(next_words).alias("second_word")
    ).filter(F.col("second_word").isNotNull())


def find_collocations(corpus: DataFrame, min_count: int = 5) -> DataFrame:
    """Return bigrams seen at least `min_count` times, with their pointwise mutual information.

    Rarer bigrams are excluded from the output but still contribute to the expected frequencies.
    """
    pairs = materialize(
        extract_word_pairs(corpus)
        .groupBy("first_word", "second_word")
        .agg(F.count("*").alias("total")),
        "word_pairs",
    )
    frequent_pairs = pairs.filter(F.col("total") >= min_count)
    for side in ("first", "second"):
        marginals = pairs.groupBy(f"{side}_word").agg(
            F.sum("total").alias(f"{side}_total")
        )
        frequent_pairs = join_group_aggregates(
            frequent_pairs, marginals, f"{side}_word"
        )
    total_pairs = pairs.agg(F.sum("total")).scalar()
    lift = (F.col("total") / F.col("first_total")) * (
        total_pairs / F.col("second_total")
    )
    return frequent_pairs.select(
        "first_word", "second_word", "total", F.log(lift).alias("pmi")
    )
