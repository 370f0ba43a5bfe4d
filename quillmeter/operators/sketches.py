"""Probabilistic sketches of a corpus for approximate queries with known error bounds."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmeter.functions.paths import top_level_folder
from quillmeter.functions.words import explode_words
from quillmeter.operators.index import occurrences
from quillmeter.operators.search import extract_search_terms, get_search_vocabulary
from quillmeter.operators.skew import join_group_aggregates
from quillmeter.scratch import materialize

# Partial sketches are first merged in this many salt buckets, so no single task merges them all.
MERGE_SALT_BUCKETS = 256

# HyperLogLog with 2^14 registers: at most 16 KB, and a standard error of 0.8%.
REGISTER_BITS = 14

# Count-min: one row overestimates by more than 1/10,000 of the total word count with probability
# below 10,000 / width, so all four rows do so for fewer than 0.06% of words.
COUNT_MIN_DEPTH = 4
COUNT_MIN_WIDTH = 1 << 16

# Blocked Bloom filter: a word sets a few bits in one 64-bit block. With at most four words per
# block on average, the false positive rate is below 0.5%.
WORDS_PER_BLOCK = 4
BITS_PER_WORD = 6
BLOCKS_PER_PAGE = 4_096


def _merge_salt() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_SALT_BUCKETS)).alias("lane")


def build_vocabulary_sketches(corpus: DataFrame) -> DataFrame:
    """Return the exact `word_count` and a mergeable HLL `sketch` of words per top-level folder."""
    return (
        corpus.select(
            top_level_folder("file_path").alias("shelf"), _merge_salt(), "line"
        )
        .select("shelf", "lane", explode_words("line"))
        .groupBy("shelf", "lane")
        .agg(
            F.count("*").alias("words"),
            F.hll_sketch_agg("word", REGISTER_BITS).alias("sketch"),
        )
        .groupBy("shelf")
        .agg(
            F.sum("words").alias("word_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate `distinct_words` per top-level folder, plus a grand total flagged `is_total`."""
    grand_total = sketches.agg(
        F.coalesce(F.sum("word_count"), F.lit(0)).alias("word_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return (
        sketches.withColumn("is_total", F.lit(False))
        .unionByName(
            grand_total.withColumn("is_total", F.lit(True)), allowMissingColumns=True
        )
        .withColumn("distinct_words", F.hll_sketch_estimate("sketch"))
        .select("is_total", "shelf", "word_count", "distinct_words")
    )


def find_frequent_words(corpus: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Find all words with a relative frequency of at least 1/`one_in`, and none half as frequent.

    A frequent-items sketch with 16 * `one_in` counters has an error below a quarter of that
    frequency, regardless of line order. A cutoff at three quarters of it separates the two cases.
    """
    num_counters = F.lit(16 * one_in)
    sketch = (
        corpus.select(_merge_salt(), "line")
        .select("lane", explode_words("line"))
        .groupBy("lane")
        .agg(
            F.count("*").alias("words"),
            F.call_function(
                "approx_top_k_accumulate", F.col("word"), num_counters
            ).alias("sketch"),
        )
        # Group by a constant so a corpus without words yields no row instead of an unusable sketch.
        .groupBy(F.lit("corpus"))
        .agg(
            F.sum("words").alias("corpus_total"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), num_counters
            ).alias("sketch"),
        )
    )
    top_words = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * one_in)
    )
    return sketch.select(
        F.inline(top_words).alias("word", "estimate"), "corpus_total"
    ).filter(F.col("estimate") >= 0.75 * F.col("corpus_total") / one_in)


def _count_min_cells(word_col: str) -> Column:
    """Explode a word into its `cell` index in each row of the count-min sketch."""
    cells = [
        row * COUNT_MIN_WIDTH
        + F.pmod(F.xxhash64(F.xxhash64(word_col), F.lit(row)), F.lit(COUNT_MIN_WIDTH))
        for row in range(COUNT_MIN_DEPTH)
    ]
    return F.explode(F.array(*cells)).alias("cell")


def build_count_min_sketch(corpus: DataFrame) -> DataFrame:
    """Build a bounded-size count-min sketch of all words, as rows of `cell` and `count`."""
    return (
        corpus.select(explode_words("line"))
        .select(_count_min_cells("word"))
        .groupBy("cell")
        .count()
    )


def estimate_frequencies(sketch: DataFrame, searches: DataFrame) -> DataFrame:
    """Return a count-min `estimate` of each search word's frequency. Never underestimates."""
    first_row = sketch.filter(F.col("cell") < COUNT_MIN_WIDTH)
    corpus_total = first_row.agg(F.coalesce(F.sum("count"), F.lit(0))).scalar()
    return (
        get_search_vocabulary(searches)
        .select("word", _count_min_cells("word"))
        .join(sketch, "cell", "left")
        .groupBy("word")
        .agg(F.min(F.coalesce("count", F.lit(0))).alias("estimate"))
        .withColumn("corpus_total", corpus_total)
    )


def _bloom_block_and_mask() -> dict[str, Column]:
    """Return the `block` index and bit `mask` of `word` in a filter of `filter_size` blocks."""
    word_hash = F.xxhash64("word")
    bit_hash = F.xxhash64(word_hash)
    bit_offsets = [
        F.shiftrightunsigned(bit_hash, 6 * bit).bitwiseAND(63).cast("int")
        for bit in range(BITS_PER_WORD)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), shift)
        for shift in bit_offsets
    ]
    return {
        "block": F.pmod(word_hash, F.col("filter_size")),
        "mask": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
    }


def build_bloom_filters(corpus: DataFrame) -> DataFrame:
    """Build a Bloom filter of each document's words, sized to its vocabulary.

    Each row holds one page of `blocks`. Only very large documents need more than one page.
    """
    postings = materialize(occurrences(corpus).distinct(), "word_pairs")
    vocabulary_sizes = postings.groupBy("document").agg(
        F.count("*").alias("distinct_words")
    )
    log2_blocks = F.ceil(F.log2(F.ceil(F.col("distinct_words") / WORDS_PER_BLOCK)))
    filter_sizes = vocabulary_sizes.withColumn(
        "filter_size", F.pow(2, log2_blocks).cast("long")
    )
    return (
        join_group_aggregates(postings, filter_sizes, "document", "distinct_words")
        .withColumns(_bloom_block_and_mask())
        .groupBy("document", "filter_size", "block")
        .agg(F.bit_or("mask").alias("bits"))
        .groupBy(
            "document",
            "filter_size",
            F.floor(F.col("block") / BLOCKS_PER_PAGE).alias("page"),
        )
        .agg(F.sort_array(F.collect_list(F.struct("block", "bits"))).alias("blocks"))
    )


def find_candidate_documents(
    bloom_filters: DataFrame, searches: DataFrame
) -> DataFrame:
    """Find documents that may contain all words of a search; only false positives can occur."""
    # Filter sizes are powers of two, so each word probes one block per distinct size.
    filter_sizes = bloom_filters.agg(F.collect_set("filter_size")).scalar()
    probes = (
        extract_search_terms(searches)
        .withColumn("sizes", filter_sizes)
        .withColumn("filter_size", F.explode("sizes"))
        .withColumns(_bloom_block_and_mask())
    )
    return (
        bloom_filters.select("document", "filter_size", F.inline("blocks"))
        .join(probes, ["filter_size", "block"])
        .filter(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask"))
        .groupBy("search_id", "document", "term_count")
        .count()
        .filter(F.col("count") == F.col("term_count"))
        .select("search_id", "document")
    )
