"""Quality rules: plain counts, and a likelihood ratio between trusted text and the raw corpus.

Words, word pairs and word endings are hashed into a fixed number of buckets, and each corpus is a
multinomial over those. A document's score is its mean log-likelihood ratio per n-gram: near or
above zero for text like the trusted one, well below zero for text that only the raw corpus has.

Only built-in functions are used, and no text is shuffled.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmeter.llm.columns import let, sanitized_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NGRAMS_PER_WORD = 3
SUFFIX_BYTES = 2
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_BUCKET_BITS = 20

# Clean text scatters around zero if the raw corpus is clean too, so the line is drawn below zero.
QUALITY_THRESHOLD = -0.2


def fit_log_ratios(
    raw: DataFrame, trusted: DataFrame, bucket_bits: int = 14, smoothing: float = 5.0
) -> list[float]:
    """The log-likelihood ratio of each bucket, from all `raw` and all `trusted` documents.

    A bucket's trusted count is set against the count that the raw multinomial expects. Both get
    `smoothing` added, so rare buckets say little, and without trusted text all ratios are zero.
    """
    if not 0 < bucket_bits <= MAX_BUCKET_BITS:
        raise ValueError(
            f"every task holds all buckets, so use 1 to {MAX_BUCKET_BITS} bits"
        )

    def count_buckets(docs: DataFrame) -> dict[int, int]:
        words = F.col("words")
        shifted = F.slice(F.array_prepend(words, ""), 1, F.size(words))
        buckets = _ngram_buckets(F.col("previous"), F.col("word"), 1 << bucket_bits)
        return dict(
            docs.select(_words(sanitized_text()).alias("words"))
            .select(F.inline(F.arrays_zip(shifted, words)).alias("previous", "word"))
            .select(F.stack(F.lit(len(buckets)), *buckets).alias("bucket"))
            .groupBy("bucket")
            .count()
            .collect()
        )

    in_raw = count_buckets(raw)
    in_trusted = count_buckets(trusted)
    scale = sum(in_trusted.values()) / max(sum(in_raw.values()), 1)
    return [
        math.log(
            (in_trusted.get(at, 0) + smoothing)
            / (in_raw.get(at, 0) * scale + smoothing)
        )
        for at in range(1 << bucket_bits)
    ]


def assess_quality(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """One row per row of `docs`, with its `doc_id`, its measures and the verdict.

    - `n_words`, `word_chars`: runs between ASCII white space, and the code points in them.
    - `n_symbols`: characters of `#*$%&|<>`.
    - `n_dup_lines`: lines with a word that equal an earlier line.
    - `n_repeat_words`: words inside any window of eight words that the text holds twice.
    - `base_failed`: under 20 words, or over 30% of them repeated.
    - `kept`: not `base_failed`, and `log_ratio` reaches `threshold`. A tie is kept.

    A null or empty text has all measures zero and fails. Long texts are measured whole.

    Every row gets its own result, also if its id is null or it is a repeat. Other columns are
    ignored, and an empty table gives no rows.
    """
    assessed = _compute_quality_metrics(docs, F.col("doc_id"), log_ratios, threshold)
    return assessed.withColumnRenamed("row", "doc_id")


def filter_by_quality(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """The rows of `docs` that `assess_quality` keeps, with all their columns and repeats."""
    return (
        _compute_quality_metrics(docs, F.struct("*"), log_ratios, threshold)
        .filter("kept")
        .select("row.*")
    )


def _compute_quality_metrics(
    docs: DataFrame, row: Column, log_ratios: Sequence[float], threshold: float
) -> DataFrame:
    """`row` and the results. The measures come from a generator, so no filter repeats them."""
    text, words = F.col("text"), F.col("words")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(words),
    }
    measures = F.struct(
        *[count.cast("long").alias(name) for name, count in counts.items()],
        _mean_log_ratio(words, log_ratios).alias("log_ratio"),
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)
    kept = ~failed & (F.col("log_ratio") >= threshold)
    return (
        docs.select(row.alias("row"), sanitized_text().alias("text"))
        .withColumn("words", _words(text))
        .select("row", F.inline(F.array(measures)))
        .select(
            "row", *counts, failed.alias("base_failed"), kept.alias("kept"), "log_ratio"
        )
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _ngram_buckets(previous: Column, word: Column, bucket_count: int) -> list[Column]:
    """The buckets of a word's n-grams: itself, its pair with the word before, and its ending.

    All pairs of a word with itself are one n-gram, so that stuttering is known whatever the word.
    """
    pair = F.when(previous == word, 0).otherwise(F.hash(previous, word))
    ending = F.substring(word.cast("binary"), -SUFFIX_BYTES, SUFFIX_BYTES)
    hashes = F.hash(word), pair, F.bitwise_not(F.hash(ending))
    return [value.bitwiseAND(bucket_count - 1) for value in hashes]


def _mean_log_ratio(words: Column, log_ratios: Sequence[float]) -> Column:
    table = F.from_json(
        F.lit(json.dumps([round(x, 4) for x in log_ratios])), "array<double>"
    )

    def of_word(word: Column, at: Column) -> Column:
        previous = F.coalesce(F.get(words, at - 1), F.lit(""))
        first, *others = _ngram_buckets(previous, word, len(log_ratios))
        return sum((F.get(table, bucket) for bucket in others), F.get(table, first))

    total = F.aggregate(
        F.transform(words, of_word), F.lit(0.0), lambda so_far, x: so_far + x
    )
    return total / NGRAMS_PER_WORD / F.greatest(F.size(words), F.lit(1))


def _count_duplicate_lines(text: Column) -> Column:
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Windows are compared as text, but only in documents where two of their hashes agree."""
    window_count = F.size(words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(1), window_count)

    def window_at(start: Column) -> Column:
        content = F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return F.struct(content.alias("content"), start.alias("start"))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            before = F.get(ordered, at - 1)
            after = F.get(ordered, at + 1)
            return window["content"].isin(before["content"], after["content"])

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        gains = F.transform(
            found,
            lambda start, at: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(found, at - 1)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    def hash_windows(hashes: Column) -> Column:
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(hashes, start, REPEAT_WINDOW))
        )

    window_hashes = let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)
    return (
        F.when(window_count < 2, 0)
        .when(F.size(F.array_distinct(window_hashes)) == window_count, 0)
        .otherwise(
            let(
                let(F.sort_array(F.transform(starts, window_at)), repeated_starts),
                covered,
            )
        )
    )
