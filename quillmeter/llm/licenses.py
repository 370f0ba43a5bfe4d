"""Detect license notices in documents using diagonal voting.

Word trigrams are hashed and joined to an index of template trigram positions. Each hit votes for
a diagonal: its text position minus its template position. An exact copy of a template votes for a
single diagonal, while an inserted or deleted word shifts later hits to an adjacent one, so nearby
diagonals are merged. Each candidate span is then verified by aligning its hits in order.

Only hits are shuffled, and hits from identical texts are deduplicated first.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quillmeter.llm.columns import text_digest, sanitized_text, join_text_results
from quillmeter.llm.license_templates import TEMPLATES
from quillmeter.operators.skew import broadcast_if_small
from quillmeter.session import add_package_to_worker_path

NGRAM_SIZE = 3
MAX_DRIFT = 8
MIN_SCORE = 0.8

# Matches runs of digits, ASCII letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ALIGNMENT_TYPE = pa.struct(
    {"start_word": pa.int64(), "end_word": pa.int64(), "matched": pa.int64()}
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_score: float = MIN_SCORE,
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words` and license `notices` sorted by start position.

    `templates` holds (label, text) pairs. Each notice has a zero-based `start_word`, an exclusive
    `end_word`, the `template` index, its `label`, and a `score`: the fraction of template words
    matched in order. Notices from different templates may overlap. Matching ignores ASCII
    punctuation and ASCII case. Null text is treated as empty.

    Long texts are not truncated, and notices with equal spans are sorted by template. There is one
    output row per input row, including duplicates and rows with null ids. Other columns are
    ignored, and empty input yields an empty result.
    """
    add_package_to_worker_path(docs.sparkSession)
    hits = _find_ngram_matches(
        docs,
        [(label, _tokenize_template(text)) for label, text in templates],
        ngram_size,
    )
    notice = F.struct("start_word", "end_word", "template", "label", "score")
    notices = (
        _verify_alignments(_merge_diagonals(_group_by_diagonal(hits)), min_score)
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    )
    n_words = (
        F.regexp_count(sanitized_text(), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("n_words")
    )
    results = join_text_results(docs, notices, F.col("doc_id"), n_words)
    return results.withColumn("notices", F.coalesce("notices", F.array()))


def _tokenize_template(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.translate(_ASCII_LOWER))


def _find_ngram_matches(
    docs: DataFrame, templates: list[tuple[str, list[str]]], ngram_size: int
) -> DataFrame:
    """Find template n-grams in each text. A template shorter than `ngram_size` is one n-gram."""
    if not templates or not all(words for _, words in templates):
        raise ValueError("there must be a template, and each needs a word")
    widths = sorted({min(ngram_size, len(words)) for _, words in templates})
    word_cols = [f"word_{offset}" for offset in range(widths[-1])]
    shifted = [
        F.slice("words", offset + 1, F.size("words")) for offset in range(widths[-1])
    ]
    # Hash with Unicode lowercasing for speed. Hits are then verified with ASCII-only lowercasing.
    hashes = [F.xxhash64(*map(F.lower, word_cols[:width])) for width in widths]
    ngrams = (
        docs.select(
            text_digest(),
            F.regexp_extract_all(sanitized_text(), F.lit(_WORD_PATTERN), 0).alias(
                "words"
            ),
        )
        .select(
            "text_key", F.posexplode(F.arrays_zip(*shifted)).alias("word_no", "run")
        )
        .select("text_key", "word_no", "run.*")
        .toDF("text_key", "word_no", *word_cols)
        .select("*", F.stack(F.lit(len(hashes)), *hashes).alias("hash"))
    )
    ngram = F.array_join(F.slice(F.array(*word_cols), 1, F.col("width")), " ")
    is_match = F.translate(
        ngram, string.ascii_uppercase, string.ascii_lowercase
    ) == F.col("gram")
    return ngrams.join(
        _build_template_index(docs.sparkSession, templates, ngram_size), "hash"
    ).where(is_match)


def _build_template_index(
    spark: SparkSession, templates: list[tuple[str, list[str]]], ngram_size: int
) -> DataFrame:
    entries = [
        {
            "template": template_idx,
            "label": label,
            "size": len(words),
            "width": min(ngram_size, len(words)),
            "place": position,
            "gram": " ".join(words[position : position + ngram_size]),
        }
        for template_idx, (label, words) in enumerate(templates)
        for position in range(max(len(words) - ngram_size, 0) + 1)
    ]
    index_df = spark.createDataFrame(pa.Table.from_pylist(entries))
    hashed = index_df.withColumn(
        "hash", F.xxhash64(F.transform(F.split("gram", " "), F.lower))
    )
    return broadcast_if_small(hashed, len(entries))


def _group_by_diagonal(hits: DataFrame) -> DataFrame:
    """Collect matched template positions into `places` for each text, template and diagonal."""
    diagonal = (F.col("word_no") - F.col("place")).alias("diagonal")
    return hits.groupBy("text_key", "template", "label", "size", "width", diagonal).agg(
        F.collect_set("place").alias("places")
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands of `hits`. Short templates allow less drift, or none."""
    window = Window.partitionBy("text_key", "template").orderBy("diagonal")
    drift = F.col("diagonal") - F.lag("diagonal").over(window)
    is_new_band = drift > F.least(F.lit(MAX_DRIFT), F.floor(F.col("size") / 5))
    hits = F.transform(
        "places", lambda position: F.array(F.col("diagonal") + position, position)
    )
    return (
        votes.withColumn("is_apart", is_new_band)
        .withColumn("band", F.count_if("is_apart").over(window))
        .groupBy("text_key", "template", "label", "size", "width", "band")
        .agg(F.flatten(F.collect_list(hits)).alias("hits"))
    )


def _verify_alignments(bands: DataFrame, min_score: float) -> DataFrame:
    @F.arrow_udf(from_arrow_type(pa.list_(_ALIGNMENT_TYPE)))
    def align(hits: pa.Array, widths: pa.Array) -> pa.Array:
        alignments = map(align_hits, hits.to_pylist(), widths.to_pylist())
        return pa.array(
            [[alignment] for alignment in alignments], pa.list_(_ALIGNMENT_TYPE)
        )

    return (
        bands.where(F.size("hits") * F.col("width") / F.col("size") >= min_score)
        .select("*", F.inline(align("hits", "width")))
        .withColumn("score", F.col("matched") / F.col("size"))
        .where(F.col("score") >= min_score)
    )


def align_hits(hits: list[list[int]], width: int) -> tuple[int, int, int]:
    """Return the start, end and matched word count of the longest increasing chain of hits.

    Each hit is the text position and template position of an n-gram of `width` words. Both
    positions must increase along a chain.
    """
    tails, chains = [], []
    for text_pos, template_pos in sorted(hits, key=lambda hit: (hit[0], -hit[1])):
        length = bisect_left(tails, template_pos)
        chain = text_pos, text_pos + width, width
        if length:
            start, end, matched = chains[length - 1]
            gain = min(width, text_pos + width - end, template_pos - tails[length - 1])
            chain = start, text_pos + width, matched + gain
        if tails[length : length + 1] != [template_pos]:
            tails[length : length + 1], chains[length : length + 1] = [template_pos], [
                chain
            ]
    return max(chains, key=lambda chain: chain[2])
