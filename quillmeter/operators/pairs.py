"""Merge the `key<TAB>value` output lines of earlier runs, in any order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmeter.operators.index import build_posting_lists

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def _strip_whitespace(text: Column | str) -> Column:
    # The lookbehind tries each whitespace run only once, so long inner runs take linear time.
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def split_pairs(lines: DataFrame) -> DataFrame:
    """Strip each `line` and split it at the first tab into `word` and `value`.

    Lines with no tab after stripping are skipped.
    """
    parts = F.split(_strip_whitespace("line"), "\t", 2)
    pair = F.struct(F.get(parts, 0).alias("word"), F.get(parts, 1).alias("value"))
    return lines.select(F.inline(F.array(pair))).filter(F.col("value").isNotNull())


def merge_counts(lines: DataFrame) -> DataFrame:
    """Sum `word<TAB>integer` lines into a `total` per `word`, skipping malformed lines.

    The job fails if a final total overflows 64 bits. Intermediate sums may exceed that limit.
    """
    digits = F.regexp_extract("value", rf"\A{_WHITESPACE_PATTERN}*+([+-]?[0-9]+)\z", 1)
    sums = (
        split_pairs(lines)
        .groupBy("word")
        .agg(F.sum(digits.try_cast("long").cast("decimal(28, 0)")).alias("sum"))
        .filter(F.col("sum").isNotNull())
    )
    overflow_error = F.raise_error(
        F.format_string("the total of '%s' exceeds 64 bits", "word")
    )
    return sums.select(
        "word", F.coalesce(F.col("sum").try_cast("long"), overflow_error).alias("total")
    )


def merged_postings(lines: DataFrame) -> DataFrame:
    """Merge `word<TAB>document` lines into the sorted distinct `documents` of each `word`."""
    return build_posting_lists(
        split_pairs(lines).withColumnRenamed("value", "document")
    )
