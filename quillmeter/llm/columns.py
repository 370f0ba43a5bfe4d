"""Column expressions and joins shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmeter.operators.skew import join_group_aggregates


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_digest() -> Column:
    """Return `text_key`, a SHA-256 digest used as a compact shuffle key for identical texts."""
    return F.unhex(F.sha2(sanitized_text(), 256)).alias("text_key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how `body` references it.

    Without this binding, an expression inside a lambda is re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def join_text_results(
    docs: DataFrame, results: DataFrame, *passthrough_cols: Column
) -> DataFrame:
    """Select `passthrough_cols` from `docs` and left join `results` on `text_key`.

    The join key is the text digest, so null or duplicate ids cannot cause incorrect matches.
    """
    keyed_docs = docs.select(*passthrough_cols, text_digest())
    return join_group_aggregates(keyed_docs, results, "text_key").drop("text_key")
