"""A search index laid out so that each search reads only the postings for its own terms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.functions.words import explode_words
from quillmeter.operators.search import match_all_words, rank_documents
from quillmeter.sources.files import require_safe_to_overwrite

MAX_PUSHED_KEYS = 2_000

_POSTING_SCHEMA = "word string, document string, occurrences long"
_LENGTH_SCHEMA = "document string, length long"


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a table, stored sorted by the single column of `keys`, to rows matching those keys.

    Small key sets are pushed down to the scan to skip files and pages. Large ones use a semi join.
    """
    (key_col,) = keys.columns
    key_values = [row[key_col] for row in keys.distinct().take(MAX_PUSHED_KEYS + 1)]
    if len(key_values) > MAX_PUSHED_KEYS:
        return df.join(keys, key_col, "left_semi")
    return df.filter(F.col(key_col).isin(key_values))


@dataclass(frozen=True)
class SearchIndex:
    """An index in `folder` that stores postings sorted by word and the length of each document."""

    spark: SparkSession
    folder: str

    def publish(self, postings: DataFrame) -> None:
        """Replace the index with `postings`: one row of `occurrences` per `word` and `document`."""
        # The secondary sort key lets a common word span multiple files.
        self._write(postings.orderBy("word", "document"), "postings")
        stored = self._read("postings", _POSTING_SCHEMA)
        self._write(
            stored.groupBy("document").agg(F.sum("occurrences").alias("length")),
            "lengths",
        )

    def match_all_words(self, searches: DataFrame) -> DataFrame:
        """Return the documents containing all required and no excluded terms of each search."""
        terms = F.concat_ws(" ", "search_text", "exclude_text")
        return match_all_words(
            self._postings_for(searches.select(explode_words(terms))), searches
        )

    def rank(self, searches: DataFrame, k: int = 10) -> DataFrame:
        """Return the top `k` documents per search by BM25."""
        postings = self._postings_for(searches.select(explode_words("search_text")))
        return rank_documents(
            postings, self._read("lengths", _LENGTH_SCHEMA), searches, k
        )

    def _postings_for(self, words: DataFrame) -> DataFrame:
        return filter_by_keys(self._read("postings", _POSTING_SCHEMA), words)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")

    def _write(self, df: DataFrame, table: str) -> None:
        df.write.parquet(
            require_safe_to_overwrite(self.spark, f"{self.folder}/{table}"),
            mode="overwrite",
        )
