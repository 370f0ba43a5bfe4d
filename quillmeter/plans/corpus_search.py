"""Search result pages from a stored index: top-ranked documents, each with a matching snippet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.functions.words import tokenize
from quillmeter.operators.search import with_best_matching_line, get_search_vocabulary
from quillmeter.operators.skew import materialize_for_join
from quillmeter.plans.search_index import SearchIndex, filter_by_keys
from quillmeter.scratch import temporarily
from quillmeter.session import bounded_task_config
from quillmeter.sources.catalog import replace_table
from quillmeter.sources.files import exists, require_safe_to_overwrite

_LINE_KEYS = ("document", "file_path", "line_no")
_SCHEMAS = {
    "lines": "document string, file_path string, line_no long, line string",
    "line_postings": "word string, document string, file_path string, line_no long, "
    "occurrences long",
    "state": "is_complete boolean",
}


@dataclass(frozen=True)
class CorpusSearch:
    """A `SearchIndex` in `folder`, stored alongside the corpus lines and line-level postings.

    Postings are sorted by word and lines by document, so a search can skip irrelevant data and
    never reads the source corpus.
    """

    spark: SparkSession
    folder: str

    def build(self, corpus: DataFrame) -> None:
        """Rebuild the index from all words in `corpus`, tokenizing it only once.

        The corpus must have one `document` and `line` per (`file_path`, `line_no`). The index is
        marked incomplete until the last write finishes, so an interrupted build must be rerun.
        """
        self._record(is_complete=False)
        tokenized = corpus.select(*_LINE_KEYS, "line", tokenize("line").alias("words"))
        with temporarily(tokenized, "tokenized_lines") as lines:
            line_count, word_count = lines.agg(
                F.count("*"), F.sum(F.array_size("words"))
            ).first()
            with bounded_task_config(self.spark, max(line_count, word_count or 0)):
                self._index(lines)
        self._record(is_complete=True)

    def pages(self, searches: DataFrame, k: int = 10) -> DataFrame:
        """Return the top `k` documents per search by BM25, with their best line as `snippet`."""
        if not self._is_complete():
            raise ValueError(f"{self.folder} holds no complete index; build it first")
        postings = filter_by_keys(
            self._read("line_postings"), get_search_vocabulary(searches)
        )
        hits = with_best_matching_line(
            self._documents.rank(searches, k), postings, searches
        )
        hits = materialize_for_join(hits, "best_lines")
        lines = filter_by_keys(self._read("lines"), hits.select("document"))
        join_cond = [
            F.col(f"hit.{key}").eqNullSafe(F.col(f"text.{key}")) for key in _LINE_KEYS
        ]
        hits_with_text = lines.alias("text").join(hits.alias("hit"), join_cond)
        return hits_with_text.select("hit.*", F.col("line").alias("snippet"))

    def store_pages(self, searches: DataFrame, table: str, k: int = 10) -> DataFrame:
        """Overwrite `table` with the result pages for `searches` and return it."""
        return replace_table(
            self.pages(searches, k).hint("rebalance"), table, "parquet"
        )

    @property
    def _documents(self) -> SearchIndex:
        return SearchIndex(self.spark, self.folder)

    def _index(self, lines: DataFrame) -> None:
        self._write(lines.drop("words").orderBy(*_LINE_KEYS), "lines")
        # One shuffle serves both aggregation and sort. The line keys reduce skew from common words.
        postings = (
            lines.select(F.explode("words").alias("word"), *_LINE_KEYS)
            .repartitionByRange("word", *_LINE_KEYS)
            .groupBy("word", *_LINE_KEYS)
            .agg(F.count("*").alias("occurrences"))
        )
        self._write(postings.sortWithinPartitions("word", *_LINE_KEYS), "line_postings")
        by_document = self._read("line_postings").groupBy("word", "document")
        self._documents.publish(
            by_document.agg(F.sum("occurrences").alias("occurrences"))
        )

    def _is_complete(self) -> bool:
        has_state = exists(self.spark, f"{self.folder}/state")
        return has_state and not self._read("state").filter("is_complete").isEmpty()

    def _record(self, is_complete: bool) -> None:
        self._write(self.spark.sql("SELECT ? AS is_complete", [is_complete]), "state")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[table]).parquet(f"{self.folder}/{table}")

    def _write(self, df: DataFrame, table: str) -> None:
        df.write.parquet(
            require_safe_to_overwrite(self.spark, f"{self.folder}/{table}"),
            mode="overwrite",
        )
