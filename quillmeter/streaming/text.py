"""Streaming jobs that maintain word totals and an inverted index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quillmeter.operators.counts import word_counts
from quillmeter.plans.corpus_refresh import BUCKETS, StoredIndex, StoredTotals
from quillmeter.streaming.job import StreamingJob


class LiveWordTotals(StreamingJob):
    """Maintain running word counts over a stream of lines.

    Each micro-batch updates the stored totals of only the words it contains. The query is
    stateless, so the vocabulary never has to fit in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tokenizer: str = "folded",
        buckets: int = BUCKETS,
    ):
        self._totals = StoredTotals(spark, folder, buckets)
        self._tokenizer = tokenizer

    def read(self) -> DataFrame:
        """Return the current `total` for each `word`."""
        return self._totals.read()

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        return lines.writeStream.foreachBatch(self._add)

    def _add(self, lines: DataFrame, batch_id: int) -> None:
        self._totals.add(word_counts(lines, self._tokenizer), batch_id)


class LiveIndex(StreamingJob):
    """Maintain an inverted index from document inserts, updates and deletes in any order.

    The index tracks the latest change for each path, including deletes, so it ignores stale
    changes that arrive late as well as replayed batches.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self._index = StoredIndex(spark, folder, buckets)

    def read(self) -> DataFrame:
        """Return the `occurrences` of each `word` in each current `document`."""
        return self._index.document_postings()

    def _writer(self, changes: DataFrame) -> DataStreamWriter:
        return changes.writeStream.foreachBatch(
            lambda batch_df, _: self._index.apply(batch_df)
        )
