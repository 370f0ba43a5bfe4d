"""Incremental updates to a stored index and word totals from uploads to a text folder.

An upload (file drop) is a row of `drop_id`, `file_path`, `dropped_at` and `content`. It upserts a
whole file, or deletes it if the content is null. Only uploaded files are tokenized, only the
affected buckets of the stored tables are read, and only changed rows are written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.functions.paths import document_name, is_hidden
from quillmeter.operators.index import build_postings
from quillmeter.operators.ranking import top_k_per_group
from quillmeter.operators.skew import broadcast_if_small
from quillmeter.plans.word_count import COUNT_SCHEMA
from quillmeter.scratch import temporarily
from quillmeter.sources.keyed import KeyedTable

FILE_DROP_SCHEMA = (
    "drop_id long, file_path string, dropped_at timestamp_ntz, content string"
)
# Updates read whole buckets, so use roughly one bucket per gigabyte for a large corpus.
BUCKETS = 8


class StoredTotals(KeyedTable):
    """A table of the `total` count per `word` that supports incremental updates."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        super().__init__(spark, folder, COUNT_SCHEMA, ("word",), buckets=buckets)

    def add(self, deltas: DataFrame, version: int) -> None:
        """Write `version` as the previous version plus `deltas`, deleting words that reach zero."""
        with temporarily(deltas.filter(F.col("total") != 0), "growth") as changes:
            prior = self.read(version - 1, changes.select("word"))
            totals = (
                changes.unionByName(prior)
                .groupBy("word")
                .agg(F.sum("total").alias("total"))
            )
            self.merge(totals, version, delete_if=F.col("total") == 0)


class StoredIndex:
    """A versioned store of per-file word counts and the latest file drop for each path.

    The drops table is written last and determines the committed version of the other tables. An
    interrupted run therefore has no visible effect, and the next run overwrites its output.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self._drops = KeyedTable(
            spark,
            f"{folder}/drops",
            "file_path string, dropped_at timestamp_ntz, drop_id long",
            ("file_path",),
            buckets=buckets,
        )
        self._postings = KeyedTable(
            spark,
            f"{folder}/postings",
            "file_path string, word string, occurrences long",
            ("file_path", "word"),
            buckets=buckets,
            changes_by_group=True,
        )

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return self._drops.latest_version()

    def build(self, corpus: DataFrame) -> None:
        """Build the initial index from `file_path` and `line` rows, treated as predating any drop."""
        if self.version() >= 0:
            raise ValueError(
                "the index has been started already; apply drops to change it"
            )
        self._store_first(build_postings(corpus, unit="file_path"))
        self._drops.replace(self._drops.read(), 0)

    def apply(self, drops: DataFrame) -> None:
        """Apply the latest file drop per path, unless it or a newer one was already applied."""
        version = self.version()
        with temporarily(self._unseen(drops, version), "drops") as new_drops:
            if file_count := new_drops.count():
                self._store_changes(
                    self._posting_changes(new_drops, file_count, version), version + 1
                )
                self._drops.merge(new_drops, version + 1)

    def file_postings(self) -> DataFrame:
        """Return the `occurrences` of each `word` per file, with the file's `document` name."""
        postings = self._postings.read(self.version())
        return postings.withColumn("document", document_name("file_path"))

    def document_postings(self) -> DataFrame:
        """Return `occurrences` per `word` and `document`, summed over files with the same name."""
        return (
            self.file_postings()
            .groupBy("word", "document")
            .agg(F.sum("occurrences").alias("occurrences"))
        )

    def _unseen(self, drops: DataFrame, version: int) -> DataFrame:
        visible = drops.filter(~is_hidden(document_name("file_path")))
        latest = top_k_per_group(
            visible, ["file_path"], [F.desc("dropped_at"), F.desc("drop_id")], 1
        )
        sequence_key = F.struct("dropped_at", "drop_id")
        stored_drops = self._drops.read(version, visible.select("file_path"))
        applied = stored_drops.select("file_path", sequence_key.alias("applied"))
        return (
            latest.join(applied, "file_path", "left")
            .filter(F.col("applied").isNull() | (sequence_key > F.col("applied")))
            .select("file_path", "dropped_at", "drop_id", "content")
        )

    def _posting_changes(
        self, new_drops: DataFrame, file_count: int, version: int
    ) -> DataFrame:
        """Return the changed postings with their new (`occurrences`) and old (`before`) counts."""
        paths = broadcast_if_small(new_drops.select("file_path"), file_count)
        existing = self._postings.read(version, paths).withColumnRenamed(
            "occurrences", "before"
        )
        return (
            build_postings(
                new_drops.withColumnRenamed("content", "line"), unit="file_path"
            )
            .unionByName(existing, allowMissingColumns=True)
            .fillna(0)
            .groupBy("file_path", "word")
            .agg(
                F.sum("occurrences").alias("occurrences"),
                F.sum("before").alias("before"),
            )
            .filter(F.col("occurrences") != F.col("before"))
        )

    def _store_first(self, file_postings: DataFrame) -> None:
        self._postings.replace(file_postings, 0, balanced=True)

    def _store_changes(self, changes: DataFrame, version: int) -> None:
        self._postings.merge(changes, version, delete_if=F.col("occurrences") == 0)


class StoredWordCounts(StoredIndex):
    """A stored index that also maintains the total count of each word."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        super().__init__(spark, folder, buckets)
        self._totals = StoredTotals(spark, f"{folder}/totals", buckets)

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return the `total` per `word` at the current version, or the previous one via `as_of`."""
        return self._totals.read(self.version() if as_of is None else as_of)

    def _store_first(self, file_postings: DataFrame) -> None:
        super()._store_first(file_postings)
        totals = (
            self._postings.read(0)
            .groupBy("word")
            .agg(F.sum("occurrences").alias("total"))
        )
        self._totals.replace(totals, 0)

    def _store_changes(self, changes: DataFrame, version: int) -> None:
        with temporarily(changes, "posting_changes") as staged_changes:
            super()._store_changes(staged_changes, version)
            delta = F.sum(F.col("occurrences") - F.col("before")).alias("total")
            self._totals.add(staged_changes.groupBy("word").agg(delta), version)
