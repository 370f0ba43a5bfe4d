"""Word-count jobs, from a folder of text files to published totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.operators.counts import frequency_sort_order, word_counts
from quillmeter.operators.pairs import merge_counts
from quillmeter.plans.steps import JobRun
from quillmeter.scratch import materialize
from quillmeter.sources.catalog import (
    append_to_table,
    replace_table,
    get_table_location,
)
from quillmeter.sources.exports import export_files
from quillmeter.sources.files import require_disjoint_folders
from quillmeter.sources.text import register_corpus_table, read_corpus, write_lines
from quillmeter.sources.tsv import read_tsv

COUNT_SCHEMA = "word string, total long"
DEFAULT_SHARDS = 3


def write_count_shards(
    counts: DataFrame, target: str, shards: int = DEFAULT_SHARDS
) -> None:
    """Overwrite `target` with `word<TAB>total` files, hash-partitioned and each sorted by word."""
    # Partitioning by the word itself could reuse the aggregation's shuffle, which AQE may coalesce.
    sharded = counts.repartition(shards, F.hash("word")).sortWithinPartitions("word")
    write_lines(sharded.select(F.concat_ws("\t", "word", "total")), target)


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `word` and `total` that a word-count job has written or exported."""
    return read_tsv(spark, folder, COUNT_SCHEMA)


def count_into_files(
    spark: SparkSession,
    source: str,
    result: str,
    export: str,
    shards: int = DEFAULT_SHARDS,
    tokenizer: str = "folded",
) -> JobRun:
    """Count the words under `source`, write sorted files to `result`, then export them."""
    require_disjoint_folders(spark, source=source, result=result, export=export)
    run = JobRun("word count")
    with run.step("count"):
        write_count_shards(
            word_counts(read_corpus(spark, source), tokenizer), result, shards
        )
    with run.step("export"):
        export_files(spark, result, export)
    return run


def count_into_table(
    spark: SparkSession,
    source: str,
    lines_table: str,
    result_table: str,
    export: str,
    tokenizer: str = "letters_cased",
) -> JobRun:
    """Count the words in an external table over `source`, write a TSV table, then export it.

    Both the table and the export list the most frequent words first.
    """
    result = get_table_location(spark, result_table)
    require_disjoint_folders(spark, source=source, result=result, export=export)
    run = JobRun("word count")
    with run.step("declare"):
        corpus = register_corpus_table(spark, lines_table, source)
    with run.step("count"):
        counts = word_counts(corpus, tokenizer)
        replace_table(counts.orderBy(frequency_sort_order()), result_table)
    with run.step("export"):
        export_files(spark, result, export)
    return run


def load_corpus(spark: SparkSession, source: str, lines_table: str) -> DataFrame:
    """Append the lines under `source` to a managed table, created if absent, and return the table.

    A managed table has its own data files, so the source document name is stored with each line.
    """
    return append_to_table(read_corpus(spark, source), lines_table)


def load_and_count(
    spark: SparkSession, source: str, lines_table: str, tokenizer: str = "alnum"
) -> DataFrame:
    """Load `source` into a managed table and count all its words, most frequent first."""
    corpus = load_corpus(spark, source, lines_table)
    return word_counts(corpus, tokenizer).orderBy(frequency_sort_order())


def merge_into_files(
    lines: DataFrame, target: str, shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Merge partial counts into sorted files that can be merged again, and return the totals.

    The totals are materialized before the write, so a failed merge leaves `target` unchanged.
    """
    totals = materialize(merge_counts(lines), "merged_counts")
    write_count_shards(totals, target, shards)
    return totals
