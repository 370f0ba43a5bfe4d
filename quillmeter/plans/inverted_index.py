"""Jobs that build and publish an inverted index from a folder of text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.operators.index import (
    build_posting_blocks,
    build_inverted_index,
    format_posting_lists,
    occurrences,
)
from quillmeter.plans.steps import JobRun
from quillmeter.sources.catalog import (
    register_external_table,
    register_view,
    replace_table,
    get_table_location,
)
from quillmeter.sources.exports import export_files
from quillmeter.sources.files import require_disjoint_folders
from quillmeter.sources.text import (
    LINE_SCHEMA,
    register_corpus_table,
    read_corpus,
    write_lines,
)

# Split on the first tab only: words never contain tabs, but document names can.
_INDEX_FIELDS = (
    r"split_part(line, '\t', 1) AS word",
    r"split(line, '\t', 2)[1] AS documents",
)


def format_index_lines(index: DataFrame) -> DataFrame:
    """Each `word` with its `index_line`, such as `sol: ['a.txt', 'b.txt']`. Nothing is escaped."""
    document_names = F.array_join("documents", "', '")
    line = F.concat("word", F.lit(": ['"), document_names, F.lit("']"))
    return index.select("word", line.alias("index_line"))


def write_index_lines(lines: DataFrame, target: str) -> None:
    """Overwrite `target` with index lines, sharded by word and sorted within each file."""
    sharded = lines.repartition("word").sortWithinPartitions("word")
    write_lines(sharded.select("index_line"), target)


def read_index_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_index_lines` as `word` and `index_line` columns."""
    lines = spark.read.text(folder, lineSep="\n")
    return lines.select(
        F.substring_index("value", ":", 1).alias("word"),
        F.col("value").alias("index_line"),
    )


def index_into_files(
    spark: SparkSession,
    source: str,
    result: str,
    export: str,
    tokenizer: str = "folded",
) -> JobRun:
    """Index the files under `source`, write the index lines to `result` and export them."""
    require_disjoint_folders(spark, source=source, result=result, export=export)
    run = JobRun("inverted index")
    with run.step("index"):
        index = build_inverted_index(read_corpus(spark, source), tokenizer)
        write_index_lines(format_index_lines(index), result)
    with run.step("export"):
        export_files(spark, result, export)
    return run


def index_into_table(
    spark: SparkSession,
    source: str,
    lines_table: str,
    result_table: str,
    export: str,
    tokenizer: str = "letters",
) -> JobRun:
    """Index `source` via an external table, write a tab-separated table and export it.

    Both the table and the export are globally sorted by word. Fields are unquoted, so the table is
    a view that splits each line of `<result_table>_lines` on its first tab.
    """
    result = get_table_location(spark, result_table)
    require_disjoint_folders(spark, source=source, result=result, export=export)
    run = JobRun("inverted index")
    with run.step("declare"):
        corpus = register_corpus_table(spark, lines_table, source)
    with run.step("index"):
        index = format_posting_lists(
            build_inverted_index(corpus, tokenizer, ordered=True)
        )
        write_lines(index.select(F.concat_ws("\t", "word", "documents")), result)
        base_table = f"{result_table}_lines"
        register_external_table(
            spark, base_table, result, "text", LINE_SCHEMA, lineSep="\n"
        )
        register_view(
            spark, result_table, f"SELECT {', '.join(_INDEX_FIELDS)} FROM {base_table}"
        )
    with run.step("export"):
        export_files(spark, result, export)
    return run


def read_index_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the export of `index_into_table` as `word` and `documents` columns."""
    return spark.read.text(folder, lineSep="\n").toDF("line").selectExpr(*_INDEX_FIELDS)


def publish_blocks(corpus: DataFrame, table: str, block_size: int = 128) -> DataFrame:
    """Write the posting lists in blocks, sorted to support data skipping by word and pagination."""
    blocks = build_posting_blocks(occurrences(corpus), block_size)
    return replace_table(blocks.orderBy("word", "block_no"), table, "parquet")
