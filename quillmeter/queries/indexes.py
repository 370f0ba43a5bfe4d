"""Queries that build, merge and maintain inverted indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.operators import index
from quillmeter.operators.pairs import merged_postings
from quillmeter.plans import inverted_index
from quillmeter.plans.corpus_refresh import StoredIndex
from quillmeter.queries import sql
from quillmeter.scratch import materialize, create_scratch_database, new_scratch_path
from quillmeter.sources.catalog import replace_table
from quillmeter.sources.tables import load_book_lines, load_table
from quillmeter.sources.text import write_corpus

_LISTS_OF_PAIRS = """
SELECT word, count(*) AS document_count, string_agg(document, ', ' ORDER BY document) AS documents
FROM (SELECT DISTINCT word, document FROM pairs) GROUP BY word"""


def _write_book_files(spark: SparkSession, data_dir: str) -> str:
    """Rebuild the original text files from the book lines, and return their folder."""
    folder = new_scratch_path(spark, "book_files")
    write_corpus(load_book_lines(spark, data_dir), folder)
    return folder


INVERTED_INDEX_FOLDED_JOB_SQL = f"""
WITH {sql.CORPUS_CTES}
SELECT word, word || ': [' || string_agg('''' || document || '''', ', ' ORDER BY document) || ']'
             AS index_line
FROM postings GROUP BY word"""


def inverted_index_folded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index text files by accent-folded word, write the index lines, and read their export."""
    output_dir = new_scratch_path(spark, "index")
    inverted_index.index_into_files(
        spark,
        _write_book_files(spark, data_dir),
        f"{output_dir}/result",
        f"{output_dir}/export",
    )
    return inverted_index.read_index_lines(spark, f"{output_dir}/export")


INVERTED_INDEX_LETTERS_JOB_SQL = f"""
WITH pairs AS (
    SELECT unnest({sql.tokenize("line_text", "letters")}) AS word, {sql.DOCUMENT} AS document
    FROM book_lines)
SELECT word, documents FROM ({_LISTS_OF_PAIRS})"""


def inverted_index_letters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index alphabetic tokens from an external table into a sorted table, and read its export."""
    database = create_scratch_database(spark, "index")
    export = new_scratch_path(spark, "export")
    inverted_index.index_into_table(
        spark,
        _write_book_files(spark, data_dir),
        f"{database}.lines",
        f"{database}.word_index",
        export,
    )
    return inverted_index.read_index_export(spark, export)


MERGE_POSTINGS_SQL = f"""
WITH lines AS (SELECT {sql.strip_whitespace("pair_text")} AS line FROM posting_pairs),
pairs AS (
    SELECT instr(line, chr(9)) AS tab, line[:tab - 1] AS word, line[tab + 1:] AS document
    FROM lines WHERE tab > 0)
{_LISTS_OF_PAIRS}"""


def merge_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the (word, document) pairs from other runs into one posting list per word."""
    lines = load_table(spark, data_dir, "posting_pairs").select(
        F.col("pair_text").alias("line")
    )
    return index.format_posting_lists(merged_postings(lines))


INVERTED_INDEX_REFRESH_SQL = f"""
WITH {sql.CORPUS_CTES}, {sql.LATEST_DROPS_CTES},
pairs AS (
    SELECT word, document FROM tokens ANTI JOIN latest_drops USING (file_path)
    UNION ALL SELECT unnest({sql.tokenize("content")}), {sql.DOCUMENT} FROM latest_drops)
{_LISTS_OF_PAIRS}"""


def inverted_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the index, update it incrementally from the uploads, and return the posting lists."""
    stored_index = StoredIndex(spark, new_scratch_path(spark, "index"))
    stored_index.build(load_book_lines(spark, data_dir))
    stored_index.apply(load_table(spark, data_dir, "file_drops"))
    return index.format_posting_lists(
        index.build_posting_lists(stored_index.file_postings(), per_file=True)
    )


WORD_DOCUMENT_POSTINGS_SQL = f"WITH {sql.CORPUS_CTES} SELECT * FROM postings"


def word_document_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the index as one row per word and document, which keeps the row size bounded."""
    postings = materialize(
        index.build_postings(load_book_lines(spark, data_dir)), "postings"
    )
    table = f"{create_scratch_database(spark, 'index')}.postings"
    return replace_table(index.with_document_count(postings), table, "parquet")


POSTING_BLOCKS_SQL = f"""
WITH {sql.CORPUS_CTES}
SELECT word, ((place + 127) // 128)::INTEGER AS block_no, count(*)::INTEGER AS document_count,
       min(document) AS first_document, max(document) AS last_document,
       string_agg(document, ', ' ORDER BY document) AS documents
FROM (SELECT word, document, row_number() OVER (PARTITION BY word ORDER BY document) AS place
      FROM postings)
GROUP BY ALL"""


def posting_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store posting lists in blocks of 128 documents, for readers that cannot load a full list."""
    table = f"{create_scratch_database(spark, 'index')}.posting_blocks"
    return inverted_index.publish_blocks(load_book_lines(spark, data_dir), table)


POSITIONAL_INDEX_SQL = f"""
WITH {sql.CORPUS_CTES}
SELECT word, file_path, line_no,
       row_number() OVER (PARTITION BY file_path ORDER BY line_no, position) AS word_no
FROM tokens"""


def positional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every word occurrence with its file, line number and token position in the file."""
    positions = index.extract_word_positions(load_book_lines(spark, data_dir))
    table = f"{create_scratch_database(spark, 'index')}.positions"
    return replace_table(positions.drop("previous_word", "next_word"), table, "parquet")


INDEX_PAIR_VOLUME_SQL = f"""
WITH {sql.CORPUS_CTES}
SELECT document, sum(occurrences)::BIGINT AS pair_count,
       sum(occurrences * (strlen(word) + 3))::BIGINT AS count_bytes,
       sum(occurrences * (strlen(word || document) + 2))::BIGINT AS index_bytes,
       count(*) AS distinct_pairs, sum(strlen(word || document) + 2)::BIGINT AS distinct_bytes
FROM postings GROUP BY document"""


def index_pair_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare, per document, the bytes of key-value pairs shuffled by indexing and word count."""
    return index.compute_pair_bytes(
        index.build_postings(load_book_lines(spark, data_dir))
    )
