"""Queries that read, store and profile the documents of a corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.operators import documents
from quillmeter.plans.word_count import load_corpus
from quillmeter.queries import sql
from quillmeter.scratch import create_scratch_database, new_scratch_path
from quillmeter.sources.catalog import append_to_table
from quillmeter.sources.tables import load_book_lines, load_table
from quillmeter.sources.text import read_corpus, write_named_files


def _write_delivered_files(spark: SparkSession, data_dir: str) -> str:
    """Write the uploads as text files, one subfolder per `drop_id`, and return the root folder."""
    folder = new_scratch_path(spark, "deliveries")
    uploads = load_table(spark, data_dir, "file_drops").dropna(subset=["content"])
    files = uploads.select(
        F.concat_ws("/", "drop_id", "file_path").alias("file_path"),
        F.lit(0).alias("piece_no"),
        F.col("content").alias("text"),
    )
    write_named_files(files.dropDuplicates(["file_path"]), folder)
    return folder


READ_TEXT_FOLDER_SQL = rf"""
WITH files AS (
    SELECT {sql.DOCUMENT} AS document,
           string_split_regex(regexp_replace(content, '^\x{{FEFF}}', ''), '\r\n|\r|\n') AS pieces
    FROM (SELECT DISTINCT * FROM file_drops)
    WHERE content IS NOT NULL AND left(document, 1) NOT IN ('_', '.'))
SELECT document, unnest(CASE WHEN pieces[-1] = '' THEN pieces[:-2] ELSE pieces END) AS line
FROM files"""


def read_text_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded files as one row per line, tagged with the file name."""
    return read_corpus(spark, _write_delivered_files(spark, data_dir))


APPEND_CORPUS_SQL = f"""
SELECT document, count(*) AS line_count, coalesce(sum(length(line)), 0)::BIGINT AS char_count
FROM (SELECT {sql.DOCUMENT} AS document, line_text AS line FROM book_lines
      UNION ALL ({READ_TEXT_FOLDER_SQL}))
GROUP BY document"""


def append_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the books and then the uploads into one managed table, and return document sizes."""
    table = f"{create_scratch_database(spark, 'corpus')}.lines"
    append_to_table(load_book_lines(spark, data_dir).select("document", "line"), table)
    return documents.compute_document_sizes(
        load_corpus(spark, _write_delivered_files(spark, data_dir), table)
    )


DOCUMENT_PROFILE_SQL = f"""
WITH {sql.CORPUS_CTES},
sizes AS (
    SELECT document, count(DISTINCT [file_path]) AS file_count, count(*) AS line_count
    FROM lines GROUP BY document)
SELECT document, file_count, line_count, coalesce(sum(occurrences), 0)::BIGINT AS word_count,
       count(word) AS distinct_words, count(*) FILTER (occurrences = 1) AS single_words,
       first(word ORDER BY occurrences DESC, word) AS top_word
FROM sizes LEFT JOIN postings USING (document) GROUP BY ALL"""


def document_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, vocabulary statistics and most frequent word."""
    return documents.profile_documents(load_book_lines(spark, data_dir))


DOCUMENT_KEYWORDS_SQL = f"""
WITH {sql.CORPUS_CTES},
scored AS (
    SELECT *, occurrences * ln((SELECT count(DISTINCT document) FROM postings) / document_count)
              AS score
    FROM postings)
SELECT document,
       (row_number() OVER (PARTITION BY document ORDER BY round(score, 9) DESC, word))::INTEGER
           AS place,
       word, occurrences, score
FROM scored QUALIFY place <= 10"""


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top ten keywords by TF-IDF."""
    return documents.extract_keywords(load_book_lines(spark, data_dir))
