"""Word count queries, including end-to-end jobs and vocabulary statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.operators import counts
from quillmeter.plans import word_count
from quillmeter.plans.corpus_refresh import StoredWordCounts
from quillmeter.queries import sql
from quillmeter.scratch import create_scratch_database, new_scratch_path
from quillmeter.sources.tables import (
    load_book_lines,
    load_table,
    repartition_small_scan,
)


def _totals_sql(tokenizer: str) -> str:
    return f"""
SELECT word, count(*) AS total
FROM (SELECT unnest({sql.tokenize("line_text", tokenizer)}) AS word FROM book_lines) GROUP BY word"""


def _write_book_text(spark: SparkSession, data_dir: str) -> str:
    """Write book lines as text files and return the directory. File layout doesn't affect counts."""
    output_dir = new_scratch_path(spark, "book_text")
    load_book_lines(spark, data_dir).select("line").write.text(output_dir)
    return output_dir


WORD_COUNT_FOLDED_SQL = _totals_sql("folded")


def word_count_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accent-folded words directly from `book_lines`, sorted by descending frequency."""
    totals_df = counts.word_counts(load_book_lines(spark, data_dir))
    return totals_df.orderBy(counts.frequency_sort_order())


WORD_COUNT_FOLDED_JOB_SQL = WORD_COUNT_FOLDED_SQL


def word_count_folded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accent-folded words in text files, write three sorted files, and read the export."""
    output_dir = new_scratch_path(spark, "word_count")
    source_path = _write_book_text(spark, data_dir)
    word_count.count_into_files(
        spark, source_path, f"{output_dir}/result", f"{output_dir}/export"
    )
    return word_count.read_counts(spark, f"{output_dir}/export")


WORD_COUNT_LETTERS_JOB_SQL = _totals_sql("letters_cased")


def word_count_letters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alphabetic tokens in an external table, write a result table, and read its export."""
    database = create_scratch_database(spark, "word_count")
    export_path = new_scratch_path(spark, "export")
    word_count.count_into_table(
        spark,
        _write_book_text(spark, data_dir),
        f"{database}.lines",
        f"{database}.word_counts",
        export_path,
    )
    return word_count.read_counts(spark, export_path)


WORD_COUNT_ALNUM_JOB_SQL = _totals_sql("alnum")


def word_count_alnum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load text files into a new managed table and count its ASCII alphanumeric tokens."""
    table_name = f"{create_scratch_database(spark, 'word_count')}.lines"
    return word_count.load_and_count(
        spark, _write_book_text(spark, data_dir), table_name
    )


TOKENIZE_CORPUS_SQL = "SELECT file_path, line_no, {} FROM book_lines".format(
    ", ".join(
        f"coalesce(array_to_string({sql.tokenize('line_text', name)}, ' '), '') AS {name}"
        for name in sql.TOKENIZERS
    )
)


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every line with each of the four tokenizers."""
    return counts.tokenize_lines(load_book_lines(spark, data_dir).drop("document"))


TOKENIZER_COMPARISON_SQL = f"""
SELECT word, coalesce(f.total, 0) AS folded_total, coalesce(c.total, 0) AS letters_cased_total,
       coalesce(l.total, 0) AS letters_total, coalesce(a.total, 0) AS alnum_total,
       folded_total = letters_cased_total AND folded_total = letters_total
           AND folded_total = alnum_total AS agree
FROM ({_totals_sql("folded")}) f
FULL JOIN ({_totals_sql("letters_cased")}) c USING (word)
FULL JOIN ({_totals_sql("letters")}) l USING (word)
FULL JOIN ({_totals_sql("alnum")}) a USING (word)"""


def tokenizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word counts across the four tokenizers to explain differences between jobs."""
    return counts.compare_tokenizers(load_book_lines(spark, data_dir))


MERGE_COUNTS_SQL = f"""
WITH lines AS (SELECT {sql.strip_whitespace("pair_text")} AS line FROM count_pairs),
pairs AS (
    SELECT instr(line, chr(9)) AS tab, line[:tab - 1] AS word,
           {sql.strip_whitespace("line[tab + 1:]")} AS value
    FROM lines WHERE tab > 0)
SELECT word, sum(try_cast(value AS BIGINT))::BIGINT AS total
FROM pairs WHERE regexp_full_match(value, '[+-]?[0-9]+')
GROUP BY word HAVING total IS NOT NULL"""


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the partial word counts from other runs and write the merged result."""
    lines_df = load_table(spark, data_dir, "count_pairs").select(
        F.col("pair_text").alias("line")
    )
    return word_count.merge_into_files(lines_df, new_scratch_path(spark, "merged"))


WORD_COUNT_REFRESH_SQL = f"""
WITH {sql.CORPUS_CTES}, {sql.LATEST_DROPS_CTES},
current AS (
    SELECT word FROM tokens ANTI JOIN latest_drops USING (file_path)
    UNION ALL SELECT unnest({sql.tokenize("content")}) FROM latest_drops)
SELECT word, count(*) AS total, coalesce(any_value(counts.total), 0) AS previous_total
FROM current LEFT JOIN counts USING (word) GROUP BY word"""


def word_count_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build word counts, apply file drops incrementally, and return current and previous totals."""
    store = StoredWordCounts(spark, new_scratch_path(spark, "word_totals"))
    store.build(load_book_lines(spark, data_dir))
    previous_df = store.totals().withColumnRenamed("total", "previous_total")
    store.apply(load_table(spark, data_dir, "file_drops"))
    return store.totals().join(previous_df, "word", "left").fillna(0)


WORD_RANK_SHARE_SQL = f"""
WITH {sql.CORPUS_CTES}
SELECT word, total, row_number() OVER ranking AS place,
       100 * total / sum(total) OVER () AS percentage,
       100 * sum(total) OVER ranking / sum(total) OVER () AS running_percentage
FROM counts WINDOW ranking AS (ORDER BY total DESC, word)"""


def word_rank_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by frequency, with their individual and cumulative percentage of all tokens."""
    return counts.rank_vocabulary(counts.word_counts(load_book_lines(spark, data_dir)))


TOP_WORDS_BY_LANGUAGE_SQL = f"""
SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word))::INTEGER AS place,
       word, count(*) AS total, count(DISTINCT doc_id) AS document_count
FROM (SELECT doc_id, lang, unnest({sql.tokenize("text")}) AS word FROM documents)
GROUP BY lang, word QUALIFY place <= 100"""


def top_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words per language in the `documents` table."""
    documents_df = repartition_small_scan(
        load_table(spark, data_dir, "documents"), "doc_id"
    )
    return counts.get_top_words_per_group(documents_df, "text", "lang", 100)


WORD_COLLOCATIONS_SQL = f"""
WITH {sql.CORPUS_CTES},
pairs AS (
    SELECT first_word, second_word, count(*) AS total
    FROM (SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word FROM lines)
    GROUP BY ALL)
SELECT *, ln(total * sum(total) OVER () / (
    sum(total) OVER (PARTITION BY first_word) * sum(total) OVER (PARTITION BY second_word))) AS pmi
FROM pairs QUALIFY total >= 5"""


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score frequent bigrams by pointwise mutual information (PMI)."""
    return counts.find_collocations(load_book_lines(spark, data_dir))
