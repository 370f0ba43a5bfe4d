"""Queries that run the saved searches."""

from pyspark.sql import DataFrame, SparkSession

from quillmeter.operators import search
from quillmeter.operators.counts import word_counts
from quillmeter.operators.index import build_postings, extract_word_positions
from quillmeter.plans.corpus_search import CorpusSearch
from quillmeter.plans.search_index import SearchIndex
from quillmeter.queries import sql
from quillmeter.scratch import create_scratch_database, new_scratch_path
from quillmeter.sources.tables import load_book_lines, load_table


def _build_search_index(spark: SparkSession, data_dir: str) -> SearchIndex:
    index = SearchIndex(spark, new_scratch_path(spark, "search_index"))
    index.publish(build_postings(load_book_lines(spark, data_dir)))
    return index


_TERMS = f"""
terms AS (
    SELECT DISTINCT search_id, unnest({sql.tokenize("search_text")}) AS word FROM saved_searches)"""

SEARCH_ALL_WORDS_SQL = f"""
WITH {sql.CORPUS_CTES}, {_TERMS},
excluded AS (SELECT search_id, unnest({sql.tokenize("exclude_text")}) AS word FROM saved_searches)
SELECT search_id, document
FROM (SELECT *, count(*) OVER (PARTITION BY search_id) AS wanted FROM terms)
JOIN postings USING (word)
GROUP BY search_id, document, wanted HAVING count(*) = wanted
EXCEPT SELECT search_id, document FROM excluded JOIN postings USING (word)"""


def search_all_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that contain all of a search's required terms and no excluded term."""
    searches = load_table(spark, data_dir, "saved_searches")
    return _build_search_index(spark, data_dir).match_all_words(searches)


SEARCH_PHRASE_SQL = f"""
WITH {sql.CORPUS_CTES},
phrases AS (SELECT search_id, {sql.tokenize("search_text")} AS phrase FROM saved_searches),
terms AS (
    SELECT search_id, len(phrase) AS size, unnest(phrase) AS word,
           generate_subscripts(phrase, 1) AS term_no
    FROM phrases),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no, position) AS word_no
    FROM tokens),
matches AS (
    SELECT search_id, file_path, min(line_no) AS line_no
    FROM numbered JOIN terms USING (word)
    GROUP BY search_id, file_path, size, word_no - term_no HAVING count(*) = size)
SELECT search_id, file_path, count(*) AS match_count, min(line_no) AS first_line_no
FROM matches GROUP BY ALL"""


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files that contain a search's exact phrase, ignoring punctuation and line breaks."""
    positions = extract_word_positions(load_book_lines(spark, data_dir))
    return search.match_phrases(
        positions, load_table(spark, data_dir, "saved_searches")
    )


SEARCH_RANKED_SQL = f"""
WITH {sql.CORPUS_CTES}, {_TERMS},
lengths AS (
    SELECT document, sum(occurrences) / avg(sum(occurrences)) OVER () AS relative_length,
           count(*) OVER () AS documents
    FROM postings GROUP BY document),
scores AS (
    SELECT search_id, document,
           sum(ln((documents + 1) / (document_count + 0.5))
               * 2.2 * occurrences / (occurrences + 0.3 + 0.9 * relative_length)) AS score
    FROM terms JOIN postings USING (word) JOIN lengths USING (document) GROUP BY ALL)
SELECT search_id,
       (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, document))::INTEGER
           AS place,
       document, score
FROM scores QUALIFY place <= 10"""


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each search by BM25."""
    return _build_search_index(spark, data_dir).rank(
        load_table(spark, data_dir, "saved_searches")
    )


CORPUS_SEARCH_JOB_SQL = f"""
WITH {sql.CORPUS_CTES}, {_TERMS},
hits AS ({SEARCH_RANKED_SQL}),
matching AS (
    SELECT search_id, place, document, score, file_path, line_no,
           count(DISTINCT word)::INTEGER AS matched_words
    FROM hits JOIN terms USING (search_id) JOIN tokens USING (word, document) GROUP BY ALL)
SELECT search_id, place, document, score,
       count(*) OVER (PARTITION BY search_id, place) AS matching_lines,
       matched_words, m.file_path, m.line_no, line_text AS snippet
FROM matching m
JOIN book_lines b ON m.file_path IS NOT DISTINCT FROM b.file_path AND m.line_no = b.line_no
QUALIFY row_number() OVER (
    PARTITION BY search_id, place
    ORDER BY matched_words DESC, m.file_path NULLS LAST, m.line_no) = 1"""


def corpus_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a search index, then store each search's top ten documents with a snippet of each."""
    index = CorpusSearch(spark, new_scratch_path(spark, "corpus_search"))
    index.build(load_book_lines(spark, data_dir))
    table = f"{create_scratch_database(spark, 'search')}.result_pages"
    return index.store_pages(load_table(spark, data_dir, "saved_searches"), table)


# DuckDB's edit distance counts bytes, so first replace ñ with a single byte found in no word.
SEARCH_SPELLING_SUGGESTIONS_SQL = f"""
WITH {sql.CORPUS_CTES}, {_TERMS},
unknown AS (SELECT word FROM terms EXCEPT SELECT word FROM counts)
SELECT u.word, c.word AS suggestion,
       levenshtein(replace(u.word, 'ñ', '~'), replace(c.word, 'ñ', '~'))::INTEGER AS edits, c.total
FROM unknown u
LEFT JOIN counts c ON levenshtein(replace(u.word, 'ñ', '~'), replace(c.word, 'ñ', '~')) <= 2
QUALIFY row_number() OVER (PARTITION BY u.word ORDER BY edits, c.total DESC, c.word) = 1"""


def search_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each out-of-vocabulary search term, which is most likely a typo."""
    counts = word_counts(load_book_lines(spark, data_dir))
    return search.suggest_spellings(
        counts, load_table(spark, data_dir, "saved_searches")
    )
