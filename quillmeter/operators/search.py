"""Batch evaluation of a table of searches in one pass over an index or a corpus.

Searches have the columns `search_id`, `search_text` and, where applicable, `exclude_text`. They
are equi-joined to the corpus on the word. Spark broadcasts them if their measured size allows,
and otherwise uses a shuffle join, splitting the skewed partitions of common words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmeter.functions.words import explode_words, tokenize
from quillmeter.operators.ranking import rounded_score_desc, top_k_per_group
from quillmeter.operators.skew import join_group_aggregates, materialize_for_join
from quillmeter.scratch import materialize


def get_search_vocabulary(searches: DataFrame) -> DataFrame:
    """Return each distinct `word` across all searches."""
    return searches.select(explode_words("search_text")).distinct()


def extract_search_terms(
    searches: DataFrame, text_col: str = "search_text"
) -> DataFrame:
    """Return one row per search and distinct `word`, with the search's `term_count`."""
    terms = F.array_distinct(tokenize(text_col))
    return searches.select(
        "search_id",
        F.array_size(terms).alias("term_count"),
        F.explode(terms).alias("word"),
    )


def match_all_words(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """Find documents containing all of a search's required words and none of its excluded ones.

    `postings` has rows of `word` and `document`, from either a stored index or raw occurrences.
    """
    # Excluded words are marked by a null term_count.
    terms = extract_search_terms(searches).unionByName(
        extract_search_terms(searches, "exclude_text").drop("term_count"),
        allowMissingColumns=True,
    )
    hits = (
        postings.select("word", "document").join(terms, "word", "left_semi").distinct()
    )
    required_hits = F.count("term_count")
    is_match = (required_hits == F.max("term_count")) & (required_hits == F.count("*"))
    return (
        hits.join(terms, "word")
        .groupBy("search_id", "document")
        .agg(is_match.alias("is_match"))
        .filter("is_match")
        .drop("is_match")
    )


def match_phrases(positions: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the `match_count` and `first_line_no` of exact phrase matches per search and file.

    Occurrences of phrase terms are grouped by their implied phrase start position, and a group
    containing every term is a match. `positions` is the output of `extract_word_positions`.
    """
    offset = F.col("offset")
    terms = (
        searches.select("search_id", tokenize("search_text").alias("phrase"))
        .select("*", F.posexplode("phrase").alias("offset", "word"))
        .select(
            "search_id",
            "word",
            "offset",
            F.array_size("phrase").alias("phrase_length"),
            F.get("phrase", offset - 1).alias("previous_term"),
            F.get("phrase", offset + 1).alias("next_term"),
        )
    )
    # Checking adjacent words filters out most occurrences of common words before the shuffle.
    neighbour_mismatch = (F.col("previous_word") != F.col("previous_term")) | (
        F.col("next_word") != F.col("next_term")
    )
    # Single-word phrases match at every occurrence, so a null start lets them aggregate map-side.
    phrase_start = F.when(F.col("phrase_length") > 1, F.col("word_no") - offset)
    matches = (
        positions.join(terms, "word")
        .filter(~F.coalesce(neighbour_mismatch, F.lit(False)))
        .groupBy("search_id", "file_path", "phrase_length", phrase_start)
        .agg(
            F.floor(F.count("*") / F.col("phrase_length")).alias("matches"),
            F.min("line_no").alias("line_no"),
        )
        .filter(F.col("matches") > 0)
    )
    return matches.groupBy("search_id", "file_path").agg(
        F.sum("matches").alias("match_count"), F.min("line_no").alias("first_line_no")
    )


def rank_documents(
    postings: DataFrame,
    doc_lengths: DataFrame,
    searches: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the top `k` documents by BM25 `score` for each search.

    `postings` holds the stored postings of the search words: one row of `occurrences` per `word`
    and `document`. `doc_lengths` has the `length` of every `document` with at least one word.
    """
    num_docs, avg_length = doc_lengths.agg(F.count("length"), F.avg("length")).first()
    doc_frequencies = postings.groupBy("word").agg(F.count("*").alias("document_count"))
    idf = F.log((num_docs + 1) / (F.col("document_count") + 0.5))
    length_norm = k1 * (1 - b + b * F.col("length") / avg_length)
    term_score = (
        idf * (k1 + 1) * F.col("occurrences") / (F.col("occurrences") + length_norm)
    )
    scores = (
        join_group_aggregates(postings, doc_frequencies, "word", "document_count")
        .join(doc_lengths, "document")
        .join(extract_search_terms(searches), "word")
        .groupBy("search_id", "document")
        .agg(F.sum(term_score).alias("score"))
    )
    return top_k_per_group(
        scores, ["search_id"], [rounded_score_desc("score"), "document"], k
    ).select("search_id", "place", "document", "score")


def with_best_matching_line(
    hits: DataFrame, line_postings: DataFrame, searches: DataFrame
) -> DataFrame:
    """Add the location of the best matching line to each hit (a search and `document` pair).

    The best line has the most distinct search words, `matched_words`. Ties are broken by
    `file_path` (nulls last), then `line_no`. `matching_lines` counts lines with any search word.
    `line_postings` has one row per line and `word`.
    """
    hit_terms = materialize_for_join(
        hits.join(extract_search_terms(searches), "search_id"), "wanted_words"
    )
    line_matches = (
        line_postings.join(hit_terms, ["word", "document"])
        .groupBy(*hits.columns, "file_path", "line_no")
        .agg(F.count("*").cast("int").alias("matched_words"))
    )
    output_cols = "matched_words", "file_path", "line_no"
    best_line = F.min(
        F.struct(-F.col("matched_words"), F.isnull("file_path"), *output_cols)
    )
    return (
        line_matches.groupBy(*hits.columns)
        .agg(F.count("*").alias("matching_lines"), best_line.alias("best"))
        .select(
            *hits.columns, "matching_lines", *[f"best.{name}" for name in output_cols]
        )
    )


def _extract_segment(
    word_col: str,
    length: Column,
    index: Column,
    num_segments: int,
    shift: Column | int = 0,
) -> Column:
    """Extract segment `index` of `word_col`, using a `length`-character word's bounds plus `shift`."""
    start, end = (
        F.floor(length * bound / num_segments).cast("int")
        for bound in (index, index + 1)
    )
    return F.col(word_col).substr(F.greatest(start + shift, F.lit(0)) + 1, end - start)


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def suggest_spellings(
    word_counts: DataFrame, searches: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest known word within `max_edits` for each search word not in `word_counts`.

    When a candidate is split into `max_edits` + 1 segments, at least one appears unchanged in the
    search word at nearly the same offset. An equi-join on segments therefore finds every
    candidate. Candidates are ranked by lowest edit distance, then highest total.
    """
    num_segments = max_edits + 1
    length, index = F.col("length"), F.col("part")
    vocabulary = materialize(word_counts, "vocabulary")
    unknown_words = get_search_vocabulary(searches).join(
        vocabulary, "word", "left_anti"
    )
    segments = (
        vocabulary.select(F.col("word").alias("suggestion"), "total")
        .withColumn("length", F.length("suggestion"))
        .withColumn("part", _explode_range(0, max_edits))
        .withColumn(
            "segment", _extract_segment("suggestion", length, index, num_segments)
        )
    )
    probes = (
        unknown_words.withColumn(
            "length",
            _explode_range(F.length("word") - max_edits, F.length("word") + max_edits),
        )
        .withColumn("part", _explode_range(0, max_edits))
        .withColumn("shift", _explode_range(-max_edits, max_edits))
        .withColumn(
            "segment",
            _extract_segment("word", length, index, num_segments, F.col("shift")),
        )
        .drop("shift")
        .distinct()
    )
    candidates = (
        segments.join(probes, ["length", "part", "segment"])
        .withColumn("edits", F.levenshtein("word", "suggestion", max_edits))
        .filter(F.col("edits") >= 0)
    )
    closest = top_k_per_group(
        candidates, ["word"], ["edits", F.desc("total"), "suggestion"], 1
    )
    return unknown_words.join(closest, "word", "left").select(
        "word", "suggestion", "edits", "total"
    )
