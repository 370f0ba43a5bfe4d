"""Per-document statistics, TF-IDF keywords and document similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmeter.operators.index import build_postings, with_document_count
from quillmeter.operators.neighbours import find_nearest_neighbours
from quillmeter.operators.ranking import rounded_score_desc, top_k_per_group
from quillmeter.scratch import materialize


def compute_document_sizes(corpus: DataFrame) -> DataFrame:
    """Count the lines in each document and the code points in those lines."""
    return corpus.groupBy("document").agg(
        F.count("*").alias("line_count"),
        F.coalesce(F.sum(F.length("line")), F.lit(0)).alias("char_count"),
    )


def profile_documents(corpus: DataFrame) -> DataFrame:
    """Return each document's file, line and word counts, and its most frequent word."""
    sizes = (
        corpus.groupBy("document", "file_path")
        .count()
        .groupBy("document")
        .agg(F.count("*").alias("file_count"), F.sum("count").alias("line_count"))
    )
    term_frequency = F.col("occurrences")
    word_stats = (
        build_postings(corpus)
        .groupBy("document")
        .agg(
            F.sum(term_frequency).alias("word_count"),
            F.count("*").alias("distinct_words"),
            F.count_if(term_frequency == 1).alias("single_words"),
            F.min(F.struct(-term_frequency, "word"))["word"].alias("top_word"),
        )
    )
    return sizes.join(word_stats, "document", "left").fillna(
        0, ["word_count", "distinct_words", "single_words"]
    )


def compute_tfidf(corpus: DataFrame) -> DataFrame:
    """Return postings with their TF-IDF `weight`: occurrences * ln(documents / document_count)."""
    postings = materialize(build_postings(corpus), "postings")
    num_documents = postings.agg(F.count_distinct("document")).scalar()
    return with_document_count(postings).withColumn(
        "weight", F.col("occurrences") * F.log(num_documents / F.col("document_count"))
    )


def extract_keywords(corpus: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` words with the highest TF-IDF `score` in each document."""
    scored = compute_tfidf(corpus).withColumnRenamed("weight", "score")
    return top_k_per_group(
        scored, ["document"], [rounded_score_desc("score"), "word"], k
    ).select("document", "place", "word", "occurrences", "score")


def find_similar_documents(
    corpus: DataFrame, k: int = 5, quality: float = 0.85
) -> DataFrame:
    """Find up to `k` neighbours of each `document` by TF-IDF cosine `similarity`."""
    vectors = (
        compute_tfidf(corpus)
        .filter(F.col("weight") > 0)
        .withColumnsRenamed({"document": "item", "word": "feature"})
    )
    return find_nearest_neighbours(vectors, k, quality).withColumnRenamed(
        "item", "document"
    )
