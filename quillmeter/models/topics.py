"""Unsupervised topic modelling from word counts, using latent semantic analysis and k-means.

Input files are given as postings: rows of `file_path`, `word` and `occurrences`.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillmeter.models.embedding import compute_embeddings
from quillmeter.operators.ranking import top_k_per_group
from quillmeter.operators.skew import join_group_aggregates
from quillmeter.scratch import materialize


def assign_topics(postings_df: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """Return each `file_path` with its `word_count`, `distinct_words` and `topic` (1 to `k`).

    The full vocabulary is used, weighted by inverse document frequency. Each file is assigned to
    the topic with the nearest cluster centre.
    """
    files_df = materialize(
        postings_df.groupBy("file_path").agg(
            F.sum("occurrences").alias("word_count"),
            F.count("*").alias("distinct_words"),
        ),
        "files",
    )
    file_count = files_df.count()
    if not file_count:
        return files_df.withColumn("topic", F.lit(1))
    embeddings_df = _embed_documents(postings_df, file_count, k, seed)
    points_df = materialize(
        join_group_aggregates(files_df, embeddings_df, "file_path"), "points"
    )
    points_df = points_df.withColumn("features", array_to_vector("position"))
    clusters_df = (
        KMeans(k=k, seed=seed, tol=0.01, solver="row")
        .fit(points_df)
        .transform(points_df)
    )
    topic = (F.col("prediction") + 1).alias("topic")
    return materialize(clusters_df.select(*files_df.columns, topic), "topics")


def _embed_documents(
    postings_df: DataFrame, file_count: int, dimensions: int, seed: int
) -> DataFrame:
    """Compute file embeddings from the TF-IDF matrix, using log-scaled term frequencies."""
    log_tf_df = postings_df.select("file_path", "word", F.log1p("occurrences"))
    entries_df = log_tf_df.toDF("item", "feature", "weight")
    embeddings_df = compute_embeddings(
        entries_df, dimensions, seed, lambda doc_freq: F.log1p(file_count / doc_freq)
    )
    return embeddings_df.toDF("file_path", "position")


def describe_topics(
    postings_df: DataFrame, topics_df: DataFrame, num_words: int = 10
) -> DataFrame:
    """Return each `topic` with `topic_words`, those most overrepresented relative to the corpus."""
    term_counts_df = (
        join_group_aggregates(postings_df, topics_df, "file_path", "distinct_words")
        .groupBy("topic", "word")
        .agg(F.sum("occurrences").alias("uses"))
        .withColumn("word_uses", F.sum("uses").over(Window.partitionBy("word")))
    )
    topic_totals_df = topics_df.groupBy("topic").agg(
        F.sum("word_count").alias("topic_uses")
    )
    total_words = topics_df.agg(F.sum("word_count")).scalar()
    lift = (F.col("uses") / F.col("topic_uses")) * (total_words / F.col("word_uses"))
    score = F.col("uses") * F.log(lift)
    scored_df = term_counts_df.join(F.broadcast(topic_totals_df), "topic").withColumn(
        "score", score
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return (
        top_k_per_group(scored_df, ["topic"], [F.desc("score"), "word"], num_words)
        .groupBy("topic")
        .agg(F.array_join(ranked_words, " ").alias("topic_words"))
    )


def compute_topic_purity(topics_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return one row with the cluster `purity`.

    Purity is the fraction of catalogue entries that have their topic's most common subject.
    """
    return (
        entries_df.dropna(subset=["subject"])
        .join(topics_df, "file_path")
        .groupBy("topic", "subject")
        .count()
        .groupBy("topic")
        .agg(F.max("count").alias("agreeing"), F.sum("count").alias("entries"))
        .agg((F.sum("agreeing") / F.sum("entries")).alias("purity"))
    )
