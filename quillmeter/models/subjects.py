"""Naive Bayes classifier that predicts a file's subject from its words.

The model is a table of `word`, `subject` and `evidence`. It grows with the vocabulary, so it is
joined to the files instead of being held in memory. Input files are given as postings: rows of
`file_path`, `word` and `occurrences`. Collected lists and window partitions hold at most one row
per subject.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmeter.operators.skew import join_group_aggregates
from quillmeter.operators.tiles import tiled
from quillmeter.scratch import materialize

# Fraction of a file's words attributed to its subject; the rest follow the background distribution.
SUBJECT_SHARE = 0.2
# Sentinel token, counted once per file, whose evidence is the subject's class prior.
PRIOR_WORD = ""
HELD_OUT_EVERY = 5


def is_held_out() -> Column:
    """Return whether a catalogue entry belongs to the held-out test set."""
    return F.pmod("entry_id", F.lit(HELD_OUT_EVERY)) == 0


def train_subject_model(
    postings_df: DataFrame, entries_df: DataFrame, path: str
) -> None:
    """Train on the (`file_path`, `subject`) labels in `entries_df` and save to a new `path`."""
    labels_df = materialize(
        entries_df.dropna(subset=["subject"])
        .groupBy("file_path", "subject")
        .count()
        .join(postings_df.select("file_path").distinct(), "file_path"),
        "labels",
    )
    file_labels_df = labels_df.groupBy("file_path").agg(
        F.collect_list(F.struct("subject", "count")).alias("labels")
    )
    # Log-scale the term frequencies so that one repeated word cannot dominate a file.
    term_weights_df = materialize(
        join_group_aggregates(postings_df, file_labels_df, "file_path")
        .select("word", "occurrences", F.inline("labels"))
        .groupBy("word", "subject")
        .agg(F.sum(F.log1p("occurrences") * F.col("count")).alias("uses")),
        "word_usage",
    )
    subject_totals_df = term_weights_df.groupBy("subject").agg(
        F.sum("uses").alias("subject_uses")
    )
    background_prob = F.sum("uses").over(Window.partitionBy("word")) / F.col("all_uses")
    lift = F.col("uses") / F.col("subject_uses") / background_prob
    evidence_df = (
        join_group_aggregates(term_weights_df, subject_totals_df, "subject")
        .withColumn("all_uses", term_weights_df.agg(F.sum("uses")).scalar())
        .select("word", "subject", F.log1p(lift * SUBJECT_SHARE / (1 - SUBJECT_SHARE)))
    )
    priors_df = labels_df.groupBy(F.lit(PRIOR_WORD).alias("word"), "subject").agg(
        F.log(F.sum("count")).alias("evidence")
    )
    priors_df.union(evidence_df).write.parquet(path)


def predict_subjects(postings_df: DataFrame, path: str) -> DataFrame:
    """Return each file's `word_count` and `predicted_subject` (null only if the model is empty)."""
    model_df = postings_df.sparkSession.read.parquet(path)
    files_df = materialize(
        postings_df.groupBy("file_path").agg(F.sum("occurrences").alias("word_count")),
        "files",
    )
    priors = model_df.filter(F.col("word") == PRIOR_WORD).orderBy("subject").collect()
    if not priors:
        null_subject = F.lit(None).cast(model_df.schema["subject"].dataType)
        return files_df.withColumn("predicted_subject", null_subject)

    priors_by_column = {f"subject_{i}": prior for i, prior in enumerate(priors)}
    evidence_df = model_df.groupBy(F.col("word").alias("feature")).agg(
        *[
            F.sum(F.when(F.col("subject") == prior.subject, F.col("evidence"))).alias(
                column
            )
            for column, prior in priors_by_column.items()
        ]
    )
    # Compare scores at nine decimal places so that floating-point error cannot break a tie.
    candidates = [
        F.struct(
            F.rint((F.col(column) + prior.evidence) * -1e9),
            F.lit(prior.subject).alias("name"),
        )
        for column, prior in priors_by_column.items()
    ]
    best_subject = F.array_min(F.array(*candidates))["name"].cast(
        model_df.schema["subject"].dataType
    )
    terms_df = postings_df.select("file_path", "word", F.log1p("occurrences"))
    with tiled(terms_df.toDF("item", "feature", "weight")) as matrix:
        predictions_df = matrix.sums("item", evidence_df).select("item", best_subject)
        predictions_df = materialize(
            predictions_df.toDF("file_path", "predicted_subject"), "subjects"
        )
    return files_df.join(predictions_df, "file_path", "left")
