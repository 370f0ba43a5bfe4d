"""Five-stage pipeline that turns raw documents into training batches.

    python corpus_pipeline.py TABLES TARGET

`TABLES` contains the Parquet tables `documents`, `labels` and `benchmark`. Each stage consumes the
full output of the previous one, and all but the last preserve their input columns, regardless of
name. Every stage processes texts of any length without truncation, accepts nulls in any column,
and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.llm.decontamination import drop_contaminated
from quillmeter.llm.packing import pack_documents, build_padded_batches
from quillmeter.llm.private_data import redact_pii
from quillmeter.llm.quality import fit_log_ratios, filter_by_quality
from quillmeter.llm.queries import (
    load_default_encoder,
    load_documents,
    load_trusted_documents,
)
from quillmeter.llm.simhash import drop_near_duplicates
from quillmeter.scratch import materialize
from quillmeter.session import get_session
from quillmeter.sources.tables import load_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or dissimilar to the trusted documents.

    Null and empty texts are dropped. The score threshold is inclusive, and duplicates of a passing
    row are kept.
    """
    return filter_by_quality(
        docs, fit_log_ratios(docs, load_trusted_documents(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Exactly one row per cluster is kept, even with tied ids or duplicate rows. Null ids sort last.
    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type, and recompute `n_chars` if present.

    No rows are dropped. A null text remains null and gets a null `n_chars`.
    """
    redacted = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk to a length bucket and a batch.

    A null or empty text yields a single one-token chunk. Duplicate rows are each packed once.
    """
    return pack_documents(docs, load_default_encoder())


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each as Parquet in the shared directory."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to training batches."
    )
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("target", help="a new folder for the padded batches")
    arguments = parser.parse_args()
    pieces = run(get_session(), arguments.tables)
    build_padded_batches(pieces, load_default_encoder()).write.parquet(arguments.target)
