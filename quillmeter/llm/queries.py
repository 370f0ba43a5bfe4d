"""Predefined queries that run each operator with production settings on a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.llm import (
    decontamination,
    languages,
    licenses,
    packing,
    private_data,
    quality,
    simhash,
    token_files,
    toxicity,
    warc,
)
from quillmeter.llm.license_templates import BASE_PHRASES
from quillmeter.llm.private_labelers import ENTITY_TYPES
from quillmeter.llm.tokenizing import Encoder, resolve_tokenizer_path
from quillmeter.operators.skew import broadcast_if_small
from quillmeter.scratch import new_scratch_path
from quillmeter.sources.tables import load_table, repartition_small_scan

VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list the archived pages."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.archive_pages(load_table(spark, folder, "pages"), archive_dir)
    return warc.list_archived_pages(spark, archive_dir)


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    shard_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        load_documents(spark, folder), shard_dir, load_default_encoder()
    )
    return token_files.read_token_files(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(load_documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, highest match score and base phrase positions."""

    def format_labels(notices_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{notices_col}.label")), ",")

    base_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(BASE_PHRASES)
    )
    scanned = licenses.scan_licenses(load_documents(spark, folder))
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start_word").alias("first_word"),
        F.array_max("base.start_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for `decisive` entity types."""
    decisive_types = [kind.name for kind in ENTITY_TYPES if kind.decisive]

    def filter_spans(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*type_names))

    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.transform(spans, format_span), ",")

    return private_data.detect_pii(load_documents(spark, folder)).select(
        "doc_id",
        *[
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in decisive_types
        ],
        F.sha2(format_spans(filter_spans(*decisive_types)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return every tokenized document chunk with its token IDs, bucket, batch and slot."""
    return packing.pack_documents(load_documents(spark, folder), load_default_encoder())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated with items from the `benchmark` table and list the matches."""
    docs = load_documents(spark, folder)
    benchmark = load_table(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the documents."""
    docs = load_documents(spark, folder)
    held_out = _in_fold(1, of=3)
    profiles = languages.fit_profiles(docs.filter(~held_out))
    predictions = languages.identify_languages(docs, profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Assess each document's quality, using documents labelled as good as the trusted corpus."""
    docs = load_documents(spark, folder)
    log_ratios = quality.fit_log_ratios(docs, load_trusted_documents(spark, folder))
    return quality.assess_quality(docs, log_ratios)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model trained on 80% of the `labels` table."""
    docs = load_documents(spark, folder)
    held_out = _in_fold(0, of=5)
    model = toxicity.fit_toxicity(
        docs, load_table(spark, folder, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("clauses").cast("long").alias("n_clauses"),
    )


def load_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load the `documents` table, repartitioning across cores if it is only a few small files."""
    return repartition_small_scan(load_table(spark, folder, "documents"), "doc_id")


def load_trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load the documents marked as good quality in the `labels` table."""
    trusted_ids = (
        load_table(spark, folder, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
    docs = load_documents(spark, folder)
    return docs.join(
        broadcast_if_small(trusted_ids.distinct(), trusted_ids.count()),
        "doc_id",
        "left_semi",
    )


def load_default_encoder() -> Encoder:
    """Load the tokenizer used by these queries from `TOKENIZER_DIR`."""
    return Encoder(resolve_tokenizer_path(VOCABULARY_FILE), EOS_TOKEN_ID)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
