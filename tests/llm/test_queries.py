"""Test the built-in queries and the corpus pipeline on sample and empty tables."""

import os
import re
import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quillmeter.llm import queries
from quillmeter.scratch import materialize
from tests.llm.support import documents, make_edge_case_rows
from tests.support import assert_rows

LEADING_COLUMNS = {
    queries.archived_pages: "page_id bigint, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint",
    queries.token_shards: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.near_duplicates: "doc_id bigint, fingerprint string, component_id bigint",
    queries.license_notices: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, "
    "last_word bigint, base_labels string, labels string, score double",
    queries.private_spans: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, "
    "n_phone bigint, base_sha256 string, spans string",
    queries.length_batches: "doc_id bigint, token_start bigint, n_tokens bigint, bucket int",
    queries.benchmark_leaks: "doc_id bigint, contaminated boolean",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    corpus_pipeline.run: "doc_id bigint, token_start bigint, n_tokens bigint, bucket int",
}


def read_pandas_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


@pytest.fixture(scope="module")
def empty_tables(sample_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "benchmark"):
        schema = pq.read_schema(f"{sample_tables}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def thousand_documents():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_tables, query):
    result = query(spark, empty_tables)
    assert ", ".join(map(" ".join, result.dtypes)).startswith(LEADING_COLUMNS[query])
    assert result.collect() == []


def test_predicts_language_of_held_out_documents(spark, thousand_documents):
    result = queries.document_languages(spark, thousand_documents).toPandas()
    result = result.merge(read_pandas_table(thousand_documents, "documents"))
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.98


def test_predicts_toxicity_of_held_out_documents(spark, thousand_documents):
    result = queries.toxicity_scores(spark, thousand_documents).toPandas()
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result.doc_id
    ]
    held_out = result[result.held_out].merge(
        read_pandas_table(thousand_documents, "labels")
    )
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.6
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.02


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_quality, None),
        (corpus_pipeline.deduplicate, [0, 3, 4, 6, 7, 9]),
        (corpus_pipeline.decontaminate, range(10)),
        (corpus_pipeline.redact, range(10)),
    ],
)
def test_stage_handles_edge_cases_and_preserves_schema(
    spark, sample_tables, stage, kept
):
    rows = make_edge_case_rows()
    docs = documents(spark, rows)
    result = stage(spark, docs, sample_tables)
    assert result.dtypes == docs.dtypes
    if kept:
        assert_rows(result["doc_id", "text"], [rows[i] for i in kept])
    else:
        assert {row[:2] for row in result.collect()} <= {rows[i] for i in (4, 6, 7, 9)}
