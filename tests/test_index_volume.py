"""Tests for the shuffle volume of maintaining a stored index."""

from datetime import datetime
from itertools import product

from quillmeter.operators.index import build_posting_lists
from quillmeter.plans.corpus_refresh import FILE_DROP_SCHEMA, StoredIndex
from quillmeter.session import tuned
from tests.shuffles import count_shuffled_rows
from tests.support import make_corpus


def test_unchanged_postings_shuffle_once_for_storage_and_once_for_posting_lists(
    spark, tmp_path
):
    words = ["".join(letters) for letters in product("abcdefghij", repeat=2)]
    paths = [None, "copy/1", *[f"books/{i}" for i in range(48)]]
    lines_df = make_corpus(spark, dict.fromkeys(paths, [" ".join(words)]))
    index = StoredIndex(spark, str(tmp_path))
    now = datetime(2026, 1, 1)
    posting_lists = {}
    uploads = [(1, "books/0", now, None), (2, "books/2", now, "sol")]
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert count_shuffled_rows(spark, lambda: index.build(lines_df)) < 6_000
        index.apply(spark.createDataFrame(uploads, FILE_DROP_SCHEMA))
        posting_lists_df = build_posting_lists(index.file_postings(), per_file=True)
        assert (
            count_shuffled_rows(
                spark, lambda: posting_lists.update(posting_lists_df.collect())
            )
            < 6_000
        )
    expected_documents = sorted(["documento_desconocido", "1", *map(str, range(3, 48))])
    assert posting_lists == dict.fromkeys(words, expected_documents) | {"sol": ["2"]}
