"""Tests for search result pages built from the stored index."""

import pyarrow.parquet as pq
import pytest

from quillmeter import session
from quillmeter.plans import search_index
from quillmeter.plans.corpus_search import CorpusSearch
from tests.support import (
    SEARCH_SCHEMA,
    Stop,
    assert_rows,
    make_corpus,
    get_physical_plan,
    inject_crash,
)


def searches(spark, *search_texts):
    rows = [(search_id, text, "sol") for search_id, text in enumerate(search_texts)]
    return spark.createDataFrame(rows, SEARCH_SCHEMA)


@pytest.mark.parametrize("pushed_keys", [0, 100])
def test_snippet_is_first_line_with_most_distinct_query_terms(
    spark, tmp_path, monkeypatch, pushed_keys
):
    monkeypatch.setattr(search_index, "MAX_PUSHED_KEYS", pushed_keys)
    files = {
        "y/a.txt": ["luna y sol"],
        "x/a.txt": ["sol sol sol", None, " ¡Sól,\tLUNA! ", "sol luna", "sol luna"],
        None: ["mar", "cielo"],
        "z/documento_desconocido": ["nada", "el mar"],
    }
    index = CorpusSearch(spark, str(tmp_path / "index"))
    index.build(make_corpus(spark, files))
    pages_df = index.pages(
        searches(spark, "Luna SOL luna", "mar", "cielo", "?", None, "nunca")
    )
    expected = [
        (0, 1, "a.txt", 5, 2, "x/a.txt", 3, " ¡Sól,\tLUNA! "),
        (1, 1, "documento_desconocido", 2, 1, "z/documento_desconocido", 2, "el mar"),
        (2, 1, "documento_desconocido", 1, 1, None, 2, "cielo"),
    ]
    assert_rows(pages_df.drop("score"), expected)
    assert ("In(document" in get_physical_plan(pages_df)) == bool(pushed_keys)


def test_interrupted_rebuild_blocks_search_and_retry_replaces_index(
    spark, tmp_path, catalog
):
    index = CorpusSearch(spark, str(tmp_path / "index"))
    searches_df = searches(spark, "sol")
    index.build(make_corpus(spark, {"old.txt": ["sol"]}))
    index.store_pages(searches_df, f"{catalog}.pages")
    new_corpus_df = make_corpus(spark, {"new.txt": ["mar", "el sol"]})
    with inject_crash(CorpusSearch, "_write", after_calls=2), pytest.raises(Stop):
        index.build(new_corpus_df)
    with pytest.raises(ValueError, match="no complete index"):
        index.pages(searches_df)
    index.build(new_corpus_df)
    pages_df = index.store_pages(searches_df, f"{catalog}.pages")
    assert_rows(
        pages_df.select("document", "line_no", "snippet"), [("new.txt", 2, "el sol")]
    )


def test_task_count_scales_with_word_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", 200)
    files = {f"{i}.txt": ["el sol y mar"] for i in range(400)}
    CorpusSearch(spark, str(tmp_path)).build(make_corpus(spark, files))
    for table in ("line_postings", "postings"):
        row_counts = [
            pq.read_metadata(file).num_rows
            for file in (tmp_path / table).glob("part-*")
        ]
        assert sum(row_counts) == 1_600 and max(row_counts) <= 300
