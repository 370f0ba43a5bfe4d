"""End-to-end tests for the text jobs and the persisted index."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from quillmeter.plans import inverted_index, word_count
from quillmeter.plans.corpus_refresh import FILE_DROP_SCHEMA, StoredWordCounts
from quillmeter.plans.steps import JobFailed
from quillmeter.session import tuned
from quillmeter.sources.catalog import get_table_location
from quillmeter.sources.exports import export_files
from quillmeter.sources.files import require_safe_to_overwrite
from quillmeter.sources.keyed import KeyedTable
from quillmeter.sources.text import read_corpus
from tests.support import (
    Stop,
    assert_rows,
    make_corpus,
    get_file_mtimes,
    part_files,
    inject_crash,
    write_files,
)


@pytest.fixture
def books(tmp_path):
    files = {
        "a.txt": "El niño cantó.\nEl sol\n",
        "more/b.txt": "¡Canto al SOL, sol2! ñu zorro",
    }
    return write_files(tmp_path / "books", files)


def write_previous_output(spark, folder, files):
    require_safe_to_overwrite(spark, str(folder))
    return write_files(folder, files)


def test_word_counts_are_exported_in_sorted_disjoint_files(spark, books, tmp_path):
    output_dirs = [str(tmp_path / name) for name in ("result", "export")]
    write_previous_output(spark, tmp_path / "export", {"part-99999": "stale\t1\n"})
    assert list(word_count.count_into_files(spark, books, *output_dirs).seconds) == [
        "count",
        "export",
    ]
    for files in map(part_files, output_dirs):
        assert len(files) == 3 and all(lines == sorted(lines) for lines in files)
        expected = [
            "al\t1",
            "canto\t2",
            "el\t2",
            "niño\t1",
            "sol\t2",
            "zorro\t1",
            "ñu\t1",
        ]
        assert sorted(sum(files, [])) == expected


def test_count_table_is_exported_by_descending_frequency(
    spark, books, tmp_path, catalog
):
    tables = f"{catalog}.lines", f"{catalog}.counts"
    for _ in range(2):
        word_count.count_into_table(spark, books, *tables, str(tmp_path / "export"))
    assert sum(part_files(tmp_path / "export"), [])[:4] == [
        "sol\t3",
        "el\t2",
        "al\t1",
        "cant\t1",
    ]
    assert_rows(
        spark.table(tables[1]), word_count.read_counts(spark, str(tmp_path / "export"))
    )


def test_each_load_appends_to_managed_table(spark, books, catalog):
    assert word_count.load_and_count(spark, books, f"{catalog}.lines").first() == (
        "el",
        2,
    )
    assert word_count.load_and_count(spark, books, f"{catalog}.lines").first() == (
        "el",
        4,
    )
    assert spark.catalog.getTable(f"{catalog}.lines").tableType == "MANAGED"


def test_index_export_lists_files_for_each_word(spark, books, tmp_path):
    output_dirs = [str(tmp_path / name) for name in ("result", "export")]
    inverted_index.index_into_files(spark, books, *output_dirs)
    files = part_files(tmp_path / "export")
    assert all(lines == sorted(lines) for lines in files)
    assert {"al: ['b.txt']", "canto: ['a.txt', 'b.txt']"} < set(sum(files, []))


def test_index_table_is_exported_in_code_point_order(spark, books, tmp_path, catalog):
    tables = f"{catalog}.lines", f"{catalog}.word_index"
    with tuned(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        inverted_index.index_into_table(spark, books, *tables, str(tmp_path / "export"))
    lines = sum(part_files(tmp_path / "export"), [])
    table_files = part_files(get_table_location(spark, tables[1]).removeprefix("file:"))
    assert len(table_files) > 1 and sum(table_files, []) == lines == sorted(lines)
    assert lines[-3:] == ["sol\ta.txt, b.txt", "zorro\tb.txt", "ñu\tb.txt"]


def test_table_and_export_preserve_tabs_and_quotes_in_file_names(
    spark, tmp_path, catalog
):
    books = write_files(tmp_path / "books", {'a\tb "\\N".txt': "sol", "ok.txt": "sol"})
    tables = (f"{catalog}.lines", f"{catalog}.word_index")
    export_dir = str(tmp_path / "export")
    for _ in range(2):
        inverted_index.index_into_table(spark, books, *tables, export_dir)
    for index in (
        spark.table(tables[1]),
        inverted_index.read_index_export(spark, export_dir),
    ):
        assert_rows(index, [("sol", 'a\tb "\\N".txt, ok.txt')])


def test_export_copies_files_without_shuffle(spark, tmp_path):
    result_dir = write_files(
        tmp_path / "result", {"part-0": "b\r\n\0a\n", "part-1": "c" * 99 + "\n"}
    )
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "export")
    export_files(spark, result_dir, str(tmp_path / "export"))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert part_files(tmp_path / "export") == part_files(result_dir)
    assert (tmp_path / "export/_SUCCESS").exists()
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("export"))
    assert {len(job.stageIds) for job in jobs} == {1}


def test_published_blocks_are_sorted_by_word_and_block_number(spark, books, catalog):
    blocks = inverted_index.publish_blocks(
        read_corpus(spark, books), f"{catalog}.blocks", 1
    )
    files = [spark.read.parquet(path).collect() for path in sorted(blocks.inputFiles())]
    sort_keys = [(row.word, row.block_no) for rows in files for row in rows]
    assert ("sol", 2) in sort_keys and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "job",
    [
        word_count.count_into_files,
        word_count.count_into_table,
        inverted_index.index_into_files,
        inverted_index.index_into_table,
    ],
)
def test_failed_job_raises_and_preserves_previous_export(spark, tmp_path, catalog, job):
    export_dir = write_previous_output(
        spark, tmp_path / "export", {"part-00000": "earlier\n"}
    )
    tables = f"{catalog}.lines", f"{catalog}.result"
    targets = tables if job.__name__.endswith("table") else [str(tmp_path / "result")]
    with pytest.raises(JobFailed, match="missing"):
        job(spark, str(tmp_path / "missing"), *targets, export_dir)
    assert part_files(export_dir) == [["earlier"]]


def test_job_rejects_output_dir_containing_its_source(spark, books, tmp_path):
    with pytest.raises(ValueError, match="must lie outside"):
        word_count.count_into_files(spark, books, str(tmp_path), "/elsewhere")


@pytest.mark.parametrize("name", ["notes.txt", "part-00000", "year=2026/part-00000"])
def test_job_does_not_overwrite_unrelated_files(spark, books, tmp_path, name):
    unrelated_dir = write_files(tmp_path / "home", {name: "keep"})
    with pytest.raises(JobFailed, match="no earlier result"):
        word_count.count_into_files(
            spark, books, str(tmp_path / "result"), unrelated_dir
        )
    assert (tmp_path / "home" / name).read_text() == "keep"


def test_merging_counts_is_idempotent(spark, tmp_path):
    lines = make_corpus(
        spark, {"part": ['"a b" \t2', "sol\t-1", '"a b" \t03', "\\N\t0"]}
    )
    word_count.merge_into_files(lines, str(tmp_path / "once"), shards=1)
    merged_lines = read_corpus(spark, str(tmp_path / "once"))
    word_count.merge_into_files(merged_lines, str(tmp_path / "twice"), shards=1)
    expected = [['"a b" \t5', "\\N\t0", "sol\t-1"]]
    assert part_files(tmp_path / "once") == part_files(tmp_path / "twice") == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_merge_fails_on_64_bit_overflow(spark, tmp_path, ansi):
    lines = make_corpus(spark, {"part": [f"sol\t{2**63 - 1}", "sol\t1"]})
    with tuned(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="'sol' exceeds 64 bits"):
            word_count.merge_into_files(lines, str(tmp_path))


@pytest.mark.parametrize("finished_writes", [1, 2])
def test_refresh_is_atomic_and_idempotent(spark, tmp_path, finished_writes):
    store = StoredWordCounts(spark, str(tmp_path))
    store.build(
        make_corpus(spark, {"a/x": ["sol mar mar"], "b/x": ["sol"], "c": ["luz"]})
    )
    now = datetime(2026, 1, 1)
    uploads = [(1, "a/x", now, None), (2, "c", now, "luz luz río")]
    uploads_df = spark.createDataFrame(uploads, FILE_DROP_SCHEMA)

    with pytest.raises(Stop), inject_crash(
        KeyedTable, "merge", after_calls=finished_writes
    ):
        store.apply(uploads_df)
    assert_rows(store.totals(), [("sol", 2), ("mar", 2), ("luz", 1)])

    store.apply(uploads_df)
    mtimes_before = get_file_mtimes(tmp_path)
    store.apply(uploads_df)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_rows(store.totals(), [("sol", 1), ("luz", 2), ("rio", 1)])
    assert_rows(
        store.document_postings(), [("sol", "x", 1), ("luz", "c", 2), ("rio", "c", 1)]
    )
