"""Tests that each CLI command runs its job and returns the correct exit code."""

import re

import pytest

from quillmeter.cli import main
from quillmeter.streaming.text import LiveWordTotals
from tests.support import assert_rows, part_files, write_files


@pytest.mark.parametrize(
    ("command", "lines"),
    [
        ("word-count {books} {work} {out} --shards 1", ["el\t1", "sol\t2"]),
        (
            "word-count-table {books} {database} {out} --tokenizer alnum",
            ["sol\t2", "7\t1", "el\t1"],
        ),
        ("index {books} {work} {out}", ["el: ['a.txt']", "sol: ['a.txt']"]),
        ("index-table {books} {database} {out}", ["el\ta.txt", "sol\ta.txt"]),
        ("merge-counts {books} {out} --shards 1", ["sol\t7"]),
        ("merge-postings {books} {out}", ["sol: ['7']"]),
    ],
)
def test_text_commands(catalog, tmp_path, command, lines):
    books_dir = write_files(tmp_path / "books", {"a.txt": "El sol\nsol\t7\n"})
    substitutions = dict(
        books=books_dir, work=tmp_path / "work", out=tmp_path / "out", database=catalog
    )
    assert main([arg.format(**substitutions) for arg in command.split()]) == 0
    assert sum(part_files(tmp_path / "out"), []) == lines


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (
            "trips {tables}/raw_trips.parquet {out}/curated {database} {out}/export --year 2026",
            "export/trip_summary",
        ),
        (
            "load-deliveries {tables}/raw_trips.parquet {out}",
            "trips/year=2026/month=01",
        ),
        ("query tip_rates {tables} --output {out}/tips", "tips/_SUCCESS"),
    ],
)
def test_table_commands(catalog, odd_tables, tmp_path, command, written):
    substitutions = {"tables": odd_tables, "out": tmp_path, "database": catalog}
    assert main([arg.format(**substitutions) for arg in command.split()]) == 0
    assert (tmp_path / written).exists()


def test_load_and_count_prints_managed_table_counts(catalog, tmp_path, capsys):
    assert (
        main(["load-and-count", write_files(tmp_path, {"a.txt": "x1 X1"}), catalog])
        == 0
    )
    assert "|  x1|    2|" in capsys.readouterr().out


def test_stored_index_applies_file_drops_and_is_searchable(
    spark, odd_tables, tmp_path, capsys
):
    files = {"b/c/don quijoté+1%20.txt": "luna", "kept.txt": "luna luna"}
    books_dir = write_files(tmp_path / "my books", files)
    store_dir = str(tmp_path / "store")
    assert main(["store-index", books_dir, store_dir]) == 0
    assert main(["apply-drops", f"{odd_tables}/file_drops.parquet", store_dir]) == 0
    assert main(["publish-index", store_dir, str(tmp_path / "index")]) == 0
    assert main(["search", str(tmp_path / "index"), "¿Luna?"]) == 0
    assert re.findall(r"\w+\.txt", capsys.readouterr().out) == ["kept.txt", "libro.txt"]


def test_stream_processes_new_files_incrementally(spark, tmp_path):
    dirs = [str(tmp_path / name) for name in ("books", "totals", "checkpoint")]
    for name in ("a.txt", "later/b.txt"):
        write_files(tmp_path / "books", {name: "El sol"})
        assert main(["stream", "word-totals", *dirs]) == 0
    assert_rows(LiveWordTotals(spark, dirs[1]).read(), [("el", 2), ("sol", 2)])


def test_failure_returns_exit_code_one_and_logs_step(spark, tmp_path, caplog):
    assert (
        main(
            [
                "index",
                *[str(tmp_path / name) for name in ("missing", "result", "export")],
            ]
        )
        == 1
    )
    assert "failed in step 'index'" in caplog.text


def test_trip_files_are_ingested_compacted_and_published(
    spark, catalog, sample_tables, tmp_path
):
    source_path = f"{sample_tables}/raw_trips.parquet"
    curated_dir = str(tmp_path / "curated")
    assert (
        main(["intake-trips", source_path, curated_dir, str(tmp_path / "aside")]) == 0
    )
    assert main(["compact-trips", curated_dir, "--row-limit", "300"]) == 0
    assert main(["publish-trips", source_path, catalog]) == 0
    assert (
        spark.read.parquet(curated_dir).count()
        == spark.table(f"{catalog}.trips").count()
        > 0
    )


def test_result_pages_require_built_index(spark, catalog, sample_tables, tmp_path):
    index_dir = str(tmp_path / "index")
    result_pages_args = [
        "result-pages",
        index_dir,
        f"{sample_tables}/saved_searches.parquet",
        catalog,
    ]
    assert main(result_pages_args) == 1
    assert main(["build-search", sample_tables, index_dir]) == 0
    assert main(result_pages_args) == 0
    assert not spark.table(f"{catalog}.result_pages").isEmpty()
