"""Tests for reading and writing files and tables."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import functions as F

from quillmeter import scratch
from quillmeter.operators.trips import curate
from quillmeter.sources.catalog import append_to_table, replace_table
from quillmeter.sources.keyed import KeyedTable
from quillmeter.sources.monthly import MonthlyTable
from quillmeter.sources.raw_trips import (
    TRIP_COLUMNS,
    TripLayoutError,
    bind_by_name,
    read_trips,
)
from quillmeter.sources.text import register_corpus_table, read_corpus, write_corpus
from quillmeter.sources.tsv import read_tsv, write_tsv
from tests.support import (
    assert_rows,
    make_corpus,
    get_file_mtimes,
    part_files,
    get_physical_plan,
    raw_trips,
    make_trip,
    write_files,
)


def test_read_corpus_handles_special_file_names_and_mixed_line_endings(spark, tmp_path):
    files = {
        "a/don quijoté+1%20.txt": "\ufeffuno\r\n\rdos",
        "empty": "",
        "_skip": "x",
        ".hid": "x",
    }
    lines = read_corpus(spark, write_files(tmp_path, files))
    assert_rows(lines, [("don quijoté+1%20.txt", line) for line in ("uno", "", "dos")])


def test_long_file_is_split_into_volumes_and_read_as_one_document(spark, tmp_path):
    folder = tmp_path / "a b%20é"
    write_corpus(
        make_corpus(spark, {"a/x.txt": ["uno", None, "tres"]}),
        str(folder),
        lines_per_volume=3,
    )
    assert (folder / "a/x.txt").read_text() == "uno\n\n"
    assert (folder / "volume-1/a/x.txt").read_text() == "tres\n"
    assert_rows(
        read_corpus(spark, str(folder)),
        [("x.txt", line) for line in ("uno", "", "tres")],
    )


def test_write_corpus_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a plain relative path"):
        write_corpus(make_corpus(spark, {"../x.txt": ["uno"]}), str(tmp_path / "out"))


def test_dropping_an_external_table_keeps_its_files(spark, tmp_path, catalog):
    folder = write_files(tmp_path, {"sub/a.txt": "uno"})
    for _ in range(2):
        assert_rows(
            register_corpus_table(spark, f"{catalog}.lines", folder), [("a.txt", "uno")]
        )
    assert spark.table(f"{catalog}.lines").columns == ["line"]
    spark.sql(f"DROP TABLE {catalog}.lines")
    assert (tmp_path / "sub/a.txt").exists()


def test_register_corpus_table_does_not_replace_managed_table(spark, tmp_path, catalog):
    append_to_table(spark.range(3), f"{catalog}.lines")
    with pytest.raises(ValueError, match="not an external table"):
        register_corpus_table(spark, f"{catalog}.lines", str(tmp_path))
    assert spark.table(f"{catalog}.lines").count() == 3


def test_replace_table_overwrites_files_of_dropped_table(spark, catalog):
    replace_table(spark.range(5), f"{catalog}.numbers")
    spark.sql(f"DROP TABLE {catalog}.numbers")
    assert_rows(replace_table(spark.range(2), f"{catalog}.numbers"), [(0,), (1,)])


def test_tsv_round_trips_without_quoting(spark, tmp_path):
    df = spark.createDataFrame(
        [(' "a", \\b ', None, 801.0)], "text string, n int, x double"
    )
    write_tsv(df.coalesce(1), str(tmp_path))
    assert part_files(tmp_path) == [[' "a", \\b \t\\N\t801.0']]
    assert_rows(read_tsv(spark, str(tmp_path), df.schema), df)


@pytest.mark.parametrize("value", ["a\tb", "a\nb"])
def test_write_tsv_rejects_values_containing_delimiters(spark, tmp_path, value):
    with pytest.raises(PySparkException, match="holds a separator"):
        write_tsv(spark.createDataFrame([(value,)], "text string"), str(tmp_path))


@pytest.mark.parametrize("name", ["sub/10:30.txt", "b.txt._COPYING_"])
def test_read_corpus_reports_unsupported_file_name(spark, tmp_path, name):
    with pytest.raises(ValueError, match=f"{name} cannot be read"):
        read_corpus(spark, write_files(tmp_path, {"a.txt": "uno", name: "dos"}))


def write_deliveries(folder, **deliveries):
    for name, df in deliveries.items():
        pq.write_table(df.toArrow(), folder / f"{name} %20.parquet")
    return [str(folder)]


@pytest.mark.parametrize("short_file", ["a", "c"])
@pytest.mark.parametrize("by_position", [False, True])
def test_read_trips_fails_if_any_file_lacks_required_column(
    spark, tmp_path, short_file, by_position
):
    complete_df = raw_trips(spark, make_trip()).drop("delivery_date")
    paths = write_deliveries(
        tmp_path, b=complete_df, **{short_file: complete_df.drop("total_amount")}
    )
    with pytest.raises(
        TripLayoutError, match="found 17" if by_position else "total_amount"
    ):
        read_trips(spark, paths, by_position)


def test_swapped_column_names_affect_reads_by_name_but_not_by_position(spark, tmp_path):
    raw = raw_trips(spark, make_trip(fare_amount=7.0, total_amount=9.0))
    swap = {"fare_amount": "total_amount", "total_amount": "fare_amount"}
    paths = write_deliveries(
        tmp_path, a=raw, b=raw.toDF(*[swap.get(n, n) for n in raw.columns])
    )
    assert_rows(
        read_trips(spark, paths, by_position=True).select("total_amount"), [(9.0,)] * 2
    )
    assert_rows(read_trips(spark, paths).select("total_amount"), [(9.0,), (7.0,)])


def test_columns_resolve_by_name_regardless_of_case_order_and_count(spark, tmp_path):
    raw = raw_trips(spark, make_trip(dolocationid=2**40, extra=1.0))
    raw.toDF(*map(str.upper, raw.columns)).write.parquet(str(tmp_path / "a"))
    raw.select(raw.columns[::-1]).drop("extra").write.parquet(str(tmp_path / "b"))
    trips = read_trips(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    assert dict(trips.dtypes) == TRIP_COLUMNS
    assert_rows(
        trips["pulocationid", "dolocationid", "extra"],
        [(1, None, 1.0), (1, None, None)],
    )


def test_schema_error_reports_missing_column(spark):
    for reader in (bind_by_name, curate):
        with pytest.raises(TripLayoutError, match="lacks the columns: total_amount"):
            reader(raw_trips(spark).drop("total_amount"))


@pytest.mark.parametrize("storage", ["parquet", "tsv"])
def test_monthly_table_supports_partition_and_full_overwrite(spark, tmp_path, storage):
    table = MonthlyTable(spark, str(tmp_path), storage=storage)
    january = make_trip("2026-01-05 00:00:00")
    february = make_trip("2026-02-05 00:00:00")
    undated = make_trip(tpep_pickup_datetime="N/A")
    table.replace(curate(raw_trips(spark, january, february, undated, undated)))
    january_mtimes = get_file_mtimes(tmp_path / "year=2026/month=01")

    table.replace_partitions(curate(raw_trips(spark, february, february, undated)))
    assert_rows(
        table.read(), curate(raw_trips(spark, january, february, february, undated))
    )
    assert get_file_mtimes(tmp_path / "year=2026/month=01") == january_mtimes

    filtered_df = table.read_months([("2026", "01"), (None, None)])
    assert_rows(filtered_df, curate(raw_trips(spark, january, undated)))
    assert "PartitionFilters: [concat_ws" in get_physical_plan(filtered_df)

    table.replace(curate(raw_trips(spark, february)))
    assert [path.name for path in tmp_path.glob("year=*/*")] == ["month=02"]


@pytest.mark.parametrize("buckets", [1, 3])
def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    spark, tmp_path, buckets
):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ("key",), 2, buckets
    )
    expected = {}
    history = [
        {"a": 1, None: 2, "x": 0},
        {"a": 0, "b": 3},
        {None: 4},
        {"a": 5, None: 0},
        {"b": 6},
    ]
    for version, changes in enumerate(history):
        changes_df = spark.createDataFrame(list(changes.items()), table.schema)
        table.merge(changes_df, version, delete_if=F.col("value") == 0)
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows(table.read(), expected.items())
    assert_rows(table.read(as_of=3), [("a", 5), ("b", 3)])
    with pytest.raises(ValueError, match="1 has expired"):
        table.read(as_of=1)
    with pytest.raises(ValueError, match="is at version 4"):
        table.merge(changes_df, 0)


def test_upsert_reads_and_compacts_only_its_bucket_and_expires_old_versions(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), "id long, value int", ("id",), 2, buckets=5
    )
    table.replace(spark.range(100).withColumn("value", F.lit(0)), 0)
    initial_mtimes = get_file_mtimes(tmp_path)
    key_df = spark.range(7, 8)
    for version in range(1, 9):
        table.merge(key_df.withColumn("value", F.lit(version)), version)

    assert_rows(table.read(), [(key, 8 * (key == 7)) for key in range(100)])
    lookup = table.read(matching=key_df)
    [bucket] = {Path(path).parts[-3] for path in lookup.inputFiles()}
    assert lookup.collect() == [(7, 8)]
    changed = initial_mtimes.items() ^ get_file_mtimes(tmp_path).items()
    assert {path.parts[-3] for path, _ in changed if path.suffix == ".parquet"} == {
        bucket
    }
    assert len(list(tmp_path.iterdir())) <= 4 and table.superseded_folders() == []
    with pytest.raises(ValueError, match="has 5 buckets, not 1"):
        replace(table, buckets=1).read()


def test_superseded_versions_from_previous_runs_are_listed_but_not_deleted(
    spark, tmp_path
):
    for version in range(3):
        table = KeyedTable(spark, str(tmp_path), "id long")
        table.replace(spark.range(version), version)
    assert table.superseded_folders() == [f"file:{tmp_path}/00000000-snapshot"]


def test_uncommitted_version_is_ignored_and_can_be_rewritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long", ("id",))
    table.merge(spark.range(1), 0)
    table.merge(spark.range(5, 6), 1)
    (tmp_path / "00000001-changes/_SUCCESS").unlink()
    assert_rows(table.read(), [(0,)])
    table.merge(spark.range(7, 8), 1)
    assert_rows(table.read(), [(0,), (7,)])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_temporary_result_is_deleted_on_context_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.temporarily(spark.range(3), "numbers") as materialized_df:
        assert materialized_df.count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
