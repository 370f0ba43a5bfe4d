"""Tests for WARC round trips, compatibility with other writers, and filter pushdown."""

import gzip
import io
from hashlib import sha256

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F

from quillmeter.llm.warc import archive_pages, list_archived_pages, read_warc
from quillmeter.llm.warc_records import (
    build_gzip_member,
    serialize_record,
    scan_records,
    parse_http_message,
)
from quillmeter.llm.warc_source import WarcSource
from quillmeter.operators import skew
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_LIKE_PAYLOAD = b"WARC/1.1\r\nContent-Length: 5\r\n\r\n"
BLOCKS = [b"", b"short", generate_text(9_000, 1).encode(), RECORD_LIKE_PAYLOAD, b"\r\n"]
RECORDS = [
    serialize_record(
        {"WARC-Type": "resource" if i % 2 else "metadata", "X-No": str(i)}, block
    )
    for i, block in enumerate(BLOCKS)
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "members with their size": b"".join(
        build_gzip_member(record, 3) for record in RECORDS
    ),
    "plain members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


def expected_listing(pages):
    for page_id, url, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other[0] for other in pages if other[2] == html and other[0] is not None
        ]
        original_id = (
            min(matching_ids)
            if matching_ids and len(payload) >= 100 and page_id != min(matching_ids)
            else None
        )
        record_type = "response" if original_id is None else "revisit"
        yield page_id, len(payload), sha256(
            payload
        ).hexdigest(), record_type, original_id, url


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    html_bodies = [
        "é" * 50,
        "x" * 99,
        None,
        "",
        "a\r\n\r\nWARC/1.1\r\n\r\n" * 9,
        generate_text(300_000, 2),
    ]
    pages = [
        (20 - i, f"http://example.org/é{i}", html)
        for i, html in enumerate(html_bodies * 2)
    ]
    pages += [
        (None, None, html_bodies[0]),
        (None, None, "y" * 200),
        (None, "", "y" * 200),
        *pages[::6],
    ]
    pages.append((99, "http://example.org/" + "long" * 600_000, "<p>"))
    output_dir = str(tmp_path / "a b%20")
    pages_df = with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA))
    archive_pages(pages_df, output_dir, fileBytes=1_000)
    assert_rows(list_archived_pages(spark, output_dir), expected_listing(pages))

    records = read_warc(spark, output_dir).collect()
    responses = {row.record_id: row for row in records if row.record_type == "response"}
    for revisit in (row for row in records if row.record_type == "revisit"):
        assert revisit.payload == b"" and revisit.http_status == 200
        assert responses[revisit.refers_to].payload_digest == revisit.payload_digest
    files = list((tmp_path / "a b%20").iterdir())
    assert len(files) > 3
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "none"))
    assert list_archived_pages(spark, str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [(), (0, 2, 4), (1, 3), range(5)])
def test_reads_selected_blocks_and_skips_others(layout, wanted):
    actual = [
        (headers["x-no"], read_block() if i in wanted else None)
        for i, (_, headers, read_block) in enumerate(
            scan_records(io.BytesIO(LAYOUTS[layout]))
        )
    ]
    assert actual == [
        (str(i), block if i in wanted else None) for i, block in enumerate(BLOCKS)
    ]


@pytest.mark.parametrize(
    "layout", ["plain", "members with their size", "plain members"]
)
def test_reads_record_from_offset(layout):
    content = LAYOUTS[layout]
    for offset, headers, _ in scan_records(io.BytesIO(content)):
        assert next(scan_records(io.BytesIO(content[offset:])))[1] == headers


@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncated_file_raises_error(layout):
    with pytest.raises(ValueError, match="cut short"):
        list(scan_records(io.BytesIO(LAYOUTS[layout][:5_000])))


def test_decodes_chunked_http_body():
    http_header = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert parse_http_message(
        http_header + b"2\r\nab\r\n3;x\r\nc\r\n\r\n0\r\n\r\n"
    ) == (404, b"abc\r\n")
    assert parse_http_message(http_header + b"<html>") == (404, b"<html>")


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    # Deliberately corrupt the large record, well past its headers.
    corrupted = bytearray(LAYOUTS["members with their size"])
    corrupted[9_000:9_100] = bytes(100)
    (tmp_path / "a.warc.gz").write_bytes(corrupted)
    resources_df = read_warc(spark, str(tmp_path), "record_type = 'resource'").select(
        "payload"
    )
    assert_rows(resources_df, [(BLOCKS[1],), (BLOCKS[3],)])
    assert ") Filter" not in get_physical_plan(resources_df)
    assert read_warc(spark, str(tmp_path), payloads=False).count() == len(RECORDS)
    with pytest.raises(PySparkException, match="a.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_pushed_filters_use_sql_null_semantics_for_missing_headers(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain"] + serialize_record({}, b"bare"))
    records_df = read_warc(spark, str(tmp_path), headers=["X-No"]).drop("headers")
    in_memory_df = spark.createDataFrame(records_df.toArrow())
    for condition in (
        ~F.col("x_no").isin("1", "2") & F.col("record_type").startswith("meta"),
        ~F.col("x_no").eqNullSafe("1") & (F.col("content_length") > 2),
        F.col("x_no").isNull() | F.col("payload").contains(b"short"),
    ):
        pushdown_df = read_warc(spark, str(tmp_path), condition, ["X-No"]).drop(
            "headers"
        )
        assert_rows(pushdown_df, in_memory_df.filter(condition))


def test_dataframe_is_reusable_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain"])
    records_df = read_warc(spark, str(tmp_path), "x_no > '0'", ["X-No"]).select("x_no")
    union_df = records_df.filter("x_no = '1'").union(records_df.filter("x_no = '2'"))
    assert_rows(union_df, [("1",), ("2",)])
    assert records_df.count() == len(RECORDS) - 1


def test_files_are_pruned_and_packed_into_partitions(tmp_path):
    for name in (
        "a.warc",
        "b.warc",
        "sub/c.warc.gz",
        "d.warc",
        "_tmp/e.warc",
        ".f.warc",
        "g.txt",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    source = WarcSource({"path": str(tmp_path), "partitionBytes": 9 << 20})
    reader = source.reader(source.schema())
    payload_filter = ds.IsNotNull(("payload",))
    file_filter = ds.Not(ds.StringEndsWith(("file",), "d.warc"))
    assert reader.pushFilters([file_filter, payload_filter]) == [payload_filter]
    file_names = [
        [path.rpartition("/")[2] for path in partition.paths]
        for partition in reader.partitions()
    ]
    assert file_names == [["a.warc", "b.warc"], ["c.warc.gz"]]
