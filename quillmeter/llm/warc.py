"""Read and write web pages as WARC archives, with payload deduplication."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmeter.llm.warc_source import WarcSource
from quillmeter.operators.skew import join_group_aggregates
from quillmeter.session import add_package_to_worker_path
from quillmeter.sources.files import qualify_path

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DIGEST_LABEL = "sha256:"
_CUSTOM_HEADERS = ("Page-ID", "Payload-Length", "Refers-To-Page-ID")
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register_warc(spark: SparkSession) -> None:
    """Register the `format("warc")` data source in the session and enable filter pushdown.

    Use each loaded source only once. See `read_warc`, which explains and avoids this limitation.
    """
    add_package_to_worker_path(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    headers: Sequence[str] = (),
    payloads: bool = True,
) -> DataFrame:
    """Read the records at `path` that match `where`, pushing down predicates on headers.

    Spark keeps only one set of pushed filters per loaded source, so two uses of a source with
    different filters get each other's rows. Pushdown of downstream filters is therefore blocked,
    making the result safe to reuse, self-join or self-union. See `WarcSource` for the options.
    """
    register_warc(spark)
    reader = spark.read.format("warc").options(
        headers=",".join(headers),
        payloads=payloads,
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    records = reader.load(qualify_path(spark, path)).filter(where)
    return records.select(F.inline(F.array(F.struct("*"))))


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    **options: int,
) -> None:
    """Append one record per (`page_id`, `url`, `html`) row to the archives in `folder`.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: rows with the smallest ID become response records and the
    rest become revisit records. Null IDs sort last, and a null URL is omitted. Other columns are
    ignored.

    Payloads are never split across records, duplicate rows are preserved, and empty input produces
    an empty folder.
    """
    spark = pages.sparkSession
    register_warc(spark)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"size": F.length("payload"), "digest": F.sha2("payload", 256)}
    )
    duplicate_digests = (
        pages.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    pages = join_group_aggregates(pages, duplicate_digests, "digest", size="copies")
    records = _build_warc_records(pages, captured_at or datetime.now(UTC))
    records.write.format("warc").options(**options).mode("append").save(
        qualify_path(spark, folder)
    )


def list_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List the page, full payload size, digest and type of each record from `archive_pages`.

    For responses, size and digest are computed from the stored payload. Revisits have no payload,
    so only their headers are read; `refers_to` is the ID of the page that stores it.
    """

    def read_by_type(
        record_type: str, size: Column, digest: Column, payloads: bool
    ) -> DataFrame:
        type_filter = F.col("record_type") == record_type
        return read_warc(spark, folder, type_filter, _CUSTOM_HEADERS, payloads).select(
            F.col("page_id").cast("long"),
            size.cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            F.col("refers_to_page_id").cast("long").alias("refers_to"),
            F.col("target_uri").alias("url"),
        )

    declared_digest = F.replace("payload_digest", F.lit(_DIGEST_LABEL))
    responses = read_by_type(
        "response", F.length("payload"), F.sha2("payload", 256), payloads=True
    )
    return responses.union(
        read_by_type("revisit", F.col("payload_length"), declared_digest, False)
    )


def _build_warc_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    first_id = F.col("first_id")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    is_revisit = first_id.isNotNull() & ~first_id.eqNullSafe(F.col("page_id"))

    def build_record_id(page_id: Column) -> Column:
        """Build a name-based UUID, so a revisit can derive its response's ID without a lookup."""
        name_hash = F.md5(F.concat_ws(" ", F.lit(date), page_id, "digest"))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    custom_values = F.col("page_id"), F.col("size"), F.when(is_revisit, first_id)
    extra_headers = dict(zip(_CUSTOM_HEADERS, custom_values))
    extra_headers["WARC-Profile"] = F.when(is_revisit, REVISIT_PROFILE)
    header_values = F.array(*[value.cast("string") for value in extra_headers.values()])
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, "size").cast("binary")
    return pages.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        build_record_id(F.col("page_id")).alias("record_id"),
        F.lit(date).alias("date"),
        F.col("url").cast("string").alias("target_uri"),
        F.concat(F.lit(_DIGEST_LABEL), "digest").alias("payload_digest"),
        F.when(is_revisit, build_record_id(first_id)).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(F.lit(list(extra_headers)), header_values).alias("headers"),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )
