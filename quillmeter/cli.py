"""The command line. It ends with status 0 if the job succeeded, and with 1 if it failed."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quillmeter.functions.words import TOKENIZERS
from quillmeter.operators.pairs import merged_postings
from quillmeter.plans import inverted_index, word_count
from quillmeter.plans.corpus_refresh import BUCKETS, FILE_DROP_SCHEMA, StoredWordCounts
from quillmeter.plans.corpus_search import CorpusSearch
from quillmeter.plans.search_index import SearchIndex
from quillmeter.plans.steps import JobFailed, log
from quillmeter.plans.trip_analytics import TripAnalyticsJob
from quillmeter.plans.trip_catalog import TripCatalogJob
from quillmeter.plans.trip_compaction import DEFAULT_ROW_LIMIT, TripCompactionJob
from quillmeter.plans.trip_intake import TripIntakeJob
from quillmeter.plans.trip_loads import DeliveryLoader
from quillmeter.queries.registry import QUERIES
from quillmeter.session import get_session
from quillmeter.sources.files import require_disjoint_folders
from quillmeter.sources.raw_trips import DELIVERED_SCHEMA
from quillmeter.sources.tables import load_book_lines
from quillmeter.sources.text import LINE_SCHEMA, read_corpus
from quillmeter.sources.tsv import FORMATS
from quillmeter.streaming import text, trips
from quillmeter.streaming.feeds import read_file_stream

# The streaming jobs, with the format and the schema of the files that they read.
STREAMS = {
    "word-totals": (text.LiveWordTotals, "text", LINE_SCHEMA),
    "index": (text.LiveIndex, "parquet", FILE_DROP_SCHEMA),
    "curated-trips": (trips.LiveCuratedTrips, "parquet", DELIVERED_SCHEMA),
    "distinct-trips": (trips.LiveDistinctTrips, "parquet", DELIVERED_SCHEMA),
    "hourly-traffic": (trips.LiveHourlyTraffic, "parquet", DELIVERED_SCHEMA),
    "payment-share": (trips.LivePaymentShare, "parquet", DELIVERED_SCHEMA),
    "costliest-trips": (trips.LiveCostliestTrips, "parquet", DELIVERED_SCHEMA),
    "busy-spells": (trips.LiveBusySpells, "parquet", DELIVERED_SCHEMA),
}


def _create_database(spark: SparkSession, name: str) -> str:
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": name})
    return name


def _open_word_count_store(
    spark: SparkSession, args: argparse.Namespace
) -> StoredWordCounts:
    return StoredWordCounts(spark, args.store, args.buckets)


def _word_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the words of a text folder into sorted files, and export them."""
    word_count.count_into_files(
        spark, args.source, args.result, args.export, args.shards, args.tokenizer
    )


def _word_count_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the words of a text folder into the table word_counts, and export it."""
    database = _create_database(spark, args.database)
    tables = f"{database}.lines", f"{database}.word_counts"
    word_count.count_into_table(
        spark, args.source, *tables, args.export, args.tokenizer
    )


def _load_and_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a text folder to the managed table corpus, and show its most frequent words."""
    table = f"{_create_database(spark, args.database)}.corpus"
    word_count.load_and_count(spark, args.source, table, args.tokenizer).show()


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index a text folder into files of index lines, and export them."""
    inverted_index.index_into_files(
        spark, args.source, args.result, args.export, args.tokenizer
    )


def _index_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index a text folder into the table word_index, and export it."""
    database = _create_database(spark, args.database)
    tables = f"{database}.lines", f"{database}.word_index"
    inverted_index.index_into_table(
        spark, args.source, *tables, args.export, args.tokenizer
    )


def _merge_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add up files of word<TAB>count lines."""
    require_disjoint_folders(spark, source=args.source, result=args.result)
    word_count.merge_into_files(
        read_corpus(spark, args.source), args.result, args.shards
    )


def _merge_postings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Gather files of word<TAB>document lines into index lines."""
    require_disjoint_folders(spark, source=args.source, result=args.result)
    index = merged_postings(read_corpus(spark, args.source))
    inverted_index.write_index_lines(
        inverted_index.format_index_lines(index), args.result
    )


def _store_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a stored index and its word totals from a text folder."""
    _open_word_count_store(spark, args).build(
        read_corpus(spark, args.source, with_paths=True)
    )


def _apply_drops(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a stored index and its word totals up to date with a Parquet table of uploads."""
    _open_word_count_store(spark, args).apply(spark.read.parquet(args.drops))


def _publish_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Lay the current state of a stored index out for searching."""
    require_disjoint_folders(spark, store=args.store, index=args.index)
    SearchIndex(spark, args.index).publish(
        _open_word_count_store(spark, args).document_postings()
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the documents of a published index that best match a text."""
    searches = spark.range(1).select(
        F.col("id").alias("search_id"), F.lit(args.text).alias("search_text")
    )
    hits = SearchIndex(spark, args.index).rank(searches)
    hits.orderBy("place").drop("search_id").show(truncate=False)


def _build_search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the index that result pages are made from, of a folder's table book_lines."""
    require_disjoint_folders(spark, tables=args.tables, index=args.index)
    CorpusSearch(spark, args.index).build(load_book_lines(spark, args.tables))


def _result_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a Parquet table of searches into the table result_pages, and show its first rows."""
    table = f"{_create_database(spark, args.database)}.result_pages"
    pages = CorpusSearch(spark, args.index).store_pages(
        spark.read.parquet(args.searches), table
    )
    pages.orderBy("search_id", "place").show(truncate=60)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a result current from the files that arrive in a folder."""
    job_type, source, schema = STREAMS[args.job]
    job = job_type(spark, args.result)
    feed = read_file_stream(spark, args.source, args.schema or schema, source)
    if args.every:
        job.start(feed, args.checkpoint, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(feed, args.checkpoint)


def _trips(spark: SparkSession, args: argparse.Namespace) -> None:
    """Curate raw trips, build the five reports and export them."""
    targets = args.curated, _create_database(spark, args.database), args.export
    TripAnalyticsJob(
        spark, args.source, *targets, args.year, args.costliest, args.storage
    ).run()


def _load_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the daily deliveries of raw trips that are not loaded yet to a curated table."""
    loaded = DeliveryLoader(spark, args.store).load(spark.read.parquet(args.source))
    log.info("loaded %d deliveries", loaded)


def _intake_trips(spark: SparkSession, args: argparse.Namespace) -> None:
    """Curate the usable files of a trip folder, and copy the others to quarantine."""
    refused = TripIntakeJob(spark, args.source, args.curated, args.quarantine).run()
    log.info("refused %d files", refused)


def _publish_trips(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish trip files as the tables raw_trips and trips, and show their figures by month."""
    database = _create_database(spark, args.database)
    job = TripCatalogJob(
        spark, args.source, f"{database}.raw_trips", f"{database}.trips"
    )
    job.run()
    job.reconcile().orderBy(F.desc("raw_rows")).show()


def _compact_trips(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of a curated table, and show the months that were rewritten."""
    TripCompactionJob(spark, args.curated, args.row_limit).run().filter(
        "rewritten"
    ).show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result = QUERIES[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quillmeter", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *positional: str, tokenizer: str = ""
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        purpose = inspect.getdoc(run)
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(run=run)
        for argument in positional:
            options.add_argument(argument)
        if tokenizer:
            options.add_argument("--tokenizer", choices=TOKENIZERS, default=tokenizer)
        return options

    for sharded in (
        command(_word_count, "source", "result", "export", tokenizer="folded"),
        command(_merge_counts, "source", "result"),
    ):
        sharded.add_argument("--shards", type=int, default=word_count.DEFAULT_SHARDS)
    command(
        _word_count_table, "source", "database", "export", tokenizer="letters_cased"
    )
    command(_load_and_count, "source", "database", tokenizer="alnum")
    command(_index, "source", "result", "export", tokenizer="folded")
    command(_index_table, "source", "database", "export", tokenizer="letters")
    command(_merge_postings, "source", "result")
    for stored in (
        command(_store_index, "source", "store"),
        command(_apply_drops, "drops", "store"),
        command(_publish_index, "store", "index"),
    ):
        stored.add_argument(
            "--buckets", type=int, default=BUCKETS, help="the same for one store"
        )
    command(_search, "index", "text")
    command(_build_search, "tables", "index")
    command(_result_pages, "index", "searches", "database")

    reports = command(_trips, "source", "curated", "database", "export")
    reports.add_argument(
        "--year", type=int, required=True, help="the year of the hourly averages"
    )
    reports.add_argument(
        "--costliest", type=int, default=10, help="how many costly trips to list"
    )
    reports.add_argument("--storage", choices=FORMATS, default="parquet")
    command(_load_deliveries, "source", "store")
    command(_intake_trips, "source", "curated", "quarantine")
    command(_publish_trips, "source", "database")
    compaction = command(_compact_trips, "curated")
    compaction.add_argument(
        "--row-limit", type=int, default=DEFAULT_ROW_LIMIT, help="per file"
    )

    stream = command(_stream)
    stream.add_argument("job", choices=STREAMS)
    for folder in ("source", "result", "checkpoint"):
        stream.add_argument(folder)
    stream.add_argument(
        "--schema", help="the columns of the files, if not the usual ones"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch every '5 minutes', say"
    )

    query = command(_query)
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument("tables")
    query.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or get_session(), args)
    except (JobFailed, PySparkException, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
