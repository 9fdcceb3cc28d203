"""Command-line interface, ``python -m chandlery``. Each subcommand runs one library job."""

import inspect
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chandlery import protocol
from chandlery.jobs import loads, upkeep
from chandlery.jobs.ingest import RunQueue, run_request
from chandlery.jobs.landing import ARCHIVE_AFTER_DAYS, ResponseArchive
from chandlery.operators.requests import (
    DEFAULT_INTERVAL,
    DEFAULT_SYMBOL,
    UPSERT,
    WRITE_MODES,
    Request,
    normalize_dates,
)
from chandlery.plans.catalog import named_queries
from chandlery.session import local_session
from chandlery.sources.candle_sink import CandleSink
from chandlery.sources.candle_table import CandleTable
from chandlery.sources.catalog_table import CatalogCandleTable
from chandlery.sources.datasets import LOADS, REQUESTS, RESPONSES
from chandlery.sources.feed_client import DEFAULT_LANES, HttpTransport
from chandlery.sources.live_feed import LiveFeed
from chandlery.sources.recorded_feed import RecordedFeed
from chandlery.streaming.ingestion import (
    LateCorrections,
    PageDelivery,
    PageIngestion,
    UpsertJob,
)
from chandlery.streaming.monitors import (
    FeedIncidents,
    FetchProgress,
    QualityMonitor,
    StalledRequests,
)
from chandlery.streaming.series import HourlyRollup, LatestCandles, OpenGaps
from chandlery.workspace import PARQUET_SETTINGS, save, settings

API_KEY_ENV_VAR = "CHANDLERY_API_KEY"

STREAM_JOBS = {
    "deliver-pages": PageDelivery,
    "ingest-pages": PageIngestion,
    "late-corrections": LateCorrections,
    "hourly-rollup": HourlyRollup,
    "latest-candles": LatestCandles,
    "open-gaps": OpenGaps,
    "quality-monitor": QualityMonitor,
    "feed-incidents": FeedIncidents,
    "fetch-progress": FetchProgress,
    "stalled-requests": StalledRequests,
}

FAILED, MISUSED = 1, 2


def _fail(message: str, exit_code: int = FAILED) -> int:
    print(message, file=sys.stderr)
    return exit_code


def _build_live_feed(options: Namespace) -> LiveFeed:
    transport = HttpTransport(
        options.url, os.environ.get(API_KEY_ENV_VAR), options.timeout
    )
    return LiveFeed(transport, options.lanes)


def _build_sink(spark: SparkSession, options: Namespace) -> CandleSink | None:
    if options.catalog_table:
        return CatalogCandleTable(spark, options.catalog_table)
    return (
        CandleTable(spark, options.table, options.table_name) if options.table else None
    )


def _build_versioned_catalog_table(
    spark: SparkSession, options: Namespace, revision_type: str
) -> CandleSink:
    return CatalogCandleTable(spark, options.catalog_table, revision_type=revision_type)


def _summarise(
    report: DataFrame, success_column: str, item_label: str, report_path: str | None
) -> int:
    if report_path:
        report = save(report, report_path)
    total, failed, rows_written = report.selectExpr(
        "count(*)", f"count_if(NOT {success_column})", "coalesce(sum(rows_written), 0)"
    ).first()
    print(f"Wrote {rows_written} rows from {total - failed} of {total} {item_label}")
    return _fail(f"{failed} {item_label} failed") if failed else 0


def _run_ingest(spark: SparkSession, options: Namespace) -> int:
    """Fetch, validate and write candles for one series and time range."""
    sink = _build_sink(spark, options)
    if sink is None and not options.dry_run:
        return _fail("Give --table, --catalog-table or --dry-run", MISUSED)
    request = Request(
        start_date=options.start_date,
        end_date=options.end_date,
        start_ms=options.start_ms,
        end_ms=options.end_ms,
        symbol=options.symbol,
        interval=options.interval,
        write_mode=options.mode,
        dry_run=options.dry_run,
        batch_size=options.batch_size,
    )
    if options.responses:
        feed = RecordedFeed(RESPONSES.at(spark, options.responses))
    else:
        feed = _build_live_feed(options)
    report, sample = run_request(spark, request, feed, sink)
    if not report.succeeded:
        return _fail(f"{report.outcome}: {report.error}")
    print(f"Fetched {report.fetched} candles and wrote {report.rows_written}")
    for candle in sample:
        print(*candle, sep="\t")
    return 0


def _run_queue(spark: SparkSession, options: Namespace) -> int:
    """Process the requests not yet marked as finished in the ledger."""
    table = options.table or _build_versioned_catalog_table(spark, options, "bigint")
    queue = RunQueue(spark, table, options.ledger)
    reader = spark.read.schema(f"{REQUESTS.schema}, start_ms bigint, end_ms bigint")
    requests = normalize_dates(reader.parquet(options.requests))
    try:
        pending = queue.pending(requests, options.stop_after)
    except ValueError as duplicate_id_error:
        return _fail(str(duplicate_id_error))
    if options.responses:
        responses = RESPONSES.at(spark, options.responses)
    else:
        responses = _build_live_feed(options).responses(pending)
    report = queue.resume(requests, responses, options.stop_after)
    if options.url and options.land:
        with settings(spark, PARQUET_SETTINGS):
            responses.write.parquet(options.land, mode="append")
    return _summarise(report, "succeeded", "runs", options.report)


def _run_load(spark: SparkSession, options: Namespace) -> int:
    """Validate typed loads and write those that pass."""
    incoming = LOADS.at(spark, options.loads)
    report = loads.apply_loads(incoming, _build_sink(spark, options), options.mode)
    return _summarise(report, "accepted", "loads", options.report)


def _run_compact(spark: SparkSession, options: Namespace) -> int:
    """Compact partitions that have duplicate keys or many small files."""
    upkeep.compact(CandleTable(spark, options.table))
    return 0


def _run_archive(spark: SparkSession, options: Namespace) -> int:
    """Store raw responses and move old ones from the live folder to the archive."""
    archive = ResponseArchive(spark, options.folder, options.after_days)
    archive.add(RESPONSES.at(spark, options.responses))
    return 0


def _run_stream(spark: SparkSession, options: Namespace) -> int:
    """Run a streaming job on landing folders, resuming from its last checkpoint."""
    job_class = STREAM_JOBS[options.job]
    if len(options.landing) != len(job_class.inputs):
        input_names = ", ".join(dataset.name for dataset in job_class.inputs)
        return _fail(
            f"{options.job} needs a landing folder for each of: {input_names}", MISUSED
        )
    if not options.catalog_table:
        job = job_class(spark, options.folder)
    elif issubclass(job_class, UpsertJob):
        table = _build_versioned_catalog_table(spark, options, job_class.revision_type)
        job = job_class(spark, options.folder, table)
    else:
        return _fail(f"{options.job} writes no candle table", MISUSED)
    streams = job.streams(options.landing, options.max_batch_bytes)
    job.start(*streams, every=options.every).awaitTermination()
    return 0


def _run_query(spark: SparkSession, options: Namespace) -> int:
    """Run a predefined query on a data folder."""
    result = named_queries()[options.name](spark, options.data_dir)
    if options.output:
        save(result, options.output)
    else:
        result.show(truncate=False)
    return 0


def _list_queries() -> int:
    """List the predefined queries."""
    for name, query in sorted(named_queries().items()):
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _add_feed_options(parser: ArgumentParser) -> None:
    feed_group = parser.add_mutually_exclusive_group(required=True)
    feed_group.add_argument(
        "--url", help=f"the candle endpoint; a key is read from {API_KEY_ENV_VAR}"
    )
    feed_group.add_argument(
        "--responses", help="replay the responses landed at this path instead"
    )
    parser.add_argument(
        "--lanes", type=int, default=DEFAULT_LANES, help="calls in flight at once"
    )
    parser.add_argument(
        "--timeout", type=float, default=protocol.TIMEOUT_S, help="in seconds"
    )


def _add_table_options(parser: ArgumentParser, required: bool) -> None:
    table_group = parser.add_mutually_exclusive_group(required=required)
    table_group.add_argument("--table", help="folder of a Parquet candle table")
    table_group.add_argument(
        "--catalog-table", help="full name of a table whose catalog has MERGE"
    )


def _add_target_options(parser: ArgumentParser, required: bool) -> None:
    _add_table_options(parser, required)
    parser.add_argument(
        "--table-name", help="also register --table, as in market.candles"
    )
    parser.add_argument("--mode", choices=WRITE_MODES, default=UPSERT)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="chandlery", description="Ingest and analyse market candles."
    )
    parser.add_argument(
        "--local", action="store_true", help="run Spark on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable[..., int]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    ingest = add_command("ingest", _run_ingest)
    ingest.add_argument("--symbol", default=DEFAULT_SYMBOL)
    ingest.add_argument("--interval", default=DEFAULT_INTERVAL)
    for bound, label in (("start", "first"), ("end", "last")):
        bound_group = ingest.add_mutually_exclusive_group(required=True)
        bound_group.add_argument(f"--{bound}-date", help=f"{label} UTC day, YYYY-MM-DD")
        bound_group.add_argument(
            f"--{bound}-ms", type=int, help=f"{label} open time in epoch milliseconds"
        )
    ingest.add_argument("--batch-size", type=int, default=protocol.MAX_PAGE_SIZE)
    ingest.add_argument(
        "--dry-run", action="store_true", help="fetch and parse, but do not write"
    )
    _add_feed_options(ingest)
    _add_target_options(ingest, required=False)

    queue = add_command("queue", _run_queue)
    queue.add_argument("requests", help="Parquet path of the requests")
    _add_table_options(queue, required=True)
    queue.add_argument(
        "--ledger", required=True, help="folder of the record of finished runs"
    )
    queue.add_argument(
        "--stop-after", type=int, help="the last request_id to carry out now"
    )
    queue.add_argument("--report", help="save how each run ended to this new folder")
    queue.add_argument(
        "--land", help="add the calls made to --url to this folder of responses"
    )
    _add_feed_options(queue)

    load = add_command("load", _run_load)
    load.add_argument("loads", help="Parquet path of the loads")
    load.add_argument("--report", help="save each load's verdict to this new folder")
    _add_target_options(load, required=True)

    add_command("compact", _run_compact).add_argument(
        "table", help="folder of the candle table"
    )

    archive = add_command("archive", _run_archive)
    archive.add_argument("responses", help="Parquet path of the landed responses")
    archive.add_argument("folder", help="the folder that holds live/ and archive/")
    archive.add_argument("--after-days", type=int, default=ARCHIVE_AFTER_DAYS)

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("landing", nargs="+", help="where the input arrives")
    stream.add_argument(
        "--folder", required=True, help="holds the job's tables and progress"
    )
    stream.add_argument(
        "--every", help='keep running, as in "1 minute"; otherwise catch up'
    )
    stream.add_argument(
        "--max-batch-bytes", type=int, help="by default 256 MiB for each core"
    )
    stream.add_argument(
        "--catalog-table", help="upsert candles here instead of into --folder"
    )

    query = add_command("query", _run_query)
    query.add_argument("name", choices=sorted(named_queries()), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )

    add_command("queries", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a run failed or was empty."""
    options = _build_parser().parse_args(argv)
    if options.run is _list_queries:
        return _list_queries()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chandlery").setLevel(logging.INFO)
    spark = local_session() if options.local else SparkSession.builder.getOrCreate()
    return options.run(spark, options)
