"""Queries that validate, plan and run ingestion requests."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from chandlery.analytics.feed import find_unfinished_ranges
from chandlery.functions.clock import utc_date
from chandlery.jobs import ingest
from chandlery.operators import requests
from chandlery.operators.requests import APPEND, UPSERT
from chandlery.operators.splits import compute_split_points
from chandlery.plans.scratch import (
    create_empty_table,
    save_report,
    new_table_name,
    create_seeded_table,
)
from chandlery.sources.candle_sink import CandleSink
from chandlery.sources.candle_table import (
    CandleTable,
    VersionedCandleTable,
    get_table_location,
)
from chandlery.sources.catalog_table import CatalogCandleTable
from chandlery.sources.datasets import REQUESTS, RESPONSES
from chandlery.sources.partitioned import limit_listing_parallelism
from chandlery.sources.pooled_feed import paginate_ranges
from chandlery.sources.recorded_feed import read_ranges
from chandlery.streaming.ingestion import LateCorrections
from chandlery.streaming.replay import replay
from chandlery.workspace import new_shared_path, stage

# Offset added to load IDs so that every load has a higher revision than any run.
_AFTER_ALL_RUNS = 2**64


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests, adding defaults, millisecond bounds and a rejection reason if invalid."""
    raw_requests = REQUESTS.read(spark, data_dir)
    return requests.validate(requests.normalize_dates(raw_requests)).drop(
        "submitted_at"
    )


def day_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's raw dates and the corresponding bounds in epoch milliseconds."""
    dates = REQUESTS.read(spark, data_dir).select(
        "request_id", "start_date", "end_date"
    )
    return requests.with_range_bounds(dates)


def plan_fetch_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each requested range into disjoint slices of at most one page for parallel fetching."""
    return requests.split_into_slices(REQUESTS.read(spark, data_dir)).drop("page_limit")


def coalesce_request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping or adjacent date ranges per series so that no day is fetched twice."""
    return requests.merge_date_ranges(REQUESTS.read(spark, data_dir))


def source_paged_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each request's candles by replaying cursor pagination over the landed pages.

    Failed requests are saved to a report with their cause, plus the status and body for HTTP errors.
    """
    result = read_ranges(
        REQUESTS.read(spark, data_dir), RESPONSES.read(spark, data_dir)
    )
    save_report(result.failures, "failed-fetches")
    return result.candles


def resume_broken_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume interrupted or failed fetches from their cursors, paginating over all landed candles."""
    responses = RESPONSES.read(spark, data_dir)
    result = paginate_ranges(find_unfinished_ranges(responses), responses)
    save_report(result.progress, "resumed-pages")
    return result.candles


def _ingest_into(
    table: CandleTable, data_dir: str, mode: str | None = None
) -> DataFrame:
    runs = REQUESTS.read(table.spark, data_dir)
    if mode is not None:
        runs = runs.filter(f"coalesce(write_mode, '{UPSERT}') = '{mode}'")
    save_report(
        ingest.ingest(runs, RESPONSES.read(table.spark, data_dir), table), "runs"
    )
    return table.read()


def ingest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all upsert runs to a seeded table and return its rows. The runs are idempotent."""
    return _ingest_into(create_seeded_table(spark, data_dir), data_dir, UPSERT)


def ingest_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all append runs to an empty table as an initial load, without matching on keys."""
    return _ingest_into(create_empty_table(spark), data_dir, APPEND)


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all append and upsert runs to a seeded table in ID order and return its rows."""
    return _ingest_into(create_seeded_table(spark, data_dir), data_dir)


def _run_queue_with_restart(runs: DataFrame, data_dir: str, table: CandleSink) -> None:
    spark = runs.sparkSession
    responses = RESPONSES.read(spark, data_dir)
    ledger_path = new_shared_path(spark, "ledger")
    for stop_after in (*compute_split_points(runs, "request_id", 2), None):
        ingest.RunQueue(spark, table, ledger_path).resume(runs, responses, stop_after)


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new table from a run queue that stops halfway and then resumes from its ledger."""
    table = VersionedCandleTable(spark, new_shared_path(spark, "candles"))
    _run_queue_with_restart(REQUESTS.read(spark, data_dir), data_dir, table)
    return table.read()


def ingest_into_catalog(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    start: datetime = datetime(2024, 2, 28, 12, tzinfo=UTC),
    end: datetime = datetime(2024, 3, 1, 12, tzinfo=UTC),
) -> DataFrame:
    """Ingest queued runs, then streamed loads, into a catalog table and return partition stats.

    ``range_rows`` counts the candles from ``start`` (inclusive) to ``end`` (exclusive). ``name``
    has the form ``catalog.namespace.table``. Any catalog other than the session catalog must
    support ``MERGE``.
    """
    name = name or f"spark_catalog.{new_table_name(spark)}"
    revision_type = "decimal(21,0)"
    if name.startswith("spark_catalog."):
        path = get_table_location(spark, name) or new_shared_path(spark, "candles")
        table = VersionedCandleTable(spark, path, name, revision_type)
    else:
        table = CatalogCandleTable(spark, name, revision_type=revision_type)
    _run_queue_with_restart(
        requests.normalize_dates(REQUESTS.read(spark, data_dir)), data_dir, table
    )
    stream = LateCorrections(
        spark, new_shared_path(spark, "corrections"), table, _AFTER_ALL_RUNS
    )
    replay(stream, data_dir)
    partition_columns = ["open_date", "symbol"]
    open_date_expr = f"{utc_date('open_time')} AS open_date"
    rows_in_range = table.read_range(None, start, end).selectExpr(
        open_date_expr, "symbol"
    )
    partition_stats = (
        table.describe_partitions()
        .join(
            rows_in_range.groupBy(partition_columns).count(), partition_columns, "left"
        )
        .selectExpr(
            *partition_columns,
            "row_count",
            "volume",
            "coalesce(count, 0) AS range_rows",
        )
    )
    # A catalog table's directories are listed lazily, when its rows are materialized.
    with limit_listing_parallelism(spark):
        return stage(partition_stats, "partitions")


def ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each request's candle count and first five candles. No table is created or changed."""
    return ingest.preview_requests(
        REQUESTS.read(spark, data_dir), RESPONSES.read(spark, data_dir)
    )


def ingest_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's outcome and the number of rows it writes."""
    outcomes = ingest.evaluate_runs(
        REQUESTS.read(spark, data_dir), RESPONSES.read(spark, data_dir)
    )
    return outcomes.select("request_id", "outcome", "rows_written", "succeeded")
