"""Monitoring queries for feed health, data completeness and backfill planning."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.analytics import completeness, feed
from chandlery.sources.datasets import CANDLES, LOADS, MARKETS, REQUESTS, RESPONSES
from chandlery.workspace import new_shared_path, save


def page_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candle count, running total and next cursor for each page of each fetch."""
    return feed.page_progress(RESPONSES.read(spark, data_dir))


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursors from which interrupted or failed runs can resume."""
    return feed.find_cursors_to_refetch(RESPONSES.read(spark, data_dir)).drop(
        "page_limit"
    )


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retries, throttling, errors and response times by day."""
    return feed.compute_daily_health(RESPONSES.read(spark, data_dir))


def rate_budget_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report by minute whether all runs combined exceeded 1,200 calls in any 60-second window."""
    return feed.compute_rate_limit_usage(RESPONSES.read(spark, data_dir))


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each requested range is already stored, so completed work can be skipped."""
    requests = REQUESTS.read(spark, data_dir)
    candles = CANDLES.read(spark, data_dir)
    return completeness.compute_request_coverage(requests, candles)


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next start cursor and lag of each stored series, to drive incremental runs."""
    return completeness.compute_freshness(
        CANDLES.read(spark, data_dir), MARKETS.read(spark, data_dir)
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missing candles within each stored series."""
    return completeness.gaps(CANDLES.read(spark, data_dir))


def _round_trip_as_requests(ranges: DataFrame) -> DataFrame:
    """Write ranges as requests in a new data directory and read them back in the input schema."""
    path = REQUESTS.path_in(new_shared_path(ranges.sparkSession, "planned-requests"))
    saved_requests = save(completeness.build_upsert_requests(ranges), path)
    return saved_requests.select(
        *(saved_requests[name].cast(data_type) for name, data_type in ranges.dtypes)
    )


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest date ranges that backfill all incomplete days and write them as requests."""
    return _round_trip_as_requests(
        completeness.find_backfill_ranges(CANDLES.read(spark, data_dir))
    )


def catch_up_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date range each lagging series needs to catch up and write it as a request."""
    candles = CANDLES.read(spark, data_dir)
    markets = MARKETS.read(spark, data_dir)
    return _round_trip_as_requests(completeness.find_catch_up_ranges(candles, markets))


def unfinished_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candles that were last loaded before their period closed and must be refetched."""
    return completeness.find_unclosed_candles(LOADS.read(spark, data_dir))
