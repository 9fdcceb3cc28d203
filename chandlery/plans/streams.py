"""Queries that replay historical data through the streaming jobs in micro-batches, with restarts."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.sources.datasets import CANDLES
from chandlery.streaming.ingestion import LateCorrections, PageDelivery, PageIngestion
from chandlery.streaming.monitors import (
    FeedIncidents,
    FetchProgress,
    QualityMonitor,
    StalledRequests,
)
from chandlery.streaming.replay import replay
from chandlery.streaming.series import HourlyRollup, LatestCandles, OpenGaps
from chandlery.workspace import new_shared_path


def stream_paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed pages into typed candles, delivering each page exactly once."""
    return replay(
        PageDelivery(spark, new_shared_path(spark, "page-delivery")), data_dir
    )


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each landed page that passes the quality checks into a new table."""
    return replay(
        PageIngestion(spark, new_shared_path(spark, "page-ingestion")), data_dir
    )


def stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored table from a stream of loads that may correct candles of any age."""
    job = LateCorrections(spark, new_shared_path(spark, "late-corrections"))
    job.table.append(CANDLES.read(spark, data_dir))
    return replay(job, data_dir)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly data quality metrics for incoming loads."""
    return replay(
        QualityMonitor(spark, new_shared_path(spark, "quality-monitor")), data_dir
    )


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one-minute loads into hourly candles, updating them when a minute is corrected."""
    return replay(
        HourlyRollup(spark, new_shared_path(spark, "hourly-rollup")), data_dir
    )


def stream_latest_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest loaded candle of each series."""
    return replay(
        LatestCandles(spark, new_shared_path(spark, "latest-candles")), data_dir
    )


def stream_open_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the gaps in each series that no load has filled yet."""
    return replay(OpenGaps(spark, new_shared_path(spark, "open-gaps")), data_dir)


def stream_feed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed feed calls into incidents per symbol."""
    return replay(
        FeedIncidents(spark, new_shared_path(spark, "feed-incidents")), data_dir
    )


def stream_stalled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each valid request went ten minutes without receiving a page."""
    job = StalledRequests(spark, new_shared_path(spark, "stalled-requests"))
    return replay(job, data_dir)


def stream_fetch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's pages, candles, waits and status (fetching, waiting, finished or failed)."""
    return replay(
        FetchProgress(spark, new_shared_path(spark, "fetch-progress")), data_dir
    )
