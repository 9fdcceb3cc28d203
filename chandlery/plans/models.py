"""Queries that train and apply models on the stored candles."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from chandlery.analytics import forecasts, patterns
from chandlery.sources.datasets import CANDLES

CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)


def forecast_range(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the forecast and actual price range for each hour from the cutoff onward."""
    return forecasts.forecast_range(CANDLES.read(spark, data_dir), cutoff)


def predict_direction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each hour's probability of a higher close and its outcome, from the cutoff onward."""
    return forecasts.predict_direction(CANDLES.read(spark, data_dir), cutoff)


def cluster_trading_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group markets into four clusters by their trading activity per hour of day."""
    return patterns.cluster_by_trading_hours(CANDLES.read(spark, data_dir))


def score_candle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalies among candles that pass all quality rules and rank them within each series."""
    return patterns.rank_anomalies(CANDLES.read(spark, data_dir))
