"""Time series analytics computed independently for each stored series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chandlery.analytics import backtest, indicators, outliers, resample
from chandlery.jobs.ingest import PREVIEW_ROWS, PREVIEW_VALUES
from chandlery.operators import versions
from chandlery.sources.datasets import CANDLES


def preview_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five candles of each stored series."""
    return versions.first_n_per_series(
        CANDLES.read(spark, data_dir), PREVIEW_VALUES, PREVIEW_ROWS
    )


def resample_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample one-minute candles to 5m, 15m, 1h and 4h instead of fetching those intervals."""
    return resample.resample(
        CANDLES.read(spark, data_dir), "1m", ("5m", "15m", "1h", "4h")
    )


def resample_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample hourly candles to calendar days, weeks and months."""
    return resample.resample(CANDLES.read(spark, data_dir), "1h", ("1d", "1w", "1M"))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps of up to 20 periods in each series with the last close."""
    return resample.fill_gaps(CANDLES.read(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close prices that deviate sharply from the centered rolling median."""
    return outliers.price_spikes(CANDLES.read(spark, data_dir))


def idle_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of zero-volume candles, which suggest trading halts or illiquidity."""
    return outliers.idle_runs(CANDLES.read(spark, data_dir))


def clipped_return_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier bounds for the log returns of each series using sigma clipping."""
    return outliers.return_limits(CANDLES.read(spark, data_dir))


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log returns, a moving average, Bollinger Bands and a Donchian channel."""
    return indicators.rolling(CANDLES.read(spark, data_dir))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, relative strength index and average true range."""
    return indicators.smoothed(CANDLES.read(spark, data_dir))


def trailing_day_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour high, low, volume and price change for each candle."""
    return indicators.compute_rolling_24h_stats(CANDLES.read(spark, data_dir))


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running volume-weighted average price and taker buy share per UTC day."""
    return indicators.compute_session_vwap(CANDLES.read(spark, data_dir))


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized and range-based volatility for each series."""
    return indicators.compute_daily_volatility(CANDLES.read(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown of each series and when it recovered."""
    return indicators.max_drawdown(CANDLES.read(spark, data_dir))


def asof_hourly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each sub-hourly candle to the latest hourly candle that had already closed."""
    return indicators.with_hourly_context(CANDLES.read(spark, data_dir))


def backtest_breakout(
    spark: SparkSession, data_dir: str, lookbacks: Sequence[int] = backtest.LOOKBACKS
) -> DataFrame:
    """Backtest a breakout strategy on each series and report its trades and compounded returns."""
    return backtest.breakout_trades(CANDLES.read(spark, data_dir), lookbacks)
