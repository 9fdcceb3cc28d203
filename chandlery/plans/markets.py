"""Cross-market analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.analytics import comovement, markets
from chandlery.sources.datasets import CANDLES, MARKETS

SETTLEMENT = "DOVX"


def _read_candles_and_markets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return CANDLES.read(spark, data_dir), MARKETS.read(spark, data_dir)


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers for each day."""
    return markets.find_top_movers(CANDLES.read(spark, data_dir))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up turnover by quote asset into daily, monthly, yearly and overall totals."""
    return markets.roll_up_turnover(*_read_candles_and_markets(spark, data_dir))


def settlement_turnover(
    spark: SparkSession, data_dir: str, asset: str = SETTLEMENT
) -> DataFrame:
    """Compute daily turnover per series in the settlement asset, using as-of exchange rates."""
    return markets.compute_settlement_turnover(
        *_read_candles_and_markets(spark, data_dir), asset
    )


def market_index(
    spark: SparkSession, data_dir: str, asset: str = SETTLEMENT
) -> DataFrame:
    """Compute a turnover-weighted hourly index of all markets quoted in the settlement asset."""
    return markets.market_index(*_read_candles_and_markets(spark, data_dir), asset)


def asset_conversion_rates(
    spark: SparkSession, data_dir: str, asset: str = SETTLEMENT
) -> DataFrame:
    """Compute each asset's daily price in the settlement asset via the shortest conversion path."""
    return markets.compute_conversion_rates(
        *_read_candles_and_markets(spark, data_dir), asset
    )


def cross_rate_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price deviations from implied cross rates, which indicate bad data or arbitrage."""
    return markets.compute_cross_rate_deviation(
        *_read_candles_and_markets(spark, data_dir)
    )


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of returns for each pair of markets."""
    return comovement.correlations(CANDLES.read(spark, data_dir))


def correlated_market_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group markets into the connected components of their correlation graph."""
    return comovement.find_correlated_groups(CANDLES.read(spark, data_dir))
