"""Technical indicators per series, computed without shuffling a whole series to a single task."""

from pyspark.sql import DataFrame

from chandlery.functions.clock import DAY_MS, ms_between, utc_date
from chandlery.functions.intervals import INTERVAL, labels_up_to
from chandlery.functions.sql import column_list_sql, alias_exprs, is_in, quote_columns
from chandlery.operators.asof import asof_join
from chandlery.operators.joins import lookup_join
from chandlery.operators.ordered import (
    BLOCK,
    BLOCK_PERIODS,
    WindowAggregate,
    with_running_aggregates,
    series_order,
    with_sliding_window,
    with_trailing_aggregates,
)
from chandlery.operators.smoothing import apply_ema
from chandlery.operators.versions import deduplicate_candles, deduplicate_hourly_candles
from chandlery.schema import KEY, SERIES

# A series has at most 86,400 candles per day, which fits in a single window partition.
_INTRADAY_WINDOW = (
    f"PARTITION BY {column_list_sql(SERIES)}, open_date ORDER BY open_time"
)


def _with_open_date(candles: DataFrame) -> DataFrame:
    return candles.selectExpr("*", f"{utc_date('open_time')} AS open_date")


def rolling(candles: DataFrame, block_periods: int = BLOCK_PERIODS) -> DataFrame:
    """Compute log returns and the 20-candle SMA, Bollinger Bands (2 sigma) and Donchian channel."""
    window_20 = "OVER ({window} ROWS 19 PRECEDING)"
    windowed = with_sliding_window(
        deduplicate_candles(candles, ("high", "low", "close")).filter("close > 0"),
        series_order(block_periods),
        before=19,
        log_return="ln(close / lag(close) OVER ({window}))",
        is_full="lag(close, 19) OVER ({window}) IS NOT NULL",
        mean=f"avg(close) {window_20}",
        deviation=f"stddev_pop(close) {window_20}",
        highest=f"max(high) {window_20}",
        lowest=f"min(low) {window_20}",
    )
    indicators = {
        "mean_20": "mean",
        "upper_band": "mean + 2 * deviation",
        "lower_band": "mean - 2 * deviation",
        "high_20": "highest",
        "low_20": "lowest",
    }
    return windowed.selectExpr(
        *quote_columns(KEY),
        "log_return",
        *(f"IF(is_full, {expr}, NULL) AS {name}" for name, expr in indicators.items()),
    )


def smoothed(candles: DataFrame, block_periods: int = BLOCK_PERIODS) -> DataFrame:
    """Compute exponential moving averages, RSI and ATR from the start of each series."""
    ordering = series_order(block_periods)
    with_previous = with_running_aggregates(
        ordering.with_blocks(deduplicate_candles(candles, ("high", "low", "close"))),
        ordering,
        before=WindowAggregate("max", "struct(open_time, close)", inclusive=False),
    )
    change_exprs = {
        "gain": "greatest(close - before.close, 0D)",
        "loss": "greatest(before.close - close, 0D)",
        "atr_14": "greatest(high - low, abs(high - before.close), abs(low - before.close))",
    }
    ema_inputs = with_previous.selectExpr(
        *quote_columns((*KEY, BLOCK)),
        "close AS ema_12",
        "close AS ema_26",
        *(
            f"IF(before IS NULL, NULL, {expr}) AS {name}"
            for name, expr in change_exprs.items()
        ),
    )
    smoothing_factors = {
        "ema_12": 2 / 13,
        "ema_26": 2 / 27,
        **dict.fromkeys(change_exprs, 1 / 14),
    }
    return apply_ema(ema_inputs, ordering, smoothing_factors).selectExpr(
        *quote_columns(KEY),
        "ema_12",
        "ema_26",
        "IF(gain + loss < 1e-100, 50D, 100 * gain / (gain + loss)) AS rsi_14",
        "atr_14",
    )


def compute_rolling_24h_stats(candles: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour count, high, low, volume and growth for each candle."""
    return with_trailing_aggregates(
        deduplicate_candles(candles, ("open", "high", "low", "close", "volume")),
        SERIES,
        "open_time",
        DAY_MS,
        candles_24h=WindowAggregate("sum", "1L"),
        high_24h=WindowAggregate("max", "high"),
        low_24h=WindowAggregate("min", "low"),
        volume_24h=WindowAggregate("sum", "volume"),
        oldest=WindowAggregate("min", "struct(open_time, open)"),
    ).selectExpr(
        *quote_columns(KEY),
        "candles_24h",
        "high_24h",
        "low_24h",
        "volume_24h",
        "IF(oldest.open > 0, close / oldest.open, NULL) AS growth_24h",
    )


def compute_session_vwap(candles: DataFrame) -> DataFrame:
    """Compute cumulative volume, VWAP and taker buy share within each UTC day."""

    def build_session_sum(value: str, required_column: str) -> str:
        return (
            f"sum(IF(volume > 0 AND {required_column} IS NOT NULL, {value}, NULL)) "
            f"OVER ({_INTRADAY_WINDOW} ROWS UNBOUNDED PRECEDING)"
        )

    def build_volume_ratio(column: str) -> str:
        return f"{build_session_sum(column, column)} / {build_session_sum('volume', column)}"

    volumes = deduplicate_candles(
        candles, ("volume", "quote_asset_volume", "taker_buy_base_volume")
    )
    return _with_open_date(volumes).selectExpr(
        *quote_columns(KEY),
        f"coalesce({build_session_sum('volume', 'volume')}, 0D) AS session_volume",
        f"{build_volume_ratio('quote_asset_volume')} AS vwap",
        f"{build_volume_ratio('taker_buy_base_volume')} AS buy_share",
    )


def compute_daily_volatility(candles: DataFrame) -> DataFrame:
    """Compute daily realized volatility from returns and Parkinson volatility from ranges."""
    prices = deduplicate_candles(candles, ("high", "low", "close")).filter(
        "least(high, low, close) > 0"
    )
    return (
        _with_open_date(prices)
        .selectExpr(
            "*", f"ln(close / lag(close) OVER ({_INTRADAY_WINDOW})) AS log_return"
        )
        .groupBy(*SERIES, "open_date")
        .agg(
            *alias_exprs(
                candle_count="count(*)",
                realized="sqrt(sum(log_return * log_return))",
                range_based="sqrt(sum(pow(ln(high / low), 2)) / (4 * ln(2)))",
            )
        )
    )


def max_drawdown(candles: DataFrame, block_periods: int = BLOCK_PERIODS) -> DataFrame:
    """Compute each series' maximum drawdown, with its peak, trough and recovery times."""
    prices = deduplicate_candles(candles, ("close",)).filter("close > 0")
    # Break ties on close by taking the earliest candle as the peak.
    peak = WindowAggregate("max", "struct(close, -unix_micros(open_time) AS earliness)")
    troughs = (
        with_running_aggregates(prices, series_order(block_periods), peak=peak)
        .groupBy(*SERIES)
        .agg(
            *alias_exprs(
                trough="min(struct(close / peak.close AS ratio, open_time, peak))"
            )
        )
        .selectExpr(
            *quote_columns(SERIES),
            "1 - trough.ratio AS drawdown",
            "IF(trough.ratio < 1, timestamp_micros(-trough.peak.earliness), NULL) AS peak_time",
            "IF(trough.ratio < 1, trough.open_time, NULL) AS trough_time",
            "trough.peak.close AS peak_close",
        )
    )
    has_recovered = "open_time > trough_time AND close >= peak_close"
    return (
        lookup_join(prices, troughs, SERIES, "inner")
        .groupBy(*SERIES, "drawdown", "peak_time", "trough_time")
        .agg(*alias_exprs(recovered_time=f"min(IF({has_recovered}, open_time, NULL))"))
    )


def with_hourly_context(candles: DataFrame) -> DataFrame:
    """As-of join each sub-hourly candle to the latest hourly candle closed before it opened."""
    sub_hourly_candles = deduplicate_candles(
        candles.filter(is_in(INTERVAL, labels_up_to("30m"))), ("close",)
    )
    hourly_candles = deduplicate_hourly_candles(
        candles, ("close_time", "high", "low", "close")
    )
    hourly_columns = ("close_time", "open_time", "high", "low", "close")
    return asof_join(
        sub_hourly_candles,
        hourly_candles,
        "symbol",
        "open_time",
        hourly_columns,
        inclusive=False,
    ).selectExpr(
        *quote_columns(KEY),
        "close",
        *(f"fact.{name} AS hour_{name}" for name in hourly_columns[1:]),
        f"{ms_between('fact.close_time', 'open_time')} AS age_ms",
    )
