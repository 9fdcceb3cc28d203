"""Candle resampling to coarser intervals, and gap filling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chandlery.functions.clock import ms_between, utc_date
from chandlery.functions.intervals import (
    INTERVAL,
    INTERVAL_MS,
    OPEN_PERIOD,
    period_end,
    period_start,
)
from chandlery.functions.sql import alias_exprs, quote_columns
from chandlery.operators.ordered import BLOCK_PERIODS, series_order, with_sliding_window
from chandlery.operators.versions import deduplicate_candles
from chandlery.schema import CANDLE_COLUMNS, SERIES

PRICE_COLUMNS = ("open", "high", "low", "close")
ADDITIVE_COLUMNS = CANDLE_COLUMNS[CANDLE_COLUMNS.index("volume") :]

# OHLC aggregations that combine several candles into one. Assumes one row per open_time.
PRICE_AGGREGATIONS = {
    "open": "min_by(open, open_time)",
    "high": "max(high)",
    "low": "min(low)",
    "close": "max_by(close, open_time)",
}

DAILY_SCHEMA = (
    "symbol string, `interval` string, open_date date, candle_count bigint, "
    "open double, high double, low double, close double, volume double"
)

MAX_FILL_GAP = 20


def _roll_up(candles: DataFrame, target_intervals: Sequence[str]) -> DataFrame:
    labels = ", ".join(map(repr, target_intervals))
    # Propagate nulls so that a partial sum is not mistaken for a complete total.
    sum_aggs = {
        name: f"IF(count({name}) = count(*), sum({name}), NULL)"
        for name in ADDITIVE_COLUMNS
    }
    return (
        candles.drop("interval")
        .selectExpr("*", f"explode(array({labels})) AS {INTERVAL}")
        .groupBy(*SERIES, *alias_exprs(period=OPEN_PERIOD))
        .agg(*alias_exprs(**PRICE_AGGREGATIONS, **sum_aggs, pieces="sum(pieces)"))
        .selectExpr(
            f"{period_start('period')} AS open_time",
            f"{period_end('period')} AS close_time",
            *quote_columns((*SERIES, *PRICE_COLUMNS, *ADDITIVE_COLUMNS, "pieces")),
        )
    )


def resample(
    candles: DataFrame, source_interval: str, target_intervals: Sequence[str]
) -> DataFrame:
    """Resample stored candles from the source interval to each target interval.

    ``pieces`` counts the source candles, and ``complete`` is true when none are missing. If the
    first target evenly divides all the others, they are rolled up from it instead of the source.
    """
    df = deduplicate_candles(
        candles.filter(f"{INTERVAL} = '{source_interval}'")
    ).selectExpr("*", "1L AS pieces")
    finest_ms = INTERVAL_MS[target_intervals[0]]
    durations_ms = (
        *(INTERVAL_MS[target] for target in target_intervals),
        INTERVAL_MS["1d"],
    )
    if len(target_intervals) > 1 and all(
        duration % finest_ms == 0 for duration in durations_ms
    ):
        df = _roll_up(df, target_intervals[:1])
    duration = f"({ms_between('open_time', 'close_time')} + 1)"
    return _roll_up(df, target_intervals).selectExpr(
        "*", f"pieces = {duration} div {INTERVAL_MS[source_interval]} AS complete"
    )


def compute_daily_summary(
    candles: DataFrame, first_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate candles to one row per series and UTC day, matching ``DAILY_SCHEMA``.

    Duplicate keys are resolved by the highest ``first_by`` values, then by completeness.
    """
    return (
        deduplicate_candles(candles, (*PRICE_COLUMNS, "volume"), first_by)
        .groupBy(*SERIES, *alias_exprs(open_date=utc_date("open_time")))
        .agg(
            *alias_exprs(
                candle_count="count(*)", **PRICE_AGGREGATIONS, volume="sum(volume)"
            )
        )
    )


def fill_gaps(
    candles: DataFrame, max_gap: int = MAX_FILL_GAP, block_periods: int = BLOCK_PERIODS
) -> DataFrame:
    """Forward-fill gaps of up to ``max_gap`` periods with flat candles at the last close.

    Generated candles are flagged as ``filled``. Longer gaps are left entirely unfilled because
    they indicate an outage, which synthetic prices would hide.
    """
    df = deduplicate_candles(candles, (*PRICE_COLUMNS, "volume")).selectExpr(
        "*", f"{OPEN_PERIOD} AS period"
    )
    with_gaps = with_sliding_window(
        df,
        series_order(block_periods),
        after=1,
        gap="lead(period) OVER ({window}) - period - 1",
    )
    return with_gaps.selectExpr(
        "*", f"explode(sequence(0L, IF(gap BETWEEN 1 AND {max_gap}, gap, 0L))) AS ahead"
    ).selectExpr(
        *quote_columns(SERIES),
        f"IF(ahead = 0, open_time, {period_start('period + ahead')}) AS open_time",
        *(f"IF(ahead = 0, {column}, close) AS {column}" for column in PRICE_COLUMNS),
        "IF(ahead = 0, volume, 0D) AS volume",
        "ahead > 0 AS filled",
    )
