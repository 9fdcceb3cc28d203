"""Outlier detection for candles that pass load validation."""

from pyspark.sql import DataFrame

from chandlery.functions.sql import let, alias_exprs, evaluate_once, quote_columns
from chandlery.operators.clipping import EXTREMES_PER_GROUP, sigma_clip
from chandlery.operators.ordered import (
    BLOCK_PERIODS,
    WindowAggregate,
    with_running_aggregates,
    series_order,
    with_sliding_window,
)
from chandlery.operators.versions import deduplicate_candles
from chandlery.schema import KEY, SERIES

SPIKE_NEIGHBOURS = 5
SPIKE_ABOVE, SPIKE_BELOW = 1.2, 0.8

MIN_IDLE_RUN_LENGTH = 3

CLIP_SIGMAS = 3.5
MIN_RETURN_COUNT = 20


def price_spikes(candles: DataFrame, block_periods: int = BLOCK_PERIODS) -> DataFrame:
    """Find closes that deviate by more than 20% from the centred 11-candle rolling median."""
    radius = SPIKE_NEIGHBOURS
    close_exprs = (
        f"lead(close, {offset}) OVER ({{window}})"
        for offset in range(-radius, radius + 1)
    )
    midpoint_expr = (
        "ranked[(size(ranked) - 1) div 2] / 2 + ranked[size(ranked) div 2] / 2"
    )
    guarded_expr = f"IF(size(ranked) >= {radius}, {midpoint_expr}, NULL)"
    median_expr = let("ranked", "sort_array(array_compact(closes))", guarded_expr)
    return (
        with_sliding_window(
            deduplicate_candles(candles, ("close",)),
            series_order(block_periods),
            before=radius,
            after=radius,
            closes=f"array({', '.join(close_exprs)})",
        )
        .selectExpr(
            *quote_columns(KEY),
            "close",
            f"{evaluate_once(median_expr)} AS median_close",
        )
        .selectExpr("*", "IF(median_close > 0, close / median_close, NULL) AS ratio")
        .filter(f"ratio > {SPIKE_ABOVE}D OR ratio < {SPIKE_BELOW}D")
    )


def idle_runs(candles: DataFrame, block_periods: int = BLOCK_PERIODS) -> DataFrame:
    """Find runs of three or more zero-volume candles and flag those that are still ongoing.

    Candles in a run share the same next traded candle, so its open time is the grouping key.
    """
    next_trade = WindowAggregate("min", "IF(volume = 0, NULL, open_time)")
    descending_order = series_order(block_periods, descending=True)
    return (
        with_running_aggregates(
            deduplicate_candles(candles, ("volume", "close_time")),
            descending_order,
            next_trade=next_trade,
        )
        .filter("volume = 0")
        .groupBy(*SERIES, "next_trade")
        .agg(
            *alias_exprs(
                run_start="min(open_time)",
                run_end="max_by(close_time, open_time)",
                candle_count="count(*)",
                ongoing="next_trade IS NULL",
            )
        )
        .filter(f"candle_count >= {MIN_IDLE_RUN_LENGTH}")
        .drop("next_trade")
    )


def return_limits(
    candles: DataFrame,
    block_periods: int = BLOCK_PERIODS,
    extremes_per_series: int = EXTREMES_PER_GROUP,
) -> DataFrame:
    """Compute log-return bounds per series after removing outliers by iterative sigma clipping."""
    ordering = series_order(block_periods)
    traded_candles = deduplicate_candles(candles, ("volume", "close")).filter(
        "close > 0 AND volume > 0"
    )
    returns = with_running_aggregates(
        ordering.with_blocks(traded_candles),
        ordering,
        before=WindowAggregate("max", "struct(open_time, close)", inclusive=False),
    ).selectExpr("*", "ln(close / before.close) AS log_return")
    clipped_stats = sigma_clip(
        returns,
        SERIES,
        "log_return",
        CLIP_SIGMAS,
        MIN_RETURN_COUNT,
        extremes_per_series,
    )
    return clipped_stats.selectExpr(
        *quote_columns(SERIES),
        "kept",
        "total - kept AS removed",
        "steps AS rounds",
        f"mean - {CLIP_SIGMAS}D * deviation AS lower_limit",
        f"mean + {CLIP_SIGMAS}D * deviation AS upper_limit",
    )
