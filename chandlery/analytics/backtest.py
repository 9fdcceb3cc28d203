"""Backtest a trading strategy over the full history of every series."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from chandlery.functions.sql import alias_exprs, quote_columns
from chandlery.operators.joins import lookup_join
from chandlery.operators.ordered import (
    BLOCK_PERIODS,
    Ordering,
    WindowAggregate,
    with_running_aggregates,
    series_order,
    with_sliding_window,
)
from chandlery.operators.versions import deduplicate_candles
from chandlery.schema import KEY, SERIES
from chandlery.workspace import stage

LOOKBACKS = (20, 55)

_STRATEGY = (*SERIES, "lookback")


def _compute_signals(
    prices: DataFrame, lookbacks: Sequence[int], ordering: Ordering
) -> DataFrame:
    """Find closes ``above`` or ``below`` their channel, with the next open as the ``fill``."""

    def build_breakout_expr(lookback: int) -> str:
        lookback_window = (
            f"OVER ({{window}} ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING)"
        )
        return f"""struct({lookback} AS lookback,
                          lag(open_time, {lookback}) OVER ({{window}}) IS NOT NULL AS has_channel,
                          close > max(high) {lookback_window} AS above,
                          close < min(low) {lookback_window} AS below)"""

    fill = "lead(struct(open_time AS time, open AS price)) OVER ({window})"
    breakouts = f"array({', '.join(map(build_breakout_expr, lookbacks))})"
    return (
        with_sliding_window(
            prices,
            ordering,
            before=max(lookbacks),
            after=1,
            fill=fill,
            breakouts=breakouts,
        )
        .selectExpr(*quote_columns(KEY), "fill", "inline(breakouts)")
        .filter("has_channel AND (above OR below) AND fill IS NOT NULL")
    )


def _orders(signals: DataFrame, ordering: Ordering) -> DataFrame:
    """Return the signals that trigger an order, with ``buys`` indicating the side.

    Nearly every signal sets the position regardless of its previous state, so the state can be
    derived from the latest such signal. The exception is a close both above and below its channel
    (possible only when highs are below lows), which toggles the position; those flips are counted.
    """
    with_flips = stage(
        with_running_aggregates(
            signals, ordering, flips=WindowAggregate("sum", "int(above AND below)")
        ),
        "signals",
    )
    unambiguous_signal = (
        "IF(above AND below, NULL, struct(open_time, flips + int(above) AS phase))"
    )
    had_position = (
        "(coalesce(last_settled.phase, 0) + flips - int(above AND below)) % 2 = 1"
    )
    return (
        with_running_aggregates(
            with_flips,
            ordering,
            last_settled=WindowAggregate("max", unambiguous_signal, inclusive=False),
        )
        .selectExpr("*", f"NOT {had_position} AS buys")
        .filter("IF(buys, above, below)")
        .select(*KEY, "lookback", "fill", "buys")
    )


def breakout_trades(
    candles: DataFrame,
    lookbacks: Sequence[int] = LOOKBACKS,
    block_periods: int = BLOCK_PERIODS,
) -> DataFrame:
    """Return the channel breakout trades for each lookback, with their compounded ``equity``.

    When flat, buy on a close above the highs of the previous ``lookback`` candles; when long,
    sell on a close below their lows. Orders fill at the next candle's open with no fees. Open
    trades are marked to market at the last close. Candles with a non-positive price are
    excluded, and gaps are ignored.
    """
    if min(lookbacks, default=0) < 1:
        raise ValueError("Give at least one lookback, and only positive ones")
    columns = ("open", "high", "low", "close")
    prices = stage(
        deduplicate_candles(candles, columns).filter(
            "least(open, high, low, close) > 0"
        ),
        "prices",
    )
    last_closes = prices.groupBy(*SERIES).agg(
        *alias_exprs(last_close="max_by(close, open_time)")
    )
    ordering = series_order(block_periods)
    signals = stage(
        _compute_signals(prices, sorted(set(lookbacks)), ordering), "breakouts"
    )

    ordering = replace(ordering, keys=_STRATEGY)
    orders = stage(_orders(signals, ordering), "orders")
    buy_orders = with_sliding_window(
        orders, ordering, after=1, sale="lead(fill) OVER ({window})"
    ).filter("buys")
    growth = "coalesce(sale.price, last_close) / fill.price AS growth"
    trades = lookup_join(buy_orders, last_closes, SERIES, "inner")
    trades = stage(trades.selectExpr("*", growth), "trades")
    totals = with_running_aggregates(
        trades,
        ordering,
        trade_no=WindowAggregate("sum", "1"),
        gain=WindowAggregate("sum", "ln(growth)"),
    )
    return totals.selectExpr(
        *quote_columns(_STRATEGY),
        "trade_no",
        "fill.time AS entry_time",
        "fill.price AS entry_price",
        "sale.time AS exit_time",
        "sale.price AS exit_price",
        "growth",
        "exp(gain) AS equity",
    )
