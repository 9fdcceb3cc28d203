"""Test the breakout backtest against a sequential reference implementation."""

from itertools import groupby
from operator import itemgetter
from random import Random

import pytest

from chandlery.analytics.backtest import LOOKBACKS, breakout_trades
from chandlery.plans.series import backtest_breakout
from chandlery.plans.shared_sql import DEDUPLICATED
from chandlery.schema import KEY, SERIES
from tests.compare import assert_tables_equal, run_sql
from tests.rows import candle, create_df, to_arrow

TRADE_SCHEMA = (
    "symbol string, interval string, lookback int, trade_no bigint, entry_time timestamp, "
    "entry_price double, exit_time timestamp, exit_price double, growth double, equity double"
)


def _simulate_trades(rows, lookback):
    trades, in_position, equity = [], False, 1.0
    for i in range(lookback, len(rows) - 1):
        channel, close, next_row = rows[i - lookback : i], rows[i]["close"], rows[i + 1]
        if in_position and close < min(row["low"] for row in channel):
            trades[-1] |= {
                "exit_time": next_row["open_time"],
                "exit_price": next_row["open"],
            }
            in_position = False
        elif not in_position and close > max(row["high"] for row in channel):
            trades.append(
                {"entry_time": next_row["open_time"], "entry_price": next_row["open"]}
            )
            in_position = True
    for trade_no, trade in enumerate(trades, 1):
        growth = trade.get("exit_price", rows[-1]["close"]) / trade["entry_price"]
        equity *= growth
        yield rows[0] | trade | dict(
            lookback=lookback, trade_no=trade_no, growth=growth, equity=equity
        )


def _reference_backtest(candles, lookbacks):
    valid_rows = (
        row
        for row in candles
        if min(itemgetter("open", "high", "low", "close")(row)) > 0
    )
    sorted_rows = sorted(valid_rows, key=itemgetter(*KEY))
    series = [list(rows) for _, rows in groupby(sorted_rows, itemgetter(*SERIES))]
    return to_arrow(
        (t for rows in series for n in lookbacks for t in _simulate_trades(rows, n)),
        TRADE_SCHEMA,
    )


def test_trades_match_reference_across_blocks_with_inconsistent_ohlc(spark):
    rng = Random(8)
    price_columns = ("open", "high", "low", "close")
    prices = (
        {name: float(rng.randrange(30)) for name in price_columns} for _ in range(400)
    )
    rows = [
        candle(minute + minute // 50 * 40, **values)
        for minute, values in enumerate(prices)
    ]
    trades_df = breakout_trades(create_df(spark, rows), (1, 3), block_periods=7)
    assert_tables_equal(trades_df, _reference_backtest(rows, (1, 3)))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_backtest_query_matches_reference(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    deduplicated_rows = run_sql(data_dir, f"WITH {DEDUPLICATED} FROM kept").to_pylist()
    assert_tables_equal(
        backtest_breakout(spark, data_dir),
        _reference_backtest(deduplicated_rows, LOOKBACKS),
    )
