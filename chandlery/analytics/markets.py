"""Cross-market analytics: rankings, turnover, a market index and exchange rates."""

import pandas as pd
from pyspark.sql import DataFrame

from chandlery.functions.clock import HOUR_MS, slot, utc_date
from chandlery.functions.sql import alias_exprs
from chandlery.operators.asof import asof_join, join_previous_hour
from chandlery.operators.joins import lookup_join
from chandlery.operators.ordered import (
    BLOCK_PERIODS,
    Ordering,
    WindowAggregate,
    top_n_per_group,
    with_running_aggregates,
)
from chandlery.operators.versions import deduplicate_candles, deduplicate_hourly_candles
from chandlery.schema import SERIES
from chandlery.workspace import stage

TOP_MOVERS = 5


def find_top_movers(candles: DataFrame, top_n: int = TOP_MOVERS) -> DataFrame:
    """Rank each UTC day's top gainers and losers, from first hourly open to last hourly close."""
    growth_expr = "max_by(close, open_time) / min_by(open, open_time)"
    daily_moves = (
        deduplicate_hourly_candles(candles, ("open", "close"))
        .where("open > 0 AND close > 0")
        .groupBy("symbol", *alias_exprs(open_date=utc_date("open_time")))
        .agg(*alias_exprs(growth=growth_expr))
        .where("growth != 1")
        .selectExpr("*", "IF(growth > 1, 'gainer', 'loser') AS side")
    )
    order_by = "IF(growth > 1, -growth, growth), symbol"
    ranked = top_n_per_group(daily_moves, ("open_date", "side"), order_by, top_n)
    return ranked.select("open_date", "side", "place", "symbol", "growth")


def roll_up_turnover(candles: DataFrame, markets: DataFrame) -> DataFrame:
    """Aggregate trading activity by quote asset per day, month and year, and overall.

    Only hourly candles are used, because intervals overlap and would double-count trades.
    """
    spans_expr = "array(string(day), left(string(day), 7), left(string(day), 4), 'all')"
    return (
        deduplicate_hourly_candles(candles, ("quote_asset_volume", "number_of_trades"))
        .groupBy("symbol", *alias_exprs(day=utc_date("open_time")))
        .agg(
            *alias_exprs(
                candle_count="count(*)",
                turnover="sum(quote_asset_volume)",
                trades="sum(number_of_trades)",
            )
        )
        .join(markets.select("symbol", "quote_asset"), "symbol", "left")
        .selectExpr("*", f"explode({spans_expr}) AS span")
        .groupBy(*alias_exprs(quote_asset="coalesce(quote_asset, 'UNKNOWN')"), "span")
        .agg(
            *alias_exprs(
                symbols="count(DISTINCT symbol)",
                candle_count="sum(candle_count)",
                turnover="sum(turnover)",
                trades="sum(trades)",
            )
        )
    )


def compute_settlement_turnover(
    candles: DataFrame, markets: DataFrame, settlement: str
) -> DataFrame:
    """Compute daily turnover per series in the settlement asset, at the rate as of each close.

    Only markets quoted in another asset go through the as-of join.
    """
    is_settlement_quoted = markets.quote_asset == settlement
    direct_markets = markets.where(is_settlement_quoted).selectExpr(
        "symbol", "base_asset AS asset"
    )
    indirect_markets = markets.where(~is_settlement_quoted).selectExpr(
        "symbol", "quote_asset AS asset"
    )
    rates = (
        deduplicate_hourly_candles(candles, ("close_time", "close"))
        .where("close > 0")
        .join(direct_markets, "symbol")
    )

    def filter_and_deduplicate(join_type: str) -> DataFrame:
        filtered = lookup_join(candles, indirect_markets, ["symbol"], join_type)
        return deduplicate_candles(filtered, ("close_time", "quote_asset_volume"))

    def aggregate_daily(df: DataFrame, rate_expr: str) -> DataFrame:
        return df.groupBy(*SERIES, *alias_exprs(open_date=utc_date("open_time"))).agg(
            *alias_exprs(
                candle_count="count(*)",
                unpriced=f"count_if(quote_asset_volume * {rate_expr} IS NULL)",
                turnover=f"sum(quote_asset_volume * {rate_expr})",
            )
        )

    rate_columns = ("close_time", "open_time", "symbol", "close")
    to_convert = filter_and_deduplicate("left_semi").join(indirect_markets, "symbol")
    converted = asof_join(
        to_convert, rates, "asset", "close_time", rate_columns, inclusive=True
    )
    direct_or_unknown = lookup_join(
        filter_and_deduplicate("left_anti"), direct_markets, ["symbol"], "left"
    )
    return aggregate_daily(converted, "fact.close").union(
        aggregate_daily(direct_or_unknown, "IF(asset IS NULL, NULL, 1D)")
    )


def market_index(
    candles: DataFrame,
    markets: DataFrame,
    settlement: str,
    block_periods: int = BLOCK_PERIODS,
) -> DataFrame:
    """Compute an hourly index (base 100) of the markets quoted in the settlement asset.

    Each market is weighted by its previous hour's turnover to avoid look-ahead bias.
    """
    constituents = markets.where(markets.quote_asset == settlement).select("symbol")
    prices = deduplicate_hourly_candles(candles, ("close", "quote_asset_volume")).where(
        "close > 0"
    )
    hourly_growth = (
        join_previous_hour(prices, earlier_close="close", weight="quote_asset_volume")
        .where("weight > 0")
        .join(constituents, "symbol", "left_semi")
        .groupBy("open_time")
        .agg(
            *alias_exprs(
                members="count(*)",
                advancers="count_if(close > earlier_close)",
                growth="sum(weight * (close / earlier_close)) / sum(weight)",
            )
        )
    )
    ordering = Ordering((), "open_time", slot("open_time", HOUR_MS * block_periods))
    return with_running_aggregates(
        hourly_growth, ordering, log_level=WindowAggregate("sum", "ln(growth)")
    ).selectExpr(*hourly_growth.columns, "100 * exp(log_level) AS index_level")


def _find_market_triangles(markets: DataFrame) -> DataFrame:
    """Find market triples A/C, A/B and B/C over three distinct assets."""
    pairs = markets.where("base_asset != quote_asset")

    def select_leg(symbol_alias: str, base_alias: str, quote_alias: str) -> DataFrame:
        return pairs.select("symbol", "base_asset", "quote_asset").toDF(
            symbol_alias, base_alias, quote_alias
        )

    # Join on the shared base asset first to avoid fan-out on popular quote assets.
    return (
        select_leg("direct", "a", "c")
        .join(select_leg("first_leg", "a", "b"), "a")
        .join(select_leg("second_leg", "b", "c"), ["b", "c"])
        .select("direct", "first_leg", "second_leg")
    )


def compute_cross_rate_deviation(candles: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute daily statistics on the ratio of a market's price to its implied cross rate."""
    triangles = stage(_find_market_triangles(markets), "triangles")
    leg_columns = triangles.columns
    triangle_symbols = triangles.selectExpr(
        f"explode(array({', '.join(leg_columns)})) AS symbol"
    )
    triangle_candles = lookup_join(candles, triangle_symbols, ["symbol"], "left_semi")
    prices = deduplicate_candles(triangle_candles, ("close",)).where("close > 0")

    def get_leg_prices(leg: str) -> DataFrame:
        return prices.withColumnsRenamed({"symbol": leg, "close": f"{leg}_close"})

    return (
        get_leg_prices("direct")
        .join(triangles, "direct")
        .join(get_leg_prices("first_leg"), ["first_leg", "interval", "open_time"])
        .join(get_leg_prices("second_leg"), ["second_leg", "interval", "open_time"])
        .selectExpr("*", "direct_close / (first_leg_close * second_leg_close) AS ratio")
        .groupBy(
            *leg_columns, "interval", *alias_exprs(open_date=utc_date("open_time"))
        )
        .agg(
            *alias_exprs(
                observations="count(*)",
                min_ratio="min(ratio)",
                max_ratio="max(ratio)",
                mean_ratio="avg(ratio)",
            )
        )
    )


def _resolve_daily_rates(edges: pd.DataFrame, settlement: str) -> pd.DataFrame:
    """Resolve one day's conversion rates by breadth-first search from the settlement asset."""
    edges = edges.sort_values("via")
    frontier = pd.Series({settlement: 1.0})
    levels = []
    while not frontier.empty:
        edges = edges[~edges["asset"].isin(frontier.index)]
        level = edges[edges["known"].isin(frontier.index)].drop_duplicates("asset")
        known_rate = level["known"].map(frontier)
        rate = (known_rate * level["price"]).where(
            level["is_base"], known_rate / level["price"]
        )
        levels.append(level.assign(hops=len(levels) + 1, rate=rate))
        frontier = rate.set_axis(level["asset"])
    return pd.concat(levels)[["open_date", "asset", "hops", "via", "rate"]]


def compute_conversion_rates(
    candles: DataFrame, markets: DataFrame, settlement: str
) -> DataFrame:
    """Compute each asset's daily price in the settlement asset via the fewest market hops.

    Spark aggregates the candles to one price per market and day. Each day's graph is then
    bounded by the number of markets, so days are searched independently and in parallel.
    """
    edges = (
        deduplicate_hourly_candles(candles, ("close",))
        .where("close > 0")
        .groupBy("symbol", *alias_exprs(open_date=utc_date("open_time")))
        .agg(*alias_exprs(price="max_by(close, open_time)"))
        .join(markets, "symbol")
        .selectExpr(
            "open_date",
            "symbol AS via",
            "price",
            """stack(2, base_asset, quote_asset, true, quote_asset, base_asset, false)
               AS (asset, known, is_base)""",
        )
    )

    def resolve_rates(daily_edges: pd.DataFrame) -> pd.DataFrame:
        return _resolve_daily_rates(daily_edges, settlement)

    schema = "open_date date, asset string, hops int, via string, rate double"
    return edges.groupBy("open_date").applyInPandas(resolve_rates, schema)
