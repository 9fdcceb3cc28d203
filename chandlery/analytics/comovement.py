"""Correlation analysis of hourly returns across markets."""

from pyspark.sql import DataFrame

from chandlery.functions.clock import HOUR_MS, MICROS_PER_MS
from chandlery.functions.sql import alias_exprs
from chandlery.operators.asof import join_previous_hour
from chandlery.operators.components import find_connected_components
from chandlery.operators.correlation import SERIES_PER_GROUP, compute_pairwise_moments
from chandlery.operators.versions import deduplicate_hourly_candles
from chandlery.workspace import stage

MIN_OVERLAP_HOURS = 24
CORRELATION_THRESHOLD = 0.5


def _compute_hourly_returns(candles: DataFrame) -> DataFrame:
    prices = deduplicate_hourly_candles(candles, ("close",)).filter("close > 0")
    returns = join_previous_hour(prices, earlier_close="close").selectExpr(
        "symbol AS name",
        "unix_micros(open_time) AS at",
        "ln(close / earlier_close) AS value",
    )
    return stage(returns, "hourly-returns")


def _correlate(returns: DataFrame, symbols_per_group: int) -> DataFrame:
    symbol_count = returns.selectExpr("approx_count_distinct(name)").first()[0]
    both_have_variance = "squares_a > 0 AND squares_b > 0"
    return (
        compute_pairwise_moments(
            returns, HOUR_MS * MICROS_PER_MS, symbol_count // symbols_per_group + 1
        )
        .filter(f"shared >= {MIN_OVERLAP_HOURS}")
        .selectExpr(
            "a AS symbol_a",
            "b AS symbol_b",
            "shared AS shared_hours",
            f"IF({both_have_variance}, products / sqrt(squares_a * squares_b), NULL) AS correlation",
            f"IF({both_have_variance}, products / squares_b, NULL) AS beta",
        )
    )


def correlations(
    candles: DataFrame, symbols_per_group: int = SERIES_PER_GROUP
) -> DataFrame:
    """Compute correlation and beta for each pair of markets over overlapping hourly returns."""
    return _correlate(_compute_hourly_returns(candles), symbols_per_group)


def find_correlated_groups(
    candles: DataFrame, threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Find connected components of highly correlated markets, each labelled by its first symbol."""
    returns = _compute_hourly_returns(candles)
    edges = _correlate(returns, SERIES_PER_GROUP).filter(f"correlation >= {threshold}D")
    components = find_connected_components(edges, "symbol_a", "symbol_b")
    members = (
        returns.selectExpr("name AS node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr("node AS symbol", "coalesce(root, node) AS group_symbol")
    )
    non_root_counts = components.groupBy(*alias_exprs(group_symbol="root")).agg(
        *alias_exprs(followers="count(*)")
    )
    return members.join(non_root_counts, "group_symbol", "left").selectExpr(
        "symbol", "group_symbol", "coalesce(followers, 0) + 1 AS group_size"
    )
