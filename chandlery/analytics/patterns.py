"""Unsupervised learning on candles: clustering and anomaly detection."""

import numpy as np
from pyspark.sql import DataFrame

from chandlery.analytics.audit import CANDLE_RULES, with_period
from chandlery.functions.clock import utc_hour
from chandlery.functions.sql import alias_exprs, evaluate_once, quote_columns
from chandlery.operators.joins import lookup_join
from chandlery.operators.kmeans import kmeans
from chandlery.operators.ordered import (
    Ordering,
    WindowAggregate,
    with_running_aggregates,
    series_order,
    with_sliding_window,
)
from chandlery.operators.quality import any_violation_sql
from chandlery.operators.versions import deduplicate_candles, deduplicate_hourly_candles
from chandlery.schema import KEY, SERIES
from chandlery.workspace import stage

TRADING_HOUR_CLUSTERS = 4
CLUSTER_TOLERANCE = 0.001

ANOMALY_FEATURES = {
    "price_level": "ln(close / usual_close)",
    "price_move": "ln(close / open)",
    "price_range": "sqrt(ln(high / low))",
    "volume": "cbrt(volume)",
    "trades": "cbrt(number_of_trades)",
}
MIN_ANOMALY_SCORE = 5.0

# Shorter series fall back to the pooled spreads of their interval.
MIN_BASELINE_CANDLES = 30

# The spread of these features scales with their level, which varies across markets.
_ACTIVITY_FEATURES = ("volume", "trades")
# Upper bound on the scale of log-price features, however volatile the series.
_MAX_PRICE_SCALE = 0.25

# Interdecile and interquartile ranges of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
_NORMAL_IQR = 1.349
_MAX_INLIER_Z_SCORE = 4
_RIDGE = 0.05


def cluster_by_trading_hours(
    candles: DataFrame, num_clusters: int = TRADING_HOUR_CLUSTERS
) -> DataFrame:
    """Cluster symbols by the share of their volume in each UTC hour of the day.

    Clusters are numbered from 1, ordered by their alphabetically first symbol.
    """
    volume_shares = ", ".join(
        f"sum(IF(hour = {hour}, volume, 0D)) / sum(volume)" for hour in range(24)
    )
    profiles = (
        deduplicate_hourly_candles(candles, ("volume",))
        .filter("volume > 0")
        .selectExpr("symbol", "volume", f"{utc_hour('open_time')} AS hour")
        .groupBy("symbol")
        .agg(
            *alias_exprs(
                profile=f"transform(array({volume_shares}), share -> round(share, 14))"
            )
        )
    )
    assignments = kmeans(
        stage(profiles, "trading-hours"), "profile", num_clusters, CLUSTER_TOLERANCE
    )
    first_symbols = (
        assignments.groupBy("cluster").agg(*alias_exprs(symbol="min(symbol)")).collect()
    )
    sorted_ids = ", ".join(
        str(row.cluster) for row in sorted(first_symbols, key=lambda row: row.symbol)
    )
    cluster_no = (
        f"int(array_position(CAST(array({sorted_ids}) AS array<int>), cluster))"
    )
    return assignments.selectExpr("symbol", f"{cluster_no} AS cluster_no", "distance")


def _quantize(value: str) -> str:
    """Quantize a value to logarithmic steps of 1%.

    Exact percentiles over so few distinct values need little memory and, unlike those from a
    sampling sketch, do not depend on row order.
    """
    return (
        f"IF({value} = 0, 0D, sign({value}) * exp(rint(100 * ln(abs({value}))) / 100))"
    )


def _extract_features(candles: DataFrame) -> DataFrame:
    """Extract features from valid candles. ``usual_close`` is a centred five-candle median."""
    valid_candles = with_period(deduplicate_candles(candles)).filter(
        f"NOT {any_violation_sql(CANDLE_RULES)}"
    )
    feature_inputs = valid_candles.select(
        *KEY, "open", "high", "low", "close", "volume", "number_of_trades"
    )
    neighbours = ", ".join(
        f"lag(close, {offset}) OVER ({{window}})" for offset in (2, 1, -1, -2)
    )
    sorted_closes = f"sort_array(array_compact(array(close, {neighbours})))"
    median_expr = "least(greatest(close, closes[(size(closes) - 1) >> 1]), closes[size(closes) >> 1])"
    return (
        with_sliding_window(
            feature_inputs, series_order(), before=2, after=2, closes=sorted_closes
        )
        .selectExpr("*", f"{median_expr} AS usual_close")
        .selectExpr(
            *quote_columns(KEY),
            *(f"{expr} AS {name}" for name, expr in ANOMALY_FEATURES.items()),
        )
    )


def _compute_baselines(features: DataFrame) -> DataFrame:
    """Compute a robust centre and scale for each series and feature."""
    series_aggs = {}
    pooled_aggs = {}
    baseline_exprs = []
    for name in ANOMALY_FEATURES:
        quantiles = (
            f"percentile({_quantize(name)}, array(0.1D, 0.25D, 0.5D, 0.75D, 0.9D))"
        )
        # An almost always idle series has a zero interdecile range, so fall back to stddev.
        spread = f"({quantiles}[4] - {quantiles}[0]) / {_NORMAL_INTERDECILE_RANGE}D"
        series_aggs[f"{name}_centre"] = f"{quantiles}[2]"
        series_aggs[f"{name}_spread"] = f"IF({spread} > 0, {spread}, stddev({name}))"
        series_aggs[f"{name}_core"] = (
            f"({quantiles}[3] - {quantiles}[1]) / {_NORMAL_IQR}D"
        )
        normaliser = f"{name}_centre" if name in _ACTIVITY_FEATURES else "1"
        relative_spread = _quantize(f"try_divide({name}_spread, {normaliser})")
        pooled_aggs[f"{name}_pooled"] = f"percentile({relative_spread}, 0.5D, candles)"
        fallback_scale = f"greatest({name}_core, {name}_pooled * {normaliser})"
        scale = (
            f"IF(candles >= {MIN_BASELINE_CANDLES}, {name}_spread, {fallback_scale})"
        )
        scale = (
            scale
            if name in _ACTIVITY_FEATURES
            else f"least({scale}, {_MAX_PRICE_SCALE}D)"
        )
        baseline_exprs += [f"{name}_centre", f"{scale} AS {name}_scale"]
    series_stats = stage(
        features.groupBy(*SERIES).agg(*alias_exprs(candles="count(*)", **series_aggs)),
        "series-norms",
    )
    interval_stats = series_stats.groupBy("interval").agg(*alias_exprs(**pooled_aggs))
    joined_stats = lookup_join(series_stats, interval_stats, ["interval"], "inner")
    return joined_stats.selectExpr(*quote_columns(SERIES), *baseline_exprs)


def _standardise_features(candles: DataFrame) -> DataFrame:
    """Convert features to robust z-scores around the series median. Nulls become 0."""
    features = stage(_extract_features(candles), "anomaly-features")
    baselines = stage(_compute_baselines(features), "anomaly-norms")
    return lookup_join(features, baselines, SERIES, "inner").selectExpr(
        *quote_columns(KEY),
        *(
            f"coalesce(try_divide({name} - {name}_centre, {name}_scale), 0D) AS {name}"
            for name in ANOMALY_FEATURES
        ),
    )


def _estimate_precision_matrix(z_scores: DataFrame) -> np.ndarray:
    """Estimate the features' regularised inverse covariance matrix from inlier candles."""
    feature_names = list(ANOMALY_FEATURES)
    moments = (
        z_scores.filter(
            " AND ".join(
                f"abs({name}) <= {_MAX_INLIER_Z_SCORE}" for name in feature_names
            )
        )
        .selectExpr(
            *(
                f"coalesce(avg({x} * {y}), 0D)"
                for x in feature_names
                for y in feature_names
            )
        )
        .first()
    )
    return np.linalg.inv(
        np.reshape(moments, (len(feature_names), -1))
        + _RIDGE * np.eye(len(feature_names))
    )


def rank_anomalies(
    candles: DataFrame, least_score: float = MIN_ANOMALY_SCORE
) -> DataFrame:
    """Rank anomalous candles that pass all validation rules, with their most extreme feature.

    ``place`` is the rank within the series. Every series is scored regardless of length, and a
    ``least_score`` of 0 returns all its valid candles. ``score`` is a Mahalanobis distance, so it
    also rises for unusual combinations of plausible values, such as high volume from few trades.
    """
    z_scores = _standardise_features(candles)
    precision_matrix = _estimate_precision_matrix(z_scores).tolist()
    squared_distance = " + ".join(
        f"{weight!r}D * {x} * {y}"
        for x, weights in zip(ANOMALY_FEATURES, precision_matrix)
        for y, weight in zip(ANOMALY_FEATURES, weights)
    )
    deviation_structs = ", ".join(
        f"struct(abs({name}) AS size, '{name}' AS name, {name} AS deviations)"
        for name in ANOMALY_FEATURES
    )
    anomalies = z_scores.selectExpr(
        "*", f"{evaluate_once(f'sqrt(greatest({squared_distance}, 0D))')} AS score"
    ).filter(f"score >= {least_score}D")
    anomalies = stage(
        anomalies.selectExpr("*", "struct(-round(score, 9), open_time) AS turn"),
        "odd-candles",
    )
    by_score_desc = Ordering(SERIES, "turn", "-floor(1000 * log1p(round(score, 9)))")
    return with_running_aggregates(
        anomalies, by_score_desc, place=WindowAggregate("sum", "1")
    ).selectExpr(
        *quote_columns(KEY),
        "place",
        "score",
        f"greatest({deviation_structs}).name AS oddest_feature",
        f"greatest({deviation_structs}).deviations AS deviations",
    )
