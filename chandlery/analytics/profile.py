"""Sketch-based data profiling. Each profile uses one scan and small, fixed-size state per group."""

from pyspark.sql import DataFrame

from chandlery.functions.clock import DAY_MS, ms_between
from chandlery.functions.intervals import INTERVAL
from chandlery.functions.sql import alias_exprs, quote_columns
from chandlery.operators.versions import deduplicate_candles
from chandlery.schema import KEY, SERIES

# Sketches of 2 ** 14 entries estimate distinct counts with a standard error below 1 percent.
_SKETCH_BITS = 14

# The relative rank error of a quantile estimate is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5000
_PERCENTS = (50, 90, 99)


def _approx_quantiles(column: str) -> str:
    probabilities = ", ".join(f"{percent / 100}D" for percent in _PERCENTS)
    return f"approx_percentile({column}, array({probabilities}), {_QUANTILE_ACCURACY})"


def _quantile_columns(suffix: str = "") -> list[str]:
    return [
        f"quantiles[{i}] AS p{percent}{suffix}" for i, percent in enumerate(_PERCENTS)
    ]


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null count, numeric range and approximate distinct count."""
    profile_exprs = []
    for name, dtype in df.dtypes:
        column = f"`{name}`"
        numeric_expr = {"string": "NULL", "timestamp": f"unix_millis({column})"}.get(
            dtype, column
        )
        sketch_expr = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_SKETCH_BITS})"
        profile_exprs.append(f"""struct('{name}' AS column_name,
                       count(*) AS total_rows,
                       count(*) - count({column}) AS `nulls`,
                       min(double({numeric_expr})) AS min_value,
                       max(double({numeric_expr})) AS max_value,
                       hll_sketch_estimate({sketch_expr}) AS distinct_estimate)""")
    return df.agg(
        *alias_exprs(columns=f"array({', '.join(profile_exprs)})")
    ).selectExpr("inline(columns)")


def estimate_distinct_keys(candles: DataFrame, loads: DataFrame) -> DataFrame:
    """Estimate the distinct key count per symbol after merging the loads into the table.

    HyperLogLog++ depends only on the set of keys, so duplicates and row order do not affect it.
    """
    stored_keys = candles.selectExpr(*quote_columns(KEY), "true AS is_stored")
    loaded_keys = loads.selectExpr(*quote_columns(KEY), "false AS is_stored").dropna()
    return (
        stored_keys.union(loaded_keys)
        .groupBy("symbol")
        .agg(
            *alias_exprs(
                stored_rows="count_if(is_stored)",
                loaded_rows="count_if(NOT is_stored)",
                keys_estimate=f"approx_count_distinct(xxhash64({INTERVAL}, open_time), 0.01D)",
            )
        )
    )


def compute_volume_quantiles(candles: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of volume for each series."""
    return (
        deduplicate_candles(candles, ("volume",))
        .groupBy(*SERIES)
        .agg(
            *alias_exprs(candle_count="count(*)", quantiles=_approx_quantiles("volume"))
        )
        .selectExpr(*quote_columns(SERIES), "candle_count", *_quantile_columns())
    )


def compute_arrival_delay(loads: DataFrame) -> DataFrame:
    """Summarise close-to-load latency per interval. Rows delayed by over a day count as late."""
    return (
        loads.selectExpr(INTERVAL, f"{ms_between('close_time', 'loaded_at')} AS delay")
        .dropna()
        .groupBy("interval")
        .agg(
            *alias_exprs(
                total_rows="count(*)",
                late_rows=f"count_if(delay > {DAY_MS})",
                quantiles=_approx_quantiles("delay"),
            )
        )
        .selectExpr(INTERVAL, "total_rows", "late_rows", *_quantile_columns("_ms"))
    )
