"""Deduplication: selecting one row per key.

Deduplication uses aggregates rather than windows. Each task partially aggregates its duplicates
before the shuffle, so a key with millions of duplicates does not cause skew.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from chandlery.functions.sql import column_list_sql, alias_exprs, quote_columns
from chandlery.operators.ordered import top_n_per_group
from chandlery.operators.quality import IS_COMPLETE
from chandlery.schema import CANDLE_COLUMNS, KEY, SERIES, VALUE_COLUMNS

# Rank duplicates by volume, because a candle fetched before it closes has lower volume. The other
# columns are only tie-breakers that make the result deterministic.
RANKING_COLUMNS = ("volume", *(name for name in VALUE_COLUMNS if name != "volume"))


def max_row_per_group(
    df: DataFrame, group_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``order_by`` columns of the highest-ranked row per group. Nulls rank lowest."""
    # Spark sorts by the grouping columns here. Put open_time first because it is more selective
    # than the string columns.
    grouped = df.groupBy(*sorted(group_columns, key=lambda name: name != "open_time"))
    if len(order_by) == 1:
        max_df = grouped.agg(*alias_exprs(best=f"max({column_list_sql(order_by)})"))
        return max_df.selectExpr(
            *quote_columns(group_columns), f"best AS {column_list_sql(order_by)}"
        )
    max_df = grouped.agg(*alias_exprs(best=f"max(struct({column_list_sql(order_by)}))"))
    return max_df.selectExpr(*quote_columns(group_columns), "best.*")


def deduplicate_candles(
    candles: DataFrame,
    columns: Sequence[str] = VALUE_COLUMNS,
    priority_columns: Sequence[str] = (),
) -> DataFrame:
    """Keep the most complete candle per key, returning the key and the given columns.

    ``priority_columns``, such as a revision, take precedence in the ranking. Columns ranked after
    all the requested ones cannot affect the result, so they are pruned.
    """
    order_by = (
        *priority_columns,
        *RANKING_COLUMNS[: max(map(RANKING_COLUMNS.index, columns)) + 1],
    )
    return max_row_per_group(candles, KEY, order_by).selectExpr(
        *quote_columns((*KEY, *columns))
    )


def deduplicate_hourly_candles(candles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter to one-hour candles and apply ``deduplicate_candles``."""
    return deduplicate_candles(candles.filter("`interval` = '1h'"), columns)


def last_loaded(loads: DataFrame) -> DataFrame:
    """Return the most recently loaded complete row per key, with ``load_id`` and ``loaded_at``."""
    return max_row_per_group(
        loads.filter(IS_COMPLETE), KEY, ("load_id", *RANKING_COLUMNS, "loaded_at")
    )


def find_duplicate_keys(candles: DataFrame) -> DataFrame:
    """Return duplicate keys with their counts of rows, surplus rows and distinct versions."""
    return (
        candles.groupBy(*CANDLE_COLUMNS)
        .count()
        .groupBy(*KEY)
        .agg(
            *alias_exprs(
                copies="sum(count)", surplus="sum(count) - 1", versions="count(*)"
            )
        )
        .filter("copies > 1")
    )


def get_earliest_candles(candles: DataFrame) -> DataFrame:
    """Return the earliest candle per symbol, breaking ties by interval name."""
    earliest_per_series = max_row_per_group(
        candles.selectExpr("*", "-unix_micros(open_time) AS earliness"),
        SERIES,
        ("earliness", "open_time", *RANKING_COLUMNS),
    )
    earliest_expr = (
        f"min(struct(open_time, `interval`, {column_list_sql(VALUE_COLUMNS)}))"
    )
    return (
        earliest_per_series.groupBy("symbol")
        .agg(*alias_exprs(candle=earliest_expr))
        .selectExpr("symbol", "candle.*")
        .selectExpr(*quote_columns(CANDLE_COLUMNS))
    )


def first_n_per_series(candles: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` candles per series, with their one-based rank in ``place``.

    Each task emits only its local first ``n`` per series, which avoids shuffling the full table.
    """
    local_rank = f"dense_rank() OVER (PARTITION BY {column_list_sql(SERIES)}, task ORDER BY open_time)"
    candidates = (
        candles.selectExpr(
            *quote_columns(CANDLE_COLUMNS), "spark_partition_id() AS task"
        )
        .selectExpr("*", f"{local_rank} AS place_in_task")
        .filter(f"place_in_task <= {n}")
    )
    return top_n_per_group(
        deduplicate_candles(candidates, columns), SERIES, "open_time", n
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union candle batches by column name, keeping duplicates."""
    return reduce(
        DataFrame.union,
        (batch.selectExpr(*quote_columns(CANDLE_COLUMNS)) for batch in batches),
    )
