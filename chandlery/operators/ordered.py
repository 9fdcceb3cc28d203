"""Exact window functions over groups that are too large for a single task.

A standard window sends an entire group to one task, and the data is skewed: one series may hold
a third of the table. These operators split each group into blocks of bounded size and process
them in parallel. Only a small summary of each block goes through a group-wide window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from chandlery.functions.clock import MICROS_PER_MS, MINUTE_MS
from chandlery.functions.intervals import length_ms
from chandlery.functions.sql import (
    floor_div,
    column_list_sql,
    alias_exprs,
    quote_columns,
)
from chandlery.operators.joins import lookup_join
from chandlery.schema import SERIES
from chandlery.workspace import stage

BLOCK = "_block"

# At this block size, ten years of one-second candles produce about 19,000 blocks.
BLOCK_PERIODS = 16_384

# Maximum group size for which ``apply_by_group_size`` uses a standard window.
LARGE_GROUP_ROWS = 100_000


@dataclass(frozen=True)
class Ordering:
    """Window spec that partitions by ``keys`` and sorts on ``by``, a column unique per group.

    ``block`` is a SQL expression for a row's block number; it must be non-decreasing in ``by``.
    Without ``block``, groups are assumed to be small and standard windows are used.
    """

    keys: tuple[str, ...]
    by: str
    block: str | None = None
    descending: bool = False

    def with_blocks(self, df: DataFrame) -> DataFrame:
        """Add the block column if missing. Retaining it lets several operators share a shuffle."""
        return (
            df
            if BLOCK in df.columns
            else df.selectExpr("*", f"{self.block} AS {BLOCK}")
        )

    def sort_key(self, column: str) -> str:
        """Return the SQL sort expression for ``column`` in this ordering's direction."""
        return f"`{column}` {'DESC' if self.descending else 'ASC'}"


class WindowAggregate(NamedTuple):
    """A SQL aggregate. Running aggregates include the current row only if ``inclusive``."""

    function: Literal["sum", "min", "max"]
    value: str
    inclusive: bool = True


def series_order(
    block_periods: int = BLOCK_PERIODS, descending: bool = False
) -> Ordering:
    """Build a per-series ordering on ``open_time``, with ``block_periods`` intervals per block."""
    block_ms = f"coalesce({length_ms()}, {MINUTE_MS}) * {block_periods}"
    return Ordering(
        SERIES, "open_time", f"unix_millis(open_time) div ({block_ms})", descending
    )


def _window_spec(partition_keys: Sequence[str], *sort_keys: str) -> str:
    partition_clause = (
        f"PARTITION BY {column_list_sql(partition_keys)} " if partition_keys else ""
    )
    return f"{partition_clause}ORDER BY {', '.join(sort_keys)}"


def _running_aggregate_sql(agg: WindowAggregate, window: str, name: str) -> str:
    frame_end = "CURRENT ROW" if agg.inclusive else "1 PRECEDING"
    frame = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    return f"{agg.function}({agg.value}) OVER ({frame}) AS {name}"


def with_running_aggregates(
    df: DataFrame, order: Ordering, **aggregates: WindowAggregate
) -> DataFrame:
    """Add cumulative aggregates within each group.

    Each block is prefixed with a carry-in row that holds the aggregates of all preceding blocks.
    """
    if order.block is None:
        window = _window_spec(order.keys, order.sort_key(order.by))
        return df.selectExpr(
            "*",
            *(
                _running_aggregate_sql(agg, window, name)
                for name, agg in aggregates.items()
            ),
        )

    block_keys = (*order.keys, BLOCK)
    cross_block_window = _window_spec(order.keys, order.sort_key(BLOCK))
    block_window = _window_spec(block_keys, "_own", order.sort_key(order.by))
    input_rows = order.with_blocks(df).selectExpr(
        "*",
        "true AS _own",
        *(f"{agg.value} AS {name}" for name, agg in aggregates.items()),
    )
    carry_in_rows = (
        input_rows.groupBy(*block_keys)
        .agg(
            *alias_exprs(
                **{name: f"{agg.function}({name})" for name, agg in aggregates.items()}
            )
        )
        .selectExpr(
            *quote_columns(block_keys),
            "false AS _own",
            *(
                _running_aggregate_sql(
                    agg._replace(value=name, inclusive=False), cross_block_window, name
                )
                for name, agg in aggregates.items()
            ),
        )
    )
    return (
        input_rows.unionByName(carry_in_rows, allowMissingColumns=True)
        .selectExpr(
            *quote_columns(df.columns),
            "_own",
            *(
                _running_aggregate_sql(agg._replace(value=name), block_window, name)
                for name, agg in aggregates.items()
            ),
        )
        .filter("_own")
        .drop("_own")
    )


def with_sliding_window(
    df: DataFrame, order: Ordering, *, before: int = 0, after: int = 0, **columns: str
) -> DataFrame:
    """Add window expressions over at most ``before`` preceding and ``after`` following rows.

    Write each as SQL with ``{window}`` in place of its PARTITION BY and ORDER BY clauses.

    Rows whose frame fits within their block are computed per block. Rows near block boundaries
    are computed in a second, small window over the boundary rows of all blocks in the group.
    Results are also correct when blocks are smaller than the frame.
    """

    def build_window_exprs(window: str) -> list[str]:
        return [
            f"{sql.replace('{window}', window)} AS {name}"
            for name, sql in columns.items()
        ]

    group_window = _window_spec(order.keys, order.sort_key(order.by))
    if order.block is None:
        return df.selectExpr("*", *build_window_exprs(group_window))

    block_window = _window_spec((*order.keys, BLOCK), order.sort_key(order.by))

    def near_boundary_sql(preceding: int, following: int) -> str:
        return (
            f"lag(`{order.by}`, {preceding}) OVER ({block_window}) IS NULL "
            f"OR lead(`{order.by}`, {following}) OVER ({block_window}) IS NULL"
        )

    flagged_rows = order.with_blocks(df).selectExpr(
        "*",
        f"{near_boundary_sql(before, after)} AS _unfinished",
        f"{near_boundary_sql(before + after, before + after)} AS _at_seam",
    )
    interior_rows = flagged_rows.selectExpr(
        "*", *build_window_exprs(block_window)
    ).filter("NOT _unfinished")
    boundary_rows = (
        flagged_rows.filter("_at_seam")
        .selectExpr("*", *build_window_exprs(group_window))
        .filter("_unfinished")
    )
    return interior_rows.union(boundary_rows).selectExpr(
        *quote_columns((*df.columns, *columns))
    )


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    window_ms: int,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add aggregates over the trailing window ``(t - window_ms, t]`` for each row at time t.

    Time is split into buckets of ``window_ms``. A row's window is then a prefix of its own bucket
    plus a suffix of the previous one, and both are running aggregates. This takes constant work
    per row and needs no subtraction, whereas a RANGE frame would re-aggregate the whole window.
    """
    window_micros = window_ms * MICROS_PER_MS
    epoch_micros = f"unix_micros(`{time_column}`)"
    duplicated_rows = df.selectExpr(
        "*", "explode(array(true, false)) AS _own"
    ).selectExpr(
        "*",
        f"{floor_div(epoch_micros, window_micros)} + IF(_own, 0, 1) AS _span",
        f"pmod({epoch_micros}, {window_micros}) AS _offset",
    )
    bucket_keys = (*keys, "_span")
    prefix_window = f"{_window_spec(bucket_keys, '_offset')} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    suffix_window = f"{_window_spec(bucket_keys, '_offset DESC', '_own DESC')} ROWS UNBOUNDED PRECEDING"
    partial_exprs, final_exprs = [], []
    for name, (function, value, _) in aggregates.items():
        prefix, suffix = f"_head_{name}", f"_tail_{name}"
        partial_exprs.append(
            f"{function}(IF(_own, {value}, NULL)) OVER ({prefix_window}) AS {prefix}"
        )
        partial_exprs.append(
            f"{function}(IF(_own, NULL, {value})) OVER ({suffix_window}) AS {suffix}"
        )
        merge_exprs = {
            "sum": f"coalesce({prefix} + {suffix}, {prefix}, {suffix})",
            "min": f"least({prefix}, {suffix})",
            "max": f"greatest({prefix}, {suffix})",
        }
        final_exprs.append(f"{merge_exprs[function]} AS {name}")
    return (
        duplicated_rows.selectExpr("*", *partial_exprs)
        .filter("_own")
        .selectExpr(*quote_columns(df.columns), *final_exprs)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their 1-based rank in ``place``.

    Spark applies the ``row_number`` limit in each task before the shuffle, so a large group is
    never sent to a single task in full.
    """
    rank_expr = f"row_number() OVER ({_window_spec(keys, order_by)}) AS place"
    return df.selectExpr("*", rank_expr).filter(f"place <= {n}")


def apply_by_group_size(
    df: DataFrame,
    keys: tuple[str, ...],
    order_by: str,
    transform: Callable[[DataFrame, Ordering], DataFrame],
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Apply ``transform`` with standard windows on small groups and in blocks on large ones.

    This suits skewed data where most groups have only a few rows and blocks would add overhead.
    ``order_by`` must be an integer column. Using the square root of its range as the block width
    bounds both rows per block and blocks per group. Null keys are grouped like any other value.
    """
    large_groups = (
        df.groupBy(*keys)
        .agg(
            *alias_exprs(
                size="count(*)",
                lowest=f"min(`{order_by}`)",
                highest=f"max(`{order_by}`)",
            )
        )
        .filter(f"size > {large_group_rows}")
    )
    num_large_groups, min_value, max_value = large_groups.selectExpr(
        "count(*)", "coalesce(min(lowest), 0)", "coalesce(max(highest), 0)"
    ).first()
    if not num_large_groups:
        return transform(df, Ordering(keys, order_by))
    # Join on the key hash, which is never null. A collision with a small group only adds work.
    group_hash = f"xxhash64({column_list_sql(keys)}) AS _group"
    large_groups, hashed_rows = stage(
        large_groups.selectExpr(group_hash), "large-groups"
    ), df.selectExpr("*", group_hash)
    small_groups_df, large_groups_df = (
        lookup_join(hashed_rows, large_groups, ["_group"], how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    large_groups_df = stage(large_groups_df, "large-group-rows")
    block_expr = f"`{order_by}` div {math.isqrt(max_value - min_value) + 1}"
    return transform(small_groups_df, Ordering(keys, order_by)).union(
        transform(large_groups_df, Ordering(keys, order_by, block_expr))
    )
