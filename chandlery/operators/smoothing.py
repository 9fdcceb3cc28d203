"""Exponential moving averages (EMA) over entire groups, computed block by block.

The recurrence is linear: a block of n values maps state s to ``(1 - w) ** n * s + c``, where c
depends only on the block. Blocks are therefore aggregated in parallel, a short prefix scan over
the summaries gives each block's initial state, and the blocks are then smoothed in parallel.
History is never truncated.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from chandlery.functions.sql import column_list_sql, alias_exprs, quote_columns
from chandlery.operators.ordered import BLOCK, Ordering


def _compute_prefix_states(blocks: list[dict], weight: float) -> list[float | None]:
    """Return the EMA state before each block of a group; None until a value has been seen."""
    state, states = None, []
    for block in blocks:
        states.append(state)
        if block["size"]:
            initial_state = block["first"] if state is None else state
            state = (1 - weight) ** block["size"] * initial_state + block["own"]
    return states


def _compute_initial_states(
    blocked_df: DataFrame, order: Ordering, weights: Mapping[str, float]
) -> DataFrame:
    block_keys = [*order.keys, BLOCK]
    age_expr = f"row_number() OVER (PARTITION BY {column_list_sql(block_keys)} ORDER BY `{order.by}` DESC) - 1"
    summary_exprs = {
        name: f"""struct(
            count({name}) AS size,
            max_by({name}, IF({name} IS NULL, NULL, _age)) AS first,
            sum({name} * {weight!r}D * pow({1 - weight!r}D, _age)) AS own)"""
        for name, weight in weights.items()
    }

    def scan_block_summaries(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(BLOCK)
        states = summaries.select(block_keys)
        for name, weight in weights.items():
            prefix_states = _compute_prefix_states(summaries[name].to_pylist(), weight)
            states = states.append_column(name, pa.array(prefix_states, pa.float64()))
        return states

    return (
        blocked_df.selectExpr("*", f"{age_expr} AS _age")
        .groupBy(*block_keys)
        .agg(*alias_exprs(**summary_exprs))
        .groupBy(*order.keys)
        .applyInArrow(
            scan_block_summaries,
            blocked_df.selectExpr(
                *quote_columns((*block_keys, *weights))
            ).schema.toNullable(),
        )
    )


def apply_ema(
    df: DataFrame, order: Ordering, weights: Mapping[str, float]
) -> DataFrame:
    """Replace each double column named in ``weights`` with its exponential moving average.

    The average is seeded with the group's first value, and each later value x updates it from s
    to ``s + weight * (x - s)``. Only leading nulls are supported.
    """
    blocked_df = order.with_blocks(df)
    block_keys = [*order.keys, BLOCK]
    order_by = order.by
    schema = blocked_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def smooth_block(block: pa.Table, initial_state: pa.Table) -> pa.Table:
        block = block.sort_by(order_by)
        for name, weight in weights.items():
            series = pd.Series(
                np.concatenate([initial_state[name].to_numpy(), block[name].to_numpy()])
            )
            averages = series.ewm(alpha=weight, adjust=False).mean().iloc[1:]
            block = block.set_column(
                block.column_names.index(name), name, pa.array(averages)
            )
        return block.cast(arrow_schema)

    return (
        blocked_df.groupBy(*block_keys)
        .cogroup(
            _compute_initial_states(blocked_df, order, weights).groupBy(*block_keys)
        )
        .applyInArrow(smooth_block, schema)
        .drop(BLOCK)
    )
