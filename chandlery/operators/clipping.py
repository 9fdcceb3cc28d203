"""Sigma clipping: iteratively remove each group's outliers until convergence.

Only extreme values are ever removed, so each block is reduced to its individual tail values plus
the count, mean and sum of squared deviations of its middle. Many clipping iterations can run on
this bounded summary. If a bound cuts into a block's middle, the group continues in another pass
with tighter bounds. The result is exact either way, and each pass runs at least one iteration.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chandlery.functions.sql import let, alias_exprs, quote_columns
from chandlery.operators.joins import lookup_join
from chandlery.operators.ordered import BLOCK
from chandlery.workspace import stage

# Approximate limit on the tail values per group that are sent to one task in a single pass.
EXTREMES_PER_GROUP = 500_000
_EXTREMES_PER_BLOCK_TAIL = 1024

_STATE_FIELDS = {
    "floor": pa.float64(),
    "ceiling": pa.float64(),
    "steps": pa.int32(),
    "kept": pa.int64(),
    "mean": pa.float64(),
    "deviation": pa.float64(),
    "settled": pa.bool_(),
}
_STATE_SCHEMA = (
    "floor double, ceiling double, steps int, kept bigint, mean double, deviation double, "
    "settled boolean"
)


def _summarise_blocks(
    blocks: DataFrame, state: DataFrame, keys: Sequence[str], budget: int
) -> DataFrame:
    """Summarise each block's in-bounds values as ``extremes`` and the moments of its ``middle``."""
    mean = "aggregate(core, 0D, (total, x) -> total + x) / size(core)"
    moments = let(
        "centre",
        mean,
        """array(size(core), centre, aggregate(core, 0D, (total, x) -> total + pow(x - centre, 2)),
                 core[0], element_at(core, -1))""",
    )
    has_middle = "size(remaining) > 2 * ends"
    tails = "concat(slice(remaining, 1, ends), slice(remaining, size(remaining) - ends + 1, ends))"
    middle = let(
        "core", "slice(remaining, ends + 1, size(remaining) - 2 * ends)", moments
    )
    return (
        lookup_join(blocks, state, keys, "inner")
        .selectExpr(
            *quote_columns(state.columns),
            "filter(sorted, x -> x BETWEEN floor AND ceiling) AS remaining",
            f"int(least({_EXTREMES_PER_BLOCK_TAIL}, {budget} div (2 * blocks))) AS ends",
        )
        .selectExpr(
            *quote_columns(state.columns),
            f"IF({has_middle}, {tails}, remaining) AS extremes",
            f"IF({has_middle}, {middle}, NULL) AS middle",
        )
    )


def _clip(
    extremes: np.ndarray, middle_stats: np.ndarray, state: dict, sigmas: float
) -> dict:
    """Clip outliers until convergence, or until a bound cuts into a block's summarised middle."""
    sizes, means, sum_sq, mins, maxs = middle_stats.reshape(-1, 5).T
    lower = state["floor"]
    upper = state["ceiling"]
    steps = state["steps"]
    while True:
        count = len(extremes) + int(sizes.sum())
        known_values = np.concatenate([extremes, mins, maxs])
        mean, stddev = known_values[0], 0.0
        if known_values.min() < known_values.max():
            mean = (extremes.sum() + sizes @ means) / count
            total_sq = (
                ((extremes - mean) ** 2).sum()
                + sum_sq.sum()
                + sizes @ (means - mean) ** 2
            )
            stddev = np.sqrt(total_sq / (count - 1))
        lower = max(lower, mean - sigmas * stddev)
        upper = min(upper, mean + sigmas * stddev)
        converged = bool(lower <= known_values.min() and known_values.max() <= upper)
        steps += not converged
        if converged or (mins < lower).any() or (maxs > upper).any():
            return dict(
                zip(
                    _STATE_FIELDS, (lower, upper, steps, count, mean, stddev, converged)
                )
            )
        extremes = extremes[(lower <= extremes) & (extremes <= upper)]


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    sigmas: float,
    min_values: int,
    extremes_per_group: int = EXTREMES_PER_GROUP,
) -> DataFrame:
    """Sigma-clip each group with at least ``min_values`` values. ``df`` must have block numbers.

    Each iteration removes all values more than ``sigmas`` sample standard deviations from the mean.
    Returns each group's ``total`` and ``kept`` counts, the number of iterations that removed
    values (``steps``), and the final ``mean`` and standard ``deviation``.
    """
    if sigmas < 1:
        raise ValueError("Fewer than one standard deviation could remove every value")
    blocks = stage(
        df.groupBy(*keys, BLOCK).agg(
            *alias_exprs(
                size=f"count({value})", sorted=f"sort_array(collect_list({value}))"
            )
        ),
        "clip-blocks",
    )
    group_sizes = (
        blocks.groupBy(*keys)
        .agg(*alias_exprs(total="sum(size)", blocks="count(*)"))
        .filter(f"total >= {min_values}")
    )
    passthrough_columns = group_sizes.columns
    schema = f"{group_sizes.schema.toNullable().toDDL()}, {_STATE_SCHEMA}"

    def clip_group(group: pa.Table) -> pa.Table:
        first_row = group.slice(0, 1)
        state = _clip(
            pc.list_flatten(group["extremes"]).to_numpy(),
            pc.list_flatten(group["middle"]).to_numpy(),
            first_row.select(["floor", "ceiling", "steps"]).to_pylist()[0],
            sigmas,
        )
        result = {
            name: pa.array([state[name]], dtype)
            for name, dtype in _STATE_FIELDS.items()
        }
        return pa.table(
            {**{name: first_row[name] for name in passthrough_columns}, **result}
        )

    pending = group_sizes.selectExpr(
        "*", "double('-inf') AS floor", "double('inf') AS ceiling", "0 AS steps"
    )
    finished = None
    while finished is None or not pending.isEmpty():
        summaries = _summarise_blocks(blocks, pending, keys, extremes_per_group)
        state = stage(
            summaries.groupBy(*keys).applyInArrow(clip_group, schema), "clip-state"
        )
        pending = state.filter("NOT settled")
        converged = state.filter("settled")
        finished = converged if finished is None else finished.union(converged)
    return finished.selectExpr(
        *quote_columns(keys), "total", "kept", "steps", "mean", "deviation"
    )
