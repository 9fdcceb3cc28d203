"""Coverage and gap detection over the grid periods of each series.

Filled periods are packed into 64-bit bitmaps before the shuffle, so duplicates add no shuffle
cost and adjacent candles are combined into one row on the map side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chandlery.functions.clock import DAY_MS, slot
from chandlery.functions.intervals import (
    INTERVAL,
    INTERVAL_LABELS,
    OPEN_PERIOD,
    period_start,
)
from chandlery.functions.sql import alias_exprs, is_in, quote_columns
from chandlery.operators.ordered import (
    BLOCK_PERIODS,
    Ordering,
    WindowAggregate,
    with_running_aggregates,
)
from chandlery.schema import SERIES

ON_GRID = f"(open_time = {period_start(OPEN_PERIOD)})"


def _build_period_bitmaps(candles: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        candles.filter(is_in(INTERVAL, INTERVAL_LABELS))
        .selectExpr(*quote_columns(keys), f"{OPEN_PERIOD} AS period")
        .groupBy(*keys, *alias_exprs(word="shiftright(period, 6)"))
        .agg(*alias_exprs(bits="bit_or(shiftleft(1L, int(period & 63)))"))
    )


def count_filled_periods_per_day(candles: DataFrame) -> DataFrame:
    """Count the ``filled`` periods per series and UTC ``day`` (days since the Unix epoch)."""
    with_day = candles.selectExpr("*", f"{slot('open_time', DAY_MS)} AS day")
    return (
        _build_period_bitmaps(with_day, (*SERIES, "day"))
        .groupBy(*SERIES, "day")
        .agg(*alias_exprs(filled="sum(bit_count(bits))"))
    )


def steps(candles: DataFrame) -> DataFrame:
    """Encode filled ranges as boundary events: +1 at the first ``period``, -1 after the last."""
    step_expr = (
        "IF(bit < 64, getbit(bits, bit), 0) - IF(bit > 0, getbit(bits, bit - 1), 0)"
    )
    return (
        _build_period_bitmaps(candles, SERIES)
        .selectExpr("*", "explode(IF(bits = -1, array(0, 64), sequence(0, 64))) AS bit")
        .selectExpr(
            *quote_columns(SERIES),
            "word * 64 + bit AS period",
            f"bigint({step_expr}) AS step",
        )
        .filter("step != 0")
    )


def outline(boundaries: DataFrame, block_periods: int = BLOCK_PERIODS) -> DataFrame:
    """Merge adjacent or overlapping ranges and return the boundary events of their union.

    Each +1 event includes ``empty_since``, the first period of the preceding gap. The output is
    itself a set of boundary events, so it can be merged incrementally with those of later candles.
    """
    deltas = (
        boundaries.groupBy(*SERIES, "period")
        .agg(*alias_exprs(step="sum(step)"))
        .filter("step != 0")
    )
    order = Ordering(SERIES, "period", f"period div {block_periods}")
    return (
        with_running_aggregates(
            deltas,
            order,
            depth=WindowAggregate("sum", "step"),
            previous=WindowAggregate("max", "period", inclusive=False),
        )
        .filter("depth = 0 OR depth = step")
        .selectExpr(
            *quote_columns(SERIES),
            "period",
            "IF(depth = 0, -1L, 1L) AS step",
            "IF(depth = 0, NULL, previous) AS empty_since",
        )
    )


def find_gaps(merged_boundaries: DataFrame) -> DataFrame:
    """Return each run of missing periods between two filled ranges in the output of ``outline``."""
    return merged_boundaries.filter("empty_since IS NOT NULL").selectExpr(
        *quote_columns(SERIES),
        f"{period_start('empty_since')} AS gap_start",
        f"{period_start('period')} AS gap_end",
        "period - empty_since AS missing",
    )
