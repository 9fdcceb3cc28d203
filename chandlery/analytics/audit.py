"""Audit the stored table: data quality rules, cross-interval and feed reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chandlery.analytics.resample import PRICE_AGGREGATIONS, PRICE_COLUMNS
from chandlery.functions.clock import MICROS_PER_MS
from chandlery.functions.intervals import (
    INTERVAL,
    OPEN_PERIOD,
    length_ms,
    period_end,
    period_start,
)
from chandlery.functions.sql import (
    floor_div,
    alias_exprs,
    is_in,
    quote_columns,
    text_literal,
)
from chandlery.operators import merge, pages
from chandlery.operators.joins import lookup_join
from chandlery.operators.quality import (
    OHLC_CONSISTENCY,
    TIMESTAMPS_ORDERED,
    NON_NEGATIVE_VOLUME,
    Check,
    row_check,
)
from chandlery.operators.versions import deduplicate_candles
from chandlery.schema import CANDLE_COLUMNS, KEY, SERIES
from chandlery.workspace import stage

# Rules may reference the candle columns and ``period``, the index of the candle's grid period.
CANDLE_RULES = (
    OHLC_CONSISTENCY,
    TIMESTAMPS_ORDERED,
    NON_NEGATIVE_VOLUME,
    row_check("positive_prices", "least(open, high, low, close) <= 0"),
    row_check("taker_within_volume", "taker_buy_base_volume > volume"),
    row_check(
        "whole_period",
        f"NOT (open_time <=> {period_start('period')} AND close_time <=> {period_end('period')})",
    ),
)

# Audit rules may also reference columns joined from the markets table.
TABLE_RULES = (*CANDLE_RULES, row_check("known_market", "listed_at IS NULL"))

# Maps each parent interval to the finer child interval that rolls up into it.
SOURCE_INTERVALS = {"1m": "1s", "1h": "1m", "1d": "1h"}
VOLUME_TOLERANCE = 1e-9

_OPEN_TIME_MICROS = "unix_micros(open_time)"
_INTERVAL_MICROS = f"({length_ms()} * {MICROS_PER_MS})"


def with_period(candles: DataFrame) -> DataFrame:
    """Add the ``period`` column that rules may reference."""
    return candles.selectExpr("*", f"{OPEN_PERIOD} AS period")


def audit_candles(
    candles: DataFrame, markets: DataFrame, rules: Sequence[Check] = TABLE_RULES
) -> DataFrame:
    """Return the violation count and earliest violation per symbol and rule, in a single scan."""
    aggregations, stack_rows = {}, []
    for i, rule in enumerate(rules):
        aggregations[f"count_{i}"] = f"count_if({rule.broken})"
        aggregations[f"first_{i}"] = f"min(IF({rule.broken}, open_time, NULL))"
        stack_rows.append(f"{text_literal(rule.name)}, total, count_{i}, first_{i}")
    return (
        lookup_join(with_period(candles), markets, ["symbol"], "left")
        .groupBy("symbol")
        .agg(*alias_exprs(total="count(*)", **aggregations))
        .selectExpr(
            "symbol",
            f"stack({len(rules)}, {', '.join(stack_rows)})"
            " AS (rule_name, total_rows, violations, first_violation)",
        )
    )


def _get_off_grid_period_starts(candles: DataFrame) -> DataFrame:
    """Return all candidate parent start times for each grid period an off-grid candle overlaps."""
    period = floor_div(_OPEN_TIME_MICROS, _INTERVAL_MICROS)
    return (
        candles.filter(
            f"{is_in(INTERVAL, SOURCE_INTERVALS)} AND pmod({_OPEN_TIME_MICROS}, {_INTERVAL_MICROS}) != 0"
        )
        .selectExpr(
            *quote_columns(KEY), f"explode(array({period}, {period} + 1)) AS period"
        )
        .selectExpr(
            *quote_columns(SERIES),
            "period",
            "true AS is_piece",
            f"explode(array({_OPEN_TIME_MICROS}, period * {_INTERVAL_MICROS})) AS listed_start",
        )
        .distinct()
    )


def _assign_parent_intervals(
    candles: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Emit each candle keyed by its own interval and ``start``, and by those of each parent.

    A child candle nearly always belongs only to its grid period. The few parents that open off
    the grid are matched to their children through a lookup.
    """
    parent_cases = " ".join(
        f"WHEN '{child}' THEN '{parent}'" for parent, child in SOURCE_INTERVALS.items()
    )
    parents_and_children = (
        deduplicate_candles(
            candles.filter(
                is_in(INTERVAL, (*SOURCE_INTERVALS, *SOURCE_INTERVALS.values()))
            ),
            value_columns,
        )
        .selectExpr("*", "explode(array(true, false)) AS is_piece")
        .selectExpr(
            *quote_columns(("symbol", "open_time", "is_piece", *value_columns)),
            f"{length_ms()} AS own_length_ms",
            f"IF(is_piece, CASE {INTERVAL} {parent_cases} END, {INTERVAL}) AS {INTERVAL}",
        )
        .filter(is_in(INTERVAL, SOURCE_INTERVALS))
        .selectExpr("*", f"{floor_div(_OPEN_TIME_MICROS, _INTERVAL_MICROS)} AS period")
    )
    off_grid_starts = stage(_get_off_grid_period_starts(candles), "off-grid-starts")
    start = f"IF(is_piece, coalesce(listed_start, period * {_INTERVAL_MICROS}), {_OPEN_TIME_MICROS})"
    return (
        parents_and_children.join(
            off_grid_starts, [*SERIES, "period", "is_piece"], "left"
        )
        .selectExpr("*", f"{start} AS start")
        .filter(f"{_OPEN_TIME_MICROS} - start BETWEEN 0 AND {_INTERVAL_MICROS} - 1")
    )


def reconcile_intervals(candles: DataFrame) -> DataFrame:
    """Compare each minute, hour and day candle with the aggregate of its child candles."""
    value_columns = (*PRICE_COLUMNS, "volume")
    parent_aggs = {
        f"stated_{name}": f"max({name}) FILTER (WHERE NOT is_piece)"
        for name in value_columns
    }
    rollup_aggs = {
        "pieces": "count(*)",
        "pieces_volume": "sum(volume)",
        **PRICE_AGGREGATIONS,
    }
    child_aggs = {
        name: f"{expr} FILTER (WHERE is_piece)" for name, expr in rollup_aggs.items()
    }
    is_match = " AND ".join(f"{price} = stated_{price}" for price in PRICE_COLUMNS)
    is_match += f" AND abs(stated_volume - pieces_volume) <= {VOLUME_TOLERANCE} * abs(stated_volume)"
    return (
        _assign_parent_intervals(candles, value_columns)
        .groupBy(*SERIES, "start")
        .agg(*alias_exprs(**parent_aggs, **child_aggs, piece_ms="min(own_length_ms)"))
        .filter("pieces > 0 AND stated_volume IS NOT NULL")
        .selectExpr(
            *quote_columns(SERIES),
            "timestamp_micros(start) AS open_time",
            "pieces",
            "pieces_volume",
            f"""CASE WHEN pieces != {length_ms()} div piece_ms THEN 'incomplete'
                     WHEN {is_match} THEN 'agrees'
                     ELSE 'differs' END AS verdict""",
        )
    )


def reconcile_with_feed(responses: DataFrame, candles: DataFrame) -> DataFrame:
    """Return keys whose latest landed version is not stored or differs from any stored copy."""
    landed = pages.readable(
        pages.decode(pages.get_successful_calls(responses))
    ).selectExpr(
        *quote_columns(CANDLE_COLUMNS),
        f"struct(request_id, call_no, row_no) AS {merge.REVISION}",
    )
    latest_versions = merge.get_latest_writes(landed).selectExpr(
        *quote_columns(CANDLE_COLUMNS), f"{merge.REVISION}.request_id"
    )
    return (
        merge.compare_with_stored(
            stage(latest_versions, "feed-versions"), candles, "request_id"
        )
        .filter("stored_copies = 0 OR differing_copies > 0")
        .selectExpr(
            *quote_columns(KEY),
            "IF(stored_copies = 0, 'missing', 'differs') AS finding",
            "request_id",
            "stored_copies",
            "differing_copies",
        )
    )
