"""Freshness, coverage, gap detection and backfill planning for the stored table."""

import time

from pyspark.sql import DataFrame

from chandlery.functions.clock import (
    DAY_MS,
    epoch_day_to_date,
    epoch_ms_to_date,
    ms_between,
)
from chandlery.functions.intervals import (
    INTERVAL,
    INTERVAL_LABELS,
    labels_up_to,
    length_ms,
    period_index,
)
from chandlery.functions.sql import (
    floor_div,
    column_list_sql,
    alias_exprs,
    is_in,
    quote_columns,
)
from chandlery.operators import coverage
from chandlery.operators.joins import lookup_join
from chandlery.operators.ordered import (
    BLOCK_PERIODS,
    Ordering,
    WindowAggregate,
    with_running_aggregates,
)
from chandlery.operators.requests import UPSERT, get_valid_requests
from chandlery.operators.versions import last_loaded
from chandlery.protocol import MAX_PAGE_SIZE
from chandlery.schema import KEY, SERIES
from chandlery.workspace import stage

# This window runs over one row per series and day, never over individual candles.
_DAILY_WINDOW = f"PARTITION BY {column_list_sql(SERIES)} ORDER BY day"


def compute_freshness(candles: DataFrame, markets: DataFrame) -> DataFrame:
    """Return each series' next start cursor and lag behind the freshest series of its interval."""
    series_stats = candles.groupBy(*SERIES).agg(
        *alias_exprs(
            candle_count="count(DISTINCT open_time)",
            first_open_time="min(open_time)",
            last_open_time="max(open_time)",
            next_start_ms="unix_millis(max(close_time)) + 1",
        )
    )
    listing_states = markets.selectExpr(
        "symbol", "IF(delisted_at IS NULL, 'listed', 'delisted') AS state"
    )
    series_stats = stage(series_stats, "series-ends")
    latest_cursors = series_stats.groupBy("interval").agg(
        *alias_exprs(freshest_ms="max(next_start_ms)")
    )
    joined = lookup_join(series_stats, latest_cursors, ["interval"], "inner")
    return joined.join(listing_states, "symbol", "left").selectExpr(
        *quote_columns(series_stats.columns),
        "freshest_ms - next_start_ms AS behind_ms",
        "coalesce(state, 'unknown') AS listing",
    )


def gaps(candles: DataFrame, block_periods: int = BLOCK_PERIODS) -> DataFrame:
    """Find every range of missing candles between two stored candles."""
    return coverage.find_gaps(coverage.outline(coverage.steps(candles), block_periods))


def compute_request_coverage(requests: DataFrame, candles: DataFrame) -> DataFrame:
    """Count the expected and stored candles in each valid request's range.

    The stored count is the difference of two daily running totals, which avoids joining requests
    to candles no matter how many requests overlap.
    """
    ranges = get_valid_requests(requests).selectExpr(
        "request_id",
        *quote_columns(SERIES),
        f"greatest({period_index('end_ms')} - {period_index('(start_ms - 1)')}, 0) AS expected",
        f"{floor_div('start_ms', DAY_MS)} - 1 AS day_before",
        f"{floor_div('end_ms', DAY_MS)} AS last_day",
    )
    boundaries = ranges.selectExpr(
        "*",
        "stack(2, day_before, -1, greatest(day_before, last_day), 1) AS (day, sign)",
    )
    running_totals = (
        coverage.count_filled_periods_per_day(candles.filter(coverage.ON_GRID))
        .unionByName(
            boundaries.selectExpr(*quote_columns(SERIES), "day", "0L AS filled")
        )
        .groupBy(*SERIES, "day")
        .agg(*alias_exprs(filled="sum(filled)"))
        .selectExpr(
            *quote_columns(SERIES),
            "day",
            f"sum(filled) OVER ({_DAILY_WINDOW}) AS filled_so_far",
        )
    )
    return (
        boundaries.join(running_totals, [*SERIES, "day"])
        .groupBy("request_id", "expected")
        .agg(*alias_exprs(present="sum(sign * filled_so_far)"))
        .selectExpr("*", "present = expected AS covered")
    )


def find_backfill_ranges(candles: DataFrame) -> DataFrame:
    """Find maximal ranges of consecutive incomplete days in each daily or finer series.

    Each day with candles also accounts for the empty days after it, so those need no rows.
    """
    periods_per_day = f"({DAY_MS} div {length_ms()})"
    expected_periods = f"((max(last_day) - min(first_day) + 1) * {periods_per_day})"
    return (
        coverage.count_filled_periods_per_day(
            candles.filter(is_in(INTERVAL, labels_up_to("1d")))
        )
        .selectExpr("*", f"filled = {periods_per_day} AS is_complete")
        .selectExpr(
            *quote_columns(SERIES),
            f"count_if(is_complete) OVER ({_DAILY_WINDOW}) AS run_no",
            "IF(is_complete, day + 1, day) AS first_day",
            f"coalesce(lead(day) OVER ({_DAILY_WINDOW}) - 1, day) AS last_day",
            "IF(is_complete, 0, filled) AS present",
        )
        .filter("first_day <= last_day")
        .groupBy(*SERIES, "run_no")
        .agg(
            *alias_exprs(
                start_date=epoch_day_to_date("min(first_day)"),
                end_date=epoch_day_to_date("max(last_day)"),
                missing=f"{expected_periods} - sum(present)",
                pages=f"({expected_periods} + {MAX_PAGE_SIZE - 1}) div {MAX_PAGE_SIZE}",
            )
        )
        .drop("run_no")
    )


def find_catch_up_ranges(candles: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the date range each lagging listed series needs to catch up with the freshest."""
    return (
        compute_freshness(candles, markets)
        .filter(
            f"listing = 'listed' AND behind_ms > 0 AND {is_in(INTERVAL, INTERVAL_LABELS)}"
        )
        .selectExpr(
            *quote_columns(SERIES),
            f"{epoch_ms_to_date('next_start_ms')} AS start_date",
            f"{epoch_ms_to_date('next_start_ms + behind_ms - 1')} AS end_date",
        )
    )


def build_upsert_requests(ranges: DataFrame, after_id: int | None = None) -> DataFrame:
    """Convert date ranges to upsert requests for the ingestion job, with IDs after ``after_id``.

    Pass a queue's ``last_request_id`` to continue its sequence. The default is the current time in
    nanoseconds, so a plan's IDs follow those of all earlier plans, even ones that have not yet run.
    Any extra columns in ``ranges`` are appended after the request columns.
    """
    after_id = time.time_ns() if after_id is None else after_id
    extra_columns = [
        name
        for name in ranges.columns
        if name not in (*SERIES, "start_date", "end_date")
    ]
    sort_key = f"xxhash64({column_list_sql(SERIES)}, start_date) AS _turn"
    keyed_ranges = stage(ranges.selectExpr("*", sort_key), "planned-ranges")
    ordering = Ordering((), "_turn", "shiftright(_turn, 50)")
    return with_running_aggregates(
        keyed_ranges, ordering, _number=WindowAggregate("sum", "1")
    ).selectExpr(
        f"{after_id:d} + _number AS request_id",
        "current_timestamp() AS submitted_at",
        *quote_columns(SERIES),
        "string(start_date) AS start_date",
        "string(end_date) AS end_date",
        f"'{UPSERT}' AS write_mode",
        "false AS dry_run",
        f"{MAX_PAGE_SIZE} AS batch_size",
        *quote_columns(extra_columns),
    )


def find_unclosed_candles(loads: DataFrame) -> DataFrame:
    """Find candles whose latest version was loaded before their period had closed."""
    return (
        last_loaded(loads)
        .filter("loaded_at <= close_time")
        .selectExpr(
            *quote_columns(KEY),
            "load_id",
            "loaded_at",
            "close_time",
            f"{ms_between('loaded_at', 'close_time')} AS early_ms",
        )
    )
