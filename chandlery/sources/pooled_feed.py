"""Paginate arbitrary time ranges over all candles landed by earlier feed calls.

A recorded feed can only serve cursors that were actually requested. Here each series' candles
are indexed by time, so a page is a range of indexes and a cursor points to the next range.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, posexplode

from chandlery.functions.clock import LAST_EPOCH_MS, MINUTE_MS
from chandlery.functions.intervals import length_ms
from chandlery.functions.sql import alias_exprs, quote_columns
from chandlery.operators import pages
from chandlery.operators.chains import traverse_chains
from chandlery.operators.joins import lookup_join
from chandlery.operators.ordered import (
    BLOCK_PERIODS,
    Ordering,
    WindowAggregate,
    with_running_aggregates,
)
from chandlery.operators.versions import max_row_per_group
from chandlery.protocol import IS_PAGE
from chandlery.schema import (
    CALL_KEY,
    CANDLE_COLUMNS,
    KEY,
    RUN_KEY,
    SERIES,
    VALUE_COLUMNS,
)
from chandlery.workspace import stage

# Index column -> timestamp. Each timestamp maps to the index of the first candle at or after it.
_CANDLE_TIME_EXPRS = {
    "number": "unix_millis(open_time)",
    "next_number": "unix_millis(close_time) + 1",
}
_RANGE_TIME_EXPRS = {
    "first": "start_ms",
    "beyond": f"least(end_ms, {LAST_EPOCH_MS}) + 1",
}


class PagedReadResult(NamedTuple):
    """The fetched candles, plus each page's candle count, running total and last open time."""

    candles: DataFrame
    progress: DataFrame


def _add_time_indexes(candles: DataFrame, ranges: DataFrame) -> list[DataFrame]:
    """Return both DataFrames with a candle index column for each of their time expressions."""
    inputs = ((candles, _CANDLE_TIME_EXPRS), (ranges, _RANGE_TIME_EXPRS))
    candle_times, range_times = (
        df.select(
            *SERIES,
            posexplode(array(*map(expr, time_exprs.values()))).alias("no", "ms"),
        )
        for df, time_exprs in inputs
    )
    timeline = (
        candle_times.union(range_times.selectExpr(*quote_columns(SERIES), "NULL", "ms"))
        .groupBy(*SERIES, "ms")
        .agg(*alias_exprs(opening="count_if(no = 0)"))
    )
    block_ms = f"coalesce({length_ms()}, {MINUTE_MS}) * {BLOCK_PERIODS}"
    by_time = Ordering(SERIES, "ms", f"ms div ({block_ms})")
    timeline = stage(
        with_running_aggregates(
            timeline, by_time, opened=WindowAggregate("sum", "opening")
        ),
        "candle-numbers",
    )
    indexed_dfs = []
    for df, time_exprs in inputs:
        for index_col, ms_expr in time_exprs.items():
            indexes = timeline.selectExpr(
                *quote_columns(SERIES), "ms", f"opened - opening AS {index_col}"
            )
            with_ms = df.selectExpr("*", f"{ms_expr} AS ms")
            df = lookup_join(with_ms, indexes, (*SERIES, "ms"), "inner").drop("ms")
        indexed_dfs.append(stage(df, "numbered-by-candle"))
    return indexed_dfs


def _build_candidate_pages(candles: DataFrame, ranges: DataFrame) -> DataFrame:
    """Build the page starting at each candle of each range, with a pointer to its next page."""
    page_ends = candles.selectExpr(
        *quote_columns(SERIES),
        "number AS last",
        "next_number",
        "open_time AS last_open_time",
        f"{_CANDLE_TIME_EXPRS['next_number']} AS next_ms",
    )
    page_starts = (
        ranges.filter("first < beyond AND page_limit > 0")
        .selectExpr(
            "*", f"explode(sequence(first, beyond - 1, {BLOCK_PERIODS})) AS block"
        )
        .repartition("request_id", "block")
        .selectExpr("*", f"least(block + {BLOCK_PERIODS}, beyond) - 1 AS block_end")
        .selectExpr("*", "explode(sequence(block, block_end)) AS position")
        .selectExpr("*", "least(position + page_limit, beyond) - 1 AS last")
    )
    return lookup_join(page_starts, page_ends, (*SERIES, "last"), "inner").selectExpr(
        "*",
        "position = first AS is_start",
        "IF(next_number > position, next_number, NULL) AS target",
    )


def paginate_ranges(ranges: DataFrame, responses: DataFrame) -> PagedReadResult:
    """Fetch each range from the latest landed version of every candle, without validation.

    Each range has a unique ``request_id``, a series, ``start_ms``, ``end_ms`` and a
    ``page_limit``. A page advances the cursor to just after its last candle's close time.
    Pagination stops at an empty page, or after a page that does not advance the cursor.
    """
    ranges = stage(
        ranges.select(*RUN_KEY, *SERIES, "start_ms", "end_ms", "page_limit"), "ranges"
    )
    landed = pages.readable(pages.decode(responses.filter(IS_PAGE)))
    latest = max_row_per_group(
        landed, KEY, (*CALL_KEY, "row_no", *VALUE_COLUMNS)
    ).select(*CANDLE_COLUMNS)
    requested = lookup_join(
        latest, ranges.select(*SERIES).distinct(), SERIES, "left_semi"
    )
    candles, ranges = _add_time_indexes(stage(requested, "landed-candles"), ranges)

    visited = stage(
        traverse_chains(_build_candidate_pages(candles, ranges), "request_id"),
        "visited-pages",
    )
    cursors = visited.selectExpr(
        "request_id", "step + 1 AS step", "next_ms AS moved_to"
    )
    # If the cursor advances, but not past the page's first candle, the same page is fetched again.
    is_refetched = "next_number = position AND next_ms > sent_ms"
    fetched = (
        visited.join(cursors, ["request_id", "step"], "left")
        .selectExpr("*", "coalesce(moved_to, start_ms) AS sent_ms")
        .selectExpr(
            "*", f"IF({is_refetched}, array(sent_ms, next_ms), array(sent_ms)) AS sent"
        )
        .selectExpr("*", "posexplode(sent) AS (again, cursor_ms)")
        .selectExpr(
            "*", "int(step + again) AS page_no", "last - position + 1 AS candle_count"
        )
    )
    page_key = ("request_id", "page_no")
    page_rows = fetched.selectExpr(
        *quote_columns((*page_key, "cursor_ms", *SERIES)),
        "posexplode(sequence(position, last)) AS (place, number)",
    )
    by_page = Ordering(RUN_KEY, "page_no", f"page_no div {BLOCK_PERIODS}")
    progress = fetched.select(*page_key, "cursor_ms", "candle_count", "last_open_time")
    return PagedReadResult(
        lookup_join(page_rows, candles, (*SERIES, "number"), "inner").selectExpr(
            *page_key,
            "place + 1 AS row_no",
            "cursor_ms",
            *quote_columns(CANDLE_COLUMNS),
        ),
        with_running_aggregates(
            progress, by_page, running_total=WindowAggregate("sum", "candle_count")
        ),
    )
