"""Feed health and fetch progress metrics, computed from landed responses."""

from pyspark.sql import DataFrame

from chandlery import protocol
from chandlery.functions.clock import MINUTE_MS, floor_timestamp, utc_date
from chandlery.functions.sql import alias_exprs
from chandlery.operators import pages
from chandlery.operators.ordered import (
    Ordering,
    WindowAggregate,
    top_n_per_group,
    with_running_aggregates,
    with_trailing_aggregates,
)
from chandlery.operators.requests import UPSERT
from chandlery.protocol import IS_PAGE, IS_FATAL_ERROR, IS_THROTTLED, IS_TIMEOUT
from chandlery.schema import CALL_KEY, RUN_KEY
from chandlery.workspace import stage

CALLS_PER_BLOCK = 16_384


def page_progress(
    responses: DataFrame, calls_per_block: int = CALLS_PER_BLOCK
) -> DataFrame:
    """Return the candle count, running total and next cursor per well-formed, non-empty page."""
    summaries = (
        pages.with_parsed_page(responses.filter(IS_PAGE))
        .filter("size(page) > 0")
        .selectExpr(
            *CALL_KEY,
            "bigint(size(page)) AS candle_count",
            f"{pages.LAST_OPEN_TIME} AS last_open_time",
            f"{pages.NEXT_CURSOR_MS} AS next_cursor_ms",
        )
    )
    return with_running_aggregates(
        stage(pages.deduplicate_calls(summaries), "page-summaries"),
        Ordering(("request_id",), "call_no", f"call_no div {calls_per_block}"),
        page_no=WindowAggregate("sum", "1"),
        running_total=WindowAggregate("sum", "candle_count"),
    ).selectExpr(
        *CALL_KEY,
        "int(page_no) AS page_no",
        "candle_count",
        "running_total",
        "last_open_time",
        "next_cursor_ms",
    )


def find_cursors_to_refetch(responses: DataFrame) -> DataFrame:
    """Find cursors that never returned a valid page, with the attempt count and failure cause."""
    last_call = (
        "max_by(struct(symbol, `interval`, end_ms, page_limit, http_status), call_no)"
    )
    calls = pages.with_parsed_page(responses).selectExpr(
        "* EXCEPT (body, page)", "page IS NOT NULL AS good"
    )
    return (
        pages.deduplicate_calls(calls)
        .groupBy("request_id", "start_ms")
        .agg(
            *alias_exprs(good="bool_or(good)", attempts="count(*)", last_call=last_call)
        )
        .filter("NOT good")
        .selectExpr("*", "last_call.*")
        .selectExpr(
            "request_id",
            "start_ms",
            "symbol",
            "`interval`",
            "end_ms",
            "page_limit",
            "attempts",
            "http_status AS last_status",
            f"""CASE WHEN {IS_PAGE} THEN 'malformed'
                     WHEN {IS_FATAL_ERROR} THEN 'refused'
                     WHEN attempts >= {protocol.MAX_ATTEMPTS} THEN 'retries_exhausted'
                     ELSE 'interrupted' END AS cause""",
        )
    )


def find_unfinished_ranges(responses: DataFrame) -> DataFrame:
    """Return each interrupted or failed run's remaining range, from its first cursor to refetch."""
    return top_n_per_group(
        find_cursors_to_refetch(responses), RUN_KEY, "start_ms", 1
    ).drop("place")


def build_resume_requests(ranges: DataFrame) -> DataFrame:
    """Convert ``find_unfinished_ranges`` output to upsert requests.

    The requests can be passed to a live feed or the ingestion job.
    """
    return ranges.selectExpr(
        "request_id",
        "current_timestamp() AS submitted_at",
        "symbol",
        "`interval`",
        "string(NULL) AS start_date",
        "string(NULL) AS end_date",
        f"'{UPSERT}' AS write_mode",
        "false AS dry_run",
        "page_limit AS batch_size",
        "start_ms",
        "end_ms",
    )


def _compute_latency_percentiles(calls: DataFrame) -> DataFrame:
    """Compute exact daily percentiles from a histogram, keeping partitions small on busy days."""
    daily_window = "PARTITION BY sent_date"
    percentiles = {
        f"p{percent}_ms": f"min(IF(100 * at_most >= {percent} * in_day, elapsed_ms, NULL))"
        for percent in (50, 99)
    }
    return (
        calls.filter(IS_PAGE)
        .groupBy("sent_date", "elapsed_ms")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({daily_window} ORDER BY elapsed_ms) AS at_most",
            f"sum(count) OVER ({daily_window}) AS in_day",
        )
        .groupBy("sent_date")
        .agg(*alias_exprs(**percentiles))
    )


def compute_daily_health(responses: DataFrame) -> DataFrame:
    """Compute daily call counts by outcome, retries, total Retry-After wait and latency."""
    calls = responses.selectExpr(
        *CALL_KEY,
        f"{utc_date('sent_at')} AS sent_date",
        "start_ms",
        "http_status",
        "retry_after_s",
        "elapsed_ms",
    ).distinct()
    retry_after = f"coalesce(retry_after_s, {protocol.DEFAULT_RETRY_AFTER_S})"
    counts = calls.groupBy("sent_date").agg(
        *alias_exprs(
            calls="count(*)",
            ok=f"count_if({IS_PAGE})",
            throttled=f"count_if({IS_THROTTLED})",
            timeouts=f"count_if({IS_TIMEOUT})",
            errors=f"count_if({IS_FATAL_ERROR})",
            wait_s=f"sum(IF({IS_THROTTLED}, {retry_after}, 0))",
        )
    )
    first_attempts = (
        calls.groupBy("request_id", "start_ms")
        .agg(*alias_exprs(sent_date="min_by(sent_date, call_no)"))
        .groupBy("sent_date")
        .agg(*alias_exprs(first_attempts="count(*)"))
    )
    return (
        counts.join(first_attempts, "sent_date", "left")
        .join(_compute_latency_percentiles(calls), "sent_date", "left")
        .selectExpr(
            "sent_date",
            "calls",
            "ok",
            "throttled",
            "timeouts",
            "errors",
            "calls - coalesce(first_attempts, 0) AS retries",
            "wait_s",
            "p50_ms",
            "p99_ms",
        )
    )


def compute_rate_limit_usage(
    responses: DataFrame, rate_limit: int = protocol.CALLS_PER_MINUTE
) -> DataFrame:
    """Compute each minute's peak call count over a trailing 60-second window, across all runs."""
    calls = responses.select(*CALL_KEY, "sent_at").distinct()
    minute = floor_timestamp("sent_at", MINUTE_MS)
    calls_per_timestamp = calls.groupBy("sent_at").count()
    peaks = (
        with_trailing_aggregates(
            calls_per_timestamp,
            (),
            "sent_at",
            MINUTE_MS,
            pressure=WindowAggregate("sum", "count"),
        )
        .groupBy(*alias_exprs(minute_start=minute))
        .agg(*alias_exprs(peak_calls="max(pressure)"))
    )
    return (
        calls.groupBy(*alias_exprs(minute_start=minute))
        .agg(*alias_exprs(calls="count(*)", runs="count(DISTINCT request_id)"))
        .join(peaks, "minute_start")
        .selectExpr("*", f"peak_calls > {rate_limit} AS over_budget")
    )
