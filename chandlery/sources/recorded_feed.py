"""Replay the feed from landed responses, using the same rules as a live fetch."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from chandlery.functions.intervals import length_ms
from chandlery.functions.sql import alias_exprs, quote_columns
from chandlery.operators import pages
from chandlery.operators.chains import traverse_chains
from chandlery.operators.joins import lookup_join
from chandlery.operators.ordered import top_n_per_group
from chandlery.operators.requests import Request, get_valid_requests
from chandlery.protocol import IS_PAGE, IS_FATAL_ERROR, IS_RETRYABLE, MAX_ATTEMPTS
from chandlery.schema import CALL_KEY, CANDLE_COLUMNS, RUN_KEY, SERIES
from chandlery.workspace import stage

PAGES_PER_BLOCK = 4096


class RangeReadResult(NamedTuple):
    """Candles for the completed requests, and failure details for the rest.

    Each failure has a ``cursor_ms`` and ``cause``, plus the status and body of a refused call.
    """

    candles: DataFrame
    failures: DataFrame


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses into metadata and typed ``candles`` without a shuffle, and stage them."""
    calls = pages.with_parsed_page(responses).selectExpr(
        *quote_columns((*CALL_KEY, *SERIES)),
        "monotonically_increasing_id() AS copy_id",
        "start_ms AS position",
        "http_status",
        "page IS NOT NULL AS readable",
        f"{pages.NEXT_CURSOR_MS} AS next_ms",
        f"IF({IS_FATAL_ERROR}, body, NULL) AS refusal",
        f"{pages.TYPED_PAGE} AS candles",
    )
    return stage(calls, "typed-pages")


def _resolve_cursors(
    ranges: DataFrame, parsed: DataFrame, pages_per_block: int
) -> DataFrame:
    """For each request and cursor, return the call that decides its outcome and the next cursor."""
    calls = pages.deduplicate_calls(parsed.drop("candles"))
    summary_cols = "call_no, copy_id, http_status, readable, next_ms, refusal"
    outcome_expr = f"min(struct({IS_RETRYABLE}, {summary_cols}))"
    outcomes = (
        top_n_per_group(calls, ("request_id", "position"), "call_no", MAX_ATTEMPTS)
        .groupBy("request_id", "position")
        .agg(*alias_exprs(answer=outcome_expr))
        .selectExpr("request_id", "position", "answer.*")
    )
    return (
        lookup_join(outcomes, ranges, RUN_KEY, "inner")
        .filter("position BETWEEN start_ms AND end_ms")
        .selectExpr(
            *CALL_KEY,
            "copy_id",
            "position",
            "http_status",
            "refusal",
            f"""CASE WHEN {IS_RETRYABLE} THEN 'no_answer'
                     WHEN NOT {IS_PAGE} THEN 'refused'
                     WHEN NOT readable THEN 'malformed'
                     WHEN next_ms <= position THEN 'stuck' END AS cause""",
            "IF(next_ms > position AND next_ms <= end_ms, next_ms, NULL) AS target",
            "position = start_ms AS is_start",
            f"(position - start_ms) div (batch_size * {length_ms()} * {pages_per_block}) AS block",
        )
    )


def read_ranges(
    requests: DataFrame, responses: DataFrame, pages_per_block: int = PAGES_PER_BLOCK
) -> RangeReadResult:
    """Follow each valid request's time cursor through its landed responses.

    Timeouts and throttled calls are retried, up to five attempts per cursor; any other non-200
    status fails immediately. A page advances the cursor to just after its last candle. An empty
    page, or a cursor beyond the range, ends the fetch. A failed request returns no candles.
    """
    ranges = get_valid_requests(requests).filter("start_ms <= end_ms")
    parsed = _parse_responses(responses)
    cursors = _resolve_cursors(ranges, parsed, pages_per_block)
    visited = stage(traverse_chains(cursors, "request_id"), "visited-cursors")

    completed_ids = visited.filter("cause IS NULL AND target IS NULL").select(
        "request_id"
    )
    completed_pages = visited.join(completed_ids, "request_id", "left_semi").selectExpr(
        "copy_id", "int(step) AS page_no"
    )
    candles = (
        parsed.join(completed_pages, "copy_id")
        .selectExpr(
            "request_id",
            "page_no",
            *quote_columns(SERIES),
            "posexplode(candles) AS (place, row)",
        )
        .selectExpr("*", "place + 1 AS row_no", "row.*")
    )

    last_steps = visited.groupBy("request_id").agg(
        *alias_exprs(
            stop="max_by(struct(position, target, cause, http_status, refusal), step)"
        )
    )
    failures = (
        ranges.join(completed_ids, "request_id", "left_anti")
        .join(last_steps, "request_id", "left")
        .selectExpr(
            "request_id",
            "coalesce(stop.target, stop.position, start_ms) AS cursor_ms",
            "coalesce(stop.cause, 'not_called') AS cause",
            "IF(stop.cause IS NULL, NULL, stop.http_status) AS http_status",
            "stop.refusal AS body",
        )
    )
    columns = ("request_id", "page_no", "row_no", *CANDLE_COLUMNS)
    return RangeReadResult(candles.selectExpr(*quote_columns(columns)), failures)


@dataclass(frozen=True)
class RecordedFeed:
    """A feed backed by landed responses, for replaying runs without calling the live feed."""

    landed: DataFrame

    def responses(self, requests: DataFrame) -> DataFrame:
        """For each valid request, return the calls of the latest run with the same options."""
        join_keys = [*SERIES, "start_ms", "end_ms", "page_limit"]
        latest_runs = (
            self.landed.groupBy("request_id", *SERIES, "page_limit")
            .agg(*alias_exprs(start_ms="min(start_ms)", end_ms="max(end_ms)"))
            .groupBy(*join_keys)
            .agg(*alias_exprs(recorded_id="max(request_id)"))
        )
        id_mapping = (
            get_valid_requests(requests)
            .withColumnRenamed("batch_size", "page_limit")
            .join(latest_runs, join_keys)
            .select("request_id", "recorded_id")
        )
        recorded = self.landed.withColumnRenamed("request_id", "recorded_id")
        return recorded.join(id_mapping, "recorded_id").selectExpr(
            *quote_columns(self.landed.columns)
        )

    def read(self, request: Request) -> RangeReadResult:
        """Read one series and time range, using the request's page size."""
        requests = request.to_frame(self.landed.sparkSession)
        return read_ranges(requests, self.responses(requests))
