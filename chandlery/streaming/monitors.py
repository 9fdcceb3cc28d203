"""Streaming monitors for load quality and feed health."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chandlery.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    WEEK_MS,
    ms_between,
    slot,
    floor_timestamp,
    utc_date,
)
from chandlery.functions.sql import alias_exprs
from chandlery.operators import pages, quality
from chandlery.operators.joins import lookup_join
from chandlery.operators.requests import get_valid_requests
from chandlery.operators.spans import merge_spans
from chandlery.protocol import (
    DEFAULT_RETRY_AFTER_S,
    IS_PAGE,
    IS_FATAL_ERROR,
    IS_THROTTLED,
    IS_TIMEOUT,
    MAX_ATTEMPTS,
)
from chandlery.schema import CALL_KEY, RUN_KEY
from chandlery.sources.datasets import LOADS, REQUESTS, RESPONSES
from chandlery.sources.partitioned import PartitionedTable, Partitioning, by_month
from chandlery.sources.run_table import RunTable
from chandlery.streaming.base import ROCKSDB_STATE_STORE_SETTINGS, StreamJob
from chandlery.workspace import stage

logger = logging.getLogger(__name__)

INCIDENT_GAP_MINUTES = 5
RESPONSE_TIMEOUT_INTERVAL = "INTERVAL 10 MINUTES"

_MONITORED_CHECKS = {
    "null_rows": quality.NO_NULLS,
    "ohlc_rows": quality.OHLC_CONSISTENCY,
    "time_rows": quality.TIMESTAMPS_ORDERED,
    "volume_rows": quality.NON_NEGATIVE_VOLUME,
}

# Aggregations for merging partial incidents.
_INCIDENT_AGGREGATIONS = {
    "first_at": "min(first_at)",
    "last_at": "max(last_at)",
    "failures": "sum(failures)",
    "throttled": "sum(throttled)",
    "timeouts": "sum(timeouts)",
}


class QualityMonitor(StreamJob):
    """Counts total rows and rows that fail row-level checks, per hour of ``loaded_at``."""

    inputs = (LOADS,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        count_fields = ", ".join(f"{name} bigint" for name in _MONITORED_CHECKS)
        self.table = PartitionedTable(
            spark,
            f"{folder}/hours",
            f"hour_start timestamp, total_rows bigint, {count_fields}, bad_rows bigint",
            [by_month(utc_date("hour_start"), "month")],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy(
            *alias_exprs(hour_start=floor_timestamp("loaded_at", HOUR_MS))
        ).agg(
            *alias_exprs(
                total_rows="count(*)",
                **{
                    name: f"count_if({check.broken})"
                    for name, check in _MONITORED_CHECKS.items()
                },
                bad_rows=f"count_if({quality.any_violation_sql(list(_MONITORED_CHECKS.values()))})",
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.replace_keys(batch, ["hour_start"])

    def result(self) -> DataFrame:
        return self.table.read()


def _merge_incidents(incidents: DataFrame, keys: Sequence[str]) -> DataFrame:
    return merge_spans(
        incidents,
        keys,
        "first_at",
        f"last_at + INTERVAL {INCIDENT_GAP_MINUTES} MINUTES",
        **_INCIDENT_AGGREGATIONS,
    )


class FeedIncidents(StreamJob):
    """Sessionizes each symbol's failed calls into incidents, using a five-minute gap.

    Calls are deduplicated in the state store. Incidents are partitioned by week, so a batch
    rewrites only the weeks containing its failures. Incidents that span weeks are merged on read.
    """

    inputs = (RESPONSES,)
    query_settings = ROCKSDB_STATE_STORE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = PartitionedTable(
            spark,
            f"{folder}/incidents",
            "symbol string, week bigint, first_at timestamp, last_at timestamp, "
            "failures bigint, throttled bigint, timeouts bigint, batch_id bigint",
            [Partitioning("sent_week", "bigint", "week")],
            ("symbol", "first_at"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        failed_calls = stream.filter(f"NOT {IS_PAGE}").select(
            *CALL_KEY, "symbol", "sent_at", "http_status"
        )
        return pages.deduplicate_calls(failed_calls).selectExpr(
            "symbol",
            f"{slot('sent_at', WEEK_MS)} AS week",
            "sent_at AS first_at",
            "sent_at AS last_at",
            "1 AS failures",
            f"int({IS_THROTTLED}) AS throttled",
            f"int({IS_TIMEOUT}) AS timeouts",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def merge_batch(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            # Counts are additive, so a retried batch must skip the weeks it has already updated.
            applied_weeks = (
                existing.filter(f"batch_id = {batch_id}").select("week").distinct()
            )
            combined = existing.drop("batch_id").unionByName(
                incoming.join(applied_weeks, "week", "left_anti")
            )
            return _merge_incidents(combined, ("symbol", "week")).selectExpr(
                "*", f"{batch_id}L AS batch_id"
            )

        # Pre-aggregate to cut rows during an outage: a five-minute bucket never spans incidents.
        time_bucket = slot("first_at", INCIDENT_GAP_MINUTES * MINUTE_MS)
        bursts = batch.groupBy("symbol", "week", *alias_exprs(tick=time_bucket)).agg(
            *alias_exprs(**_INCIDENT_AGGREGATIONS)
        )
        self.table.merge(bursts.drop("tick"), merge_batch)

    def result(self) -> DataFrame:
        gap = f"INTERVAL {INCIDENT_GAP_MINUTES} MINUTES"
        in_one_week = f"{slot(f'first_at - {gap}', WEEK_MS)} = {slot(f'last_at + {gap}', WEEK_MS)}"
        incidents = self.table.read().select("symbol", *_INCIDENT_AGGREGATIONS)
        boundary_incidents = _merge_incidents(
            incidents.filter(f"NOT {in_one_week}"), ["symbol"]
        )
        return incidents.filter(in_one_week).unionByName(boundary_incidents)


class StalledRequests(StreamJob):
    """Matches each valid request to its first page within ten minutes, if any.

    A stream-stream join without a watermark would keep every page in state indefinitely. Instead,
    pages are buffered in the table until their request arrives, then reduced to one row per request.
    """

    inputs = (REQUESTS, RESPONSES)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = PartitionedTable(
            spark,
            f"{folder}/requests",
            "request_id bigint, week bigint, submitted_at timestamp, first_page_at timestamp",
            [Partitioning("submitted_week", "bigint", "week")],
            ["request_id"],
        )

    def transform(self, requests: DataFrame, responses: DataFrame) -> DataFrame:
        request_events = get_valid_requests(requests).selectExpr(
            "request_id", f"{slot('submitted_at', WEEK_MS)} AS week", "submitted_at"
        )
        # A page from the first minutes of a week may match a request from the previous week.
        first_week = slot(f"sent_at - {RESPONSE_TIMEOUT_INTERVAL}", WEEK_MS)
        weeks = f"sequence({first_week}, {slot('sent_at', WEEK_MS)})"
        page_events = responses.filter(IS_PAGE).selectExpr(
            "request_id", f"explode({weeks}) AS week", "sent_at AS first_page_at"
        )
        return request_events.unionByName(page_events, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(batch, self._match)

    @staticmethod
    def _match(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        events = existing.unionByName(incoming)
        join_keys = ["request_id", "week"]
        requests = events.filter("submitted_at IS NOT NULL").select(
            *join_keys, "submitted_at"
        )
        within_timeout = f"first_page_at BETWEEN submitted_at AND submitted_at + {RESPONSE_TIMEOUT_INTERVAL}"
        return (
            lookup_join(events.drop("submitted_at"), requests, join_keys, "left")
            .groupBy(
                *join_keys,
                "submitted_at",
                expr("IF(submitted_at IS NULL, first_page_at, NULL)"),
            )
            .agg(
                *alias_exprs(
                    first_page_at=f"min(IF(({within_timeout}) IS FALSE, NULL, first_page_at))"
                )
            )
        )

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .filter("submitted_at IS NOT NULL")
            .selectExpr(
                "request_id",
                "submitted_at",
                "first_page_at",
                f"{ms_between('submitted_at', 'first_page_at')} AS delay_ms",
                "first_page_at IS NULL AS stalled",
            )
        )


class FetchProgress(StreamJob):
    """Tracks each run's page, candle and wait totals, its next cursor and its ``state``.

    A run is ``fetching``, ``waiting``, ``finished`` or ``failed``. Each response is reduced to a
    few metrics before any shuffle. These are stored so that duplicates count once and late calls
    are ordered correctly. Each batch logs its new pages and waits.
    """

    inputs = (RESPONSES,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._calls = RunTable(
            spark,
            f"{folder}/calls",
            "request_id bigint, call_no int, start_ms bigint, end_ms bigint, http_status int, "
            "wait_s int, candles int, next_ms bigint",
            CALL_KEY,
        )
        self.table = RunTable(
            spark,
            f"{folder}/runs",
            "request_id bigint, pages bigint, candle_count bigint, next_cursor_ms bigint, "
            "waits bigint, wait_s bigint, state string",
            RUN_KEY,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return pages.with_parsed_page(stream).selectExpr(
            *CALL_KEY,
            "start_ms",
            "end_ms",
            "http_status",
            f"IF({IS_THROTTLED}, coalesce(retry_after_s, {DEFAULT_RETRY_AFTER_S}), NULL) AS wait_s",
            "array_size(page) AS candles",
            f"{pages.NEXT_CURSOR_MS} AS next_ms",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = stage(batch.distinct(), "arrived-calls")
        existing = self._calls.read_around(incoming)
        new_calls = incoming.join(existing, list(CALL_KEY), "left_anti")
        batch_stats = new_calls.selectExpr(
            "count(next_ms)", "count(wait_s)", "coalesce(sum(wait_s), 0)"
        )
        logger.info(
            "Batch %d brought %d pages and %d waits, %d s in all",
            batch_id,
            *batch_stats.first(),
        )
        prior_calls = lookup_join(
            existing, incoming.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi"
        )
        self.table.replace_keys(
            self._progress(prior_calls.unionByName(new_calls)), RUN_KEY
        )
        self._calls.append(new_calls)

    @staticmethod
    def _progress(calls: DataFrame) -> DataFrame:
        cursor_stats = calls.groupBy(*RUN_KEY, "start_ms").agg(
            *alias_exprs(
                attempts="count(*)",
                pages="count(next_ms)",
                candles="coalesce(sum(candles), 0)",
                waits="count(wait_s)",
                wait_s="coalesce(sum(wait_s), 0)",
                broken=f"bool_or({IS_FATAL_ERROR} OR ({IS_PAGE} AND candles IS NULL))",
                last_page="max(IF(candles > 0, struct(call_no, next_ms), NULL))",
                last_call="max(struct(call_no, candles, next_ms > end_ms AS past_end))",
            )
        )
        state_expr = f"""CASE WHEN bool_or(broken) THEN 'failed'
                         WHEN max(last_call).candles = 0 OR max(last_call).past_end THEN 'finished'
                         WHEN max(last_call).candles > 0 THEN 'fetching'
                         WHEN max_by(attempts, last_call.call_no) >= {MAX_ATTEMPTS} THEN 'failed'
                         ELSE 'waiting' END"""
        return cursor_stats.groupBy(*RUN_KEY).agg(
            *alias_exprs(
                pages="sum(pages)",
                candle_count="sum(candles)",
                next_cursor_ms="max(last_page).next_ms",
                waits="sum(waits)",
                wait_s="sum(wait_s)",
                state=state_expr,
            )
        )

    def result(self) -> DataFrame:
        return self.table.read()
