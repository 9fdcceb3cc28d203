"""The ingestion job: validate requests, parse their pages, then quality-check and write each run.

All runs are processed together in one set of joins and aggregations. Each run is all-or-nothing,
and failures are isolated: a failed run is reported while the others continue.
"""

from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from chandlery.functions.clock import utc_date, utc_wall_time
from chandlery.functions.sql import alias_exprs, quote_columns
from chandlery.operators import merge, pages, quality
from chandlery.operators.ordered import top_n_per_group
from chandlery.operators.requests import (
    APPEND,
    UPSERT,
    Request,
    get_valid_requests,
    validate,
)
from chandlery.protocol import IS_PAGE, IS_FATAL_ERROR, IS_RETRYABLE
from chandlery.schema import CALL_KEY, CANDLE_COLUMNS, KEY, RUN_KEY, SERIES
from chandlery.sources.candle_sink import CandleSink
from chandlery.sources.candle_table import VersionedCandleTable
from chandlery.sources.partitioned import PartitionedTable, by_month
from chandlery.workspace import stage

# Maximum number of run ids to broadcast when filtering out other runs' bodies. Above this, those
# bodies are parsed and their rows dropped later, which is cheaper than shuffling all for a join.
MAX_BROADCAST_RUNS = 1_000_000

PREVIEW_ROWS = 5
PREVIEW_VALUES = ("open", "high", "low", "close", "volume")
PREVIEW_COLUMNS = (*KEY, *PREVIEW_VALUES)

REPORT_SCHEMA = (
    "request_id bigint, submitted_at timestamp, write_mode string, outcome string, "
    "fetched bigint, rows_written bigint, succeeded boolean, error string"
)


class Feed(Protocol):
    """A live or recorded source of landed responses."""

    def responses(self, requests: DataFrame) -> DataFrame:
        """Return the response to every call made for the valid requests."""


def _filter_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Prefilter responses to those of valid requests without a shuffle. Some others may remain."""
    runs = get_valid_requests(requests).select(*RUN_KEY)
    run_count, min_id, max_id = runs.selectExpr(
        "count(*)", "min(request_id)", "max(request_id)"
    ).first()
    in_range = responses.filter(col("request_id").between(min_id, max_id))
    if run_count > MAX_BROADCAST_RUNS:
        return in_range
    return in_range.join(broadcast(runs), "request_id", "left_semi")


def _decode_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Decode the runs' wire rows. A rejected call yields one malformed row with ``refusal`` set.

    Response bodies dominate the input size, so they are read, shuffled and parsed only once, here.
    """
    calls = pages.deduplicate_calls(
        _filter_responses(requests, responses).filter(f"NOT {IS_RETRYABLE}")
    )
    payloads = calls.selectExpr(
        *quote_columns((*CALL_KEY, *SERIES)),
        f"IF({IS_PAGE}, body, NULL) AS body",
        f"IF({IS_PAGE}, NULL, concat_ws(': ', 'Feed answered ' || http_status, body)) AS refusal",
    )
    return pages.decode(payloads, keep=["refusal"])


def _build_run_report(
    requests: DataFrame, responses: DataFrame, rows: DataFrame
) -> DataFrame:
    fetch_failed = f"bool_or({IS_FATAL_ERROR}) OR NOT max_by({IS_PAGE}, call_no)"
    fetch_status = responses.groupBy(*RUN_KEY).agg(
        *alias_exprs(fetch_failed=fetch_failed)
    )
    fetch_errors = (
        rows.filter("refusal IS NOT NULL")
        .groupBy(*RUN_KEY)
        .agg(*alias_exprs(refusal="min_by(refusal, call_no)"))
    )
    check_results = quality.evaluate_batches(rows, RUN_KEY, quality.PAGE_CHECKS)
    return (
        validate(requests)
        .join(fetch_status.filter("fetch_failed"), "request_id", "left")
        .join(fetch_errors, "request_id", "left")
        .join(check_results, "request_id", "left")
        .selectExpr(
            "*",
            f"""CASE WHEN reason IS NOT NULL THEN 'invalid_request'
                     WHEN fetch_failed THEN 'fetch_failed'
                     WHEN failed_check = '{quality.WELL_FORMED.name}' THEN 'parse_failed'
                     WHEN total_rows IS NULL THEN 'empty'
                     WHEN dry_run THEN 'dry_run'
                     WHEN NOT accepted THEN 'check_failed'
                     ELSE 'written' END AS outcome""",
        )
        .selectExpr(
            "request_id",
            "submitted_at",
            "write_mode",
            "outcome",
            "IF(outcome IN ('dry_run', 'check_failed', 'written'), total_rows, 0) AS fetched",
            "IF(outcome = 'written', total_rows, 0) AS rows_written",
            "outcome IN ('dry_run', 'written') AS succeeded",
            """CASE outcome
                   WHEN 'invalid_request' THEN concat('Invalid request: ', reason)
                   WHEN 'fetch_failed' THEN coalesce(refusal, 'The last call got no page')
                   WHEN 'parse_failed' THEN concat(violations, ' bodies or rows are malformed')
                   WHEN 'empty' THEN 'The feed has no candles in this range'
                   WHEN 'check_failed' THEN error END AS error""",
        )
    )


def evaluate_runs(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each run's expected outcome as ``REPORT_SCHEMA`` rows, without writing anything."""
    return _build_run_report(
        requests, responses, _decode_responses(requests, responses)
    )


def _prepare_writes(
    requests: DataFrame, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the run report and the accepted runs' rows, with their write mode and revision.

    Pages are parsed once, so the rows written are exactly the rows that were validated.
    """
    rows = stage(_decode_responses(requests, responses).drop("row_no"), "fetched-rows")
    report = stage(_build_run_report(requests, responses, rows), "run-report")
    accepted_runs = report.filter("outcome = 'written'").select(
        "request_id", "write_mode"
    )
    return report, rows.join(accepted_runs, "request_id").selectExpr(
        *quote_columns(CANDLE_COLUMNS), "write_mode", f"request_id AS {merge.REVISION}"
    )


def ingest(requests: DataFrame, responses: DataFrame, table: CandleSink) -> DataFrame:
    """Write each accepted run in its own write mode, as if sequentially in ``request_id`` order.

    Returns a report with each run's written row count or error.
    """
    report, writes = _prepare_writes(requests, responses)
    modes = (
        report.filter("outcome = 'written'")
        .selectExpr("collect_set(write_mode)")
        .first()[0]
    )
    if modes:
        table.create()
    if modes == [APPEND]:
        table.append(writes)
    elif modes == [UPSERT]:
        table.upsert(writes)
    elif modes:
        table.apply(writes)
    return report


def preview_requests(
    requests: DataFrame, responses: DataFrame, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Dry-run each valid request, returning its first candles and total ``fetched`` count.

    Every page is parsed, and requests that fail to fetch or parse are omitted. Quality checks are
    skipped.
    """
    page_heads = pages.with_parsed_page(
        _filter_responses(requests, responses)
    ).selectExpr(
        *quote_columns((*CALL_KEY, "symbol", "interval", "http_status")),
        "array_size(page) AS candles",
        f"slice(page, 1, {num_rows}) AS page",
    )
    page_heads = stage(pages.deduplicate_calls(page_heads), "page-heads")
    call_failed = f"{IS_FATAL_ERROR} OR ({IS_PAGE} AND candles IS NULL)"
    run_succeeded = f"max_by({IS_PAGE}, call_no) AND NOT bool_or({call_failed})"
    runs = page_heads.groupBy("request_id").agg(
        *alias_exprs(fetched="sum(candles)", sound=run_succeeded)
    )
    runs = runs.filter("sound").join(
        get_valid_requests(requests), "request_id", "left_semi"
    )
    return (
        top_n_per_group(
            pages.extract_page_candles(page_heads), RUN_KEY, "call_no, row_no", num_rows
        )
        .join(runs, "request_id")
        .selectExpr(
            "request_id", "place AS row_no", "fetched", *quote_columns(PREVIEW_COLUMNS)
        )
    )


def run_request(
    spark: SparkSession, request: Request, feed: Feed, table: CandleSink | None
) -> tuple[Row, list[Row]]:
    """Run one request and return its report. A dry run needs no table and adds a UTC preview."""
    requests = request.to_frame(spark)
    responses = feed.responses(requests)
    if request.dry_run:
        preview = (
            preview_requests(requests, responses)
            .orderBy("row_no")
            .select(*PREVIEW_COLUMNS)
        )
        utc_preview = preview.withColumn("open_time", expr(utc_wall_time("open_time")))
        return evaluate_runs(requests, responses).first(), utc_preview.collect()
    return ingest(requests, responses, table).first(), []


class RunQueue:
    """Processes requests in ``request_id`` order with exactly-once semantics.

    ``table`` is a directory path or any table that stores revisions. Completed runs, including
    failed ones, are recorded in a ledger after their rows are written. If the job crashes between
    the two steps, those runs are retried, and the stored revisions identify the rows already
    written. This makes even appends idempotent.

    An append that arrives after a later run wrote one of its keys would appear already applied.
    Such a run writes nothing and fails as ``out_of_order``; resubmit it with a new id.
    """

    def __init__(self, spark: SparkSession, table: CandleSink | str, ledger_path: str):
        self.table = (
            VersionedCandleTable(spark, table) if isinstance(table, str) else table
        )
        self.table.require_revisions()
        partitioning = [by_month(utc_date("submitted_at"), "submitted_month")]
        ledger_schema = f"{REPORT_SCHEMA}, options bigint"
        self.ledger = PartitionedTable(
            spark, ledger_path, ledger_schema, partitioning, RUN_KEY
        )
        started_schema = "request_id bigint, submitted_at timestamp"
        self._begun = PartitionedTable(
            spark, f"{ledger_path}/_begun/runs", started_schema, partitioning, RUN_KEY
        )

    def last_request_id(self) -> int:
        """Return the highest request id in the ledger, or 0 if it is empty."""
        return self.ledger.read().selectExpr("coalesce(max(request_id), 0)").first()[0]

    def pending(self, requests: DataFrame, stop_after: int | None = None) -> DataFrame:
        """Return the requests not yet in the ledger, up to the id ``stop_after`` if given.

        Raises ``ValueError`` if a request reuses a completed run's id with different options.
        """
        if stop_after is not None:
            requests = requests.filter(f"request_id <= {stop_after:d}")
        completed = self.ledger.read().selectExpr("request_id", "options AS recorded")
        conflicts = (
            _hash_request_options(requests)
            .join(completed, "request_id")
            .filter("options != recorded")
        )
        if (
            request_id := conflicts.selectExpr("min(request_id)").first()[0]
        ) is not None:
            raise ValueError(f"Request {request_id} has already run with other options")
        return requests.join(completed, "request_id", "left_anti")

    def resume(
        self, requests: DataFrame, responses: DataFrame, stop_after: int | None = None
    ) -> DataFrame:
        """Process the ``pending`` requests, record them in the ledger and return their report."""
        report, writes = _prepare_writes(self.pending(requests, stop_after), responses)
        self.table.create()
        if not (late_runs := self._out_of_order(writes)).isEmpty():
            writes = writes.join(
                late_runs, writes[merge.REVISION] == late_runs.request_id, "left_anti"
            )
            report = _reject_late_requests(report, late_runs)
        self._begun.append(report.filter("outcome = 'written'"))
        self.table.apply(writes)
        self.ledger.append(report.join(_hash_request_options(requests), "request_id"))
        return report

    def _out_of_order(self, writes: DataFrame) -> DataFrame:
        """Find appends that conflict with a newer revision, unless both runs were interrupted."""
        stored = self.table.read_around(writes.filter(f"write_mode = '{APPEND}'"))
        conflicts = merge.find_stale_appends(stored, writes).toDF(
            "request_id", "later_run"
        )
        interrupted = self._begun.read().join(
            self.ledger.read(), "request_id", "left_anti"
        )
        for id_col in conflicts.columns:
            flags = interrupted.selectExpr(
                f"request_id AS {id_col}", f"true AS {id_col}_broke_off"
            )
            conflicts = conflicts.join(flags, id_col, "left")
        late_runs = conflicts.filter(
            "request_id_broke_off IS NULL OR later_run_broke_off IS NULL"
        )
        return stage(
            late_runs.groupBy(*RUN_KEY).agg(*alias_exprs(later_run="max(later_run)")),
            "late-appends",
        )


def _hash_request_options(requests: DataFrame) -> DataFrame:
    option_cols = (
        "symbol, `interval`, write_mode, dry_run, batch_size, start_ms, end_ms"
    )
    return validate(requests).selectExpr(
        "request_id", f"xxhash64({option_cols}) AS options"
    )


def _reject_late_requests(report: DataFrame, late_runs: DataFrame) -> DataFrame:
    rejected = report.join(late_runs, "request_id").withColumns(
        {
            "outcome": lit("out_of_order"),
            "rows_written": lit(0),
            "succeeded": lit(False),
            "error": expr(
                "'Revision ' || later_run || ' has already written some of its keys'"
            ),
        }
    )
    return report.join(late_runs, "request_id", "left_anti").unionByName(
        rejected.drop("later_run")
    )
