"""Validate and write typed loads. A load is a batch of rows that share a ``load_id``."""

from datetime import datetime

from pyspark.sql import DataFrame

from chandlery.functions.clock import timestamp_literal
from chandlery.functions.sql import alias_exprs, quote_columns
from chandlery.operators import merge, quality
from chandlery.operators.ordered import (
    LARGE_GROUP_ROWS,
    Ordering,
    WindowAggregate,
    apply_by_group_size,
    with_running_aggregates,
    with_sliding_window,
)
from chandlery.operators.records import parse_records
from chandlery.operators.requests import APPEND, UPSERT
from chandlery.schema import CANDLE_COLUMNS, KEY, LOAD_KEY
from chandlery.sources.candle_sink import CandleSink, check_write_mode
from chandlery.workspace import stage


def filter_accepted_loads(loads: DataFrame, *extra_checks: quality.Check) -> DataFrame:
    """Return the rows of loads that pass the quality gate and any extra row checks.

    One invalid row rejects its whole load. No failure reason is needed, so row checks are combined.
    """
    any_violation = quality.any_violation_sql((*quality.GATE_CHECKS, *extra_checks))
    checks = (quality.row_check("sound", any_violation), quality.UNIQUE_KEYS)
    failed_loads = quality.failures(loads, LOAD_KEY, checks).drop("error")
    return quality.exclude_batches(loads, stage(failed_loads, "failed-loads"), LOAD_KEY)


def with_load_revision(loads: DataFrame) -> DataFrame:
    """Return loaded candles with ``load_id`` as their revision. A higher id means a later load."""
    return loads.selectExpr(
        *quote_columns(CANDLE_COLUMNS), f"load_id AS {merge.REVISION}"
    )


def apply_loads(loads: DataFrame, table: CandleSink, mode: str = UPSERT) -> DataFrame:
    """Validate every load, then write the accepted ones as if sequentially in ``load_id`` order.

    Returns each load's validation result with ``rows_written``: its row count, or 0 if rejected.
    """
    check_write_mode(mode)
    check_results = stage(quality.evaluate_batches(loads, LOAD_KEY), "load-verdicts")
    writes = with_load_revision(
        quality.exclude_batches(loads, check_results.filter("NOT accepted"), LOAD_KEY)
    )
    table.create()
    if mode == APPEND:
        table.append(writes)
    else:
        table.upsert(writes)
    return check_results.selectExpr("*", "IF(accepted, total_rows, 0) AS rows_written")


def upsert_records(records: DataFrame, table: CandleSink) -> DataFrame:
    """Upsert the JSON records that are valid candles, keeping the latest record per key.

    Records are validated independently. Returns the ``record_id`` and ``reason`` of each rejected
    record: its parse error, or the first check it fails.
    """
    reason_expr = f"coalesce(reason, {quality.first_violation_sql(quality.GATE_CHECKS)}) AS reason"
    parsed = parse_records(records).selectExpr(
        "record_id", reason_expr, *quote_columns(CANDLE_COLUMNS)
    )
    staged = stage(parsed, "typed-records")
    table.create()
    table.upsert(
        staged.filter("reason IS NULL").withColumnRenamed("record_id", merge.REVISION)
    )
    return staged.filter("reason IS NOT NULL").select("record_id", "reason")


def _get_latest_before(loads: DataFrame, cutoff: datetime) -> DataFrame:
    cutoff_check = quality.row_check(
        "in_time", f"loaded_at >= {timestamp_literal(cutoff)}"
    )
    return stage(
        merge.get_latest_writes(
            with_load_revision(filter_accepted_loads(loads, cutoff_check))
        ),
        "newest-loaded",
    )


def get_snapshot_as_of(
    candles: DataFrame, loads: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the candles after upserting the accepted loads that completed before ``cutoff``."""
    return merge.upsert(candles, _get_latest_before(loads, cutoff))


def get_changes_between(
    candles: DataFrame, loads: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the keys whose rows differ between the snapshots as of ``start`` and ``end``.

    Each has a ``change`` type (``inserted`` or ``corrected``) and the ``load_id`` of its new values.
    Keys that were corrected and then reverted are omitted.
    """
    latest_writes = _get_latest_before(loads, end).withColumnRenamed(
        merge.REVISION, "load_id"
    )
    return (
        merge.compare_with_stored(
            latest_writes, get_snapshot_as_of(candles, loads, start), "load_id"
        )
        .filter("stored_copies = 0 OR differing_copies > 0")
        .selectExpr(
            *quote_columns(KEY),
            "IF(stored_copies = 0, 'inserted', 'corrected') AS change",
            "load_id",
        )
    )


def _with_previous_values(df: DataFrame, order: Ordering) -> DataFrame:
    return with_sliding_window(
        df, order, before=1, previous=f"lag({merge.VALUES_STRUCT}) OVER ({{window}})"
    )


def change_counts(
    candles: DataFrame, loads: DataFrame, large_group_rows: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Count the inserted, updated and unchanged rows in each accepted load.

    Each row is compared with the previous load containing its key, or else with the stored rows.
    """

    def flag_changes(df: DataFrame, order: Ordering) -> DataFrame:
        return _with_previous_values(df, order).selectExpr(
            "load_id",
            *quote_columns(CANDLE_COLUMNS),
            f"previous != {merge.VALUES_STRUCT} AS differs",
        )

    flagged = apply_by_group_size(
        filter_accepted_loads(loads), KEY, "load_id", flag_changes, large_group_rows
    )
    flagged = stage(flagged, "load-changes")
    first_writes = merge.compare_with_stored(
        flagged.filter("differs IS NULL"), candles, "load_id"
    )
    return (
        first_writes.selectExpr(
            "load_id", "IF(stored_copies = 0, NULL, differing_copies > 0) AS differs"
        )
        .union(flagged.filter("differs IS NOT NULL").select("load_id", "differs"))
        .groupBy("load_id")
        .agg(
            *alias_exprs(
                rows_written="count(*)",
                inserted="count_if(differs IS NULL)",
                updated="count_if(differs)",
                unchanged="count_if(NOT differs)",
            )
        )
    )


def revision_history(
    loads: DataFrame, large_group_rows: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history from accepted loads: each key's versions and validity periods.

    Replaying the current values does not create a version, but reverting to older values does.
    """

    def build_versions(df: DataFrame, order: Ordering) -> DataFrame:
        changes = _with_previous_values(df, order).filter(
            f"NOT previous <=> {merge.VALUES_STRUCT}"
        )
        numbered = with_running_aggregates(
            changes.drop("previous"), order, version_no=WindowAggregate("sum", "1")
        )
        return with_sliding_window(
            numbered, order, after=1, valid_to="lead(loaded_at) OVER ({window})"
        )

    history = apply_by_group_size(
        filter_accepted_loads(loads), KEY, "load_id", build_versions, large_group_rows
    )
    return history.selectExpr(
        *quote_columns(CANDLE_COLUMNS),
        "int(version_no) AS version_no",
        "load_id",
        "loaded_at AS valid_from",
        "valid_to",
    )
