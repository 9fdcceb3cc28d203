"""Test the ingestion job and run queue using synthetic feed responses."""

import pytest

from chandlery.analytics import completeness
from chandlery.jobs import ingest
from chandlery.operators.requests import get_valid_requests
from chandlery.schema import REQUEST_SCHEMA, RESPONSE_SCHEMA
from chandlery.sources.candle_table import CandleTable
from tests.rows import (
    DAY,
    START,
    to_candle_multiset,
    candle,
    epoch_ms,
    fetched,
    create_df,
    page,
    request,
    response,
)


def _create_input_dfs(spark, requests, responses):
    return create_df(spark, requests, REQUEST_SCHEMA), create_df(
        spark, responses, RESPONSE_SCHEMA
    )


@pytest.mark.parametrize("max_broadcast", [0, ingest.MAX_BROADCAST_RUNS])
def test_reports_all_runs_and_writes_only_successful_runs(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(ingest, "MAX_BROADCAST_RUNS", max_broadcast)
    requests = [
        request(1, interval="2m"),
        *map(request, range(2, 8)),
        request(8, dry_run=True),
    ]
    responses = [
        *fetched(1, candle(1)),
        response(2, 1, "No such market", http_status=400),
        response(3, 1, page(candle(3))),
        response(3, 2, None, 4, http_status=None),
        *fetched(4, candle(4, open="ten"), candle(5)),
        response(5, 1, "[]"),
        *fetched(6, candle(6), candle(7, volume=-1.0)),
        *fetched(7, candle(8), candle(9)) * 2,
        *fetched(8, candle(10, volume=-1.0)),
    ]
    table = CandleTable(spark, str(tmp_path))
    report_df = ingest.ingest(
        *_create_input_dfs(spark, requests, responses), table
    ).orderBy("request_id")
    assert [
        (row.outcome, row.rows_written, row.error) for row in report_df.collect()
    ] == [
        ("invalid_request", 0, "Invalid request: bad_interval"),
        ("fetch_failed", 0, "Feed answered 400: No such market"),
        ("fetch_failed", 0, "The last call got no page"),
        ("parse_failed", 0, "1 bodies or rows are malformed"),
        ("empty", 0, "The feed has no candles in this range"),
        ("check_failed", 0, "Data quality check failed: 1 rows have negative volume"),
        ("written", 2, None),
        ("dry_run", 0, None),
    ]
    assert to_candle_multiset(table.read()) == to_candle_multiset(
        [candle(8), candle(9)]
    )


def test_no_table_is_created_unless_a_run_writes(spark, tmp_path):
    requests = [request(1, dry_run=True), request(2)]
    responses = fetched(1, candle()) + fetched(2, candle(high=1.0))
    ingest.ingest(
        *_create_input_dfs(spark, requests, responses),
        CandleTable(spark, f"{tmp_path}/candles"),
    )
    assert not (tmp_path / "candles").exists()


def test_queue_resume_is_idempotent_after_crash_before_ledger_write(
    spark, revised_table, tmp_path, monkeypatch
):
    def create_queue():
        return ingest.RunQueue(spark, revised_table, f"{tmp_path}/ledger")

    def simulate_crash(_):
        raise OSError("The machine is gone")

    modes = {1: "append", 2: "append", 3: "upsert", 4: "append"}
    inputs = _create_input_dfs(
        spark,
        [request(request_id, write_mode=mode) for request_id, mode in modes.items()],
        [
            call
            for request_id in modes
            for call in fetched(request_id, candle(volume=float(request_id)))
        ],
    )
    create_queue().resume(*inputs, stop_after=1)
    failing_queue = create_queue()
    monkeypatch.setattr(failing_queue.ledger, "append", simulate_crash)
    with pytest.raises(OSError):
        failing_queue.resume(*inputs, stop_after=2)

    assert sorted(
        row.request_id for row in create_queue().resume(*inputs).collect()
    ) == [2, 3, 4]
    assert create_queue().resume(*inputs).isEmpty()
    assert to_candle_multiset(create_queue().table.read()) == to_candle_multiset(
        candle(volume=volume) for volume in (3.0, 3.0, 4.0)
    )


def test_backfill_plan_produces_valid_requests(spark):
    stored_df = create_df(spark, [candle(0, "1d"), candle(3, "1d")])
    [backfill_request] = get_valid_requests(
        completeness.build_upsert_requests(completeness.find_backfill_ranges(stored_df))
    ).collect()
    assert backfill_request.start_ms == epoch_ms(START + DAY)
    assert backfill_request.end_ms == epoch_ms(START + 3 * DAY) - 1000


def test_preview_above_broadcast_threshold_includes_only_valid_requests(
    spark, monkeypatch
):
    monkeypatch.setattr(ingest, "MAX_BROADCAST_RUNS", 0)
    requests = [request(1), request(2, interval="2m"), request(4)]
    responses = [
        call for request_id in range(1, 5) for call in fetched(request_id, candle())
    ]
    preview_df = ingest.preview_requests(*_create_input_dfs(spark, requests, responses))
    assert {row.request_id for row in preview_df.collect()} == {1, 4}


def test_queue_runs_consecutive_backfill_plans(spark, tmp_path):
    queue = ingest.RunQueue(spark, f"{tmp_path}/candles", f"{tmp_path}/ledger")
    ranges_df = completeness.find_backfill_ranges(create_df(spark, [candle()]))
    for minute, requests_df in enumerate(
        [completeness.build_upsert_requests(ranges_df) for _ in range(2)]
    ):
        responses = fetched(requests_df.first().request_id, candle(minute))
        queue.resume(requests_df, create_df(spark, responses, RESPONSE_SCHEMA))
    assert to_candle_multiset(queue.table.read()) == to_candle_multiset(
        [candle(0), candle(1)]
    )
    last_id = queue.last_request_id()
    assert (
        completeness.build_upsert_requests(ranges_df, last_id).first().request_id
        == last_id + 1
    )


def test_queue_reports_out_of_order_appends_and_rejects_reused_ids(
    spark, revised_table, tmp_path
):
    def resume(*runs):
        requests = [
            request(request_id, write_mode=mode) for request_id, mode, _ in runs
        ]
        candles = {
            request_id: candle(minute, volume=float(request_id))
            for request_id, _, minute in runs
        }
        responses = [
            call
            for request_id, row in candles.items()
            for call in fetched(request_id, row)
        ]
        report = queue.resume(*_create_input_dfs(spark, requests, responses)).collect()
        return {row.request_id: (row.outcome, row.rows_written) for row in report}

    queue = ingest.RunQueue(spark, revised_table, f"{tmp_path}/ledger")
    resume((5, "append", 0))
    assert resume((2, "upsert", 0), (3, "append", 0), (4, "append", 1)) == {
        2: ("written", 1),
        3: ("out_of_order", 0),
        4: ("written", 1),
    }
    assert to_candle_multiset(revised_table.read()) == to_candle_multiset(
        [candle(0, volume=5.0), candle(1, volume=4.0)]
    )
    with pytest.raises(
        ValueError, match="Request 5 has already run with other options"
    ):
        resume((5, "upsert", 0))


def test_queue_rejects_unversioned_table(spark, tmp_path):
    with pytest.raises(ValueError, match="stores revisions"):
        ingest.RunQueue(spark, CandleTable(spark, str(tmp_path)), f"{tmp_path}/ledger")
