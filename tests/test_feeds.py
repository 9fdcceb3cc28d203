"""Test feed access in Spark: parallel fetches, data source reads and recorded response replay."""

import logging
import time

import pytest
from chandlery.jobs import ingest
from chandlery.operators import pages
from chandlery.operators.requests import Request
from chandlery.protocol import CALLS_PER_MINUTE
from chandlery.plans import ingestion, ingestion_sql
from chandlery.schema import REQUEST_SCHEMA, RESPONSE_SCHEMA
from chandlery.sources.datasets import RESPONSES
from chandlery.sources.recorded_feed import RecordedFeed, read_ranges
from tests.compare import assert_tables_equal, run_sql
from tests.rows import (
    MINUTE,
    START,
    SYMBOL,
    to_candle_multiset,
    candle,
    epoch_ms,
    fetched,
    create_df,
    page,
    request,
    response,
    write_datasets,
)

CANDLES = [
    candle(m, symbol=s) for s in (SYMBOL, "BBBDOVX") for m in (*range(0, 1440, 7), 1439)
]
RANGE = {
    "symbol": "aaadovx,bbbdovx",
    "start_date": "2024-02-28",
    "end_date": "2024-02-28",
}


def test_resume_handles_cursors_that_skip_rewind_or_stall(spark, tmp_path):
    rows = [candle(2 * i) for i in range(40)]
    for i, minutes in {5: 17, 11: 21, 14: 24.5, 23: -3, 30: 59.5}.items():
        rows[i]["close_time"] = START + minutes * MINUTE
    failed_responses = [
        response(
            10 + i, 1, None, cursor=i // 5 * 7 - 1, http_status=None, page_limit=i % 5
        )
        for i in range(60)
    ]
    data_dir = write_datasets(
        tmp_path, {RESPONSES: fetched(1, *rows) + failed_responses}
    )
    expected = run_sql(data_dir, ingestion_sql.RESUME_BROKEN_FETCHES)
    assert_tables_equal(ingestion.resume_broken_fetches(spark, data_dir), expected)


def test_replay_reports_cursor_and_reason_for_each_failed_request(spark):
    first_page = page(candle(0))
    responses = [
        response(1, 1, "No such market", http_status=400),
        *(response(2, call_no, None, http_status=429) for call_no in range(1, 6)),
        response(2, 6, "[]"),
        response(3, 1, first_page[:-1]),
        *(response(4, 1, first_page), response(4, 2, first_page, cursor=1)),
        response(5, 1, first_page),
    ]
    requests_df = create_df(spark, map(request, range(1, 7)), REQUEST_SCHEMA)
    candles_df, failures_df = read_ranges(
        requests_df, create_df(spark, responses, RESPONSE_SCHEMA)
    )
    start_cursor = epoch_ms(START)
    next_cursor = epoch_ms(START + MINUTE)
    assert candles_df.isEmpty()
    assert sorted(map(tuple, failures_df.collect())) == [
        (1, start_cursor, "refused", 400, "No such market"),
        (2, start_cursor, "no_answer", 429, None),
        (3, start_cursor, "malformed", 200, None),
        (4, next_cursor, "stuck", 200, None),
        (5, next_cursor, "not_called", None, None),
        (6, start_cursor, "not_called", None, None),
    ]


def test_recorded_feed_replays_latest_run_with_matching_options(spark):
    responses = (
        fetched(7, candle(0))
        + fetched(8, candle(1))
        + fetched(9, candle(2), page_limit=5)
    )
    feed = RecordedFeed(create_df(spark, responses, RESPONSE_SCHEMA))
    replayed = feed.read(Request("2024-02-28", "2024-02-28", "aaadovx"))
    assert to_candle_multiset(replayed.candles) == to_candle_multiset([candle(1)])
