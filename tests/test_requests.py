"""Tests for request validation and time range planning."""

from itertools import pairwise

from chandlery.functions.intervals import INTERVAL_LABELS
from chandlery.operators import requests
from chandlery.schema import REQUEST_SCHEMA
from tests.rows import DAY, START, epoch_ms, create_df, request


def _create_requests_df(spark, *options):
    return create_df(
        spark,
        [
            request(request_id, **overrides)
            for request_id, overrides in enumerate(options)
        ],
        REQUEST_SCHEMA,
    )


def _validate(spark, *options):
    return (
        requests.validate(_create_requests_df(spark, *options))
        .orderBy("request_id")
        .collect()
    )


def test_missing_options_use_defaults(spark):
    [row] = _validate(spark, {"symbol": None})
    assert tuple(row)[2:] == (
        *("BTCUSDT", "1m", "upsert", False, 1000),
        *(epoch_ms(START), epoch_ms(START + DAY) - 1000, None),
    )


def test_symbol_is_uppercased_but_not_trimmed(spark):
    symbols = ["aaadovx", " aAa ", "straße", "ıi", "ﬁx", ""]
    rows = _validate(spark, *({"symbol": symbol} for symbol in symbols))
    assert [row.symbol for row in rows] == [symbol.upper() for symbol in symbols]


def test_accepts_only_supported_interval_labels(spark):
    rows = _validate(
        spark, *({"interval": label} for label in (*INTERVAL_LABELS, "2m", "1H", "1m "))
    )
    assert [row.reason for row in rows] == [None] * 16 + ["bad_interval"] * 3


def test_reason_reports_first_validation_failure(spark):
    invalid_options = {
        "write_mode": "",
        "batch_size": 0,
        "start_date": "",
        "end_date": "",
        "interval": "",
    }
    rows = _validate(
        spark,
        *(
            dict(list(invalid_options.items())[offset:])
            for offset in range(len(invalid_options))
        ),
    )
    reasons = [
        "bad_mode",
        "bad_batch_size",
        "bad_start_date",
        "bad_end_date",
        "bad_interval",
    ]
    assert [row.reason for row in rows] == reasons


def test_reversed_range_is_valid_but_has_no_slices(spark):
    reversed_range_df = _create_requests_df(spark, {"start_date": "2024-03-01"})
    assert requests.get_valid_requests(reversed_range_df).count() == 1
    assert requests.split_into_slices(reversed_range_df).isEmpty()


def test_slices_cover_long_range_without_gaps_or_overlaps(spark):
    long_request_df = _create_requests_df(
        spark, {"interval": "1s", "batch_size": 7, "end_date": "2024-03-08"}
    )
    slices = (
        requests.split_into_slices(long_request_df)
        .toArrow()
        .sort_by("slice_no")
        .to_pylist()
    )
    assert [row["slice_no"] for row in slices] == list(range(1, 123_430))
    assert slices[0]["start_ms"] == epoch_ms(START)
    assert slices[-1]["end_ms"] == epoch_ms(START + 10 * DAY) - 1000
    assert all(
        prev_slice["end_ms"] + 1 == next_slice["start_ms"]
        for prev_slice, next_slice in pairwise(slices)
    )


def test_request_accepts_unpadded_dates_and_epoch_ms_overrides(spark):
    fetch_request = requests.Request("2024-2-28", "not a day", end_ms=1234)
    [row] = requests.get_valid_requests(fetch_request.to_frame(spark)).collect()
    assert (row.start_ms, row.end_ms) == (epoch_ms(START), 1234)
