"""Test data quality checks for loads, including reporting and enforcement."""

import pytest

from chandlery.operators import quality
from chandlery.schema import LOAD_SCHEMA
from tests.rows import START, candle, create_df, with_load_metadata

OHLC_MESSAGE = "rows violate OHLC consistency (high >= open/close/low)"


def _check(spark, *candles, **options):
    return quality.check_batch(create_df(spark, candles), **options)


def test_valid_flat_and_zero_volume_candles_pass(spark):
    flat_candle = candle(
        1, open=5.0, high=5.0, low=5.0, close=5.0, volume=0.0, quote_asset_volume=-1.0
    )
    report = _check(spark, candle(0), flat_candle, candle(0, interval="1M"))
    assert (report.passed, report.total_rows, report.pass_rate) == (True, 3, 1.0)
    assert report.checks == (
        "no_nulls_in_critical_columns",
        "ohlc_consistency",
        "timestamps_ordered",
        "non_negative_volume",
        "no_duplicate_keys",
    )


def test_all_checks_run_after_first_failure(spark):
    report = _check(
        spark,
        candle(0, open=None, low=None),
        candle(1, open=None),
        candle(2, high=10.5),
        candle(3, close_time=candle(3)["open_time"]),
        candle(4, volume=-0.1),
        *[candle(5)] * 3,
    )
    assert report.errors == (
        "Null values found: {'open': 2, 'low': 1}",
        f"1 {OHLC_MESSAGE}",
        "1 rows have open_time >= close_time",
        "1 rows have negative volume",
        "2 duplicate rows on (symbol, interval, open_time)",
    )
    assert (report.passed, report.failed_rows, report.pass_rate) == (False, 7, 1 / 8)


def test_null_price_does_not_mask_other_ohlc_violations(spark):
    rows = (
        candle(0, open=None, high=10.5),
        candle(1, high=None, low=10.5),
        candle(2, high=None),
    )
    assert _check(spark, *rows, checks=[quality.OHLC_CONSISTENCY]).errors == (
        f"2 {OHLC_MESSAGE}",
    )


def test_duplicate_key_check_is_null_safe(spark):
    assert not _check(spark, *[candle() | {"interval": None}] * 2).passed


def test_empty_batch_passes_with_zero_pass_rate(spark):
    report = _check(spark)
    assert (report.passed, report.total_rows, report.pass_rate) == (True, 0, 0.0)


def test_enforce_checks_raises_first_failure(spark):
    df = create_df(spark, [candle(0, volume=-1.0), candle(1, close_time=START)])
    message = "^Data quality check failed: 1 rows have open_time >= close_time$"
    with pytest.raises(ValueError, match=message):
        quality.enforce_checks(df)


def test_enforce_checks_rejects_nulls_in_required_table_columns(spark):
    df = create_df(spark, [candle(volume=None)])
    assert quality.check_batch(df).passed
    with pytest.raises(quality.QualityError, match="no interval or volume"):
        quality.enforce_checks(df)


def test_invalid_row_rejects_only_its_own_load(spark):
    rows = with_load_metadata(
        1, candle(0), candle(1, volume=-1.0)
    ) + with_load_metadata(2, candle(0))
    loads_df = create_df(spark, rows, LOAD_SCHEMA)
    accepted_df = quality.exclude_batches(
        loads_df, quality.failures(loads_df, ["load_id"]), ["load_id"]
    )
    assert [row.load_id for row in accepted_df.collect()] == [2]


def test_supports_custom_checks(spark):
    min_trades_check = quality.row_check(
        "enough trades", "number_of_trades < 5", "rows didn't trade enough"
    )
    report = _check(
        spark,
        candle(number_of_trades=1),
        checks=[*quality.LOAD_CHECKS, min_trades_check],
    )
    assert report.errors == ("1 rows didn't trade enough",)
