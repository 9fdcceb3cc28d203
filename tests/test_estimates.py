"""Test sketch-based approximate aggregates against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime

import pytest

from chandlery.analytics import profile
from chandlery.plans import quality
from chandlery.plans.shared_sql import DEDUPLICATED
from chandlery.schema import CANDLE_COLUMNS, KEY
from chandlery.sources.datasets import CANDLES, LOADS
from tests.compare import assert_tables_equal, run_sql
from tests.rows import epoch_ms


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _assert_near(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def _assert_quantiles(estimates, values):
    values = sorted(values)
    for estimate, probability in zip(estimates, (0.5, 0.9, 0.99), strict=True):
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert lower_rank < upper_rank
        assert (
            lower_rank / len(values) <= probability + 0.005
            and upper_rank / len(values) >= probability - 0.005
        )


def test_column_profile(spark, data_dir):
    candles = run_sql(data_dir, "FROM candles")
    profiles = quality.column_profile(spark, data_dir).collect()
    assert [row.column_name for row in profiles] == list(CANDLE_COLUMNS)
    for row in profiles:
        column = candles[row.column_name]
        values = column.drop_null().to_pylist()
        numbers = [epoch_ms(v) if isinstance(v, datetime) else v for v in values]
        numbers = [number for number in numbers if not isinstance(number, str)] or [
            None
        ]
        assert (row.total_rows, row.nulls) == (len(column), column.null_count)
        assert (row.min_value, row.max_value) == (min(numbers), max(numbers))
        _assert_near(row.distinct_estimate, len(set(values)))


def test_distinct_keys(spark, data_dir):
    stored_keys = defaultdict(list)
    loaded_keys = defaultdict(list)
    for table, keys in (("candles", stored_keys), ("candle_loads", loaded_keys)):
        for row in (
            run_sql(data_dir, f"FROM {table}").select(KEY).drop_null().to_pylist()
        ):
            keys[row["symbol"]].append((row["interval"], row["open_time"]))
    estimates = quality.approx_distinct_keys(spark, data_dir).collect()
    assert sorted(row.symbol for row in estimates) == sorted(
        {*stored_keys, *loaded_keys}
    )
    for symbol, stored_rows, loaded_rows, estimate in estimates:
        assert (stored_rows, loaded_rows) == (
            len(stored_keys[symbol]),
            len(loaded_keys[symbol]),
        )
        _assert_near(estimate, len({*stored_keys[symbol], *loaded_keys[symbol]}))


def test_duplicates_do_not_change_distinct_key_estimate(spark, sample_dir):
    candles_df = CANDLES.read(spark, sample_dir)
    loads_df = LOADS.read(spark, sample_dir)
    expected_df, actual_df = (
        profile.estimate_distinct_keys(stored_df, loads_df).select(
            "symbol", "keys_estimate"
        )
        for stored_df in (candles_df, candles_df.union(candles_df).repartition(5))
    )
    assert_tables_equal(actual_df, expected_df.toArrow())


def test_volume_quantiles(spark, data_dir):
    reference_sql = f'WITH {DEDUPLICATED} SELECT symbol, "interval", list(volume) AS v FROM kept GROUP BY ALL'
    series = run_sql(data_dir, reference_sql).to_pylist()
    volumes = {(row["symbol"], row["interval"]): row["v"] for row in series}
    estimates = quality.approx_volume_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(volumes)
    for symbol, interval, candle_count, *quantiles in estimates:
        assert candle_count == len(volumes[symbol, interval])
        _assert_quantiles(quantiles, volumes[symbol, interval])


def test_arrival_delay(spark, data_dir):
    loads = run_sql(
        data_dir, 'SELECT "interval", loaded_at, close_time FROM candle_loads'
    )
    delays = defaultdict(list)
    for row in loads.drop_null().to_pylist():
        delays[row["interval"]].append(
            epoch_ms(row["loaded_at"]) - epoch_ms(row["close_time"])
        )
    estimates = quality.approx_arrival_delay(spark, data_dir).collect()
    assert len(estimates) == len(delays)
    for interval, total_rows, late_rows, *quantiles in estimates:
        assert total_rows == len(delays[interval])
        assert late_rows == sum(delay > 86_400_000 for delay in delays[interval])
        _assert_quantiles(quantiles, delays[interval])
