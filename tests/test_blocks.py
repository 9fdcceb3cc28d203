"""Use very small blocks to verify that results do not depend on how large groups are split."""

from functools import partial

import numpy as np
import pytest

from chandlery.analytics import (
    comovement,
    completeness,
    feed,
    indicators,
    markets,
    outliers,
    resample,
)
from chandlery.jobs import loads
from chandlery.operators import correlation
from chandlery.operators.ordered import apply_by_group_size
from chandlery.plans import (
    ingestion_sql,
    markets_sql,
    monitoring_sql,
    series_sql,
    storage_sql,
)
from chandlery.sources.datasets import CANDLES, LOADS, MARKETS, REQUESTS, RESPONSES
from chandlery.sources.recorded_feed import read_ranges
from tests.compare import assert_tables_equal, run_sql

SERIES_QUERIES = {
    indicators.rolling: series_sql.ROLLING_INDICATORS,
    indicators.smoothed: series_sql.SMOOTHED_INDICATORS,
    indicators.max_drawdown: series_sql.MAX_DRAWDOWN,
    outliers.price_spikes: series_sql.PRICE_SPIKES,
    outliers.idle_runs: series_sql.IDLE_RUNS,
    outliers.return_limits: series_sql.CLIPPED_RETURN_LIMITS,
    resample.fill_gaps: series_sql.FILL_GAPS,
    completeness.gaps: monitoring_sql.SERIES_GAPS,
}


@pytest.fixture
def check(spark, awkward_dir):
    def assert_matches_sql(query, reference_sql, *datasets):
        result_df = query(*(dataset.read(spark, awkward_dir) for dataset in datasets))
        assert_tables_equal(result_df, run_sql(awkward_dir, reference_sql))

    return assert_matches_sql


@pytest.mark.parametrize("block_periods", [1, 45])
@pytest.mark.parametrize("query", SERIES_QUERIES)
def test_series_queries_with_small_blocks(check, query, block_periods):
    check(partial(query, block_periods=block_periods), SERIES_QUERIES[query], CANDLES)


def test_return_limits_with_few_extremes_per_series(check):
    query = partial(outliers.return_limits, block_periods=45, extremes_per_series=4)
    check(query, series_sql.CLIPPED_RETURN_LIMITS, CANDLES)


def test_market_index_with_small_blocks(check):
    query = partial(markets.market_index, settlement="DOVX", block_periods=3)
    check(query, markets_sql.MARKET_INDEX, CANDLES, MARKETS)


def test_correlations_with_small_tiles(check, monkeypatch):
    monkeypatch.setattr(correlation, "INSTANTS_PER_SLAB", 16)
    query = partial(comovement.correlations, symbols_per_group=4)
    check(query, markets_sql.RETURN_CORRELATIONS, CANDLES)


def test_merging_partial_moments_preserves_precision_without_shuffling_pairs(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(correlation, "INSTANTS_PER_SLAB", 16)
    noise = np.random.default_rng(1).normal(size=(2, 100))
    values = {
        "flat": np.full(100, 0.1),
        "high": 1e8 + noise[0],
        "short": noise.sum(axis=0)[:40],
    }
    rows = [
        (name, *point)
        for name, series in values.items()
        for point in enumerate(series.tolist())
    ]
    points_df = spark.createDataFrame(rows, "name string, at bigint, value double")
    moments_df = correlation.compute_pairwise_moments(points_df, 1, 2)
    moments_df.explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and "hashpartitioning(a#" not in plan
    moments_by_pair = {(row.a, row.b): row for row in moments_df.collect()}
    assert [moments_by_pair[pair].shared for pair in sorted(moments_by_pair)] == [
        100,
        40,
        40,
    ]
    assert moments_by_pair["flat", "high"].squares_a == 0
    assert moments_by_pair["flat", "high"].squares_b == pytest.approx(
        100 * values["high"].var()
    )
    expected_products = 39 * np.cov(values["high"][:40], values["short"])[0, 1]
    assert moments_by_pair["high", "short"].products == pytest.approx(expected_products)


def test_page_progress_with_small_blocks(check):
    check(
        partial(feed.page_progress, calls_per_block=1),
        monitoring_sql.PAGE_PROGRESS,
        RESPONSES,
    )


def test_cursor_pagination_with_small_blocks(spark, sample_dir):
    inputs = REQUESTS.read(spark, sample_dir), RESPONSES.read(spark, sample_dir)
    expected = run_sql(sample_dir, ingestion_sql.SOURCE_PAGED_RANGE)
    assert_tables_equal(read_ranges(*inputs, pages_per_block=1).candles, expected)


def test_revision_history_with_skewed_keys(check):
    query = partial(loads.revision_history, large_group_rows=3)
    check(query, storage_sql.CANDLE_REVISION_HISTORY, LOADS)


def test_change_counts_with_skewed_keys(check):
    query = partial(loads.change_counts, large_group_rows=3)
    check(query, storage_sql.MERGE_CHANGE_COUNTS, CANDLES, LOADS)


@pytest.mark.parametrize("key, place", [("NULL", "id"), ("0", "bigint(NULL)")])
def test_splits_large_group_with_null_key_or_sort_column(spark, key, place):
    def flag_split_groups(df, order):
        return df.selectExpr("*", f"{order.block is not None} AS in_blocks")

    df = spark.range(12).selectExpr(
        f"IF(id < 10, {key}, id) AS key", f"{place} AS place"
    )
    flagged_df = apply_by_group_size(
        df, ("key",), "place", flag_split_groups, large_group_rows=3
    )
    assert dict(flagged_df.groupBy("in_blocks").count().collect()) == {
        True: 10,
        False: 2,
    }
