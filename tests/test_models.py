"""Test the trained models' invariants and their accuracy on held-out candles."""

import math
from operator import itemgetter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from chandlery.analytics import forecasts, patterns
from chandlery.plans import models
from chandlery.plans.shared_sql import DEDUPLICATED
from chandlery.schema import KEY
from chandlery.sources.datasets import CANDLES
from tests.compare import assert_tables_equal, run_sql
from tests.rows import HOUR, MINUTE, START, candle, collect, create_df

_HOUR_PAIRS_SQL = """
FROM kept this JOIN kept earlier USING (symbol, "interval")
WHERE "interval" = '1h' AND this.open_time = earlier.open_time + INTERVAL 1 HOUR
  AND this.open_time >= '2024-03-01 00:00:00Z'"""

RANGE_SAMPLES_SQL = f"""
WITH {DEDUPLICATED}
SELECT symbol, this.open_time, ln(this.high / this.low) AS actual_range,
       ln(earlier.high / earlier.low) AS previous_range
{_HOUR_PAIRS_SQL}
  AND 0 < this.low AND this.low <= this.high AND 0 < earlier.low AND earlier.low <= earlier.high"""

DIRECTION_SAMPLES_SQL = f"""
WITH {DEDUPLICATED}
SELECT symbol, this.open_time, earlier.taker_buy_base_volume / earlier.volume AS buy_share,
       this.close > earlier.close AS went_up
{_HOUR_PAIRS_SQL}
  AND earlier.volume > 0 AND earlier.taker_buy_base_volume IS NOT NULL"""

FORECASTS = [
    (forecasts.forecast_range, "forecast"),
    (forecasts.predict_direction, "p_up"),
]


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def _compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_range_forecast_outperforms_persistence_baseline(spark, large_dir):
    predictions = models.forecast_range(spark, large_dir).toArrow().to_pandas()
    mse = (
        predictions[["forecast", "previous_range"]]
        .sub(predictions.actual_range, axis=0)
        .pow(2)
        .mean()
    )
    assert len(predictions) >= 1000 and mse.forecast <= 0.95 * mse.previous_range


def test_direction_model_auc_is_comparable_to_buy_share_baseline(spark, large_dir):
    predictions = models.predict_direction(spark, large_dir).toArrow().to_pandas()
    baseline_auc = _compute_roc_auc(predictions.buy_share, predictions.went_up)
    assert (
        len(predictions) >= 1000
        and _compute_roc_auc(predictions.p_up, predictions.went_up)
        >= baseline_auc - 0.02
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_direction_model_learns_positive_and_negative_correlation(spark, sign):
    rng, rows, close = Random(4), [], 100.0
    for hour in range(200):
        buy_share = rng.random()
        rows.append(
            candle(hour, "1h", close=close, volume=1.0, taker_buy_base_volume=buy_share)
        )
        close += sign * (buy_share - 0.5) + rng.gauss(0, 0.05)
    predictions = forecasts.predict_direction(
        create_df(spark, rows), START + 100 * HOUR
    ).toPandas()
    assert _compute_roc_auc(predictions.p_up, predictions.went_up) > 0.9


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_sample_has_prediction_in_valid_range(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    ranges = models.forecast_range(spark, data_dir).toArrow()
    assert_tables_equal(
        ranges.drop_columns("forecast"), run_sql(data_dir, RANGE_SAMPLES_SQL)
    )
    assert all(0 <= value < math.inf for value in ranges["forecast"].to_pylist())
    directions = models.predict_direction(spark, data_dir).toArrow()
    assert_tables_equal(
        directions.drop_columns("p_up"), run_sql(data_dir, DIRECTION_SAMPLES_SQL)
    )
    assert all(0 <= value <= 1 for value in directions["p_up"].to_pylist())


@pytest.mark.parametrize("model, score", FORECASTS)
def test_predictions_have_no_lookahead_bias(spark, awkward_dir, model, score):
    candles_df = CANDLES.read(spark, awkward_dir)
    change_time = lit(models.CUTOFF + 5 * HOUR)
    factor = when(col("open_time") >= change_time, 3.0).otherwise(1.0)
    perturbed_columns = ("high", "close", "taker_buy_base_volume")
    perturbed_df = candles_df.withColumns(
        {name: col(name) * factor for name in perturbed_columns}
    )
    before_df, after_df = (
        model(df, models.CUTOFF).where(col("open_time") <= change_time)
        for df in (candles_df, perturbed_df)
    )
    columns = ("symbol", "open_time", score)
    assert_tables_equal(after_df.select(*columns), before_df.select(*columns).toArrow())


def test_models_fall_back_to_baselines_without_training_data(spark):
    candles_df = create_df(
        spark, [candle(hour, "1h", high=12.0 + hour) for hour in range(3)]
    )
    ranges = forecasts.forecast_range(candles_df, START).collect()
    assert len(ranges) == 2 and all(
        row.forecast == row.previous_range for row in ranges
    )
    assert [
        row.p_up for row in forecasts.predict_direction(candles_df, START).collect()
    ] == [0.5] * 2


@pytest.mark.parametrize("model, score", FORECASTS)
def test_models_handle_single_training_sample(spark, model, score):
    candles_df = create_df(spark, [candle(hour, "1h") for hour in range(3)])
    [prediction] = model(candles_df, START + 2 * HOUR).collect()
    assert 0 <= prediction[score] <= 1


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_each_market_is_assigned_to_nearest_centroid(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    hourly_volume_sql = f"""WITH {DEDUPLICATED} SELECT symbol, hour(open_time) AS hour, volume FROM kept
                 WHERE "interval" = '1h' AND volume > 0"""
    hourly_volumes = run_sql(data_dir, hourly_volume_sql).to_pandas()
    volume_matrix = hourly_volumes.pivot_table(
        "volume", "symbol", "hour", aggfunc="sum", fill_value=0
    )
    profiles = volume_matrix.div(volume_matrix.sum(axis=1), axis=0)
    clustered_df = models.cluster_trading_hours(spark, data_dir)
    assignments = clustered_df.toPandas().set_index("symbol").sort_index()
    assert list(assignments.index) == list(profiles.index)
    assert list(assignments.cluster_no.unique()) == [1, 2, 3, 4]
    centroids = profiles.groupby(assignments.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        assignments.distance,
        distances[range(len(assignments)), assignments.cluster_no - 1],
    )
    assert np.allclose(assignments.distance, distances.min(axis=1))


def test_equal_profiles_share_a_cluster(spark):
    hours = {"A": 1, "B": 2, "C": 1}
    rows = [
        candle(hour, "1h", symbol=symbol, volume=hour / 3)
        for symbol, hour in hours.items()
    ]
    assignments = patterns.cluster_by_trading_hours(create_df(spark, rows)).collect()
    assert sorted(map(tuple, assignments)) == [
        ("A", 1, 0.0),
        ("B", 2, 0.0),
        ("C", 1, 0.0),
    ]
    assert patterns.cluster_by_trading_hours(create_df(spark, [])).isEmpty()


def _make_baseline_candles(count, **overrides):
    rng, rows = Random(2), []
    for minute in range(count):
        close = 10 + rng.gauss(0, 0.02)
        volume = rng.uniform(50, 150)
        price_bounds = {
            "high": max(close, 10) + rng.random() / 50,
            "low": min(close, 10) - 0.01,
        }
        activity = {"volume": volume, "number_of_trades": int(volume)}
        rows.append(
            candle(minute, close=close, **price_bounds, **activity, **overrides)
        )
    return rows


def test_detects_all_injected_anomalies_in_long_and_short_series(spark):
    long_series = _make_baseline_candles(1000)
    short_series = _make_baseline_candles(5, symbol="NEW")
    daily_series = _make_baseline_candles(5, interval="1d")
    get_key, injected = itemgetter(*KEY), {}
    for row in (*long_series[10::20], short_series[1]):
        row["volume"], injected[get_key(row)] = 9000.0, "volume"
    for row in (long_series[5], short_series[4], daily_series[2]):
        row |= {price: 100 * row[price] for price in ("open", "high", "low", "close")}
        injected[get_key(row)] = "price_level"
    scored = collect(
        patterns.rank_anomalies(
            create_df(spark, long_series + short_series + daily_series), least_score=0
        )
    )
    assert sorted(row["place"] for row in scored) == sorted(
        [*range(1, 1001), *[1, 2, 3, 4, 5] * 2]
    )
    anomalies = [row for row in scored if row["score"] >= patterns.MIN_ANOMALY_SCORE]
    assert (
        injected.items()
        <= {get_key(row): row["oddest_feature"] for row in anomalies}.items()
    )
    assert len(anomalies) - len(injected) < 0.005 * len(scored)


def test_injected_anomalies_rank_first_and_invalid_candles_are_excluded(spark):
    rows = _make_baseline_candles(400)
    rows[50] |= {"volume": 9000.0}
    rows[150] |= {"high": 14.0}
    rows[250] |= {"number_of_trades": 9000}
    rows[350] |= {"volume": 90_000.0, "low": 11.0}
    top_anomalies = collect(
        patterns.rank_anomalies(create_df(spark, rows)).where("place <= 3")
    )
    assert {
        (row["open_time"] - START) // MINUTE: row["oddest_feature"]
        for row in top_anomalies
    } == {
        50: "volume",
        150: "price_range",
        250: "trades",
    }


def test_anomalies_do_not_depend_on_row_order_or_duplicates(spark, sample_dir):
    candles_df = CANDLES.read(spark, sample_dir)
    shuffled_df = candles_df.union(candles_df).repartition(7, "close")
    assert_tables_equal(
        patterns.rank_anomalies(shuffled_df),
        patterns.rank_anomalies(candles_df).toArrow(),
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_anomaly_scores_are_finite(request, spark, folder):
    anomalies = models.score_candle_anomalies(
        spark, request.getfixturevalue(folder)
    ).collect()
    assert all(math.isfinite(row.score) for row in anomalies)
