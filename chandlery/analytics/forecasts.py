"""Next-hour forecasting models that train on rows before a cutoff and score the rest.

Features come only from candles that open before the target hour, to avoid look-ahead bias.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chandlery.functions.clock import timestamp_literal
from chandlery.functions.sql import alias_exprs
from chandlery.operators.asof import join_previous_hour
from chandlery.operators.ordered import series_order, with_sliding_window
from chandlery.operators.versions import deduplicate_hourly_candles
from chandlery.workspace import stage

# Moving average windows, in hours, that the range model uses alongside the previous hour's range.
RANGE_LOOKBACKS = (6, 24)

# The buy pressure coefficient is constrained to be positive unless the training data shows a
# negative correlation beyond this many standard errors. Otherwise noise could invert the ranking.
_SIGNIFICANCE_STD_ERRORS = 2.5
_MIN_SLOPE = 1e-3

# The arctangent preserves the ordering of buy shares while limiting the leverage of outliers.
_BUY_PRESSURE = "atan(2 * buy_share - 1)"


def _split_train_test(
    samples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split samples into a training set before ``cutoff`` and a test set at or after it."""
    samples = stage(samples, "model-cases")
    is_training = f"open_time < {timestamp_literal(cutoff)}"
    return samples.filter(is_training), samples.filter(f"NOT {is_training}")


def _fit_linear_model(
    estimator: Estimator, train_df: DataFrame, label: str, features: Sequence[str]
) -> str:
    """Fit a linear model and return its formula as SQL, so that scoring is a plain projection."""
    feature_vector = array_to_vector(expr(f"array({', '.join(features)})"))
    model = estimator.fit(
        train_df.select(feature_vector.alias("features"), *alias_exprs(label=label))
    )
    terms = (
        f"{w!r}D * {x}" for w, x in zip(model.coefficients.toArray().tolist(), features)
    )
    return f"({model.intercept!r}D + {' + '.join(terms)})"


def forecast_range(candles: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast ln(high / low) by linear regression on the previous range and its moving averages.

    Falls back to the previous range when there is no training data.
    """
    ranges = (
        deduplicate_hourly_candles(candles, ("high", "low"))
        .filter("0 < low AND low <= high")
        .selectExpr(
            "symbol", "`interval`", "open_time", "ln(high / low) AS actual_range"
        )
    )
    means = {
        f"mean_{hours}": "avg(actual_range) "
        f"OVER ({{window}} ROWS BETWEEN {hours} PRECEDING AND 1 PRECEDING)"
        for hours in RANGE_LOOKBACKS
    }
    with_means = with_sliding_window(
        ranges, series_order(), before=max(RANGE_LOOKBACKS), **means
    )
    samples = join_previous_hour(with_means, ranges, previous_range="actual_range")
    train_df, test_df = _split_train_test(samples, cutoff)
    forecast = "previous_range"
    if not train_df.isEmpty():
        regression = LinearRegression(solver="normal")
        forecast = _fit_linear_model(
            regression, train_df, "actual_range", ("previous_range", *means)
        )
    return test_df.selectExpr(
        "symbol",
        "open_time",
        "actual_range",
        "previous_range",
        f"greatest({forecast}, 0D) AS forecast",
    )


def predict_direction(candles: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability of a higher close from the previous hour's taker buy share.

    Uses logistic regression. If the training data has only one class, falls back to Laplace's
    rule of succession on the class counts, which gives 0.5 when there is no training data.
    """
    hourly_candles = deduplicate_hourly_candles(
        candles, ("close", "volume", "taker_buy_base_volume")
    )
    buy_share = "IF(volume > 0, taker_buy_base_volume / volume, NULL)"
    samples = (
        join_previous_hour(hourly_candles, earlier_close="close", buy_share=buy_share)
        .filter("buy_share IS NOT NULL")
        .selectExpr(
            "symbol", "open_time", "buy_share", "close > earlier_close AS went_up"
        )
    )
    train_df, test_df = _split_train_test(samples, cutoff)
    correlation = (
        f"try_divide(covar_pop({_BUY_PRESSURE}, int(went_up)), "
        f"stddev_pop({_BUY_PRESSURE}) * stddev_pop(int(went_up)))"
    )
    positive_count, negative_count, is_anticorrelated = train_df.selectExpr(
        "count_if(went_up)",
        "count_if(NOT went_up)",
        f"{correlation} * sqrt(count(*)) < -{_SIGNIFICANCE_STD_ERRORS}",
    ).first()
    log_odds = f"ln({positive_count + 1} / {negative_count + 1})"
    if positive_count and negative_count:
        regression = LogisticRegression(
            family="binomial", regParam=1e-4, maxIter=25, tol=1e-4
        )
        if not is_anticorrelated:
            regression.setLowerBoundsOnCoefficients(Matrices.dense(1, 1, [_MIN_SLOPE]))
        log_odds = _fit_linear_model(
            regression, train_df, "double(went_up)", [_BUY_PRESSURE]
        )
    return test_df.selectExpr("*", f"1 / (1 + exp(-{log_odds})) AS p_up")
