"""Forecast models trained on data before a cutoff and applied to data from the cutoff onwards.

To prevent look-ahead bias, features use only earlier windows and the cutoff must align with a
window boundary, so the target window leaks into neither the features nor the training set.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    ln,
    percentile,
    sqrt,
    tanh,
)

from tickloom.functions.numbers import clamp
from tickloom.functions.times import MINUTE, WINDOW, floor_to
from tickloom.operators.series import (
    MOVE_FLOOR,
    contiguous_lag,
    asset_window_spec,
    window_returns,
)
from tickloom.scratch import materialize

_RIDGE = 0.01
# Lookback lengths for an asset's return scale (in returns) and baseline volatility (in periods).
_SCALE_RETURNS = 30
_BASELINE_PERIODS = 36
_PERIOD = 10 * MINUTE


def direction_forecast(ticks: DataFrame, cutoff_ms: int) -> DataFrame:
    """Predict the probability that each non-zero return from the cutoff onwards is positive.

    Fits a logistic regression on two lagged returns. Each is scaled by the asset's typical
    absolute return and bounded with tanh, so one model fits all assets and is robust to bad ticks.
    """
    log_move = ln(F.abs("log_return") + MOVE_FLOOR)
    scale = exp(
        avg(log_move).over(asset_window_spec().rowsBetween(-_SCALE_RETURNS, -1))
    )
    features = {
        f"move_{lag}": tanh(contiguous_lag("log_return", lag) / (3 * col("typical")))
        for lag in (1, 2)
    }
    examples = (
        window_returns(ticks)
        .withColumn("typical", scale)
        .withColumns({**features, "label": (col("log_return") > 0).cast("double")})
        .filter((col("log_return") != 0) & col("move_1").isNotNull())
        .select("id", "start_ms", "label", *features)
        .fillna(0.0, list(features))
    )
    training, scoring = _split(examples, cutoff_ms, WINDOW)
    log_odds = _fit_linear_predictor(
        LogisticRegression(regParam=_RIDGE, tol=1e-4), training, list(features)
    )
    return scoring.select(
        "id",
        "start_ms",
        (col("label") == 1).alias("went_up"),
        (1 / (1 + exp(-log_odds))).alias("up_probability"),
    )


def volatility_forecast(ticks: DataFrame, cutoff_ms: int) -> DataFrame:
    """Forecast the volatility of each complete ten-minute period from the cutoff onwards.

    On a log scale, the forecast is the asset's rolling median plus a fitted fraction of the
    previous period's deviation from it. Deviations are clamped because a single bad tick
    produces an extreme outlier.
    """
    log_return = col("log_return")
    periods = (
        window_returns(ticks)
        .groupBy("id", floor_to("start_ms", _PERIOD).alias("start_ms"))
        .agg(
            count("*").alias("size"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
        )
        .filter(col("size") == _PERIOD // WINDOW)
        .withColumn("level", ln(col("volatility") + MOVE_FLOOR))
    )
    baseline_window = asset_window_spec().rowsBetween(-_BASELINE_PERIODS, -1)
    baseline = col("baseline")
    examples = (
        periods.withColumn("baseline", percentile("level", 0.5).over(baseline_window))
        .withColumn("last_level", contiguous_lag("level", size_ms=_PERIOD))
        .filter(col("last_level").isNotNull())
        .withColumn("surprise", clamp(col("last_level") - baseline, 1.0))
        .withColumn("label", clamp(col("level") - baseline, 1.0))
    )
    training, scoring = _split(examples, cutoff_ms, _PERIOD)
    correction = _fit_linear_predictor(
        LinearRegression(regParam=_RIDGE), training, ["surprise"]
    )
    forecast = greatest(exp(baseline + correction) - MOVE_FLOOR, lit(0.0))
    return scoring.select("id", "start_ms", "volatility", forecast.alias("forecast"))


def _split(
    examples: DataFrame, cutoff_ms: int, window_ms: int
) -> tuple[DataFrame, DataFrame]:
    if cutoff_ms % window_ms:
        raise ValueError(f"The cutoff must be a multiple of {window_ms} ms.")
    examples = materialize(examples)
    is_training = col("start_ms") < cutoff_ms
    return examples.filter(is_training), examples.filter(~is_training)


def _fit_linear_predictor(
    estimator: LogisticRegression | LinearRegression,
    training: DataFrame,
    features: Sequence[str],
) -> Column:
    """Return the fitted linear predictor as a Column, or zero if labels are absent or constant."""
    if not training.agg(F.min("label") < F.max("label")).first()[0]:
        return lit(0.0)
    model = estimator.fit(
        training.withColumn("features", array_to_vector(array(*features)))
    )
    weights = model.coefficients.toArray().tolist()
    terms = (weight * col(name) for name, weight in zip(features, weights, strict=True))
    return sum(terms, lit(model.intercept))
