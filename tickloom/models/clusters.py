"""K-means over assets (behaviour types) and over time (market regimes)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    ln,
    stddev_pop,
    when,
)

from tickloom.functions.numbers import clamp, is_finite, positive_or_null
from tickloom.functions.times import WINDOW
from tickloom.operators.series import (
    MIN_RETURNS,
    MOVE_FLOOR,
    filter_priced_ticks,
    window_returns,
)
from tickloom.scratch import materialize

_SEED = 7
_FEATURES = ("log_cap", "log_turnover", "log_move")
# Clamp each asset's absolute return to between 1/e^2 and e^2 times its typical value.
_MAX_STRESS = 2.0


def cluster_assets(ticks: DataFrame, k: int = 4) -> DataFrame:
    """Cluster assets by market cap, turnover and volatility, each scaled to unit variance."""
    features = materialize(_asset_features(ticks))
    stddevs = features.agg(
        *(stddev_pop(name).alias(name) for name in _FEATURES)
    ).first()
    if not any(stddevs):
        return features.withColumn("cluster_no", lit(0))

    scaled = array([col(name) / (stddevs[name] or 1.0) for name in _FEATURES])
    points = features.withColumn("features", array_to_vector(scaled))
    model = KMeans(k=k, seed=_SEED, maxIter=100, predictionCol="cluster_no").fit(points)
    return model.transform(points).drop("features")


def detect_regimes(ticks: DataFrame, smoothing_windows: int = 5) -> DataFrame:
    """Label each window that has returns as `calm` or `turbulent`.

    A window's `stress` is the mean log ratio of each asset's absolute return to its typical
    value, so it does not depend on which assets were being polled. `smoothed_stress` is a
    weighted moving average over the last few windows, which reduces regime switching. K-means
    with k=2, weighted by asset count, finds the centroid of each regime. `turbulence` is scaled
    to 0 at the calm centroid and 1 at the turbulent one.
    """
    windows = materialize(_market_stress(window_returns(ticks), smoothing_windows))
    stress = col("smoothed_stress")
    turbulence = lit(0.0)
    if windows.agg(F.max(stress) - F.min(stress) > 1e-9).first()[0]:
        points = windows.withColumn("features", array_to_vector(array(stress)))
        model = KMeans(k=2, seed=_SEED, maxIter=100, weightCol="asset_count").fit(
            points
        )
        calm, turbulent = sorted(
            float(centroid[0]) for centroid in model.clusterCenters()
        )
        turbulence = (stress - calm) / (turbulent - calm)
    regime = when(turbulence > 0.5, "turbulent").otherwise("calm")
    return windows.withColumns({"turbulence": turbulence, "regime": regime})


def _asset_features(ticks: DataFrame) -> DataFrame:
    cap = avg(positive_or_null("marketCapUsd"))
    volume = avg(positive_or_null("volumeUsd24Hr"))
    size_features = (
        filter_priced_ticks(ticks)
        .groupBy("id")
        .agg(ln(cap).alias("log_cap"), ln(volume / cap).alias("log_turnover"))
        .filter(is_finite("log_cap") & is_finite("log_turnover"))
    )
    mean_abs_return = MOVE_FLOOR + avg(F.abs("log_return"))
    volatility_features = (
        window_returns(ticks)
        .groupBy("id")
        .agg(count("*").alias("return_count"), ln(mean_abs_return).alias("log_move"))
        .filter(col("return_count") >= MIN_RETURNS)
    )
    return size_features.join(volatility_features, "id").select("id", *_FEATURES)


def _market_stress(returns: DataFrame, smoothing_windows: int) -> DataFrame:
    log_move = ln(F.abs("log_return") + MOVE_FLOOR)
    excess = clamp(log_move - avg(log_move).over(Window.partitionBy("id")), _MAX_STRESS)
    totals = (
        returns.withColumn("excess", excess)
        .groupBy("start_ms")
        .agg(count("*").alias("assets"), F.sum("excess").alias("total"))
    )
    # Explode each total into the next few windows to get a moving average without a global sort.
    exploded = totals.withColumn("age", explode(lit(list(range(smoothing_windows)))))
    is_current_window = col("age") == 0
    return (
        exploded.groupBy((col("start_ms") + col("age") * WINDOW).alias("start_ms"))
        .agg(
            F.max(when(is_current_window, col("assets"))).alias("asset_count"),
            F.max(when(is_current_window, col("total") / col("assets"))).alias(
                "stress"
            ),
            (F.sum("total") / F.sum("assets")).alias("smoothed_stress"),
        )
        .filter(col("asset_count").isNotNull())
    )
