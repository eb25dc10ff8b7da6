"""Models fitted to archived ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import anomalies, autoregression, clusters, factor, forecasts
from tickloom.plans.dataset import TRAINING_CUTOFF_MS, archived_ticks


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each asset's loading on the common return factor."""
    return factor.factor_loadings(archived_ticks(spark, data_dir))


def fit_return_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(3) model to each asset's returns."""
    return autoregression.return_autoregression(archived_ticks(spark, data_dir))


def predict_price_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each return after the training period is positive."""
    return forecasts.direction_forecast(
        archived_ticks(spark, data_dir), TRAINING_CUTOFF_MS
    )


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and realized volatility per 10-minute window after the training period."""
    return forecasts.volatility_forecast(
        archived_ticks(spark, data_dir), TRAINING_CUTOFF_MS
    )


def cluster_asset_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets into four clusters by size, turnover and volatility."""
    return clusters.cluster_assets(archived_ticks(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the market regime of each 2-minute window as calm or turbulent."""
    return clusters.detect_regimes(archived_ticks(spark, data_dir))


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick for anomalies in price, volume, supply and market cap."""
    return anomalies.anomaly_scores(archived_ticks(spark, data_dir))
