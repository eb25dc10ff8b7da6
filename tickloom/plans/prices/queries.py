"""Per-asset price series: chart data, technical indicators and risk metrics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import backtest, history, indicators, prices, risk
from tickloom.plans.dataset import archived_ticks


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 2-, 15- and 60-minute OHLC candles for each asset."""
    return prices.build_candles(archived_ticks(spark, data_dir))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per 15-minute window."""
    return prices.compute_twap(archived_ticks(spark, data_dir))


def resample_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each asset's prices to a 1-minute grid, forward-filling for up to 15 minutes."""
    return prices.resample_prices(archived_ticks(spark, data_dir))


def rolling_tick_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the asset's rolling 15-minute mean, minimum and maximum to each price point."""
    return prices.compute_rolling_stats(archived_ticks(spark, data_dir))


def clipped_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean and maximum prices, sigma-clipped to be robust to outliers."""
    return prices.compute_sigma_clipped_stats(archived_ticks(spark, data_dir))


def compress_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each price series with a deadband filter, keeping the error within 0.5%."""
    return prices.downsample_with_deadband(archived_ticks(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closes at which the 5-period and 20-period moving averages cross."""
    return indicators.find_moving_average_crossovers(archived_ticks(spark, data_dir))


def backtest_crossover_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each asset's crossover trades, filling at the next close and tracking fees and equity."""
    return backtest.backtest_crossovers(archived_ticks(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute span-12 and span-26 exponential moving averages, their ratio and its signal line."""
    return indicators.compute_ema_trend(archived_ticks(spark, data_dir))


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI) from 2-minute closes."""
    return indicators.compute_rsi(archived_ticks(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily realized volatility from 2-minute returns."""
    return risk.compute_daily_volatility(archived_ticks(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's maximum drawdown and time of recovery."""
    return risk.compute_max_drawdown(archived_ticks(spark, data_dir))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's 95% value at risk and expected shortfall over a 2-minute horizon."""
    return risk.compute_tail_risk(archived_ticks(spark, data_dir))


def supply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each asset's reported supply."""
    return history.detect_supply_changes(archived_ticks(spark, data_dir))
