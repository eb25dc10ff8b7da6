"""Risk measures per asset: volatility, drawdown, value at risk and beta."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    covar_pop,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tickloom.functions.expressions import reversed_order
from tickloom.functions.times import DAY, floor_to
from tickloom.operators.sequences import time_slice, with_preceding_max
from tickloom.operators.series import (
    MIN_RETURNS,
    largest_asset,
    price_points,
    window_returns,
)


def compute_daily_volatility(ticks: DataFrame) -> DataFrame:
    """Compute realized volatility per asset and UTC day.

    Volatility is the square root of the sum of squared log returns and is not annualized.
    """
    log_return = col("log_return")
    downside_return = least(log_return, lit(0.0))
    return (
        window_returns(ticks)
        .groupBy("id", floor_to("start_ms", DAY).alias("day_ms"))
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            sqrt(F.sum(downside_return * downside_return)).alias("downside_volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def compute_max_drawdown(ticks: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown with its peak, trough and recovery timestamps.

    Price points are grouped by their most recent preceding peak. Each group contains one
    drawdown and its recovery point, which avoids joining troughs back to the price series.
    """
    peak_exprs = {
        "last_peak": struct("price", "timestamp"),
        "first_peak": struct("price", reversed_order("timestamp").alias("reversed_ms")),
    }
    prices_with_peaks = with_preceding_max(
        price_points(ticks), ["id"], time_slice("timestamp"), ["timestamp"], peak_exprs
    )
    peak_ratio = least(col("price") / col("last_peak.price"), lit(1.0))
    drawdowns = prices_with_peaks.groupBy(
        "id",
        col("last_peak.timestamp").alias("fall_ms"),
        coalesce("last_peak.price", "price").alias("peak_price"),
        coalesce(reversed_order("first_peak.reversed_ms"), "timestamp").alias(
            "peak_ms"
        ),
    ).agg(
        F.min(struct(peak_ratio.alias("ratio"), "timestamp", "price")).alias("trough"),
        F.min(when(peak_ratio == 1, col("timestamp"))).alias("recovered_ms"),
    )
    max_drawdown = F.min(
        struct("trough", "peak_ms", "peak_price", "recovered_ms")
    ).alias("deepest")
    return (
        drawdowns.groupBy("id")
        .agg(max_drawdown)
        .select("id", "deepest.*")
        .select(
            "id",
            "peak_ms",
            "peak_price",
            col("trough.timestamp").alias("trough_ms"),
            col("trough.price").alias("trough_price"),
            (1 - col("trough.ratio")).alias("drawdown"),
            when(col("trough.ratio") < 1, col("recovered_ms")).alias("recovered_ms"),
        )
    )


def compute_tail_risk(ticks: DataFrame, tail_divisor: int = 20) -> DataFrame:
    """Compute historical VaR and expected shortfall over the worst `1 / tail_divisor` of returns."""
    asset_window = Window.partitionBy("id")
    ranked_returns = window_returns(ticks).withColumns(
        {
            "return_count": count("*").over(asset_window),
            "place": row_number().over(asset_window.orderBy("log_return")),
        }
    )
    in_tail = col("place") <= ceil(col("return_count") / tail_divisor)
    return (
        ranked_returns.filter((col("return_count") >= MIN_RETURNS) & in_tail)
        .groupBy("id", "return_count")
        .agg(
            count("*").alias("tail_count"),
            (0 - F.max("log_return")).alias("value_at_risk"),
            (0 - avg("log_return")).alias("expected_shortfall"),
        )
    )


def compute_market_beta(ticks: DataFrame) -> DataFrame:
    """Compute each asset's beta and R-squared, using the largest asset as the benchmark."""
    benchmark_id = largest_asset(ticks)
    benchmark = window_returns(ticks.filter(col("id") == benchmark_id)).select(
        "start_ms", col("log_return").alias("benchmark_return")
    )
    asset_return = col("log_return")
    benchmark_return = col("benchmark_return")
    covariance = covar_pop(asset_return, benchmark_return)
    beta = try_divide(covariance, _variance_unless_constant(benchmark_return))
    return (
        window_returns(ticks)
        .join(benchmark, "start_ms")
        .groupBy("id")
        .agg(
            benchmark_id.alias("benchmark_id"),
            count("*").alias("shared_count"),
            beta.alias("beta"),
            (
                beta * try_divide(covariance, _variance_unless_constant(asset_return))
            ).alias("r_squared"),
        )
        .filter(col("shared_count") >= MIN_RETURNS)
    )


def _variance_unless_constant(values: Column) -> Column:
    return when(F.min(values) < F.max(values), var_pop(values))
