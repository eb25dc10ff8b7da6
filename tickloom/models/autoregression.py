"""One small autoregressive model per asset, fitted entirely in Spark SQL."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, first, sqrt

from tickloom.operators.series import MIN_RETURNS, contiguous_lag, window_returns

_LAGS = (1, 2, 3)


def return_autoregression(ticks: DataFrame, penalty: float = 1e-8) -> DataFrame:
    """Fit an AR(3) ridge regression to each asset's returns. Positive weights indicate momentum.

    The returns are already partitioned by asset. The sums, the 3x3 solve and the residuals all
    reuse that partitioning, so the fit adds no shuffle.
    """
    lagged = {f"r{lag}": contiguous_lag("log_return", lag) for lag in _LAGS}
    samples = (
        window_returns(ticks).withColumns({"r0": col("log_return"), **lagged}).dropna()
    )

    asset_window = Window.partitionBy("id")
    cross_products = {
        f"s{i}{j}": F.sum(col(f"r{i}") * col(f"r{j}")).over(asset_window)
        + (penalty if i == j else 0)
        for i, j in combinations_with_replacement((0, *_LAGS), 2)
    }
    weights = {
        f"weight_{lag}": weight
        for lag, weight in zip(_LAGS, _solve_normal_equations(), strict=True)
    }
    residual = col("r0") - sum(col(f"weight_{lag}") * col(f"r{lag}") for lag in _LAGS)
    return (
        samples.withColumns(cross_products)
        .withColumns(weights)
        .groupBy("id")
        .agg(
            count("*").alias("sample_count"),
            *(first(name).alias(name) for name in weights),
            sqrt(avg(residual * residual)).alias("rmse"),
        )
        .filter(col("sample_count") >= MIN_RETURNS)
    )


def _solve_normal_equations() -> tuple[Column, Column, Column]:
    """Solve the normal equations by Gaussian elimination. The penalty keeps all pivots positive."""
    s11, s12, s13, s22, s23, s33 = (col(f"s{ij}") for ij in (11, 12, 13, 22, 23, 33))
    s01, s02, s03 = (col(f"s0{lag}") for lag in _LAGS)
    t22 = s22 - s12 / s11 * s12
    t23 = s23 - s12 / s11 * s13
    t02 = s02 - s12 / s11 * s01
    t33 = s33 - s13 / s11 * s13
    t03 = s03 - s13 / s11 * s01
    w3 = (t03 - t23 / t22 * t02) / (t33 - t23 / t22 * t23)
    w2 = (t02 - t23 * w3) / t22
    return (s01 - s12 * w2 - s13 * w3) / s11, w2, w3
