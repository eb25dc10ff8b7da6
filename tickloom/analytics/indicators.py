"""Technical indicators over each asset's 2-minute closes. Windows without a close are skipped."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lag, row_number, try_divide

from tickloom.functions.expressions import first_matching_label
from tickloom.operators.scans import Recurrence, scan_in_order
from tickloom.operators.series import asset_window_spec, window_closes
from tickloom.schemas import DOUBLE, record

# Averages within this relative tolerance count as equal, so rounding noise triggers no signal.
_CROSSING_MARGIN = 1e-6


def find_moving_average_crossovers(
    ticks: DataFrame, short: int = 5, long: int = 20
) -> DataFrame:
    """Find the closes at which the short moving average crosses the long one."""
    return filter_crossover_closes(window_closes(ticks), short, long).select(
        "id", "start_ms", "direction", "close_price", "short_average", "long_average"
    )


def filter_crossover_closes(closes: DataFrame, short: int, long: int) -> DataFrame:
    """Filter `closes` to the crossover rows, adding both moving averages and the `direction`.

    For each asset, the direction alternates between `up` and `down`.
    """
    asset_window = asset_window_spec()
    with_averages = closes.withColumns(
        {
            "close_no": row_number().over(asset_window),
            "short_average": avg("close_price").over(
                asset_window.rowsBetween(1 - short, 0)
            ),
            "long_average": avg("close_price").over(
                asset_window.rowsBetween(1 - long, 0)
            ),
        }
    )
    diff = col("short_average") - col("long_average")
    margin = _CROSSING_MARGIN * col("long_average")
    return (
        with_averages.withColumn(
            "direction",
            first_matching_label({"up": diff > margin, "down": -diff > margin}),
        )
        .where((col("close_no") >= long) & col("direction").isNotNull())
        .withColumn("crossed", col("direction") != lag("direction").over(asset_window))
        .where("crossed")
        .drop("close_no", "crossed")
    )


def compute_ema_trend(
    ticks: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute fast and slow EMAs of the closes, their ratio, and the ratio's EMA (signal line)."""
    alphas = [2 / (span + 1) for span in (fast, slow, signal)]

    def create_recurrence() -> Recurrence:
        fast_smoother, slow_smoother, signal_smoother = map(
            _ExponentialSmoother, alphas
        )

        def update(prices: np.ndarray) -> list[np.ndarray]:
            fast_average = fast_smoother(prices)
            slow_average = slow_smoother(prices)
            trend = fast_average / slow_average
            return [fast_average, slow_average, trend, signal_smoother(trend)]

        return update

    output_schema = record(
        fast_average=DOUBLE, slow_average=DOUBLE, trend=DOUBLE, signal_line=DOUBLE
    )
    closes = window_closes(ticks)
    return scan_in_order(
        closes, ["id"], "start_ms", "close_price", create_recurrence, output_schema
    )


def compute_rsi(ticks: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index, starting once `periods` price changes are known."""

    def create_recurrence() -> Recurrence:
        gain_smoother, loss_smoother = (
            _ExponentialSmoother(1 / periods, warm_up=periods) for _ in range(2)
        )
        return lambda deltas: [
            gain_smoother(np.maximum(deltas, 0)),
            loss_smoother(np.maximum(-deltas, 0)),
        ]

    price_changes = window_closes(ticks).withColumns(
        {
            "move": col("close_price") - lag("close_price").over(asset_window_spec()),
            "move_no": row_number().over(asset_window_spec()) - 1,
        }
    )
    smoothed = scan_in_order(
        price_changes.where(col("move_no") > 0),
        ["id"],
        "start_ms",
        "move",
        create_recurrence,
        record(gain=DOUBLE, loss=DOUBLE),
    )
    rsi = 100 * try_divide("gain", col("gain") + col("loss"))
    return smoothed.where(col("move_no") >= periods).select(
        "id", "start_ms", "close_price", rsi.alias("rsi")
    )


class _ExponentialSmoother:
    """Stateful exponential smoothing of a series processed in batches.

    For the first `warm_up` values, the level is their cumulative mean. Each later value
    updates it by `alpha * (value - level)`.
    """

    def __init__(self, alpha: float, warm_up: int = 1):
        self._weight, self._warm_up = alpha, warm_up
        self._level, self._seen = 0.0, 0

    def __call__(self, values: np.ndarray) -> np.ndarray:
        warm_up_values, remaining = np.split(
            values, [max(self._warm_up - self._seen, 0)]
        )
        counts = self._seen + np.arange(1, len(warm_up_values) + 1)
        means = (self._level * self._seen + warm_up_values.cumsum()) / counts
        seed = means[-1] if len(warm_up_values) else self._level
        smoothed = (
            pd.Series(np.append(seed, remaining))
            .ewm(alpha=self._weight, adjust=False)
            .mean()
        )
        levels = np.append(means, smoothed.to_numpy()[1:])
        self._level, self._seen = levels[-1], self._seen + len(values)
        return levels
