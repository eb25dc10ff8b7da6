"""Base price series for the analytics.

Both forms bound the row count per asset, regardless of polling frequency or duplicates, and
both use partial aggregation before the shuffle:

* points: at most one per asset and millisecond, so each time slice has a bounded size;
* closes and returns: at most one per asset and 2-minute window (720 per day). An asset's full
  series is therefore bounded by its date range and can be sorted in one task.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, ln, struct, when

from tickloom.functions.numbers import is_finite, is_positive
from tickloom.functions.times import WINDOW, floor_to, shift_time

# Minimum sample size; statistics based on fewer returns are too noisy to report.
MIN_RETURNS = 20
# Added to an absolute return before taking its logarithm, since many returns are zero.
MOVE_FLOOR = 0.0001


def has_tick_key() -> Column:
    """Check whether both `id` and `timestamp` are non-null."""
    return col("id").isNotNull() & col("timestamp").isNotNull()


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks with an id, a timestamp and a finite positive price."""
    return ticks.filter(has_tick_key() & is_positive("priceUsd"))


def price_points(ticks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the maximum `price` and any `extra_aggs` per asset and timestamp."""
    grouped = filter_priced_ticks(ticks).groupBy("id", "timestamp")
    return grouped.agg(F.max("priceUsd").alias("price"), *extra_aggs)


def last_per_period(ticks: DataFrame, period: Column, *fields: str) -> DataFrame:
    """Return each asset's latest `timestamp` and `fields` per period; highest fields break ties."""
    latest = ticks.groupBy(period, "id").agg(
        F.max(struct("timestamp", *fields)).alias("last")
    )
    return latest.select("*", "last.*").drop("last")


def window_closes(ticks: DataFrame) -> DataFrame:
    """Return each asset's latest price as `close_price` per window `start_ms` with priced ticks."""
    window_start = floor_to("timestamp", WINDOW).alias("start_ms")
    closes = last_per_period(filter_priced_ticks(ticks), window_start, "priceUsd")
    return closes.select("id", "start_ms", col("priceUsd").alias("close_price"))


def asset_window_spec() -> WindowSpec:
    """Return a window spec partitioned by asset and ordered by `start_ms`."""
    return Window.partitionBy("id").orderBy("start_ms")


def contiguous_lag(
    column: Column | str, offset: int = 1, size_ms: int = WINDOW
) -> Column:
    """Lag `column` by `offset` windows per asset; null if any window in that range is missing."""
    expected_start = shift_time("start_ms", -offset * size_ms)
    is_contiguous = lag("start_ms", offset).over(asset_window_spec()) == expected_start
    return when(is_contiguous, lag(column, offset).over(asset_window_spec()))


def window_returns(ticks: DataFrame) -> DataFrame:
    """Compute the `log_return` between closes of adjacent windows, never across a gap."""
    close = col("close_price")
    prev_close = col("earlier")
    # The log of the ratio is more precise, unless the ratio nears double overflow or underflow.
    is_safe_ratio = (close / prev_close).between(1e-300, 1e300)
    log_return = when(is_safe_ratio, ln(close / prev_close)).otherwise(
        ln(close) - ln(prev_close)
    )
    closes = window_closes(ticks).withColumn("earlier", contiguous_lag("close_price"))
    adjacent_closes = closes.filter(prev_close.isNotNull())
    return adjacent_closes.select("id", "start_ms", log_return.alias("log_return"))


def largest_asset(ticks: DataFrame) -> Column:
    """Return the id with the highest market capitalisation ever reported, or null.

    The id is collected eagerly and returned as a literal to allow predicate pushdown.
    """
    ticks_with_cap = filter_priced_ticks(ticks).filter(is_finite("marketCapUsd"))
    largest = ticks_with_cap.orderBy(desc("marketCapUsd"), "id").select("id").first()
    return lit(largest.id if largest else None).cast("string")
