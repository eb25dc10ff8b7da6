"""Aggregations of irregular ticks: candles, resampling, and rolling, weighted and robust means."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    when,
    zeroifnull,
)

from tickloom.functions.times import (
    HOUR,
    LOOKBACK,
    MINUTE,
    QUARTER_HOUR,
    WINDOW,
    ceil_to,
    floor_to,
    explode_overlapping_periods,
    shift_time,
)
from tickloom.operators.scans import Batches, map_batches, scan_in_order
from tickloom.operators.sequences import time_slice
from tickloom.operators.series import last_per_period, price_points, filter_priced_ticks
from tickloom.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, record
from tickloom.session import get_shuffle_partitions

_CLIP_DEVIATIONS = 3
_CLIP_MIN_SHARE = 0.001
# Number of prices to scan for the next one outside the deadband; doubles after each miss.
_INITIAL_LOOKAHEAD = 64
_CLIPPED_SCHEMA = record(
    id=STRING,
    hour_ms=LONG,
    point_count=LONG,
    kept_count=LONG,
    rounds=INT,
    average_price=DOUBLE,
    max_price=DOUBLE,
)


def build_candles(
    ticks: DataFrame, sizes_minutes: Sequence[int] = (2, 15, 60)
) -> DataFrame:
    """Build OHLC candles per asset and window, at several window sizes.

    Points are aggregated once at the greatest common divisor of the sizes, then rolled up.
    """
    base_start = floor_to("timestamp", math.gcd(*sizes_minutes) * MINUTE).alias(
        "base_ms"
    )
    base_candles = (
        price_points(ticks)
        .groupBy("id", base_start)
        .agg(
            min_by("price", "timestamp").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", "timestamp").alias("close_price"),
            F.count("*").alias("point_count"),
        )
    )
    window_start = floor_to("base_ms", col("size_minutes").cast("long") * MINUTE).alias(
        "start_ms"
    )
    return (
        base_candles.withColumn("size_minutes", explode(lit(list(sizes_minutes))))
        .groupBy("id", "size_minutes", window_start)
        .agg(
            min_by("open_price", "base_ms").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "base_ms").alias("close_price"),
            F.sum("point_count").alias("point_count"),
        )
    )


def compute_twap(
    ticks: DataFrame, size_ms: int = QUARTER_HOUR, hold_ms: int = WINDOW
) -> DataFrame:
    """Compute each window's time-weighted average price, holding a price for at most `hold_ms`.

    Each point is replicated to every window it could overlap, so windows are independent.
    """
    next_timestamp = lead("timestamp").over(
        Window.partitionBy("id", "start_ms").orderBy("timestamp")
    )
    valid_until = least(
        next_timestamp,
        shift_time("timestamp", hold_ms),
        shift_time("start_ms", size_ms),
    )
    duration = col("stood_ms")
    return (
        price_points(ticks)
        .withColumn(
            "start_ms", explode_overlapping_periods("timestamp", hold_ms, size_ms)
        )
        .withColumn("stood_ms", valid_until - greatest("timestamp", "start_ms"))
        .filter(duration > 0)
        .groupBy("id", "start_ms")
        .agg(
            F.sum(duration).alias("covered_ms"),
            (F.sum(col("price") * duration) / F.sum(duration)).alias("weighted_price"),
        )
    )


def resample_prices(
    ticks: DataFrame, step_ms: int = MINUTE, max_age_ms: int = LOOKBACK
) -> DataFrame:
    """Forward-fill each asset's price to every multiple of `step_ms`, for up to `max_age_ms`.

    Only the last tick before a grid time is used, so the others are dropped before sorting.
    """
    first_grid = ceil_to("timestamp", step_ms).alias("first_ms")
    latest_ticks = last_per_period(filter_priced_ticks(ticks), first_grid, "priceUsd")
    replaced_at = lead("first_ms").over(Window.partitionBy("id").orderBy("first_ms"))
    last_grid = least(replaced_at - step_ms, shift_time("timestamp", max_age_ms))
    return (
        latest_ticks.withColumn("last_ms", last_grid)
        .filter(col("first_ms") <= col("last_ms"))
        .withColumn("grid_ms", explode(sequence("first_ms", "last_ms", lit(step_ms))))
        .select(
            "id",
            "grid_ms",
            col("priceUsd").alias("price"),
            (col("grid_ms") - col("timestamp")).alias("age_ms"),
        )
    )


def compute_rolling_stats(ticks: DataFrame, length_ms: int = LOOKBACK) -> DataFrame:
    """Compute the count, mean, min and max price over the trailing `length_ms` for each point.

    Spark's sliding frame re-aggregates the whole range for every row, which is quadratic in the
    polling rate. Splitting time into blocks of `length_ms` makes each range the tail of the
    previous block plus the head of the current one (van Herk/Gil-Werman algorithm), both of which
    are running aggregates. Nothing is subtracted, so a price spike leaves no residual rounding error.
    """
    source_block = floor_to("timestamp", length_ms)
    replicated = (
        price_points(ticks).withColumn(
            "block", explode(array(source_block, shift_time(source_block, length_ms)))
        )
        # The window inputs are derived after the shuffle. Without an explicit partition count,
        # AQE coalesces partitions by byte size, and each task would sort more rows.
        .repartition(get_shuffle_partitions(ticks.sparkSession), "id", "block")
    )
    in_source_block = col("block") == source_block
    price = col("price")
    block_window = Window.partitionBy("id", "block")
    offset = col("timestamp") - source_block
    tail = _running_aggregates(
        "tail", when(~in_source_block, price), block_window.orderBy(offset.desc())
    )
    head = _running_aggregates("head", price, block_window.orderBy("timestamp"))
    count = col("head_count") + col("tail_count")
    return (
        replicated.withColumns(tail)
        .filter(in_source_block)
        .withColumns(head)
        .select(
            "id",
            "timestamp",
            "price",
            count.alias("point_count"),
            ((col("head_sum") + zeroifnull("tail_sum")) / count).alias("average_price"),
            least("head_min", "tail_min").alias("min_price"),
            greatest("head_max", "tail_max").alias("max_price"),
        )
    )


def _running_aggregates(
    prefix: str, price: Column, window: WindowSpec
) -> dict[str, Column]:
    agg_funcs = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
    return {
        f"{prefix}_{name}": agg_func(price).over(window)
        for name, agg_func in agg_funcs.items()
    }


def compute_sigma_clipped_stats(ticks: DataFrame) -> DataFrame:
    """Compute the hourly mean and max price after sigma clipping until no outliers remain.

    An asset has at most 3.6 million points per hour, so its prices fit in one array and the
    iterations run inside the task rather than as a series of shuffles.
    """
    by_hour = price_points(ticks).groupBy(
        "id", floor_to("timestamp", HOUR).alias("hour_ms")
    )
    return map_batches(
        by_hour.agg(collect_list("price").alias("prices")),
        _sigma_clip_batches,
        _CLIPPED_SCHEMA,
    )


def _sigma_clip_batches(batches: Batches) -> Batches:
    for batch in batches:
        sizes = batch["prices"].value_lengths().to_numpy().astype(np.int64)
        stats = _sigma_clip(batch["prices"].flatten().to_numpy(), sizes)
        yield pa.record_batch(
            [batch["id"], batch["hour_ms"], sizes, *stats], _CLIPPED_SCHEMA.names
        )


def _sigma_clip(prices: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Return the retained count, clipping rounds, mean and max per consecutive group of `sizes`."""
    rounds = np.zeros(len(sizes), dtype=np.int32)
    while True:
        offsets = sizes.cumsum() - sizes
        means = np.add.reduceat(prices, offsets) / sizes
        abs_deviations = np.abs(prices - means.repeat(sizes))
        stddevs = np.sqrt(np.add.reduceat(abs_deviations**2, offsets) / sizes)
        thresholds = np.maximum(_CLIP_DEVIATIONS * stddevs, _CLIP_MIN_SHARE * means)
        is_outlier = abs_deviations > thresholds.repeat(sizes)
        if not is_outlier.any():
            return [sizes, rounds, means, np.maximum.reduceat(prices, offsets)]
        outlier_counts = np.add.reduceat(is_outlier, offsets, dtype=np.int64)
        rounds += outlier_counts > 0
        prices = prices[~is_outlier]
        sizes = sizes - outlier_counts


def downsample_with_deadband(ticks: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Keep the points needed to reconstruct every price within `tolerance` by forward-filling.

    The filter resets at the first point of each hour, so hours are downsampled independently.
    """
    points = price_points(ticks).withColumn("hour_ms", time_slice("timestamp", HOUR))
    create_filter = partial(_DeadbandFilter, tolerance)
    flagged = scan_in_order(
        points,
        ["id", "hour_ms"],
        "timestamp",
        "price",
        create_filter,
        record(kept=BOOLEAN),
    )
    return flagged.filter("kept").select("id", "timestamp", "price")


class _DeadbandFilter:
    """Flags each price that falls outside the deadband around the last flagged price."""

    def __init__(self, tolerance: float):
        # Narrow the band slightly so floating-point error cannot violate the tolerance.
        self._width = tolerance * (1 - 1e-9)
        self._low, self._high = math.inf, -math.inf

    def __call__(self, prices: np.ndarray) -> list[np.ndarray]:
        keep_mask = np.zeros(len(prices), dtype=bool)
        position, lookahead = 0, _INITIAL_LOOKAHEAD
        while position < len(prices):
            chunk = prices[position : position + lookahead]
            is_outside = (chunk < self._low) | (chunk > self._high)
            offset = int(is_outside.argmax())
            if is_outside[offset]:
                keep_mask[position + offset], price = True, float(chunk[offset])
                self._low, self._high = price * (1 - self._width), price * (
                    1 + self._width
                )
                position = position + offset + 1
                lookahead = _INITIAL_LOOKAHEAD
            else:
                position = position + lookahead
                lookahead = 2 * lookahead
        return [keep_mask]
