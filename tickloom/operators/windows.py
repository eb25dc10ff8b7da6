"""Price statistics per event-time window, for both batch and streaming DataFrames."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, try_multiply

from tickloom.functions.figures import merge_totals_aggs, tick_totals_aggs
from tickloom.functions.times import (
    BEGINNING_OF_TIME,
    LATENESS,
    SECOND,
    WINDOW,
    Span,
    floor_to,
    period_end,
)

TimeUnit = Literal["ms", "s"]


def with_event_time(ticks: DataFrame, unit: TimeUnit = "ms") -> DataFrame:
    """Convert `timestamp` from `unit` to `event_ms`, dropping ticks where the result is null.

    Event time stays a long because Spark timestamps and watermarks support a narrower range,
    which a single payload with a nanosecond timestamp would exceed.
    """
    event_ms = try_multiply("timestamp", lit({"ms": 1, "s": SECOND}[unit]))
    return ticks.withColumn("event_ms", event_ms).filter(col("event_ms").isNotNull())


def tumbling_window(size_ms: int = WINDOW) -> Column:
    """Return the `start_ms` grouping key for epoch-aligned tumbling windows."""
    return floor_to("event_ms", size_ms).alias("start_ms")


def window_totals(
    ticks: DataFrame, size_ms: int = WINDOW, by: Sequence[str] = ()
) -> DataFrame:
    """Compute mergeable totals and the latest event time per window `[start_ms, end_ms)`."""
    totals = ticks.groupBy(*by, tumbling_window(size_ms)).agg(
        *tick_totals_aggs(), F.max("event_ms").alias("last_ms")
    )
    return totals.withColumn("end_ms", period_end("start_ms", size_ms))


def stats_from_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive the average price, total volume and maximum price (ignoring nulls), and tick count."""
    return totals.select(
        *by,
        "start_ms",
        "end_ms",
        try_divide("price_sum", "price_count").alias("avg_price_USD"),
        col("total_volume").alias("total_volume_USD"),
        col("max_price").alias("max_price_USD"),
        "tick_count",
    )


def window_stats(
    ticks: DataFrame, size_ms: int = WINDOW, by: Sequence[str] = ()
) -> DataFrame:
    """Compute statistics for each non-empty window. `ticks` must come from `with_event_time`."""
    return stats_from_totals(window_totals(ticks, size_ms, by), by)


def is_behind_watermark(
    existing_totals: DataFrame, lateness_ms: int = LATENESS
) -> Column:
    """Check whether a window ended at least `lateness_ms` before the latest event seen so far."""
    max_event_ms = existing_totals.agg(F.max("last_ms")).first()[0]
    if max_event_ms is None:
        return lit(False)
    return Span(BEGINNING_OF_TIME, max_event_ms - lateness_ms).holds("end_ms")


def merge_on_time_arrivals(
    existing_totals: DataFrame,
    new_totals: DataFrame,
    lateness_ms: int = LATENESS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Merge on-time `new_totals` into `existing_totals`; `is_changed` flags affected windows."""
    on_time_totals = new_totals.filter(
        ~is_behind_watermark(existing_totals, lateness_ms)
    )
    combined = existing_totals.withColumn("is_changed", lit(False)).unionByName(
        on_time_totals.withColumn("is_changed", lit(True))
    )
    max_aggs = [F.max(name).alias(name) for name in ("last_ms", "is_changed")]
    return combined.groupBy(*by, "start_ms", "end_ms").agg(
        *merge_totals_aggs(), *max_aggs
    )
