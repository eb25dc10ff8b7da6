"""Per-asset summaries of the archive.

Ids are matched exactly, null ids form their own group, and rows are not deduplicated. Every
summary uses partial aggregation before the shuffle, so a dominant asset does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from tickloom.functions.figures import (
    metrics_from_totals,
    merge_totals_aggs,
    tick_totals_aggs,
)
from tickloom.functions.times import (
    DAY,
    HOUR,
    LOOKBACK,
    MINUTE,
    Span,
    ceil_to,
    floor_to,
    now_ms,
    shift_time,
)

REPORT_STEP = 5 * MINUTE


def lookback_bounds(as_of_ms: int | None = None, lookback_ms: int = LOOKBACK) -> Span:
    """Return the time range of a trailing report. Both bounds come from a single clock read."""
    as_of_ms = now_ms() if as_of_ms is None else as_of_ms
    return Span(as_of_ms - lookback_ms, as_of_ms)


def trailing_filter(
    ticks: DataFrame, as_of_ms: int | None = None, lookback_ms: int = LOOKBACK
) -> DataFrame:
    """Filter ticks to the last `lookback_ms`, inclusive of both bounds."""
    return ticks.filter(lookback_bounds(as_of_ms, lookback_ms).holds("timestamp"))


def asset_summary(ticks: DataFrame) -> DataFrame:
    """Compute the average price, maximum price and total volume per asset."""
    return (
        ticks.groupBy("id")
        .agg(*tick_totals_aggs())
        .select("id", *metrics_from_totals())
    )


def hourly_totals(ticks: DataFrame) -> DataFrame:
    """Compute totals per asset and UTC hour; null timestamps get a null `hour_ms`."""
    return ticks.groupBy("id", floor_to("timestamp", HOUR).alias("hour_ms")).agg(
        *tick_totals_aggs()
    )


def daily_totals(ticks: DataFrame) -> DataFrame:
    """Compute totals per asset and UTC day; null timestamps get a null `day_ms`."""
    return ticks.groupBy("id", floor_to("timestamp", DAY).alias("day_ms")).agg(
        *tick_totals_aggs()
    )


def explode_time_grains() -> Column:
    """Explode `hour_ms` into `grain` and `start_ms` rows for the hour, day and all-time grains."""
    grain_starts = {
        "all": lit(None),
        "day": floor_to("hour_ms", DAY),
        "hour": col("hour_ms"),
    }
    grains = [
        struct(lit(grain).alias("grain"), start.cast("long").alias("start_ms"))
        for grain, start in grain_starts.items()
    ]
    is_hour_null = col("hour_ms").isNull()
    return inline(when(is_hour_null, array(grains[0])).otherwise(array(grains)))


def summary_rollup(ticks: DataFrame) -> DataFrame:
    """Roll up hourly totals into hourly, daily and all-time summaries per asset."""
    return (
        hourly_totals(ticks)
        .select("*", explode_time_grains())
        .groupBy("id", "grain", "start_ms")
        .agg(*merge_totals_aggs())
        .select("id", "grain", "start_ms", "tick_count", *metrics_from_totals())
    )


def report_history(
    ticks: DataFrame, step_ms: int = REPORT_STEP, lookback_ms: int = LOOKBACK
) -> DataFrame:
    """Compute the trailing report as of every multiple of `step_ms`.

    Ticks belonging to the same range of reports are pre-aggregated, so only totals are exploded.
    """
    first_report = ceil_to("timestamp", step_ms).alias("first_ms")
    last_report = floor_to(shift_time("timestamp", lookback_ms), step_ms).alias(
        "last_ms"
    )
    return (
        ticks.filter(first_report <= last_report)
        .groupBy("id", first_report, last_report)
        .agg(*tick_totals_aggs())
        .withColumn("as_of_ms", explode(sequence("first_ms", "last_ms", lit(step_ms))))
        .groupBy("as_of_ms", "id")
        .agg(*merge_totals_aggs())
        .select("as_of_ms", "id", *metrics_from_totals())
    )
