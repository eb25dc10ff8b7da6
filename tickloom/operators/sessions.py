"""Incremental sessionization of ticks per topic. Later ticks can extend or merge sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, try_divide

from tickloom.functions.times import floor_to
from tickloom.operators.sequences import before_current_row

_MERGE_AGGREGATES = {
    "first_ms": F.min,
    "last_ms": F.max,
    "tick_count": F.sum,
    "max_price_USD": F.max,
    "price_sum": F.sum,
    "price_count": F.sum,
}


def build_partial_sessions(ticks: DataFrame, gap_ms: int) -> DataFrame:
    """Build one partial session per topic and `gap_ms` bucket, which cannot contain a session gap.

    Ticks are pre-aggregated before the shuffle, so even a hot topic yields one row per bucket.
    """
    session_cols = {
        "session": floor_to("timestamp", gap_ms),
        "first_ms": col("timestamp"),
        "last_ms": col("timestamp"),
        "tick_count": lit(1),
        "max_price_USD": col("priceUsd"),
        "price_sum": col("priceUsd"),
        "price_count": isnotnull("priceUsd").cast("int"),
    }
    return merge_partial_sessions(ticks.withColumns(session_cols))


def with_session(partial_sessions: DataFrame, gap_ms: int) -> DataFrame:
    """Number each topic's sessions, starting a new one after a gap of more than `gap_ms`."""
    window = Window.partitionBy("topic").orderBy("first_ms")
    # Cast to decimal because subtracting two longs can overflow.
    gap = col("first_ms").cast("decimal(20)") - F.max("last_ms").over(
        before_current_row(window)
    )
    return partial_sessions.withColumn("_ends_pause", gap > gap_ms).select(
        *partial_sessions.columns, count_if("_ends_pause").over(window).alias("session")
    )


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions into one row per `topic` and `session`."""
    aggs = [agg_func(name).alias(name) for name, agg_func in _MERGE_AGGREGATES.items()]
    sessions = partial_sessions.groupBy("topic", "session").agg(*aggs).drop("session")
    return sessions.withColumn("avg_price_USD", try_divide("price_sum", "price_count"))
