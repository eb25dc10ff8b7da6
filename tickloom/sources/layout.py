"""Table specifications: name, schema, key columns and time partitioning."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tickloom.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    Span,
    floor_to,
    utc_day,
    utc_day_span,
)


@dataclass(frozen=True)
class TimePartitioning:
    """A scheme for partitioning a table by time into `<column>=<value>` directories."""

    column: str
    length_ms: int
    value_of: Callable[[str], Column]
    span_of: Callable[[str], Span]


BY_DAY = TimePartitioning(
    "utc_day",
    DAY,
    utc_day,
    lambda value: utc_day_span(date.fromisoformat(value), date.fromisoformat(value)),
)
BY_HOUR = TimePartitioning(
    "utc_hour_ms",
    HOUR,
    lambda time_col: floor_to(time_col, HOUR),
    lambda value: Span(int(value), int(value) + HOUR - 1),
)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. If a `time` column is set, it partitions directories and JDBC reads.

    `is_source` marks a table that others are derived from. Reading a missing source table is an
    error, since a mistyped path would otherwise empty the downstream tables.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...] = ()
    time: str | None = None
    period: TimePartitioning = BY_DAY
    is_source: bool = False


def cluster_by_time(df: DataFrame, time_col: str) -> DataFrame:
    """Rebalance `df` by 15-minute bucket before a write to avoid small files.

    After an aggregation every task holds rows from every day, and would write a file for each.
    Spark coalesces small buckets and splits large ones.
    """
    bucketed_df = df.withColumn("_quarter", floor_to(time_col, QUARTER_HOUR))
    return bucketed_df.hint("rebalance", "_quarter").drop("_quarter")
