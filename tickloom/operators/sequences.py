"""Order-dependent operators that stay parallel under key skew.

A window partitioned only by key sorts all of that key's rows in one task. These operators split
each key's rows into ordered slices, process each slice independently, and then combine the
slices with a second window over at most two rows per slice. The results are identical to those
of an unsliced window. Keys and ordering columns must not be null.

A slice id is any value that is non-decreasing in sort order. Use `time_slice` for rows that are
unique per key and millisecond, and `with_balanced_slices` otherwise.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    greatest,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tickloom.functions.times import BEGINNING_OF_TIME, QUARTER_HOUR, floor_to

_SLICE = "_slice"


def through_current_row(window: WindowSpec, lag: int | None = None) -> WindowSpec:
    """Set a cumulative frame through the current row, or through its ordering value minus `lag`."""
    if lag is not None:
        return window.rangeBetween(Window.unboundedPreceding, -lag)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before_current_row(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def time_slice(time_col: str, size_ms: int = QUARTER_HOUR) -> Column:
    """Bucket `time_col` into epoch-aligned slices of at most `size_ms` distinct timestamps.

    The result is non-nullable, so Spark infers no not-null filter when joining on it. Such a
    filter would prevent the two sides of the join from sharing a scan.
    """
    return coalesce(floor_to(time_col, size_ms), lit(BEGINNING_OF_TIME))


def with_balanced_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add `slice_no`, assigning similarly sized slices regardless of key or time skew.

    This requires a range shuffle. Range bounds are resampled on every execution, so write or
    cache the result before passing it to an operator that reads its input twice.
    """
    return df.repartitionByRange(*keys, *order).withColumn(
        "slice_no", spark_partition_id()
    )


def detect_changes(
    df: DataFrame,
    keys: Sequence[str],
    slice_expr: Column,
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Return the rows whose non-null `value_col` differs from the previous row for the same key.

    The previous row's time and value are added as `previous_ms` and `previous_value`. `time_col`
    must be unique within a key.
    """
    source_cols = {"previous_ms": time_col, "previous_value": value_col}
    is_changed = col(value_col) != col("previous_value")
    is_boundary = col("previous_ms").isNull() | col("_next_ms").isNull()
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(time_col)
    lag_cols = {
        name: F.lag(source).over(slice_window) for name, source in source_cols.items()
    }
    lagged = df.withColumn(_SLICE, slice_expr).withColumns(
        {**lag_cols, "_next_ms": lead(time_col).over(slice_window)}
    )
    return (
        _group_boundary_rows(lagged, is_boundary, is_changed)
        .withColumns(
            {name: coalesce(name, lag_expr) for name, lag_expr in lag_cols.items()}
        )
        .filter(is_changed)
        .select(*df.columns, *source_cols)
    )


def _group_boundary_rows(df: DataFrame, is_boundary: Column, keep: Column) -> DataFrame:
    """Move each slice's first and last rows into a shared null slice for cross-slice comparison.

    Interior rows are already final: they stay in their slice if they match `keep`, else are dropped.
    """
    return df.filter(is_boundary | keep).withColumn(
        _SLICE, when(~is_boundary, col(_SLICE))
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    slice_expr: Column,
    order: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the maximum of each value over the key's preceding rows; null for its first row."""
    window = before_current_row(Window.partitionBy(*keys, _SLICE).orderBy(*order))
    with_prefix_max = _with_preceding_slice_aggregates(
        df, keys, slice_expr, values, F.max
    )
    return with_prefix_max.withColumns(
        {
            name: greatest(name, F.max(value).over(window))
            for name, value in values.items()
        }
    ).select(*df.columns, *values)


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    slice_expr: Column,
    order: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the running sum of each non-null value per key, including the current row.

    Sum a literal 1 to get row numbers.
    """
    window = through_current_row(Window.partitionBy(*keys, _SLICE).orderBy(*order))
    with_prefix_sum = _with_preceding_slice_aggregates(
        df, keys, slice_expr, values, F.sum
    )
    return with_prefix_sum.withColumns(
        {
            name: zeroifnull(name) + F.sum(value).over(window)
            for name, value in values.items()
        }
    ).select(*df.columns, *values)


def _with_preceding_slice_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    slice_expr: Column,
    values: Mapping[str, Column],
    agg_func: Callable[[Column | str], Column],
) -> DataFrame:
    """Add the aggregate of each value over the key's preceding slices. Reads `df` twice."""
    sliced = df.withColumn(_SLICE, slice_expr)
    slice_aggs = sliced.groupBy(*keys, _SLICE).agg(
        *(agg_func(value).alias(name) for name, value in values.items())
    )
    window = before_current_row(Window.partitionBy(*keys).orderBy(_SLICE))
    prefix_aggs = slice_aggs.withColumns(
        {name: agg_func(name).over(window) for name in values}
    )
    # The downstream window needs the same shuffle and sort, so a broadcast would save nothing.
    return sliced.join(prefix_aggs.hint("merge"), [*keys, _SLICE])


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    slice_expr: Column,
    time_col: str,
    value_cols: Sequence[str],
    tiebreak: str | None = None,
    sums: Mapping[str, Column] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with null-safe equal `value_cols` into one row per run.

    Each run has `start_ms`, `end_ms`, `row_count`, the totals of `sums`, `first_id` (the `tiebreak`
    value of its first row) and `next_ms` (the start of the key's next run, or null).
    `keep` filters the runs. It is applied early to drop most of them before the second shuffle.
    """
    keep = lit(True) if keep is None else keep
    sums = {"row_count": lit(1), **(sums or {})}
    single_row_runs = df.select(
        *keys,
        *value_cols,
        slice_expr.alias(_SLICE),
        col(time_col).alias("start_ms"),
        col(time_col).alias("end_ms"),
        col(tiebreak or time_col).alias("first_id"),
        lit(None).cast("long").alias("next_ms"),
        *(value.cast("long").alias(name) for name, value in sums.items()),
    )
    partial_runs = _merge_adjacent_runs(
        single_row_runs, [*keys, _SLICE], value_cols, list(sums)
    )
    is_boundary = (col("_run") == 1) | col("next_ms").isNull()
    runs = _merge_adjacent_runs(
        _group_boundary_rows(partial_runs, is_boundary, keep),
        [*keys, _SLICE],
        value_cols,
        list(sums),
    )
    return runs.filter(keep).drop(_SLICE, "_run")


def _merge_adjacent_runs(
    runs: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    sums: Sequence[str],
) -> DataFrame:
    """Merge each run into the previous one if that run has equal values and a null `next_ms`."""
    window = Window.partitionBy(*group_cols).orderBy("start_ms", "first_id")
    state = struct(*value_cols)
    continues_run = (F.lag(state).over(window) == state) & F.lag("next_ms").over(
        window
    ).isNull()
    numbered = runs.withColumns(
        {
            "_starts": when(continues_run, 0).otherwise(1),
            "_next_ms": coalesce("next_ms", lead("start_ms").over(window)),
        }
    ).withColumn("_run", F.sum("_starts").over(through_current_row(window)))
    return numbered.groupBy(*group_cols, "_run", *value_cols).agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.max(when(col("_starts") == 1, col("first_id"))).alias("first_id"),
        when(every(col("_next_ms").isNotNull()), F.max("_next_ms")).alias("next_ms"),
        *(F.sum(name).alias(name) for name in sums),
    )
