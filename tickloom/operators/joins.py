"""Skew-resistant lookup joins and as-of joins."""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    last,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tickloom.functions.times import (
    BEGINNING_OF_TIME,
    QUARTER_HOUR,
    floor_to,
    explode_overlapping_periods,
    shift_time,
)
from tickloom.operators.sequences import through_current_row
from tickloom.schemas import STRING
from tickloom.scratch import materialize
from tickloom.session import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 * 2**20
# Estimated overhead in a broadcast hash table, excluding string contents.
_BYTES_PER_ROW, _BYTES_PER_FIELD = 96, 16


class LookupTable:
    """A static lookup table with numeric, string and numeric array columns.

    The table is materialised once and broadcast if its estimated size is within the limit.
    Otherwise it uses a salted shuffle join, which distributes a hot key over `salts` tasks.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
        salts: int = 32,
        save: Callable[[DataFrame], DataFrame] = materialize,
    ):
        self._table = save(table)
        self._keys = list(keys)
        self._salts = salts
        self.is_broadcast = _size_in_bytes(self._table) <= broadcast_limit_bytes

    def join(self, df: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Join a batch or streaming `df`. The salt source `spread_by` must vary within each key."""
        if self.is_broadcast:
            return df.join(broadcast(self._table), self._keys, how)
        all_salts = explode(sequence(lit(0), lit(self._salts - 1)))
        replicated = self._table.withColumn("_salt", all_salts).hint("merge")
        salted = df.withColumn("_salt", pmod(F.hash(spread_by), lit(self._salts)))
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")


def _size_in_bytes(table: DataFrame) -> int:
    string_columns = [field.name for field in table.schema if field.dataType == STRING]
    overhead = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(table.columns))
    row_size = sum(
        (zeroifnull(octet_length(name)) for name in string_columns), overhead
    )
    for name in (
        field.name for field in table.schema if isinstance(field.dataType, ArrayType)
    ):
        row_size += _BYTES_PER_FIELD * zeroifnull(array_size(name))
    return table.agg(F.sum(row_size)).first()[0] or 0


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup`, a table of any size with one row per key.

    Rows are salted by `spread_by` to distribute each key over all shuffle partitions. A lookup
    row is replicated only for the salts that occur with its key, so rare keys add no copies.
    `df` is scanned twice, the first time only for the join keys and `spread_by`.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    replicated = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


class Lookback(NamedTuple):
    """An as-of time `by_ms` before each row's `timestamp`."""

    by_ms: int


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    as_of: Column | Lookback,
    tolerance_ms: int,
    slice_ms: int = QUARTER_HOUR,
    omit: Sequence[str] = (),
) -> DataFrame:
    """Add `found`: the key's latest `right` row at or before `as_of`, within the tolerance.

    `found` is a struct of the columns of `right`, excluding the join keys and those in `omit`.

    Both sides are unioned and sorted per time slice, with each right row replicated to every
    slice within its tolerance, which avoids generating candidate pairs. If both sides are unique
    per key and time, a task sorts at most about `2 * slice_ms + tolerance_ms` rows of one key.
    A self-join with a `Lookback` scans the table once and replicates fewer rows.
    """
    fields = [name for name in right.columns if name not in (*keys, *omit)]
    query_time = (
        shift_time("timestamp", -as_of.by_ms) if isinstance(as_of, Lookback) else as_of
    )
    if right is left and isinstance(as_of, Lookback) and as_of.by_ms > 0:
        joined = _latest_in_own_past(
            right, keys, fields, as_of.by_ms, tolerance_ms, slice_ms
        )
    else:
        candidates = right.select(
            *keys,
            explode_overlapping_periods("timestamp", tolerance_ms, slice_ms).alias(
                "_slice"
            ),
            col("timestamp").alias("_time"),
            struct(fields).alias("_point"),
        )
        queries = left.withColumns(
            {"_slice": floor_to(query_time, slice_ms), "_time": query_time}
        )
        is_query = col("_point").isNull()
        window = through_current_row(
            Window.partitionBy(*keys, "_slice").orderBy("_time", is_query)
        )
        joined = (
            queries.unionByName(candidates, allowMissingColumns=True)
            .withColumn("found", last("_point", ignorenulls=True).over(window))
            .filter(is_query)
        )
    is_within_tolerance = col("_time") - col("found.timestamp") <= tolerance_ms
    return joined.select(
        *left.columns, when(is_within_tolerance, col("found")).alias("found")
    )


def _latest_in_own_past(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    lag_ms: int,
    tolerance_ms: int,
    slice_ms: int,
) -> DataFrame:
    """Add `_time` (`timestamp` minus `lag_ms`) and `found`, the key's latest row as of that time.

    Two slices `lag_ms` apart form a group, so one copy of a row in the later slice serves as both
    query and match candidate. A group reads three slices rather than two, so slices are shortened
    by a third, which limits a group to about `2 * (slice_ms + tolerance_ms)` rows.
    """
    slice_ms = ceil(slice_ms * 2 / 3)

    def get_group(slice_start: Column) -> Column:
        is_later = pmod(slice_start, lit(2 * lag_ms)) >= lag_ms
        return coalesce(when(is_later, shift_time(slice_start, -lag_ms)), slice_start)

    query_time = shift_time("timestamp", -lag_ms)
    own_group, query_group = (
        get_group(floor_to(ts, slice_ms)) for ts in ("timestamp", query_time)
    )
    is_query = col("_group").eqNullSafe(query_group)
    query_only_columns = [name for name in df.columns if name not in (*keys, *fields)]
    # The null-slice copy is query-only. It is needed when the query time is in another group.
    slices = explode_overlapping_periods(
        "timestamp", tolerance_ms, slice_ms, and_null=True
    )
    replicated = (
        df.withColumn("_slice", slices)
        .filter(
            col("_slice").isNotNull() | ~(own_group == query_group).eqNullSafe(True)
        )
        .withColumn("_group", coalesce(get_group(col("_slice")), query_group))
        .withColumns({name: when(is_query, col(name)) for name in query_only_columns})
        # Without an explicit count, AQE coalesces partitions by size and each task sorts more rows.
        .repartition(get_shuffle_partitions(df.sparkSession), *keys, "_group")
    )
    # Make timestamps relative to the group start so the window frame bound cannot overflow.
    origin = coalesce("_group", lit(BEGINNING_OF_TIME))
    window = through_current_row(
        Window.partitionBy(*keys, "_group").orderBy("timestamp"), lag_ms
    )
    latest = struct([last(name).over(window).alias(name) for name in fields])
    found = col("found")
    return (
        replicated.withColumn("timestamp", col("timestamp") - origin)
        .withColumn("found", latest)
        .withColumn("timestamp", origin + col("timestamp"))
        .filter(is_query)
        .withColumn("found", found.withField("timestamp", origin + found["timestamp"]))
        .withColumn("_time", query_time)
    )


def asof_lookup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tolerance_ms: int,
    slice_ms: int = QUARTER_HOUR,
) -> DataFrame:
    """Run `asof_join` on the distinct keys and times in `left`, then join the matches back."""
    queries = left.select(*keys, time_column).dropna().distinct()
    matches = asof_join(queries, right, keys, col(time_column), tolerance_ms, slice_ms)
    return left.join(
        matches.filter(col("found").isNotNull()), [*keys, time_column], "left"
    )
