"""Archive maintenance transformations: deduplication, missing-tick detection, legacy migration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, lead, pmod, trim

from tickloom.functions.expressions import first_matching_label
from tickloom.functions.numbers import parse_digits
from tickloom.functions.times import DAY, Span, utc_day
from tickloom.operators.sequences import time_slice
from tickloom.operators.series import has_tick_key
from tickloom.schemas import LEGACY_COLUMN_MAPPING, TICK_FIELDS, TICK_KEY

# Number of hash buckets per time slice. Each bucket is deduplicated independently.
_PARTS_PER_SLICE = 32


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order`, with all its columns.

    Spark also applies the limit map-side, so each key shuffles one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks by asset and timestamp, adding counts of `copies` and distinct `versions`.

    Keeps the row with the highest price, breaking ties by the highest remaining columns in schema
    order. Takes one shuffle and one sort, and leaves the rows clustered by time for writing.
    """
    tiebreak_cols = [
        name for name in TICK_FIELDS if name not in (*TICK_KEY, "priceUsd")
    ]
    partition_cols = {
        "slice": time_slice("timestamp"),
        "part": pmod(F.hash(*TICK_KEY), _PARTS_PER_SLICE),
    }
    window = Window.partitionBy(*partition_cols, *TICK_KEY).orderBy(
        "priceUsd", *tiebreak_cols
    )
    counts = {
        "copies": F.row_number().over(window),
        "versions": dense_rank().over(window),
    }
    return (
        ticks.filter(has_tick_key())
        .withColumns(partition_cols)
        .repartition(*partition_cols)
        .withColumns({**counts, "is_winner": lead("timestamp").over(window).isNull()})
        .filter("is_winner")
        .select(*TICK_FIELDS, *(col(name).cast("long") for name in counts))
    )


def covering_time_spans(rows: DataFrame, time_col: str = "timestamp") -> list[Span]:
    """Return spans for scan pruning that cover every timestamp in `rows` and no other days.

    Each run of consecutive days gets its own span, so an outlier does not pull in the years between.
    Timestamps below and above the supported date range count as one day each, bounding the span count.
    """
    daily_bounds = rows.groupBy(utc_day(time_col), col(time_col) < 0).agg(
        F.min(time_col), F.max(time_col)
    )
    spans: list[Span] = []
    for day_span in sorted(
        Span(*row[2:]) for row in daily_bounds.collect() if row[2] is not None
    ):
        is_adjacent = spans and day_span.first_ms // DAY - spans[-1].last_ms // DAY <= 1
        spans.append(
            Span(spans.pop().first_ms, day_span.last_ms) if is_adjacent else day_span
        )
    return spans


def find_unarchived_ticks(ticks: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the ticks whose key (asset and timestamp) is missing from the archive."""
    return ticks.join(archive.select(*TICK_KEY).distinct(), list(TICK_KEY), "left_anti")


def validate_legacy_rows(legacy: DataFrame) -> DataFrame:
    """Add the `reason` why a legacy row cannot be migrated, or null if it is valid."""
    errors = {
        "no_id": col("asset_id").isNull(),
        "bad_timestamp": _parse_legacy_timestamp().isNull(),
    }
    return legacy.withColumn("reason", first_matching_label(errors))


def convert_legacy_rows(legacy: DataFrame) -> DataFrame:
    """Convert legacy rows to the archive schema."""
    columns = {
        name: col(legacy_name) for name, legacy_name in LEGACY_COLUMN_MAPPING.items()
    }
    columns["timestamp"] = _parse_legacy_timestamp()
    return legacy.select([expr.alias(name) for name, expr in columns.items()])


def _parse_legacy_timestamp() -> Column:
    return parse_digits(trim("timestamp"), max_digits=18)
