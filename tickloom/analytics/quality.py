"""Archive data quality checks: profiling, rule violations, gaps, constant prices and outliers."""

from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lag,
    length,
    lit,
    median,
    struct,
    try_subtract,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from tickloom.functions.expressions import (
    first_matching_label,
    create_null_row_df,
    with_column_evaluated_once,
)
from tickloom.functions.numbers import (
    finite_or_null,
    is_digits,
    is_positive,
    positive_or_null,
)
from tickloom.functions.times import (
    DAY,
    EARLIEST_PLAUSIBLE_MS,
    MINUTE,
    POLL_INTERVAL,
    QUARTER_HOUR,
    WINDOW,
    floor_to,
)
from tickloom.operators.joins import Lookback, asof_join
from tickloom.operators.sequences import collapse_runs, time_slice
from tickloom.operators.series import has_tick_key, price_points
from tickloom.schemas import STRING

_OUTLIER_MIN_POINTS = 5
_OUTLIER_DEVIATIONS = 6
_OUTLIER_MIN_SHARE = 0.01
_CAP_TOLERANCE = 0.01


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null count, exact distinct count and range per string or numeric column in one scan.

    The range covers lengths for string columns and finite values for numeric columns.
    """
    slot_types = {
        f"as_{field.dataType.typeName()}": field.dataType for field in df.schema
    }

    def build_cell_struct(position: int, field: StructField) -> Column:
        """Put a value in the struct field for its type, so all columns can be unpivoted together."""
        slots = {
            slot: lit(None).cast(data_type) for slot, data_type in slot_types.items()
        }
        slots[f"as_{field.dataType.typeName()}"] = col(field.name)
        aliased = [value.alias(slot) for slot, value in slots.items()]
        return struct(lit(position).alias("position"), *aliased)

    unpivot_expr = inline(array(list(starmap(build_cell_struct, enumerate(df.schema)))))
    # A zero-weight, all-null row ensures every column is reported even if the input is empty.
    placeholders = create_null_row_df(df.sparkSession, df.schema).select(
        unpivot_expr, lit(0)
    )
    unpivoted = df.select(unpivot_expr, lit(1).alias("weight")).union(placeholders)
    value_counts = unpivoted.groupBy("position", *slot_types).agg(
        F.sum("weight").alias("weight")
    )
    is_present = array_contains(
        array([col(slot).isNotNull() for slot in slot_types]), True
    )
    range_value = coalesce(
        *(
            (
                length(slot)
                if data_type == STRING
                else finite_or_null(col(slot).cast("double"))
            )
            for slot, data_type in slot_types.items()
        )
    ).cast("double")
    return value_counts.groupBy(
        lit(df.columns)[col("position")].alias("column_name")
    ).agg(
        F.sum("weight").alias("row_count"),
        F.sum(when(~is_present, col("weight"))).alias("null_count"),
        count_if(is_present).alias("distinct_count"),
        F.min(range_value).alias("min_value"),
        F.max(range_value).alias("max_value"),
    )


def market_rules(as_of_ms: int) -> dict[str, Column]:
    """Map each rule name to the condition under which a tick violates it."""
    expected_cap = positive_or_null("priceUsd") * positive_or_null("supply")
    cap_error = F.abs(finite_or_null("marketCapUsd") - expected_cap)
    return {
        "no_time": col("timestamp").isNull(),
        "odd_time": ~col("timestamp").between(EARLIEST_PLAUSIBLE_MS, as_of_ms),
        "bad_price": ~is_positive("priceUsd").eqNullSafe(True),
        "negative_volume": finite_or_null("volumeUsd24Hr") < 0,
        "over_supply": finite_or_null("supply") > finite_or_null("maxSupply"),
        "cap_mismatch": cap_error > _CAP_TOLERANCE * expected_cap,
        "bad_rank": ~is_digits(col("asset_rank")),
    }


def count_rule_violations(ticks: DataFrame, as_of_ms: int) -> DataFrame:
    """Count the ticks and the violations of each rule per asset."""
    violation_counts = [
        count_if(violated).alias(name)
        for name, violated in market_rules(as_of_ms).items()
    ]
    return ticks.groupBy("id").agg(count("*").alias("tick_count"), *violation_counts)


def find_rule_violations(ticks: DataFrame, as_of_ms: int) -> DataFrame:
    """Return ticks that violate any rule, with the rule names comma-separated in `broken_rules`."""
    rule_names = [
        when(violated, name) for name, violated in market_rules(as_of_ms).items()
    ]
    checked = with_column_evaluated_once(
        ticks, "broken_rules", concat_ws(",", *rule_names)
    )
    return checked.filter(col("broken_rules") != "")


def check_freshness(
    watchlist: DataFrame, ticks: DataFrame, as_of_ms: int, stale_after_ms: int = WINDOW
) -> DataFrame:
    """Classify each watched or archived asset as `fresh`, `stale`, `missing` or `unwatched`."""
    launches = watchlist.groupBy("asset").agg(
        count_distinct("launch_id").alias("launch_count")
    )
    latest = (
        ticks.filter(has_tick_key() & (col("timestamp") <= as_of_ms))
        .groupBy(col("id").alias("asset"))
        .agg(F.max("timestamp").alias("last_tick_ms"))
    )
    age = as_of_ms - col("last_tick_ms")
    states = {
        "unwatched": col("launch_count").isNull(),
        "missing": age.isNull(),
        "stale": age > stale_after_ms,
        "fresh": lit(True),
    }
    return launches.join(latest, "asset", "full").select(
        "asset",
        zeroifnull("launch_count").alias("launch_count"),
        "last_tick_ms",
        age.alias("age_ms"),
        first_matching_label(states).alias("state"),
    )


def find_gaps(ticks: DataFrame, longer_than_ms: int = WINDOW) -> DataFrame:
    """Find the gaps between an asset's consecutive ticks that exceed `longer_than_ms`.

    Such a gap cannot fit inside a period of that length, so each period is first aggregated to
    its earliest and latest timestamp, and only those are sorted.
    """
    periods = (
        ticks.filter(has_tick_key())
        .groupBy("id", floor_to("timestamp", longer_than_ms))
        .agg(F.min("timestamp").alias("first_ms"), F.max("timestamp").alias("last_ms"))
    )
    previous_ms = lag("last_ms").over(Window.partitionBy("id").orderBy("first_ms"))
    gap_ms = try_subtract("gap_end_ms", "gap_start_ms")
    return (
        periods.select(
            "id", previous_ms.alias("gap_start_ms"), col("first_ms").alias("gap_end_ms")
        )
        .filter(gap_ms > longer_than_ms)
        .withColumn("gap_ms", gap_ms)
        .withColumn(
            "missed_polls", call_function("div", gap_ms - 1, lit(POLL_INTERVAL))
        )
    )


def find_constant_price_runs(
    ticks: DataFrame, min_points: int = 3, min_length_ms: int = WINDOW
) -> DataFrame:
    """Find runs of consecutive points in which the feed returned exactly the same price."""
    row_count = col("row_count")
    is_long_run = (try_subtract("end_ms", "start_ms") >= min_length_ms) & (
        row_count >= min_points
    )
    runs = collapse_runs(
        price_points(ticks),
        ["id"],
        time_slice("timestamp"),
        "timestamp",
        ["price"],
        keep=is_long_run,
    )
    return runs.select(
        "id", "start_ms", "end_ms", "price", row_count.alias("point_count")
    )


def find_price_outliers(ticks: DataFrame) -> DataFrame:
    """Find price outliers relative to the exact median of each asset's 15-minute window.

    An outlier deviates by more than six median absolute deviations and more than 1% of the median.
    """
    window = Window.partitionBy("id", "start_ms")
    abs_deviation = F.abs(col("price") - col("median_price"))
    threshold = greatest(
        _OUTLIER_DEVIATIONS * col("median_deviation"),
        _OUTLIER_MIN_SHARE * col("median_price"),
    )
    return (
        price_points(ticks)
        .withColumn("start_ms", floor_to("timestamp", QUARTER_HOUR))
        .withColumn("size", count("*").over(window))
        .withColumn("median_price", median("price").over(window))
        .filter(col("size") >= _OUTLIER_MIN_POINTS)
        .withColumn("median_deviation", median(abs_deviation).over(window))
        .filter(abs_deviation > threshold)
        .select("id", "timestamp", "price", "median_price", "median_deviation")
    )


def check_daily_change(
    ticks: DataFrame, tolerance_ms: int = 5 * MINUTE, tolerance_pct_points: float = 1.0
) -> DataFrame:
    """Compare the feed's 24-hour change with one computed from the archived price a day earlier."""
    reported = F.max(finite_or_null("changePercent24Hr")).alias("reported_percent")
    points = price_points(ticks, reported)
    with_baseline = asof_join(
        points, points, ["id"], Lookback(DAY), tolerance_ms, omit=["reported_percent"]
    )
    computed = 100 * (col("price") / col("found.price") - 1)
    return with_baseline.filter(col("found").isNotNull()).select(
        "id",
        "timestamp",
        col("found.timestamp").alias("base_ms"),
        computed.alias("computed_percent"),
        "reported_percent",
        (F.abs(computed - col("reported_percent")) > tolerance_pct_points).alias(
            "disagrees"
        ),
    )
