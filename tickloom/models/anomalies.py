"""Anomaly scores for ticks, based on robust per-asset baseline statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    greatest,
    grouping_id,
    least,
    lit,
    nullif,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.expressions import first_matching_label
from tickloom.functions.numbers import finite_or_null
from tickloom.functions.times import HOUR, floor_to
from tickloom.operators.joins import LookupTable
from tickloom.scratch import materialize, scratch_scope

_METRICS = ("priceUsd", "volumeUsd24Hr", "supply", "marketCapUsd")
# Baseline groups, most specific first. The whole market is the final fallback.
_PEER_GROUPS = {"hour": ["id", "hour_ms"], "asset": ["id"]}
# With fewer distinct timestamps than this, an outlier would distort its own baseline.
_MIN_OBSERVATIONS = 5
_QUARTILE_ACCURACY = 200
# Lower bound on the relative spread of every metric, even a constant one such as a fixed supply.
_MIN_SPREAD = 0.005
_MAX_RELATIVE_DIFFERENCE = 2.0


def anomaly_scores(ticks: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Score each tick by how far its metrics deviate from their baselines.

    The baseline is the metric's median for the asset and hour. If that hour has too few
    observations or the tick has no timestamp, it falls back to the asset's full history, then to
    the market. Deviations are scaled by the same group's interquartile range, or the median hourly
    range if that is larger. Invalid values get the maximum deviation.

    A fifth deviation compares market capitalisation with price times supply. The score is the
    Euclidean norm of all five, and `main_cause` names the largest. Missing metrics contribute zero.
    """
    metrics = ticks.select(
        "id",
        "timestamp",
        floor_to("timestamp", HOUR).alias("hour_ms"),
        xxhash64("timestamp", *_METRICS).alias("lot"),
        *(finite_or_null(name).alias(name) for name in _METRICS),
    )
    distances = {name: _scaled_deviation(name) for name in _METRICS}
    implied_cap = finite_or_null(col("priceUsd") * col("supply"))
    distances["implied_cap"] = (
        _relative_difference(col("marketCapUsd"), implied_cap) / _MIN_SPREAD
    )
    with_distances = _with_baselines(metrics).withColumns(
        {
            f"distance_{name}": zeroifnull(distance)
            for name, distance in distances.items()
        }
    )

    distance_cols = {name: col(f"distance_{name}") for name in distances}
    score = sqrt(sum(distance * distance for distance in distance_cols.values()))
    max_distance = nullif(greatest(*distance_cols.values()), lit(0.0))
    cause = first_matching_label(
        {name: distance == max_distance for name, distance in distance_cols.items()}
    )
    return with_distances.select(
        "id",
        "timestamp",
        *_METRICS,
        score.alias("anomaly_score"),
        cause.alias("main_cause"),
        (score > threshold).alias("is_anomaly"),
    )


def _scaled_deviation(metric: str) -> Column:
    value = col(metric)
    is_invalid = value <= 0 if metric == "priceUsd" else value < 0
    deviation = _relative_difference(value, col(f"median_{metric}")) / col(
        f"spread_{metric}"
    )
    return when(is_invalid, _MAX_RELATIVE_DIFFERENCE / _MIN_SPREAD).otherwise(deviation)


def _with_baselines(metrics: DataFrame) -> DataFrame:
    """Add each metric's median and spread from the most specific group with enough observations."""
    aggregates = _baseline_aggregates()
    with scratch_scope() as save:
        baselines = materialize(
            metrics.rollup("id", "hour_ms").agg(
                grouping_id().alias("level"),
                *(v.alias(name) for name, v in aggregates.items()),
            )
        )
        is_hourly = col("level") == 0
        is_market = col("level") == 3
        market_stats, median_hourly_spreads = baselines.agg(
            struct(
                [F.max(when(is_market, col(name))).alias(name) for name in aggregates]
            ),
            struct(
                [
                    percentile_approx(
                        when(is_hourly, col(f"spread_{name}")), 0.5
                    ).alias(name)
                    for name in _METRICS
                ]
            ),
        ).first()
        for level, (group, keys) in enumerate(_PEER_GROUPS.items()):
            prefixed_cols = [col(name).alias(f"{group}_{name}") for name in aggregates]
            group_baselines = baselines.filter(col("level") == level).select(
                *keys, *prefixed_cols
            )
            metrics = LookupTable(group_baselines, keys, save=save).join(
                metrics, "lot", "left"
            )

    baseline_cols = {
        name: coalesce(
            *(f"{group}_{name}" for group in _PEER_GROUPS), lit(market_stats[name])
        )
        for name in aggregates
    }
    for name in _METRICS:
        min_spread = lit(max(median_hourly_spreads[name] or 0.0, _MIN_SPREAD))
        baseline_cols[f"spread_{name}"] = greatest(
            baseline_cols[f"spread_{name}"], min_spread
        )
    return metrics.withColumns(baseline_cols)


def _baseline_aggregates() -> dict[str, Column]:
    aggregates = {}
    for name in _METRICS:
        quartiles = percentile_approx(name, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY)
        has_enough_data = (
            least(approx_count_distinct("timestamp"), count(name)) >= _MIN_OBSERVATIONS
        )
        aggregates[f"median_{name}"] = when(has_enough_data, quartiles[1])
        aggregates[f"spread_{name}"] = when(
            has_enough_data, _relative_difference(quartiles[0], quartiles[2])
        )
    return aggregates


def _relative_difference(a: Column, b: Column) -> Column:
    """Return the symmetric relative difference, which ranges from 0 to 2 at any scale.

    Unlike a log ratio, it handles zero and negative values.
    """
    return _MAX_RELATIVE_DIFFERENCE * try_divide(F.abs(a - b), F.abs(a) + F.abs(b))
