"""Approximate aggregations using mergeable sketches whose size is independent of tick count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tickloom.functions.times import DAY, HOUR, floor_to
from tickloom.operators.series import has_tick_key, filter_priced_ticks
from tickloom.operators.summaries import explode_time_grains

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_daily_price_quantiles(ticks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate daily p05, p50 and p95 prices per asset, with rank error at most `1 / accuracy`."""
    quantiles = percentile_approx("priceUsd", list(_QUANTILES.values()), accuracy)
    return (
        filter_priced_ticks(ticks)
        .groupBy("id", floor_to("timestamp", DAY).alias("day_ms"))
        .agg(
            count("*").alias("price_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def estimate_distinct_counts(ticks: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct asset and tick counts per hour, per day and overall.

    HyperLogLog sketches are built per hour and merged for the coarser grains. The default
    precision has a standard error of 0.8%.
    """
    key_hashes = {
        "asset_estimate": xxhash64("id"),
        "tick_estimate": xxhash64("id", "timestamp"),
    }
    hourly_sketches = (
        ticks.filter(has_tick_key())
        .groupBy(floor_to("timestamp", HOUR).alias("hour_ms"))
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(key_hash, precision_bits).alias(name)
                for name, key_hash in key_hashes.items()
            ),
        )
    )
    return (
        hourly_sketches.select("*", explode_time_grains())
        .groupBy("grain", "start_ms")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in key_hashes
            ),
        )
    )
