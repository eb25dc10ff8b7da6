"""Tests comparing Arrow-batched price analytics and approximations with brute-force results."""

import json
import math
import statistics
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    query_duckdb_pandas,
    query_duckdb_rows,
    random_walks,
    tick,
    ticks,
)
from tickloom.analytics.comovement import closest_peers, correlated_groups
from tickloom.analytics.prices import compute_sigma_clipped_stats, compute_rolling_stats
from tickloom.analytics.sketches import estimate_distinct_counts
from tickloom.functions.times import DAY, HOUR, WINDOW
from tickloom.plans.dataset import archived_ticks
from tickloom.plans.index import discover_queries, load_equivalent_sql
from tickloom.schemas import TICK_FIELDS

QUERIES = discover_queries()


def assert_near_rank(estimate, values, quantile, rank_error):
    sorted_values, count = sorted(values), len(values)
    min_rank = max(math.floor((quantile - rank_error) * count), 1)
    assert (
        estimate
        in sorted_values[min_rank - 1 : math.ceil((quantile + rank_error) * count)]
    )


def clip(prices):
    clip_rounds = 0
    while True:
        mean = statistics.fmean(prices)
        threshold = max(3 * statistics.pstdev(prices), 0.001 * mean)
        inliers = [price for price in prices if abs(price - mean) <= threshold]
        if inliers == prices:
            return len(inliers), clip_rounds, mean, max(inliers)
        prices, clip_rounds = inliers, clip_rounds + 1


@pytest.mark.parametrize("name", ["exponential_averages", "relative_strength_index"])
def test_recurrences_carry_state_across_batches(spark, odd_dir, tiny_batches, name):
    result = QUERIES[name](spark, odd_dir)
    assert_same_rows(
        result, query_duckdb_rows(odd_dir, load_equivalent_sql()[name], result.columns)
    )


@pytest.mark.parametrize(
    "name, analysis",
    [("correlated_peers", closest_peers), ("co_movement_groups", correlated_groups)],
)
def test_correlations_do_not_depend_on_tiling(
    spark, data_dir, tiny_batches, name, analysis
):
    result = analysis(archived_ticks(spark, data_dir), tile_size=4, block_returns=300)
    assert_same_rows(
        result, query_duckdb_rows(data_dir, load_equivalent_sql()[name], result.columns)
    )


@pytest.mark.parametrize(
    "tiling", [{}, {"tile_size": 3}, {"tile_size": 3, "block_returns": 1}]
)
def test_correlated_groups_are_connected_components(spark, tiling):
    noise = np.random.default_rng(0).normal(0, 0.001, (25, 400))
    chain_returns = {f"c{i:02}": noise[i : i + 6].sum(axis=0) for i in range(15)}
    returns = chain_returns | {"loner": noise[24]}
    groups_df = correlated_groups(
        ticks(spark, random_walks(returns, -200 * WINDOW)), 0.75, **tiling
    )
    degrees = (pd.DataFrame(returns).corr() >= 0.75).sum() - 1
    expected = [(asset, "c00", 15, int(degrees[asset])) for asset in chain_returns]
    assert degrees.max() <= 4
    assert_same_rows(groups_df, [*expected, ("loner", "loner", 1, 0)])


def test_clipped_averages(spark, data_dir):
    points = query_duckdb_pandas(data_dir, "SELECT * FROM points")
    hourly_prices = points.groupby(["id", points.timestamp // HOUR * HOUR]).price.agg(
        list
    )
    expected = [
        (*key, len(prices), *clip(prices)) for key, prices in hourly_prices.items()
    ]
    assert_same_rows(QUERIES["clipped_average_price"](spark, data_dir), expected)


def test_sigma_clipping_iterates_until_convergence(spark):
    prices = [1.0] * 50 + [100.0**power for power in range(1, 41)]
    ticks_df = ticks(
        spark, [tick("a", offset, price) for offset, price in enumerate(prices)]
    )
    assert compute_sigma_clipped_stats(ticks_df).first()[2:] == (90, 50, 40, 1.0, 1.0)


def test_price_compression_respects_tolerance_bounds(spark, data_dir, tiny_batches):
    retained = [
        tuple(row)
        for row in QUERIES["compress_price_series"](spark, data_dir).collect()
    ]
    points = query_duckdb_pandas(data_dir, "SELECT * FROM points").sort_values(
        ["id", "timestamp"]
    )
    unmatched = set(retained)
    assert len(unmatched) == len(retained)
    for _, hour_points in points.groupby(["id", points.timestamp // HOUR]):
        first, *rest = hour_points.itertuples(index=False)
        unmatched.remove(first)
        last_retained_price = first.price
        for point in rest:
            if point in unmatched:
                assert (
                    abs(point.price - last_retained_price)
                    > 0.0025 * last_retained_price
                )
                unmatched.remove(point)
                last_retained_price = point.price
            assert abs(point.price - last_retained_price) <= 0.005 * last_retained_price
    assert not unmatched


def test_rolling_stats_scale_linearly_on_high_frequency_ticks(spark):
    """A sliding window frame would need about 10¹¹ operations on this input."""
    dense_df = spark.range(400_000).selectExpr(
        "'a' AS id", "id * 3 AS timestamp", "id + 1D AS priceUsd"
    )
    last_row = compute_rolling_stats(dense_df).where("price = 400000").first()
    assert last_row[3:] == (300_001, 250_000.0, 100_000.0, 400_000.0)


def test_price_quantiles(spark, data_dir):
    priced = query_duckdb_pandas(data_dir, "SELECT * FROM priced")
    daily_prices = (
        priced.groupby(["id", priced.timestamp // DAY * DAY])
        .priceUsd.agg(list)
        .to_dict()
    )
    for row in QUERIES["approx_price_quantiles"](spark, data_dir).collect():
        prices = daily_prices.pop((row.id, row.day_ms))
        assert row.price_count == len(prices)
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_near_rank(estimate, prices, quantile, 0.01)
    assert not daily_prices


def test_delivery_delays(spark, data_dir):
    messages = query_duckdb_pandas(
        data_dir, 'SELECT arrived_ms, "timestamp" FROM timed_messages'
    )
    delay_ms = messages.arrived_ms - messages.timestamp
    delays_by_window = (
        delay_ms.groupby(messages.arrived_ms // WINDOW * WINDOW).agg(list).to_dict()
    )
    for row in QUERIES["approx_delivery_delay"](spark, data_dir).collect():
        delays = delays_by_window.pop(row.start_ms)
        assert (row.message_count, row.max_delay_ms) == (len(delays), max(delays))
        for estimate, quantile in (
            (row.p50_ms, 0.5),
            (row.p90_ms, 0.9),
            (row.p99_ms, 0.99),
        ):
            assert_near_rank(estimate, delays, quantile, 0.005)
    assert not delays_by_window


def test_distinct_counts(spark, data_dir):
    keys = query_duckdb_pandas(
        data_dir, 'SELECT id, "timestamp" FROM crypto_assets'
    ).dropna()
    keys_by_period = {("all", None): keys}
    for grain, period_ms in (("hour", HOUR), ("day", DAY)):
        for start, rows in keys.groupby(keys.timestamp // period_ms * period_ms):
            keys_by_period[grain, start] = rows
    for row in QUERIES["approx_distinct_counts"](spark, data_dir).collect():
        rows = keys_by_period.pop((row.grain, row.start_ms))
        assert row.row_count == len(rows)
        assert row.asset_estimate == pytest.approx(rows.id.nunique(), rel=0.05, abs=2)
        assert row.tick_estimate == pytest.approx(
            len(rows.drop_duplicates()), rel=0.05, abs=2
        )
    assert not keys_by_period


def test_distinct_counts_when_cardinality_far_exceeds_sketch_size(spark):
    df = spark.range(600_000).selectExpr(
        "id * 20 AS timestamp", "string(id % 100000) AS id"
    )
    overall = estimate_distinct_counts(df).where("grain = 'all'").first()
    assert overall[3:] == pytest.approx((100_000, 600_000), rel=0.05)


def test_replayed_messages_decode_to_archive_rows(spark, data_dir):
    def finite_or_none(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    archive_rows = (
        archived_ticks(spark, data_dir).dropna(subset=["id", "timestamp"]).collect()
    )
    decoded = []
    for row in QUERIES["replay_archive_to_topics"](spark, data_dir).collect():
        payload = json.loads(row.payload)
        projected = [
            payload[key] for key in ("id", "timestamp", "name", "priceUsd", "maxSupply")
        ]
        assert row[:6] == (*projected, 13)
        decoded.append([payload[name] for name in TICK_FIELDS])
    assert Counter(map(tuple, decoded)) == Counter(
        tuple(map(finite_or_none, row)) for row in archive_rows
    )
