"""Tests for analytics against hand-calculated results, covering ties, boundaries and nulls."""

from math import log

import pytest

from tests.odd_dataset import write_dataset
from tests.support import T0, assert_same_rows, random_walks, response, tick, ticks
from tickloom.analytics.comovement import closest_peers
from tickloom.functions.times import DAY, HOUR, MINUTE, QUARTER_HOUR, WINDOW
from tickloom.operators.series import window_returns
from tickloom.operators.windows import window_stats, with_event_time
from tickloom.plans.index import discover_queries

INVALID_TICKS = [tick(None, 0), tick("a", None), tick("a", 7, None), tick("a", 8, 0.0)]


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(name, archive_rows, **tables):
        write_dataset(
            tmp_path, {"crypto_assets": archive_rows + INVALID_TICKS, **tables}
        )
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def make_tick_series(asset, prices, step_ms=1):
    return [tick(asset, i * step_ms, float(price)) for i, price in enumerate(prices)]


def test_candles(ask):
    rows = [tick("a", 0, 1.0), tick("a", 0, 3.0)]
    rows += [tick("a", WINDOW - 1, 2.0), tick("a", WINDOW, 5.0)]
    assert_same_rows(
        ask("price_candles", rows),
        [
            ("a", 2, T0, 3.0, 3.0, 2.0, 2.0, 2),
            ("a", 2, T0 + WINDOW, 5.0, 5.0, 5.0, 5.0, 1),
            ("a", 15, T0, 3.0, 5.0, 2.0, 5.0, 3),
            ("a", 60, T0, 3.0, 5.0, 2.0, 5.0, 3),
        ],
    )


def test_time_weighted_price(ask):
    rows = [tick("a", 0, 10.0), tick("a", MINUTE, 20.0), tick("a", 14 * MINUTE, 50.0)]
    assert_same_rows(
        ask("time_weighted_price", [*rows, tick("b", 13 * MINUTE, 7.0)]),
        [
            ("a", T0, 240_000, 25.0),
            ("a", T0 + QUARTER_HOUR, 60_000, 50.0),
            ("b", T0, 120_000, 7.0),
        ],
    )


def test_price_grid(ask):
    grid_df = ask(
        "resample_price_grid",
        [tick("a", -1, 1.0), tick("a", 1, 2.0), tick("b", 0, 3.0)],
    )
    assert grid_df.count() == 32
    assert_same_rows(
        grid_df.filter(f"grid_ms in ({T0}, {T0 + QUARTER_HOUR})"),
        [
            ("a", T0, 1.0, 1),
            ("a", T0 + QUARTER_HOUR, 2.0, 899_999),
            ("b", T0, 3.0, 0),
            ("b", T0 + QUARTER_HOUR, 3.0, 900_000),
        ],
    )


def test_max_drawdown(ask):
    rows = (
        make_tick_series("a", [8, 8, 4, 8, 16, 8])
        + make_tick_series("up", [1, 1, 2])
        + make_tick_series("down", [4, 1, 3])
    )
    assert_same_rows(
        ask("max_drawdown", rows),
        [
            ("a", T0, 8.0, T0 + 2, 4.0, 0.5, T0 + 3),
            ("up", T0, 1.0, T0, 1.0, 0.0, None),
            ("down", T0, 4.0, T0 + 1, 1.0, 0.75, None),
        ],
    )


def test_value_at_risk(ask):
    returns = {
        name: [-0.3, -0.1] + [0.2] * n
        for name, n in [("few", 17), ("a", 18), ("b", 19)]
    }
    assert_same_rows(
        ask("value_at_risk", random_walks(returns)),
        [("a", 20, 1, 0.3, 0.3), ("b", 21, 2, 0.1, 0.2)],
    )


def test_top_movers(ask):
    rows = [row for asset in "Zabcdefghi" for row in make_tick_series(asset, [1, 2])]
    rows += make_tick_series("best", [1, 3]) + make_tick_series("flat", [1, 9, 1])
    rows += make_tick_series("next", [1, 9], QUARTER_HOUR)
    rows += make_tick_series("x", [2, 1]) + make_tick_series("y", [4, 1])
    assert_same_rows(
        ask("top_movers", rows).select("side", "place", "id", "ratio"),
        [("gainer", 1, "best", 3.0), ("loser", 1, "y", 0.25), ("loser", 2, "x", 0.5)]
        + [
            ("gainer", rank, asset, 2.0)
            for rank, asset in enumerate("Zabcdefgh", start=2)
        ],
    )


def test_market_cap_dominance(ask):
    market_caps = [
        ("a", 0, 99),
        ("a", 1, 5),
        ("a", 1, 25),
        ("B", 0, 25),
        ("c", HOUR - 1, 50),
    ]
    market_caps += [("c", HOUR, 7), ("d", 0, 0)]
    rows = [
        tick(asset, offset, None, marketCapUsd=float(cap))
        for asset, offset, cap in market_caps
    ]
    assert_same_rows(
        ask("market_cap_dominance", rows),
        [
            (T0, "c", 50.0, 1, 0.5, 0.5),
            (T0, "B", 25.0, 2, 0.25, 0.75),
            (T0, "a", 25.0, 3, 0.25, 1.0),
            (T0 + HOUR, "c", 7.0, 1, 1.0, 1.0),
        ],
    )


def test_cap_weighted_index(ask):
    closes = [
        ("a", 0, 1, 5),
        ("a", 0, 1, 10),
        ("b", 0, 2, 5),
        ("a", 1, 2, 999),
        ("b", 1, 2, 5),
    ]
    closes += [("new", 1, 50, 50), ("a", 3, 8, 1), ("a", 4, 4, 1)]
    rows = [
        tick(asset, i * WINDOW, float(price), supply=float(supply))
        for asset, i, price, supply in closes
    ]
    assert_same_rows(
        ask("cap_weighted_index", rows),
        [(T0 + WINDOW, 2, 1.5, 1500.0), (T0 + 4 * WINDOW, 1, 0.5, 750.0)],
    )


def test_asset_beta(ask):
    benchmark_returns = [0.1, -0.1] * 10
    returns = {
        "big": benchmark_returns,
        "against": [-0.2, 0.2] * 10,
        "half": [0.2, 0, 0, -0.2] * 5,
    }
    rows = random_walks(returns | {"flat": [0] * 20, "short": benchmark_returns[:19]})
    rows += [tick(asset, 0, marketCapUsd=9.0) for asset in ("big", "flat")]
    assert_same_rows(
        ask("asset_beta", rows),
        [
            ("big", "big", 20, 1.0, 1.0),
            ("against", "big", 20, -2.0, 1.0),
            ("half", "big", 20, 1.0, 0.5),
            ("flat", "big", 20, 0.0, None),
        ],
    )


def test_price_outliers(ask):
    rows = make_tick_series("a", [87, 98, 99, 100, 101, 102, 112]) + make_tick_series(
        "few", [1, 1, 1, 9]
    )
    rows += make_tick_series("calm", [100, 100, 100, 101, 102])
    assert_same_rows(
        ask("price_outliers", rows),
        [("a", T0, 87.0, 100.0, 2.0), ("calm", T0 + 4, 102.0, 100.0, 0.0)],
    )


def test_rolling_tick_stats(ask):
    prices = [
        (-1, 8.0),
        (0, 1.0),
        (0, 2.0),
        (QUARTER_HOUR - 1, 5.0),
        (QUARTER_HOUR, 2.0),
    ]
    rows = [tick("a", *point) for point in prices] + [
        tick("a", HOUR, 3.0),
        tick("", 0, 7.0),
    ]
    assert_same_rows(
        ask("rolling_tick_stats", [*rows, *rows, tick("a", 0, float("inf"))]),
        [
            ("", T0, 7.0, 1, 7.0, 7.0, 7.0),
            ("a", T0 - 1, 8.0, 1, 8.0, 8.0, 8.0),
            ("a", T0, 2.0, 2, 5.0, 2.0, 8.0),
            ("a", T0 + QUARTER_HOUR - 1, 5.0, 3, 5.0, 2.0, 8.0),
            ("a", T0 + QUARTER_HOUR, 2.0, 3, 3.0, 2.0, 5.0),
            ("a", T0 + HOUR, 3.0, 1, 3.0, 3.0, 3.0),
        ],
    )


def test_change_24h_check(ask):
    reported = {-1: 0.0, 0: 51.0, 1: None, 5 * MINUTE: 48.5, 5 * MINUTE + 1: 0.0}
    rows = [
        tick("a", DAY + offset, 3.0, changePercent24Hr=pct)
        for offset, pct in reported.items()
    ]
    assert_same_rows(
        ask("change_24h_check", [tick("a", 0, 2.0), *rows]),
        [
            ("a", T0 + DAY, T0, 50.0, 51.0, False),
            ("a", T0 + DAY + 1, T0, 50.0, None, None),
            ("a", T0 + DAY + 5 * MINUTE, T0, 50.0, 48.5, True),
        ],
    )


def test_change_24h_check_with_duplicates_and_baseline_in_previous_quarter_hour(ask):
    rows = [
        *(tick(asset, -1, price) for asset in ("a", "", None) for price in (1.0, 2.0)),
        *(tick(asset, DAY, 4.0) for asset in ("a", "", None)),
        tick("a", DAY, 3.0, changePercent24Hr=100.5),
        tick("a", DAY, None, changePercent24Hr=900.0),
        tick("a", 2 * DAY, 1.0, changePercent24Hr=float("nan")),
    ]
    assert_same_rows(
        ask("change_24h_check", rows * 2),
        [
            ("", T0 + DAY, T0 - 1, 100.0, None, None),
            ("a", T0 + DAY, T0 - 1, 100.0, 100.5, False),
            ("a", T0 + 2 * DAY, T0 + DAY, -75.0, None, None),
        ],
    )


def test_spot_feed_spread(ask):
    def make_quote(response_id, offset, base="S", currency="USD"):
        body = {"data": {"amount": "6", "base": base, "currency": currency}}
        return response(response_id, body, status=404, fetched_ms=T0 + offset)

    market_caps = {"a": None, "b": 5.0, "c": 5.0}
    rows = [
        tick(asset, 0, 4.0, symbol="S", marketCapUsd=cap)
        for asset, cap in market_caps.items()
    ]
    quotes = [
        make_quote(1, -1),
        make_quote(2, 0),
        make_quote(3, WINDOW),
        make_quote(4, WINDOW + 1),
        make_quote(5, 0, "s"),
    ]
    assert_same_rows(
        ask(
            "spot_feed_spread",
            rows,
            spot_responses=[*quotes, make_quote(6, 0, currency="EUR")],
        ),
        [
            (1, "S", 6.0, "b", None, None, None),
            (2, "S", 6.0, "b", T0, 4.0, 1.5),
            (3, "S", 6.0, "b", T0, 4.0, 1.5),
            (4, "S", 6.0, "b", None, None, None),
            (5, "s", 6.0, None, None, None, None),
        ],
    )


def test_log_return_is_correct_when_price_ratio_exceeds_double_range(spark):
    returns_df = window_returns(
        ticks(spark, make_tick_series("a", [1e-300, 1e300, 1e-300], WINDOW))
    )
    assert_same_rows(
        returns_df.select("log_return"), [(600 * log(10),), (-600 * log(10),)]
    )


def test_correlation_is_numerically_stable_for_near_constant_returns(spark):
    noise = [1e-8, -1e-8] * 10
    rows = random_walks(
        {"steady": [0.5 + delta for delta in noise], "other": [0.1, -0.1] * 10}
    )
    peers_df = closest_peers(ticks(spark, rows)).select("id", "peer_id", "correlation")
    assert_same_rows(peers_df, [("steady", "other", 1.0), ("other", "steady", 1.0)])


def test_window_bounds_are_clamped_to_long_range(spark):
    df = ticks(spark, [{"timestamp": -(2**63) + 1}, {"timestamp": 2**63 - 2}])
    assert_same_rows(
        window_stats(with_event_time(df)).select("start_ms", "end_ms"),
        [
            (-(2**63), -9_223_372_036_854_720_000),
            (9_223_372_036_854_720_000, 2**63 - 1),
        ],
    )
