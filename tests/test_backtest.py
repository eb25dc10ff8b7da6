"""Tests for the crossover backtest against hand-computed trades.

With one- and two-period moving averages, the signal follows the direction of the last price move.
"""

import pytest

from tests.support import T0, assert_same_rows, physical_plan, tick, ticks
from tickloom.analytics.backtest import backtest_crossovers
from tickloom.functions.times import WINDOW


def start(window):
    return None if window is None else T0 + window * WINDOW


@pytest.mark.parametrize(
    "closes, expected",
    [
        pytest.param([1, 2, 3, 2, 1], [], id="the first side is no signal"),
        pytest.param([2, 1, 2], [], id="a purchase without a next close lapses"),
        pytest.param(
            [2, 1, 2, 4, 2], [(3, 4.0, None, 2.0, 0.25, 0.25)], id="so does a sale"
        ),
        pytest.param(
            [2, 1, 2, None, 4], [(4, 4.0, None, 4.0, 0.5, 0.5)], id="a late fill"
        ),
        pytest.param(
            [2, 1, 2, 4, 4, 40, 32, 24, 25, 30, 120],
            [(3, 4.0, 7, 24.0, 3.0, 3.0), (9, 30.0, None, 120.0, 2.0, 6.0)],
            id="a level close changes no side, and equity compounds",
        ),
    ],
)
def test_crossovers_produce_expected_trades(spark, closes, expected):
    rows = [
        tick("a", n * WINDOW, float(price)) for n, price in enumerate(closes) if price
    ]
    trades_df = backtest_crossovers(ticks(spark, rows * 2), short=1, long=2, fee=0.5)
    expected_rows = [
        ("a", start(entry_window), entry_price, start(exit_window), *rest)
        for entry_window, entry_price, exit_window, *rest in expected
    ]
    assert_same_rows(trades_df, expected_rows)


def test_window_functions_share_single_shuffle(spark):
    plan = physical_plan(
        backtest_crossovers(ticks(spark, [tick("a", 0), tick("b", 0)]))
    )
    assert plan.count(") Exchange") == 2
