"""Tests for reports and window statistics against manually verified results."""

from datetime import date

import pytest

from tests.support import T0, assert_same_rows, tick, ticks
from tickloom.functions.times import (
    DAY,
    LOOKBACK,
    MINUTE,
    WINDOW,
    Span,
    now_ms,
    utc_day_span,
)
from tickloom.jobs.reports import (
    backfill_windows,
    write_report_history,
    write_trailing_report,
)
from tickloom.operators.summaries import (
    asset_summary,
    lookback_bounds,
    report_history,
    trailing_filter,
)
from tickloom.operators.windows import window_stats, with_event_time
from tickloom.sources.stores import ExternalTickSource

NEW_YEAR = date(2024, 1, 1)


@pytest.fixture(scope="module")
def archive(spark):
    rows = [
        ("a", 0, 10, 100),
        ("a", 119_999, 20, 200),
        ("a", 120_000, 30, None),
        ("a", 900_001, 99, 1),
        ("a", None, 50, 1),
        ("b", 60_000, 1, 5),
        ("b", 900_000, None, 7),
        (None, 900_000, None, None),
    ]
    return ticks(spark, [tick(*row[:3], volumeUsd24Hr=row[3]) for row in rows])


def test_report_includes_both_bounds_and_overwrites_previous_report(archive, store):
    report_df = write_trailing_report(ExternalTickSource(archive), store, T0 + LOOKBACK)
    assert_same_rows(
        report_df, [("a", 20.0, 30.0, 300.0), ("b", 1.0, 1.0, 12.0), (None,) * 4]
    )
    assert (
        write_trailing_report(ExternalTickSource(archive), store, T0 + DAY).collect()
        == []
    )


def test_lookback_ends_at_current_time_by_default():
    before_ms = now_ms()
    start_ms, end_ms = lookback_bounds()
    assert before_ms <= end_ms <= now_ms() and end_ms - start_ms == LOOKBACK


def test_window_end_is_exclusive(archive):
    expected = [
        ("a", 0, 15.0, 300.0, 20.0, 2),
        ("a", 120_000, 30.0, None, 30.0, 1),
        ("a", 840_000, 99.0, 1.0, 99.0, 1),
        ("b", 0, 1.0, 5.0, 1.0, 1),
        ("b", 840_000, None, 7.0, None, 1),
        (None, 840_000, None, None, None, 1),
    ]
    assert_same_rows(
        window_stats(with_event_time(archive), by=["id"]),
        [
            (asset, T0 + start, T0 + start + WINDOW, *rest)
            for asset, start, *rest in expected
        ],
    )


def test_timestamps_in_seconds(spark):
    df = ticks(spark, [{"timestamp": T0 // 1000 + second} for second in (0, 119, 120)])
    windows_df = window_stats(with_event_time(df, unit="s")).select(
        "start_ms", "tick_count"
    )
    assert_same_rows(windows_df, [(T0, 2), (T0 + WINDOW, 1)])


@pytest.mark.parametrize(
    "step_ms, lookback_ms", [(5 * MINUTE, LOOKBACK), (4 * MINUTE, WINDOW)]
)
def test_history_matches_point_in_time_reports(archive, step_ms, lookback_ms):
    expected = [
        (as_of_ms, *row)
        for as_of_ms in range(T0, T0 + 35 * MINUTE, step_ms)
        for row in asset_summary(
            trailing_filter(archive, as_of_ms, lookback_ms)
        ).collect()
    ]
    assert_same_rows(report_history(archive, step_ms, lookback_ms), expected)


def test_backfill_overwrites_only_requested_days(spark, store):
    original = ExternalTickSource(
        ticks(spark, [tick("a", day * DAY) for day in range(-1, 3)])
    )
    backfill_windows(original, store)
    corrected = ExternalTickSource(
        ticks(spark, [tick("a", day * DAY, 2.0) for day in (-1, 0, 2)])
    )
    windows_df = backfill_windows(
        corrected, store, utc_day_span(NEW_YEAR, date(2024, 1, 2))
    )
    expected = [(T0 - DAY, 1.0), (T0, 2.0), (T0 + 2 * DAY, 1.0)]
    assert_same_rows(windows_df.select("start_ms", "max_price_USD"), expected)


def test_backfill_rejects_partial_day(archive, store):
    with pytest.raises(ValueError, match="whole periods"):
        backfill_windows(ExternalTickSource(archive), store, Span(T0, T0 + MINUTE))


def test_single_day_history_lookback_crosses_midnight(spark, store):
    write_report_history(
        ExternalTickSource(ticks(spark, [tick("a", -6 * MINUTE)])), store
    )
    corrected = ExternalTickSource(ticks(spark, [tick("a", -6 * MINUTE, 2.0)]))
    history_df = write_report_history(
        corrected, store, utc_day_span(NEW_YEAR, NEW_YEAR)
    )
    expected = [(T0 - 5 * MINUTE, 1.0), (T0, 2.0), (T0 + 5 * MINUTE, 2.0)]
    assert_same_rows(history_df.select("as_of_ms", "max_price"), expected)
