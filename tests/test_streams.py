"""Tests for streaming queries across restarts, replayed micro-batches and late ticks."""

from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from tests.support import T0, assert_same_rows, message, table, tick, ticks
from tickloom.functions.times import DAY, WINDOW
from tickloom.plans.dataset import HANDOVER_MS, archived_ticks
from tickloom.schemas import ASSET_RESPONSE_SCHEMA, MESSAGE_SCHEMA
from tickloom.sources import catalog
from tickloom.sources.captures import read_table
from tickloom.sources.stores import ExternalTickSource
from tickloom.streaming import alerts, archiving, sessions, statistics, upserts
from tickloom.streaming.runner import StreamRun, get_state_settings


def make_log_reader(spec, *drop_cols):
    return lambda store: store.log(spec).read().drop(*drop_cols)


def build_stream_jobs(spark, data_dir):
    """Map each query name to the functions that start its stream and read its result."""
    archive_df = archived_ticks(spark, data_dir)
    watchlist_df = read_table(spark, data_dir, "watchlist")

    def start_watchlist_archive(messages, store, run):
        return archiving.start_archive(
            archiving.filter_watched_topics(messages, watchlist_df), store, run
        )

    start_daily = partial(
        upserts.start_daily_summaries, archive=archive_df, handover_ms=HANDOVER_MS
    )
    start_breakouts = partial(
        alerts.start_range_breakouts, archive=ExternalTickSource(archive_df)
    )
    read_live_windows = make_log_reader(catalog.LIVE_WINDOWS, "tick_count")
    read_quotes = make_log_reader(catalog.LATEST_QUOTES, "arrived_ms")
    return {
        "archive_tick_topics": (
            start_watchlist_archive,
            make_log_reader(catalog.ARCHIVE),
        ),
        "stream_dedupe_ticks": (
            archiving.start_dedupe,
            make_log_reader(catalog.UNIQUE_TICKS),
        ),
        "live_window_stats": (statistics.start_live_windows, read_live_windows),
        "closed_window_stats": (
            statistics.start_closed_windows,
            make_log_reader(catalog.CLOSED_WINDOWS),
        ),
        "upsert_window_stats": (
            statistics.start_current_windows,
            make_log_reader(catalog.CURRENT_WINDOWS),
        ),
        "stream_feed_sessions": (sessions.start_sessions, sessions.feed_sessions),
        "upsert_latest_quotes": (upserts.start_latest_quotes, read_quotes),
        "upsert_daily_summary": (start_daily, upserts.daily_summaries),
        "stream_rejoin_views": (upserts.start_view_join, upserts.joined_views),
        "stream_price_jump_alerts": (
            alerts.start_jump_alerts,
            make_log_reader(catalog.PRICE_JUMPS),
        ),
        "stream_range_breakouts": (
            start_breakouts,
            make_log_reader(catalog.RANGE_BREAKOUTS),
        ),
    }


class CrashingRun(StreamRun):
    """Stream run that fails after writing a micro-batch but before Spark commits it."""

    def start(self, stream, write, *options):
        def write_then_fail(batch_df, load_id):
            write(batch_df, load_id)
            raise RuntimeError("simulated crash")

        return super().start(stream, write_then_fail, *options)


def deliver(spark, topics, *offsets):
    rows = [message(i, tick("a", offset)) for i, offset in enumerate(offsets)]
    topics.publish(table(spark, MESSAGE_SCHEMA, rows))


@pytest.mark.parametrize(
    "start, spec, expected",
    [
        (statistics.start_live_windows, catalog.LIVE_WINDOWS, {0: 2, 1: 2, 2: 1, 5: 1}),
        (
            statistics.start_current_windows,
            catalog.CURRENT_WINDOWS,
            {0: 1, 1: 2, 2: 1, 5: 1},
        ),
        (statistics.start_closed_windows, catalog.CLOSED_WINDOWS, {0: 1, 1: 2, 2: 1}),
    ],
)
def test_late_ticks_at_watermark_boundary(
    spark, topics, store, run, start, spec, expected
):
    for offsets in ([0, WINDOW, 2 * WINDOW], [WINDOW - 1, WINDOW, 5 * WINDOW]):
        deliver(spark, topics, *offsets)
        start(topics.subscribe(), store, run).awaitTermination()
    windows_df = make_log_reader(spec)(store).select("start_ms", "tick_count")
    assert_same_rows(
        windows_df, [(T0 + i * WINDOW, count) for i, count in expected.items()]
    )


@pytest.mark.parametrize(
    "start, spec",
    [
        (statistics.start_live_windows, catalog.LIVE_WINDOWS),
        (statistics.start_current_windows, catalog.CURRENT_WINDOWS),
        (sessions.start_sessions, catalog.FEED_SESSIONS),
        (archiving.start_archive, catalog.ARCHIVE),
        (archiving.start_dedupe, catalog.UNIQUE_TICKS),
    ],
)
def test_extreme_timestamps_do_not_fail_stream_or_drop_rows(
    spark, topics, store, run, start, spec
):
    timestamps = [-(2**63), -1, T0, 2**63 - 1]
    deliver(spark, topics, *(ts - T0 for ts in timestamps))
    start(topics.subscribe(), store, run).awaitTermination()
    assert make_log_reader(spec)(store).count() == len(timestamps)


def test_late_tick_merges_two_sessions(spark, topics, store, run):
    tick_counts = []
    for offsets in ([0, 2 * WINDOW, 3 * WINDOW + 1], [WINDOW]):
        deliver(spark, topics, *offsets)
        sessions.start_sessions(topics.subscribe(), store, run).awaitTermination()
        sessions_df = sessions.feed_sessions(store).sort("first_ms")
        tick_counts.append([row.tick_count for row in sessions_df.collect()])
    assert tick_counts == [[1, 1, 1], [3, 1]]


def test_delay_sketches_merge_across_batches(spark, topics, store, run):
    for offsets in (range(-100, -50), range(-50, 0)):
        deliver(spark, topics, *offsets)
        statistics.start_delivery_delays(
            topics.subscribe(), store, run
        ).awaitTermination()
    assert make_log_reader(catalog.DELIVERY_DELAYS)(store).collect() == [
        (T0, 100, 100, 50, 90, 99)
    ]


def test_batch_from_new_checkpoint_is_not_skipped_as_replay(spark, topics, store, run):
    deliver(spark, topics, 0)
    for name in ("old", "new"):
        archiving.start_archive(
            topics.subscribe(), store, run.stage(name)
        ).awaitTermination()
    assert make_log_reader(catalog.ARCHIVE)(store).count() == 2


def test_running_stream_consumes_initially_empty_topics(spark, topics, store, run):
    query = archiving.start_archive(
        topics.subscribe(), store, StreamRun(run.checkpoint, 100)
    )
    try:
        deliver(spark, topics, 0, 1)
        query.processAllAvailable()
        assert query.isActive and make_log_reader(catalog.ARCHIVE)(store).count() == 2
    finally:
        query.stop()


@pytest.mark.parametrize("origin", [10**6 * T0, -(10**6) * T0, -10 * WINDOW])
@pytest.mark.parametrize(
    "start, spec, expected",
    [
        (
            statistics.start_current_windows,
            catalog.CURRENT_WINDOWS,
            {0: 1, 1: 2, 2: 1, 5: 1},
        ),
        (statistics.start_closed_windows, catalog.CLOSED_WINDOWS, {0: 1, 1: 2, 2: 1}),
        (sessions.start_sessions, catalog.FEED_SESSIONS, {0: 5, 5: 1}),
    ],
)
def test_watermarks_and_session_gaps_apply_at_extreme_timestamps(
    spark, topics, store, run, origin, start, spec, expected
):
    for offsets in ([0, WINDOW, 2 * WINDOW], [WINDOW - 1, WINDOW, 5 * WINDOW]):
        deliver(spark, topics, *(origin - T0 + offset for offset in offsets))
        start(topics.subscribe(), store, run).awaitTermination()
    result_df = make_log_reader(spec)(store).select(spec.schema.names[1], "tick_count")
    assert_same_rows(
        result_df, [(origin + i * WINDOW, count) for i, count in expected.items()]
    )


def test_sessions_rewrite_only_affected_day_partitions(
    spark, topics, store, run, tmp_path
):
    def list_unaffected_files():
        files = (tmp_path / "tables" / "feed_sessions").glob("*/*.parquet")
        return {file for file in files if file.parent.name[-5:] in ("12-29", "01-04")}

    snapshots = []
    for offsets in ([-3 * DAY, -1, 3 * DAY], [1]):
        deliver(spark, topics, *offsets)
        sessions.start_sessions(topics.subscribe(), store, run).awaitTermination()
        snapshots.append(list_unaffected_files())
    assert len(snapshots[0]) == 2 and snapshots[0] == snapshots[1]
    sessions_df = sessions.feed_sessions(store).select(
        col("last_ms") - T0, "tick_count"
    )
    assert_same_rows(sessions_df, [(-3 * DAY, 1), (1, 2), (3 * DAY, 1)])


def test_running_stream_refreshes_price_ranges_daily(spark, topics, store, run):
    archive = store.log(catalog.ARCHIVE)
    interval_run = StreamRun(run.checkpoint, 100)
    query = alerts.start_range_breakouts(
        topics.subscribe(), store, interval_run, archive
    )
    try:
        for day, bound in [(0, 2.0), (1, 0.5)]:
            archive.append(ticks(spark, [tick("a", day * DAY - 1, bound)]))
            deliver(spark, topics, day * DAY)
            query.processAllAvailable()
    finally:
        query.stop()
    breakouts_df = make_log_reader(catalog.RANGE_BREAKOUTS)(store).select(
        "side", "broken_bound"
    )
    assert_same_rows(breakouts_df, [("below", 2.0), ("above", 0.5)])


def test_state_partitions_default_to_core_count_only_in_local_mode(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    assert list(get_state_settings(session).values()) == [
        str(spark.sparkContext.defaultParallelism)
    ]
    with patch.object(session.sparkContext, "master", "yarn"):
        assert get_state_settings(session) == {}
