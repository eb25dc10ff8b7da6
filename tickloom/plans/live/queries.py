"""Queries that run the streaming jobs to completion and return their output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickloom.plans.dataset import (
    HANDOVER_MS,
    RESTART_MS,
    Workspace,
    archive_source,
    archived_ticks,
)
from tickloom.schemas import FULL_RECORD_TOPIC
from tickloom.sources import catalog
from tickloom.sources.captures import read_table, stream_table
from tickloom.sources.stores import FolderStore
from tickloom.streaming import alerts, archiving, sessions, statistics, ticker, upserts


def live_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per topic and 2-minute window, including late ticks."""
    store = _run_to_completion(
        statistics.start_live_windows, _tick_stream(spark, data_dir)
    )
    return store.table(catalog.LIVE_WINDOWS).read().drop("tick_count")


def live_window_stats_in_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live window statistics with timestamps interpreted as epoch seconds."""
    window_config = statistics.WindowConfig(unit="s")
    store = _run_to_completion(
        statistics.start_live_windows,
        _tick_stream(spark, data_dir),
        windows=window_config,
    )
    return store.table(catalog.LIVE_WINDOWS).read()


def closed_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows finalized by the watermark, across a query restart."""
    store = _run_with_restart(statistics.start_closed_windows, spark, data_dir)
    return store.log(catalog.CLOSED_WINDOWS).read()


def upsert_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert window statistics across a query restart, dropping ticks beyond the allowed lateness."""
    store = _run_with_restart(statistics.start_current_windows, spark, data_dir)
    return store.table(catalog.CURRENT_WINDOWS).read()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each topic's ticks and compute price statistics per session."""
    return sessions.feed_sessions(
        _run_to_completion(sessions.start_sessions, _tick_stream(spark, data_dir))
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feed-to-broker latency percentiles per 2-minute arrival-time window."""
    store = _run_to_completion(
        statistics.start_delivery_delays, _tick_stream(spark, data_dir)
    )
    return store.table(catalog.DELIVERY_DELAYS).read()


def archive_tick_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every message from the watchlist topics to the archive and return the table."""
    watchlist = read_table(spark, data_dir, "watchlist")
    messages = archiving.filter_watched_topics(_tick_stream(spark, data_dir), watchlist)
    return (
        _run_to_completion(archiving.start_archive, messages)
        .log(catalog.ARCHIVE)
        .read()
    )


def archive_legacy_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every message from the full-record topic to the legacy archive and return the table."""
    messages = stream_table(spark, data_dir, "view_messages").filter(
        col("topic") == FULL_RECORD_TOPIC
    )
    return (
        _run_to_completion(archiving.start_legacy_archive, messages)
        .log(catalog.LEGACY_ARCHIVE)
        .read()
    )


def stream_dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tick stream, regardless of how late duplicates arrive."""
    store = _run_to_completion(archiving.start_dedupe, _tick_stream(spark, data_dir))
    return store.log(catalog.UNIQUE_TICKS).read()


def upsert_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest tick with a price for each asset."""
    store = _run_to_completion(
        upserts.start_latest_quotes, _tick_stream(spark, data_dir)
    )
    return store.table(catalog.LATEST_QUOTES).read().drop("arrived_ms")


def upsert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily aggregates per asset from the archive, then update them from the stream."""
    store = _run_to_completion(
        upserts.start_daily_summaries,
        _tick_stream(spark, data_dir),
        archive=archived_ticks(spark, data_dir),
        handover_ms=HANDOVER_MS,
    )
    return upserts.daily_summaries(store)


def stream_rejoin_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the supply and market views by asset and window."""
    messages = stream_table(spark, data_dir, "view_messages")
    return upserts.joined_views(_run_to_completion(upserts.start_view_join, messages))


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect live prices that moved more than 5% from the asset's previous tick."""
    store = _run_to_completion(alerts.start_jump_alerts, _tick_stream(spark, data_dir))
    return store.log(catalog.PRICE_JUMPS).read()


def stream_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect live prices outside the asset's previous-day range."""
    messages = _tick_stream(spark, data_dir)
    archive = archive_source(spark, data_dir)
    store = _run_to_completion(alerts.start_range_breakouts, messages, archive=archive)
    return store.log(catalog.RANGE_BREAKOUTS).read()


def stream_ticker_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker log, with one price or error per list response in capture order."""
    store = _run_to_completion(
        ticker.start_ticker, stream_table(spark, data_dir, "list_responses")
    )
    return store.log(catalog.TICKER_LOG).read()


def _tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "tick_messages")


def _run_to_completion(
    start_query: Callable[..., StreamingQuery], messages: DataFrame, **options
) -> FolderStore:
    """Run a streaming job against an empty store until all `messages` are processed."""
    workspace = Workspace(messages.sparkSession)
    start_query(messages, workspace.store, workspace.run, **options).awaitTermination()
    return workspace.store


def _run_with_restart(
    start_query: Callable[..., StreamingQuery], spark: SparkSession, data_dir: str
) -> FolderStore:
    """Run a streaming job on messages that arrived before `RESTART_MS`, then restart it on the rest.

    The watermark only advances between micro-batches, so the input must be split for it to take effect.
    """
    workspace = Workspace(spark)
    messages = read_table(spark, data_dir, "tick_messages")
    is_before_restart = col("arrived_ms") < RESTART_MS
    for batch_filter in (is_before_restart, ~is_before_restart):
        workspace.topics.publish(messages.filter(batch_filter))
        start_query(
            workspace.topics.subscribe(), workspace.store, workspace.run
        ).awaitTermination()
    return workspace.store
