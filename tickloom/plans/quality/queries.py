"""Data quality checks for feed responses, topics and the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.analytics import audits, history, quality
from tickloom.jobs.archive import check_consistency
from tickloom.operators.messages import union_feeds
from tickloom.plans.dataset import AS_OF_MS, Workspace, archive_source, archived_ticks
from tickloom.sources.captures import read_table


def collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successful polls, failure reasons and tick age per 2-minute window."""
    return audits.summarize_poll_health(read_table(spark, data_dir, "asset_responses"))


def poll_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages and rate limiting: three or more consecutive failed requests for an asset."""
    return audits.find_failure_streaks(read_table(spark, data_dir, "asset_responses"))


def resolve_asset_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each requested or returned asset name to its canonical id, following renames transitively."""
    return history.alias_groups(read_table(spark, data_dir, "asset_responses"))


def message_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decoded messages and decode failures by reason for each topic."""
    return audits.count_decode_outcomes(read_table(spark, data_dir, "tick_messages"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types for the tick topics combined and for each view topic."""
    ticks = read_table(spark, data_dir, "tick_messages").withColumn(
        "feed", lit("ticks")
    )
    views = read_table(spark, data_dir, "view_messages").withColumn(
        "feed", col("topic")
    )
    return audits.profile_json_keys(union_feeds(ticks, views))


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic that arrive out of order or beyond the allowed lateness."""
    return audits.lateness_by_topic(read_table(spark, data_dir, "tick_messages"))


def reconcile_topics_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile topic messages with the archive by asset and hour."""
    messages = read_table(spark, data_dir, "tick_messages")
    return audits.reconciliation(messages, archived_ticks(spark, data_dir))


def archive_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and range of each archive column."""
    return quality.profile_columns(archived_ticks(spark, data_dir))


def tick_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks per asset that violate each market data consistency rule."""
    return check_consistency(
        archive_source(spark, data_dir), Workspace(spark).store, AS_OF_MS
    )


def watchlist_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify assets as fresh, stale, missing from the archive or not on the watchlist."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return quality.check_freshness(watchlist, archived_ticks(spark, data_dir), AS_OF_MS)


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two minutes between an asset's consecutive ticks."""
    return quality.find_gaps(archived_ticks(spark, data_dir))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least two minutes in which an asset's price stayed constant."""
    return quality.find_constant_price_runs(archived_ticks(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers relative to the asset's median in the same 15-minute window."""
    return quality.find_price_outliers(archived_ticks(spark, data_dir))


def change_24h_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed's 24-hour change against the archived price from a day earlier."""
    return quality.check_daily_change(archived_ticks(spark, data_dir))
