"""Archive maintenance queries. Jobs that modify the archive run on a working copy."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import archive, retention
from tickloom.operators.messages import (
    flatten_message,
    key_count,
    payload_text,
    with_payload,
)
from tickloom.plans.dataset import (
    AS_OF_MS,
    Workspace,
    archive_source,
    create_working_copy,
)
from tickloom.schemas import TICK_SCHEMA, pick
from tickloom.scratch import scratch_scope
from tickloom.sources.captures import read_table

logger = logging.getLogger(__name__)


def dedupe_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive by asset and timestamp, counting the copies of each key."""
    return archive.write_deduped_archive(
        archive_source(spark, data_dir), Workspace(spark).store
    )


def repair_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair misspelt or missing ids, timestamps in seconds and missing prices in the archive."""
    return archive.write_repaired_archive(
        archive_source(spark, data_dir), Workspace(spark).store
    )


def merge_missed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive with ticks found only in the topics and return the inserted rows."""
    messages = read_table(spark, data_dir, "tick_messages")
    with scratch_scope() as materialize:
        return materialize(
            archive.merge_from_topics(messages, create_working_copy(spark, data_dir))
        )


def migrate_legacy_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy rows into the archive and return the inserted rows."""
    legacy = read_table(spark, data_dir, "legacy_assets")
    with scratch_scope() as materialize:
        inserted, counts = archive.migrate_legacy(
            legacy, create_working_copy(spark, data_dir)
        )
        logger.info("Migrated the legacy archive: %s", counts)
        return materialize(inserted)


def export_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive partitioned by UTC day and return the manifest."""
    with scratch_scope() as materialize:
        return materialize(
            archive.export_by_day(
                archive_source(spark, data_dir), Workspace(spark).store
            )
        )


def expire_old_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ticks older than a day with summaries and return hourly statistics per asset."""
    with scratch_scope() as materialize:
        store = create_working_copy(spark, data_dir)
        retention.expire_ticks(store, AS_OF_MS)
        return materialize(retention.read_hourly_stats(store))


def replay_archive_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to the topics and return the published messages."""
    topics = Workspace(spark).topics
    archive.replay_to_topics(archive_source(spark, data_dir), topics)
    payload_fields = ["timestamp", "name", "priceUsd", "maxSupply"]
    messages = flatten_message(
        with_payload(topics.read(), pick(TICK_SCHEMA, payload_fields)),
        ["topic", "value"],
    )
    return messages.select(
        "topic",
        *payload_fields,
        key_count().alias("key_count"),
        payload_text().alias("payload")
    )


def asset_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each asset's symbol, name and explorer, with validity intervals."""
    return archive.write_asset_history(
        archive_source(spark, data_dir), Workspace(spark).store
    )
