"""Tick archive maintenance jobs: cleaning, backfilling, migration, export and replay."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, xxhash64, zeroifnull

from tickloom.analytics.history import build_asset_history
from tickloom.analytics.quality import count_rule_violations, find_rule_violations
from tickloom.functions.times import now_ms, utc_day
from tickloom.operators.messages import (
    ARRIVAL_ORDER,
    encode_messages,
    validate_messages,
)
from tickloom.operators.repair import is_repairable, repair_ticks, with_resolved_id
from tickloom.operators.series import has_tick_key
from tickloom.operators.upkeep import (
    find_unarchived_ticks,
    convert_legacy_rows,
    covering_time_spans,
    dedupe_ticks,
    first_per_key,
    validate_legacy_rows,
)
from tickloom.operators.verdicts import accepted, rejected
from tickloom.schemas import TICK_FIELDS, TICK_KEY
from tickloom.scratch import materialize, scratch_scope
from tickloom.sources import catalog
from tickloom.sources.stores import FolderStore, Store, TickSource, replaced
from tickloom.sources.topics import Topics


class ExportMismatchError(RuntimeError):
    """Raised when an export's row counts do not match its source."""


@dataclass(frozen=True)
class MigrationCounts:
    """Legacy row counts by migration outcome. The four counts sum to the input row count."""

    inserted: int
    repeated: int
    already_present: int
    quarantined: int


def write_deduped_archive(archive: TickSource, store: Store) -> DataFrame:
    """Write a new table deduplicated by asset and timestamp. Quarantine rows missing either."""
    ticks = archive.read()
    store.table(catalog.KEYLESS_TICKS).replace(ticks.filter(~has_tick_key()))
    return replaced(store, catalog.DEDUPED_ARCHIVE, dedupe_ticks(ticks))


def write_repaired_archive(archive: TickSource, store: Store) -> DataFrame:
    """Write a new table with ids, timestamp units and missing prices repaired.

    Rows that still lack an id or a timestamp are quarantined unchanged, so none is lost.
    """
    repaired_table = store.table(catalog.REPAIRED_ARCHIVE)
    with scratch_scope():
        ticks = with_resolved_id(archive.read())
        store.table(catalog.IRREPARABLE_TICKS).replace(ticks.filter(~is_repairable()))
        repaired_table.replace(repair_ticks(ticks))
    return repaired_table.read()


def write_asset_history(archive: TickSource, store: Store) -> DataFrame:
    """Write the asset dimension: each symbol, name and explorer with its validity period."""
    return replaced(store, catalog.ASSET_HISTORY, build_asset_history(archive.read()))


def check_consistency(archive: TickSource, store: Store, as_of_ms: int) -> DataFrame:
    """Copy rows that violate a market rule to quarantine and return violation counts per asset."""
    ticks = archive.read()
    store.table(catalog.INCONSISTENT_TICKS).replace(
        find_rule_violations(ticks, as_of_ms)
    )
    return count_rule_violations(ticks, as_of_ms)


def merge_from_topics(messages: DataFrame, store: Store) -> DataFrame:
    """Insert ticks from the topics that are missing from the archive, and return them.

    Messages are deduplicated by asset and timestamp, keeping the first to arrive. Existing rows
    are never updated, so a rerun inserts only what an interrupted run missed.
    """
    with scratch_scope() as persist:
        validated = materialize(validate_messages(messages))
        ticks = accepted(validated)
        inserted = persist(
            _find_new_ticks(
                first_per_key(ticks, TICK_KEY, ARRIVAL_ORDER), store, within=ticks
            )
        )
        store.table(catalog.UNMERGED_MESSAGES).replace(rejected(validated))
    store.log(catalog.ARCHIVE).append(inserted)
    return inserted


def migrate_legacy(
    legacy: DataFrame, store: Store
) -> tuple[DataFrame, MigrationCounts]:
    """Insert valid legacy rows that are missing from the archive, and quarantine invalid ones."""
    validated = validate_legacy_rows(legacy)
    with scratch_scope() as persist:
        distinct = materialize(
            convert_legacy_rows(accepted(validated)).groupBy(*TICK_FIELDS).count()
        )
        inserted = persist(_find_new_ticks(distinct, store, within=distinct))
        counts = distinct.agg(count("*"), zeroifnull(F.sum("count")))
        distinct_count, valid_count = counts.first()
    quarantine = replaced(store, catalog.LEGACY_QUARANTINE, rejected(validated))
    store.log(catalog.ARCHIVE).append(inserted)

    inserted_count = inserted.count()
    return inserted, MigrationCounts(
        inserted=inserted_count,
        repeated=valid_count - distinct_count,
        already_present=distinct_count - inserted_count,
        quarantined=quarantine.count(),
    )


def _find_new_ticks(ticks: DataFrame, store: Store, within: DataFrame) -> DataFrame:
    """Return ticks missing from the archive, scanning only the time spans covered by `within`.

    Materialize the result before appending it, or a retried task would read its own inserts.
    """
    archive = store.log(catalog.ARCHIVE)
    archive.create()
    return find_unarchived_ticks(
        ticks, archive.read_spans(covering_time_spans(within))
    ).select(*TICK_FIELDS)


def export_by_day(archive: TickSource, store: FolderStore) -> DataFrame:
    """Export the archive partitioned by UTC day, and return a manifest of the exported days.

    Previously exported days that are no longer in the archive are left untouched. The manifest is
    built by reading the export back, and its daily row counts are validated against the source.
    """
    ticks = archive.read()
    export_table = store.table(catalog.ARCHIVE_EXPORT)
    expected = export_table.count_by_period(ticks)
    export_table.replace_periods(ticks)

    exported = export_table.read_periods(expected)
    actual = export_table.count_by_period(exported)
    if actual != expected:
        raise ExportMismatchError(
            f"Rows per day: {expected} in the archive, {actual} exported."
        )
    return exported.groupBy(utc_day("timestamp").alias("utc_day")).agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("asset_count"),
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
        F.sum("priceUsd").alias("price_sum"),
    )


def replay_to_topics(archive: TickSource, topics: Topics) -> None:
    """Publish every archived tick to its asset's topic so that consumers can be rebuilt."""
    ticks = archive.read().filter(has_tick_key())
    # Use a content hash as the message number so it stays the same across task retries.
    topics.publish(
        encode_messages(ticks, col("id"), xxhash64(*TICK_FIELDS), lit(now_ms()))
    )
