"""Tests that archive maintenance jobs are idempotent and do not lose data."""

from dataclasses import astuple
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    T0,
    assert_same_rows,
    crash_in,
    query_duckdb_rows,
    table,
    tick,
    ticks,
)
from tickloom.functions.times import DAY, HOUR, Span
from tickloom.jobs import archive, retention
from tickloom.operators.upkeep import covering_time_spans, dedupe_ticks
from tickloom.plans.dataset import (
    AS_OF_MS,
    archive_source,
    archived_ticks,
    create_working_copy,
)
from tickloom.plans.index import load_equivalent_sql
from tickloom.schemas import LEGACY_TICK_SCHEMA, TICK_FIELDS
from tickloom.sources import catalog
from tickloom.sources.captures import read_table
from tickloom.sources.folders import FolderLog
from tickloom.sources.stores import ExternalTickSource


def test_dedupe_reconciles_row_counts_and_is_idempotent(spark, odd_dir, store):
    deduped_df = archive.write_deduped_archive(archive_source(spark, odd_dir), store)
    keyless_count = store.table(catalog.KEYLESS_TICKS).read().count()
    total_copies = deduped_df.agg(F.sum("copies")).first()[0]
    assert total_copies + keyless_count == archived_ticks(spark, odd_dir).count()
    unique_ticks_df = deduped_df.select(*TICK_FIELDS)
    assert_same_rows(
        dedupe_ticks(unique_ticks_df).select(*TICK_FIELDS), unique_ticks_df
    )


def test_merge_is_insert_only_and_idempotent(spark, odd_dir):
    store = create_working_copy(spark, odd_dir)
    messages_df = read_table(spark, odd_dir, "tick_messages")
    inserted_df = archive.merge_from_topics(messages_df, store)
    assert archive.merge_from_topics(messages_df, store).isEmpty()
    expected_df = archived_ticks(spark, odd_dir).union(inserted_df)
    assert_same_rows(store.log(catalog.ARCHIVE).read(), expected_df)
    reasons_df = (
        store.table(catalog.UNMERGED_MESSAGES).read().select("reason").distinct()
    )
    assert_same_rows(
        reasons_df, [("empty",), ("unreadable",), ("no_time",), ("no_id",)]
    )


def test_migration_row_counts_reconcile(spark, store):
    store.log(catalog.ARCHIVE).append(ticks(spark, [tick("a", 0)]))
    rows = [
        ("a", f" {T0} ", 9.0),
        ("a", f"{T0 + 1}", 1.0),
        ("a", f"0{T0 + 1}", 1.0),
        ("a", f"{T0 + 1}", 2.0),
        ("a", "yesterday", 1.0),
        (None, f"{T0}", 1.0),
    ]
    columns = ("asset_id", "timestamp", "price_usd")
    legacy_df = table(
        spark,
        LEGACY_TICK_SCHEMA,
        [dict(zip(columns, row, strict=True)) for row in rows],
    )
    counts = [astuple(archive.migrate_legacy(legacy_df, store)[1]) for _ in range(2)]
    assert counts == [(2, 1, 1, 2), (0, 1, 3, 2)]
    reasons_df = store.table(catalog.LEGACY_QUARANTINE).read().select("reason")
    assert_same_rows(reasons_df, [("bad_timestamp",), ("no_id",)])


def test_too_many_time_spans_fall_back_to_single_span(spark):
    few_days_df = ticks(
        spark, [tick("a", 0), tick("a", 5), tick("a", 9 * DAY), tick("a", None)]
    )
    assert sorted(covering_time_spans(few_days_df)) == [
        (T0, T0 + 5),
        (T0 + 9 * DAY, T0 + 9 * DAY),
    ]
    many_days_df = ticks(spark, [tick("a", day * DAY) for day in range(100)])
    assert covering_time_spans(many_days_df) == [Span(T0, T0 + 99 * DAY)]


def test_reexport_overwrites_only_affected_day_partition(spark, store):
    rows = [tick("a", 0), tick("a", DAY), tick("a", None)]
    archive.export_by_day(ExternalTickSource(ticks(spark, rows)), store)
    manifest_df = archive.export_by_day(
        ExternalTickSource(ticks(spark, [tick("b", 1)] * 2)), store
    )
    assert [(str(row.utc_day), row.row_count) for row in manifest_df.collect()] == [
        ("2024-01-01", 2)
    ]
    expected_df = ticks(spark, [tick("b", 1)] * 2 + rows[1:])
    assert_same_rows(store.table(catalog.ARCHIVE_EXPORT).read(), expected_df)


def test_export_raises_on_missing_rows(spark, store):
    skip_write = patch("tickloom.sources.folders.FolderTable.replace_periods")
    with skip_write, pytest.raises(archive.ExportMismatchError):
        archive.export_by_day(ExternalTickSource(ticks(spark, [tick("a", 0)])), store)


def test_inconsistent_ticks_are_quarantined_with_violated_rules(spark, store):
    rows = [
        tick("a", 0),
        tick("a", None, 0.0),
        tick("a", 0, supply=2.0, marketCapUsd=2.03),
    ]
    archive.check_consistency(ExternalTickSource(ticks(spark, rows)), store, T0)
    violations_df = (
        store.table(catalog.INCONSISTENT_TICKS).read().select("broken_rules")
    )
    assert_same_rows(violations_df, [("no_time,bad_price",), ("cap_mismatch",)])


@pytest.mark.parametrize(
    "step", ["FolderTable.replace_periods", "FolderLog.rewrite_period"]
)
def test_expiry_recovers_from_crash_and_is_idempotent(spark, odd_dir, step):
    store = create_working_copy(spark, odd_dir)
    with crash_in(f"tickloom.sources.folders.{step}"):
        retention.expire_ticks(store, AS_OF_MS)
    for _ in range(2):
        retention.expire_ticks(store, AS_OF_MS)

    hourly_df = retention.read_hourly_stats(store)
    assert_same_rows(
        hourly_df,
        query_duckdb_rows(
            odd_dir, load_equivalent_sql()["expire_old_ticks"], hourly_df.columns
        ),
    )
    is_retained = col("timestamp").isNull() | (
        col("timestamp") >= retention.expiry_cutoff(AS_OF_MS)
    )
    assert_same_rows(
        store.log(catalog.ARCHIVE).read(),
        archived_ticks(spark, odd_dir).filter(is_retained),
    )


def test_late_ticks_merge_into_existing_hourly_summary(spark, store):
    expected = [("a", T0, "summary", 3, 2.0, 4.0, None)]
    store.log(catalog.ARCHIVE).append(ticks(spark, [tick("a", 0), tick("a", 1)]))
    retention.expire_ticks(store, T0 + DAY + HOUR)
    store.log(catalog.ARCHIVE).append(ticks(spark, [tick("a", 2, 4.0)]))
    assert retention.read_hourly_stats(store).collect() == expected
    retention.expire_ticks(store, T0 + DAY + HOUR)
    assert retention.read_hourly_stats(store).collect() == expected
    assert store.log(catalog.ARCHIVE).read().isEmpty()


def test_expiry_handles_partition_without_load_subdirectories(spark, store):
    archive_log = store.log(catalog.ARCHIVE)
    ticks_df = ticks(spark, [tick("a", 0), tick(None, 0, None), tick("a", HOUR)])
    ticks_df.write.parquet(str(archive_log.path / "utc_day=2024-01-01"))
    retention.expire_ticks(store, T0 + DAY + HOUR)
    assert_same_rows(
        retention.read_hourly_stats(store).select(
            "id", "hour_ms", "tier", "tick_count"
        ),
        [("a", T0, "summary", 1), (None, T0, "summary", 1), ("a", T0 + HOUR, "raw", 1)],
    )


def test_compaction_preserves_rows_and_skips_current_day(spark, store):
    archive_log = store.log(catalog.ARCHIVE)
    rows = [tick("b", 5), tick("a", 0), tick("a", DAY), {}]
    for _ in range(3):
        archive_log.append(ticks(spark, rows))
    assert retention.compact_days(store, T0 + DAY + HOUR) == []
    with crash_in("tickloom.sources.folders.FolderLog.rewrite_period"):
        retention.compact_days(store, T0 + DAY + 2 * HOUR)
    retention.compact_days(store, T0 + DAY + 2 * HOUR)
    assert archive_log.fragmented_periods(T0 + 2 * DAY) == ["2024-01-02"]
    assert len(archive_log.read_periods(["2024-01-01"]).inputFiles()) == 1
    assert_same_rows(archive_log.read(), ticks(spark, rows * 3))


@pytest.mark.parametrize("rewritten_before_crash", [0, 1, 2])
def test_expiry_preserves_ticks_appended_between_crash_and_retry(
    spark, store, rewritten_before_crash
):
    archive_log = store.log(catalog.ARCHIVE)
    as_of_ms = T0 + DAY + HOUR
    ticks_df = ticks(spark, [tick("a", -DAY), tick("a", 0), tick("a", HOUR)])
    original_rewrite = FolderLog.rewrite_period
    call_counter = count(1)

    def rewrite_then_crash(*args):
        call_number = next(call_counter)
        if call_number <= rewritten_before_crash:
            original_rewrite(*args)
        if call_number >= rewritten_before_crash:
            raise RuntimeError("simulated crash")

    archive_log.append(ticks_df)
    with patch.object(FolderLog, "rewrite_period", rewrite_then_crash), pytest.raises(
        RuntimeError
    ):
        retention.expire_ticks(store, as_of_ms)
    archive_log.append(ticks_df)
    retention.expire_ticks(store, as_of_ms)

    expected = [(T0 - DAY, "summary", 2), (T0, "summary", 2), (T0 + HOUR, "raw", 2)]
    assert_same_rows(
        retention.read_hourly_stats(store).select("hour_ms", "tier", "tick_count"),
        expected,
    )
