"""Tests for data safety on bad paths and failed jobs, partition pruning and scratch cleanup."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error
from pyspark.sql.types import DateType

from tests.support import (
    T0,
    assert_same_rows,
    message,
    physical_plan,
    table,
    tick,
    ticks,
)
from tickloom.functions.times import DAY, Span, utc_day
from tickloom.jobs.reports import backfill_windows, write_trailing_report
from tickloom.operators.upkeep import covering_time_spans
from tickloom.schemas import MESSAGE_SCHEMA, TICK_SCHEMA, record
from tickloom.scratch import IterationCheckpointer, materialize, scratch_scope
from tickloom.sources import catalog
from tickloom.sources.captures import read_capture
from tickloom.sources.stores import FolderStore, ExternalTickSource
from tickloom.streaming.archiving import start_archive


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_missing_archive_raises_and_preserves_existing_output(spark, store, tmp_path):
    archive = ExternalTickSource(ticks(spark, [tick("a", 0)]))
    missing_archive = FolderStore(spark, str(tmp_path / "typo")).log(catalog.ARCHIVE)
    jobs = {
        catalog.PRICE_REPORT: lambda source: write_trailing_report(source, store, T0),
        catalog.ASSET_WINDOWS: lambda source: backfill_windows(source, store),
    }
    for spec, job in jobs.items():
        job(archive)
        with pytest.raises(FileNotFoundError, match="typo"):
            job(missing_archive)
        assert store.table(spec).read().count() == 1


def test_failed_computation_preserves_existing_rows(spark, store):
    df = ticks(spark, [tick("a", 0)])
    target = store.table(catalog.KEYLESS_TICKS)
    target.replace(df)
    with pytest.raises(Exception, match="simulated"):
        target.replace(materialize(df).filter(raise_error("simulated").isNull()))
    assert_same_rows(target.read(), df)


def test_topic_partitioned_folder_supports_filtering_by_topic(
    spark, topics, store, run, tmp_path
):
    df = table(
        spark,
        MESSAGE_SCHEMA,
        [message(i, tick(name, 0), name) for i, name in enumerate("ab")],
    )
    df.write.partitionBy("topic").parquet(str(tmp_path / "topics"))
    assert_same_rows(topics.read(["b"]), df.filter("topic = 'b'"))
    assert "PartitionFilters: [isnotnull(topic" in physical_plan(topics.read(["b"]))
    start_archive(topics.subscribe(["b"]), store, run).awaitTermination()
    assert_same_rows(store.log(catalog.ARCHIVE).read().select("id"), [("b",)])


def test_day_partitioned_dump_uses_partition_pruning(spark, tmp_path):
    df = ticks(spark, [tick("a", day * DAY) for day in range(3)])
    dump_path = str(tmp_path / "dump.parquet")
    df.withColumn("utc_day", utc_day("timestamp")).write.partitionBy("utc_day").parquet(
        dump_path
    )
    source = ExternalTickSource(
        read_capture(spark, dump_path, record(TICK_SCHEMA, utc_day=DateType()))
    )
    one_day_df = source.read_spans([Span(T0 + 1, T0 + DAY)])
    assert_same_rows(source.read(), df)
    assert one_day_df.count() == 1 and "PartitionFilters" in physical_plan(one_day_df)


def test_non_contiguous_days_scan_only_matching_partitions(spark, store):
    archive = store.log(catalog.ARCHIVE)
    archive.append(ticks(spark, [tick("a", day * DAY) for day in range(80)]))
    requested_df = ticks(
        spark, [tick("a", day * DAY) for day in range(0, 80, 2)] + [tick("a", -T0), {}]
    )
    result_df = archive.read_spans(covering_time_spans(requested_df))
    assert result_df.count() == len(result_df.inputFiles()) == 40


def test_intermediate_results_are_deleted_after_use(spark):
    with scratch_scope() as retain:
        checkpointer = IterationCheckpointer()
        first_df = checkpointer.advance(spark.range(3))
        scratch_dirs = [get_input_dir(first_df)]
        second_df = checkpointer.advance(first_df.select((col("id") + 1).alias("id")))
        assert not scratch_dirs[0].exists()
        scratch_dirs += [
            get_input_dir(second_df),
            get_input_dir(materialize(second_df)),
        ]
        result_df = retain(second_df)
    assert not any(path.exists() for path in scratch_dirs)
    assert_same_rows(result_df, [(1,), (2,), (3,)])
