"""Tests for the output file layout and scan behaviour of compaction."""

from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq

from tests.support import T0, assert_same_rows, physical_plan, tick, ticks
from tickloom.functions.times import DAY
from tickloom.jobs.retention import compact_days
from tickloom.sources import catalog
from tickloom.sources.folders import FolderTable
from tickloom.sources.stores import FolderStore

FIRST_DAY, LATER = "2024-01-01", T0 + 2 * DAY


def test_multi_file_load_is_compacted_once_and_again_after_late_ticks(spark, store):
    archive = store.log(catalog.ARCHIVE)
    rows = [tick("a", n) for n in range(30)]
    archive.append(ticks(spark, rows).repartition(3))
    assert compact_days(store, LATER) == [FIRST_DAY]
    compacted_files = archive.read().inputFiles()
    assert len(compacted_files) == 1
    assert compact_days(store, LATER) == []
    assert archive.read().inputFiles() == compacted_files

    archive.append(ticks(spark, rows[:1]))
    assert compact_days(store, LATER) == [FIRST_DAY]
    assert archive.file_count(FIRST_DAY) == 1
    assert_same_rows(archive.read(), ticks(spark, rows + rows[:1]))


def test_compaction_never_increases_file_count(spark, store):
    archive = store.log(catalog.ARCHIVE)
    for asset in "ab":
        archive.append(ticks(spark, [tick(asset, n) for n in range(30)]).coalesce(1))
    assert compact_days(store, LATER, rows_per_file=10) == []
    assert archive.file_count(FIRST_DAY) == 2


def test_skewed_asset_is_split_across_sorted_files(spark, store):
    archive = store.log(catalog.ARCHIVE)
    rows = [tick("hot" if n % 10 else "rare", n * 37 % 400) for n in range(400)]
    archive.append(ticks(spark, rows).repartition(8))
    compact_days(store, LATER, rows_per_file=100)
    files = [
        pq.ParquetFile(urlparse(uri).path).read() for uri in archive.read().inputFiles()
    ]
    assert len(files) == 4 and all(80 <= len(file) <= 120 for file in files)
    for file in files:
        keys = list(
            zip(file["id"].to_pylist(), file["timestamp"].to_pylist(), strict=True)
        )
        assert keys == sorted(keys)


def test_load_ids_and_file_counts_come_from_file_listing(spark, tmp_path):
    archive = FolderStore(spark, str(tmp_path / "site=a b")).log(catalog.ARCHIVE)
    archive.append(ticks(spark, [tick("a", 0), tick("a", DAY), {}]).coalesce(1), "007")
    archive.append(
        ticks(spark, [tick(None, 0), tick("a", 2**62)] * 2).coalesce(1), "late batch"
    )
    assert archive.file_counts() == {FIRST_DAY: 2, "2024-01-02": 1, None: 2}

    snapshot_df = archive.read_loads([FIRST_DAY])
    archive.append(ticks(spark, [tick("a", 1)]), "unread")
    loads_df = archive.loads_of(snapshot_df)
    assert "Scan parquet" not in physical_plan(loads_df)
    assert_same_rows(loads_df, [(FIRST_DAY, "007"), (FIRST_DAY, "late batch")])
    assert archive.loads_of(archive.read_loads([])).isEmpty()


def test_staged_summaries_and_replaced_loads_are_read_with_filter_pushdown(
    spark, store
):
    archive = store.log(catalog.ARCHIVE)
    rows = [tick("a", 0), tick(None, 0, None), {}]
    for _ in range(2):
        archive.append(ticks(spark, rows))
    df_class = type(archive.read())
    with (
        patch.object(FolderTable, "replace_periods") as mock_replace_periods,
        patch.object(
            df_class, "collect", autospec=True, side_effect=df_class.collect
        ) as mock_collect,
    ):
        assert compact_days(store, LATER) == [FIRST_DAY]
    assert "IsNotNull(summary.tick_count)" in physical_plan(
        *mock_replace_periods.call_args.args
    )
    assert "IsNotNull(replaced.period)" in physical_plan(*mock_collect.call_args.args)
    assert_same_rows(archive.read(), ticks(spark, rows * 2))
