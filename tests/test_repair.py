"""Tests for archive repair, using deliberately corrupted synthetic rows."""

import math

from tests.support import T0, assert_same_rows, tick, ticks
from tickloom.jobs.archive import write_repaired_archive
from tickloom.plans.dataset import archive_source
from tickloom.schemas import TICK_FIELDS
from tickloom.sources import catalog
from tickloom.sources.stores import FolderStore, ExternalTickSource


def repair(spark, store, rows):
    return write_repaired_archive(ExternalTickSource(ticks(spark, rows)), store)


def test_missing_id_is_filled_only_on_unique_asset_match(spark, store):
    unique = {"symbol": "A", "name": "Alpha"}
    ambiguous = {"symbol": "B", "name": "Beta"}
    repairable = [
        tick(" ALPHA ", 0, **unique),
        tick("alpha", 1, **unique),
        tick("É\t", 2, symbol="C"),
    ]
    repairable += [
        tick(None, 3, **unique),
        tick("  ", 4, **unique),
        tick("b", 5, **ambiguous),
    ]
    irreparable = [
        tick("C ", None, **ambiguous),
        tick(" ", 6, **ambiguous),
        tick(None, 7, symbol="C"),
        {},
        {},
    ]
    repaired_df = (
        repair(spark, store, repairable + irreparable)
        .sort("timestamp")
        .select("id", "id_repaired")
    )
    assert repaired_df.collect() == [
        ("alpha", True),
        ("alpha", False),
        ("É\t", False),
        ("alpha", True),
        ("alpha", True),
        ("b", False),
    ]
    assert_same_rows(
        store.table(catalog.IRREPARABLE_TICKS).read(), ticks(spark, irreparable)
    )


def test_only_ten_to_twelve_digit_timestamps_are_treated_as_seconds(spark, store):
    seconds = [10**9, 10**12 - 1]
    others = [10**9 - 1, 10**12, -(10**10), 2**63 - 1]
    repaired_df = repair(
        spark, store, [{"id": "a", "timestamp": ts} for ts in seconds + others]
    )
    expected = [(ts * 1000, True) for ts in seconds] + [(ts, False) for ts in others]
    assert_same_rows(repaired_df.select("timestamp", "time_repaired"), expected)


def test_price_repair_requires_valid_market_cap_supply_and_quotient(spark, store):
    repairable = [(price, 6.0, 2.0) for price in (None, 0.0, -1.0, math.nan, math.inf)]
    unchanged = [
        (5.0, 6.0, 2.0),
        (0.0, -6.0, -2.0),
        (None, 6.0, 0.0),
        (-1.0, None, 2.0),
    ]
    unchanged += [(math.nan, 1e300, 1e-300), (0.0, 1e-300, 1e300)]
    rows = [
        tick("a", i, price, marketCapUsd=market_cap, supply=supply)
        for i, (price, market_cap, supply) in enumerate(repairable + unchanged)
    ]
    outcomes = [(3.0, True)] * len(repairable) + [
        (price, False) for price, _, _ in unchanged
    ]
    assert_same_rows(
        repair(spark, store, rows).select("timestamp", "priceUsd", "price_repaired"),
        [(T0 + i, *outcome) for i, outcome in enumerate(outcomes)],
    )


def test_repair_loses_no_rows_and_is_idempotent(spark, store, odd_dir, tmp_path):
    archive = archive_source(spark, odd_dir)
    repaired_df = write_repaired_archive(archive, store).select(*TICK_FIELDS)
    quarantined_df = store.table(catalog.IRREPARABLE_TICKS).read()
    assert repaired_df.count() + quarantined_df.count() == archive.read().count()
    rerun_df = write_repaired_archive(
        ExternalTickSource(repaired_df), FolderStore(spark, str(tmp_path / "again"))
    )
    assert_same_rows(
        rerun_df, [(*row, False, False, False) for row in repaired_df.collect()]
    )
