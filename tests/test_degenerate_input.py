"""Tests that queries handle empty tables and numeric boundary values without failing."""

import sys
from itertools import cycle

import pytest

from tests.odd_dataset import write_dataset
from tests.support import T0
from tickloom.functions.times import WINDOW
from tickloom.plans.index import discover_queries
from tickloom.schemas import NUMERIC_FIELDS

ALL_QUERY_NAMES = list(discover_queries())
ANALYTICS_QUERY_NAMES = list(
    discover_queries(["reports", "quality", "prices", "market", "models"])
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("empty")
    write_dataset(dataset_dir, {})
    return str(dataset_dir)


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    timestamps = [-(2**63), -1, 2**63 - 1, *range(T0, T0 + 60 * WINDOW, WINDOW)]
    values_by_asset = {
        "plain": [1.0, 2.0, 4.0],
        "huge": [sys.float_info.max, 1e300],
        "wild": [1.0, 2.0, 3.0, 5e-324, sys.float_info.max],
    }
    archive_rows = [
        {"id": asset, "timestamp": timestamp, **dict.fromkeys(NUMERIC_FIELDS, value)}
        for asset, series in values_by_asset.items()
        for timestamp, value in zip(timestamps, cycle(series))
    ]
    dataset_dir = tmp_path_factory.mktemp("extreme")
    write_dataset(dataset_dir, {"crypto_assets": archive_rows})
    return str(dataset_dir)


@pytest.mark.parametrize("name", ALL_QUERY_NAMES)
def test_empty_tables_produce_empty_result(sweep, empty_dir, name):
    _, rows = sweep(name, empty_dir, ALL_QUERY_NAMES)
    if name == "archive_column_profile":
        assert [row[1:] for row in rows] == [(0, 0, 0, None, None)] * 13
    else:
        assert rows == []


@pytest.mark.parametrize("name", ANALYTICS_QUERY_NAMES)
def test_extreme_values_do_not_raise(sweep, extreme_dir, name):
    sweep(name, extreme_dir, ANALYTICS_QUERY_NAMES)
