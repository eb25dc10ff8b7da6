"""Tests for the streaming ticker log, using synthetic responses."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    T0,
    arrow_table,
    assert_same_rows,
    crash_in,
    envelope,
    raw_asset,
    response,
)
from tickloom.plans.live.queries import stream_ticker_log
from tickloom.schemas import LIST_RESPONSE_SCHEMA
from tickloom.sources import catalog
from tickloom.sources.captures import stream_capture
from tickloom.streaming.ticker import start_ticker

RESPONSES = [
    response(7, envelope([raw_asset(name="A")], 5), fetched_ms=T0),
    response(1, None, status=503),
    response(2, None, status=None, fetched_ms=T0 + 1),
    response(3, envelope([raw_asset(name=None)], "5")),
    response(4, envelope([])),
]
EXPECTED_LOG = [
    (7, 1, "Timestamp: 5\nName: A, Symbol: ALP, Price: 10.50", None),
    (1, 2, "Error: 503", None),
    (2, 3, "Error:", "the feed did not answer"),
    (3, 4, "Timestamp: None\nName: None, Symbol: ALP, Price: 10.50", None),
    (4, 5, "Error:", "the list of assets is empty"),
]


@pytest.fixture
def deliver(spark, store, run, tmp_path):
    input_dir = tmp_path / "lists"
    input_dir.mkdir()

    def run_ticker(responses):
        file = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(arrow_table(LIST_RESPONSE_SCHEMA, reversed(responses)), file)
        stream = stream_capture(spark, str(input_dir), LIST_RESPONSE_SCHEMA)
        start_ticker(stream, store, run).awaitTermination()
        return store.log(catalog.TICKER_LOG).read()

    return run_ticker


def test_batch_is_written_in_capture_order(deliver, tmp_path):
    deliver(RESPONSES)
    files = sorted((tmp_path / "tables" / "ticker_log").rglob("*.parquet"))
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert [tuple(row.values()) for row in rows] == EXPECTED_LOG


def test_log_is_unaffected_by_batch_boundaries_empty_batches_and_crashes(deliver):
    deliver(RESPONSES[:2])
    deliver([])
    with crash_in("tickloom.sources.folders.FolderTable.overwrite"):
        deliver(RESPONSES[2:4])
    assert_same_rows(deliver(RESPONSES[4:]), EXPECTED_LOG)
