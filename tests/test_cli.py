"""Tests for the CLI, run in-process on the test Spark session."""

import json
import re
import shlex

import pytest

from tests.support import (
    T0,
    assert_same_rows,
    dataset_path,
    envelope,
    message,
    raw_asset,
    response,
    table,
    tick,
)
from tickloom.cli import main
from tickloom.cli.commands import COMMANDS
from tickloom.functions.times import WINDOW
from tickloom.plans.dataset import HANDOVER_MS
from tickloom.schemas import MESSAGE_SCHEMA
from tickloom.sources import catalog

TICK_ARGS = "--topics {data}/tick_messages.parquet"
VIEW_ARGS = "--topics {data}/view_messages.parquet"
ASSET_ARGS = (
    "--source {data}/asset_responses.parquet --watchlist {data}/watchlist.parquet"
)
LIST_ARGS = "--source {data}/list_responses.parquet"
ARCHIVE_ARGS = "--archive {data}/crypto_assets.parquet"
STORE_ARGS = "--store {tmp}/tables"
STREAM_ARGS = f"{STORE_ARGS} --checkpoint {{tmp}}/checkpoint"
OUTPUT_ARGS = "--output {tmp}/out"

# Maps each command line to the output directory that must contain rows after it runs.
EXAMPLES = {
    f"requests a b a --base-url https://feed.example/ {OUTPUT_ARGS}": "out",
    f"run-all {ASSET_ARGS} --topics {{tmp}}/topics {STREAM_ARGS}": "tables/live_windows",
    f"fan-out {LIST_ARGS} --topics {{tmp}}/topics {STREAM_ARGS}": "topics",
    f"windows {TICK_ARGS} {STREAM_ARGS} --window 5m": "tables/live_windows",
    f"windows {TICK_ARGS} {STREAM_ARGS} --mode update": "tables/current_windows",
    f"windows {TICK_ARGS} {STREAM_ARGS} --mode append --lateness 30s": "tables/closed_windows",
    f"archive-legacy {VIEW_ARGS} {STREAM_ARGS}": "tables/legacy_assets",
    f"ticker {LIST_ARGS} {STORE_ARGS} {OUTPUT_ARGS}": "out",
    f"spot --source {{data}}/spot_responses.parquet {OUTPUT_ARGS}": "out",
    f"replies --source {{data}}/proxy_replies.parquet {STORE_ARGS} {OUTPUT_ARGS}": "out",
    f"json-lines --source {shlex.quote(__file__)} {OUTPUT_ARGS}": "out",
    f"sessions {TICK_ARGS} {STREAM_ARGS}": "tables/feed_sessions",
    f"delays {TICK_ARGS} {STREAM_ARGS}": "tables/delivery_delays",
    f"unique-ticks {TICK_ARGS} {STREAM_ARGS}": "tables/unique_ticks",
    f"latest-quotes {TICK_ARGS} {STREAM_ARGS} --batch-limit 1": "tables/latest_quotes",
    f"daily-summaries {TICK_ARGS} {STREAM_ARGS} {ARCHIVE_ARGS} --handover-ms {HANDOVER_MS}": "tables",
    f"join-views {VIEW_ARGS} {STREAM_ARGS}": "tables/joined_views",
    f"jump-alerts {TICK_ARGS} {STREAM_ARGS}": "tables/last_prices",
    f"breakouts {TICK_ARGS} {STREAM_ARGS} {ARCHIVE_ARGS}": "tables/range_breakouts",
    f"load-lists {LIST_ARGS} {STORE_ARGS}": "tables/list_ticks",
    f"recover {VIEW_ARGS} {STORE_ARGS}": "tables/recovered_ticks",
    f"backfill {ARCHIVE_ARGS} {STORE_ARGS} --days 2023-12-31 2024-01-01": "tables/asset_windows",
    f"report-history {ARCHIVE_ARGS} {STORE_ARGS}": "tables/price_report_history",
    f"asset-history {ARCHIVE_ARGS} {STORE_ARGS}": "tables/asset_history",
    f"check {ARCHIVE_ARGS} {STORE_ARGS}": "tables/inconsistent_ticks",
    f"dedupe {ARCHIVE_ARGS} {STORE_ARGS}": "tables/deduped_assets",
    f"repair {ARCHIVE_ARGS} {STORE_ARGS}": "tables/repaired_assets",
    f"merge-missed {TICK_ARGS} {STORE_ARGS}": "tables/crypto_assets",
    f"migrate --legacy {{data}}/legacy_assets.parquet {STORE_ARGS}": "tables/crypto_assets",
    f"export {ARCHIVE_ARGS} {STORE_ARGS}": "tables/exported_assets",
    f"replay {ARCHIVE_ARGS} --topics {{tmp}}/topics": "topics",
    f"query feed_gaps --data {{data}} {OUTPUT_ARGS}": "out",
}


@pytest.fixture
def tickloom(spark, tmp_path, monkeypatch):
    """Return a CLI runner with its own Spark session, so config does not leak into other tests."""
    session = spark.newSession()
    monkeypatch.setattr(
        "pyspark.sql.SparkSession.Builder.getOrCreate", lambda _: session
    )
    paths = {"data": dataset_path("sf0.001"), "tmp": tmp_path}
    return lambda line: main([arg.format(**paths) for arg in shlex.split(line)])


@pytest.mark.parametrize("line", EXAMPLES, ids=lambda line: line.split()[0])
def test_command_writes_rows(spark, tickloom, tmp_path, line):
    tickloom(line)
    reader = spark.read.option("recursiveFileLookup", True)
    assert not reader.parquet(str(tmp_path / EXAMPLES[line])).isEmpty()


def test_every_command_is_covered():
    tested_separately = {
        "live-ticker",
        "ingest",
        "archive",
        "report",
        "compact",
        "expire",
        "queries",
    }
    tested_separately |= {"load-quotes"}
    assert {line.split()[0] for line in EXAMPLES} | tested_separately == set(COMMANDS)


def test_named_assets_are_ingested_from_json_captures(tickloom, topics, tmp_path):
    responses = [
        response(n, envelope(raw_asset()), asset=asset) for n, asset in enumerate("aab")
    ]
    (tmp_path / "polls.json").write_text("\n".join(map(json.dumps, responses)))
    tickloom(
        f"ingest a --source {{tmp}}/polls.json --format json --topics {{tmp}}/topics {STREAM_ARGS}"
    )
    assert_same_rows(topics.read().select("message_id", "topic"), [(0, "a"), (1, "a")])


@pytest.mark.parametrize(
    "mode, count", [("complete", 30), ("update", 30), ("append", 28)]
)
def test_console_prints_each_window_once_without_truncation(
    spark, tickloom, topics, capsys, mode, count
):
    long_topic = "a-topic-whose-name-is-far-longer-than-twenty-characters"
    rows = [
        message(n, tick("a", n * WINDOW), topic)
        for n in range(30)
        for topic in (long_topic, "b")
    ]
    topics.publish(table(spark, MESSAGE_SCHEMA, rows))
    for _ in range(2):
        tickloom(
            f"windows {long_topic} --topics {{tmp}}/topics --checkpoint {{tmp}}/run --mode {mode}"
        )
    printed = re.findall(
        r"^\|([^ |]+) *\|(\d+)\|", capsys.readouterr().out, re.MULTILINE
    )
    assert sorted(printed) == [(long_topic, str(T0 + n * WINDOW)) for n in range(count)]


def test_live_ticker_prints_new_responses_in_order(tickloom, store, capsys, tmp_path):
    (tmp_path / "lists").mkdir()
    for response_ids in ([2, 1], [3]):
        responses = [
            response(n, envelope([raw_asset()], timestamp=n)) for n in response_ids
        ]
        lines = map(json.dumps, [*responses, response(9, None, status=503)])
        (tmp_path / "lists" / f"{response_ids[0]}.json").write_text("\n".join(lines))
        tickloom(f"live-ticker --source {{tmp}}/lists --format json {STREAM_ARGS}")
        expected_prices = "".join(
            f'Timestamp: {n}\nName: Alpha "α", Symbol: ALP, Price: 10.50\n'
            for n in sorted(response_ids)
        )
        assert capsys.readouterr().out == expected_prices + "Error: 503\n"
    assert store.log(catalog.LIVE_TICKER_FAILURES).read().count() == 2


def test_quote_files_are_loaded_one_per_batch(tickloom, store, tmp_path):
    (tmp_path / "logs").mkdir()
    for amount in (1, 2):
        quote = {"data": {"base": "ALP", "currency": "USD", "amount": amount}}
        (tmp_path / "logs" / f"{amount}.jsonl").write_text(json.dumps(quote))
    tickloom(f"load-quotes --source {{tmp}}/logs {STREAM_ARGS} --batch-limit 1")
    assert_same_rows(
        store.log(catalog.SPOT_QUOTES).read().select("amount"), [(1.0,), (2.0,)]
    )


def test_queries_are_listed_with_descriptions(tickloom, capsys):
    tickloom("queries")
    assert "feed_gaps: The pauses" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("requests --base-url https://feed.example/", "name the assets"),
        ("windows --topics {tmp}/topics --checkpoint {tmp}/run", "name the topics"),
        ("expire --store jdbc:derby:memory:unused", "must be a folder"),
        (f"report {STORE_ARGS} --lookback soon", "--lookback"),
    ],
)
def test_invalid_arguments_are_rejected(tickloom, capsys, line, complaint):
    with pytest.raises(SystemExit):
        tickloom(line)
    assert complaint in capsys.readouterr().err
