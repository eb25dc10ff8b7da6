"""CLI subcommands. Each declares its options and passes them to one job."""

from collections.abc import Callable

from tickloom import schemas
from tickloom.cli.options import Invocation
from tickloom.jobs import archive, loads, reports, retention
from tickloom.jobs.runbook import run_all_stages
from tickloom.operators.responses import asset_requests
from tickloom.operators.spot import spot_or_error
from tickloom.plans.index import discover_queries
from tickloom.sources.captures import scan_json_lines, stream_lines
from tickloom.streaming import alerts, archiving, publishing, statistics, upserts
from tickloom.streaming.quote_files import start_quote_load
from tickloom.streaming.runner import to_console
from tickloom.streaming.sessions import start_sessions
from tickloom.streaming.ticker import print_entries, start_ticker

Action = Callable[[Invocation], None]

COMMANDS: dict[str, tuple[Action, tuple[str, ...]]] = {}

_WATCHLIST_OPTIONS = ("assets", "watchlist")
_SOURCE_OPTIONS = ("source", "format")
_TOPIC_OPTIONS = ("topics", "kafka")
_STORE_OPTIONS = ("store", "jdbc")
_FOLDER_OPTIONS = ("folder", "jdbc")
_STREAM_OPTIONS = ("checkpoint", "every", "limit")
_CONSUMER_OPTIONS = ("names", *_TOPIC_OPTIONS, *_STREAM_OPTIONS)
_RESULT_OPTIONS = ("output", "rows")
_REPORT_OPTIONS = ("as_of", "lookback", *_RESULT_OPTIONS)


def command(name: str, *options: str) -> Callable[[Action], Action]:
    """Register a subcommand, using the decorated function's docstring as its help text."""

    def register(action: Action) -> Action:
        COMMANDS[name] = (action, options)
        return action

    return register


@command(
    "run-all",
    *_WATCHLIST_OPTIONS,
    *_SOURCE_OPTIONS,
    *_TOPIC_OPTIONS,
    *_STORE_OPTIONS,
    "checkpoint",
    "limit",
    *_REPORT_OPTIONS,
)
def run_all(call: Invocation) -> None:
    """Run the full pipeline on new responses: ingestion, live statistics, archive and report."""
    results = run_all_stages(
        call.capture_stream(schemas.ASSET_RESPONSE_SCHEMA),
        call.watchlist(),
        call.topics(),
        call.store(),
        call.args.checkpoint,
        call.args.as_of_ms,
        call.args.lookback,
    )
    call.deliver(results)


@command("requests", *_WATCHLIST_OPTIONS, "base_url", *_RESULT_OPTIONS)
def list_requests(call: Invocation) -> None:
    """List the request URL and topic that collectors should use for each watchlist asset."""
    call.deliver(asset_requests(call.watchlist(), call.args.base_url))


@command(
    "ingest",
    *_WATCHLIST_OPTIONS,
    *_SOURCE_OPTIONS,
    *_TOPIC_OPTIONS,
    *_STORE_OPTIONS,
    *_STREAM_OPTIONS,
)
def ingest(call: Invocation) -> None:
    """Publish single-asset responses as ticks, one topic per asset."""
    responses = call.capture_stream(schemas.ASSET_RESPONSE_SCHEMA)
    publishing.start_ingest(
        responses, call.watchlist(), call.topics(), call.store(), call.run()
    ).awaitTermination()


@command(
    "fan-out", *_SOURCE_OPTIONS, *_TOPIC_OPTIONS, *_STORE_OPTIONS, *_STREAM_OPTIONS
)
def fan_out(call: Invocation) -> None:
    """Publish each list response's first asset to the full-record, supply and market topics."""
    responses = call.capture_stream(schemas.LIST_RESPONSE_SCHEMA)
    publishing.start_fan_out(
        responses, call.topics(), call.store(), call.run()
    ).awaitTermination()


@command(
    "windows",
    *_CONSUMER_OPTIONS,
    "window",
    "lateness",
    "unit",
    "mode",
    "target",
    "jdbc",
)
def windows(call: Invocation) -> None:
    """Stream windowed price statistics per topic to the console or a table."""
    if not call.args.store and not call.args.names:
        call.args.fail("name the topics to print, or give --store")
    args = call.args
    messages = call.messages()
    run = call.run()
    window_config = statistics.WindowConfig(args.window, args.lateness, args.time_unit)
    if not args.store:
        query = window_config.start(messages, run, args.mode, to_console)
    elif args.mode == "complete":
        query = statistics.start_live_windows(
            messages, call.store(), run, window_config
        )
    elif args.mode == "append":
        query = statistics.start_closed_windows(
            messages, call.store(), run, window_config
        )
    else:
        query = statistics.start_current_windows(
            messages, call.folder_store(), run, window_config
        )
    query.awaitTermination()


@command("archive", *_CONSUMER_OPTIONS, *_STORE_OPTIONS)
def append_to_archive(call: Invocation) -> None:
    """Append the topics' messages to the archive."""
    archiving.start_archive(
        call.messages(), call.store(), call.run()
    ).awaitTermination()


@command("archive-legacy", "topic", *_TOPIC_OPTIONS, *_STREAM_OPTIONS, *_STORE_OPTIONS)
def append_to_legacy_archive(call: Invocation) -> None:
    """Append one topic's messages to the legacy archive."""
    messages = call.topics().subscribe([call.args.topic])
    archiving.start_legacy_archive(
        messages, call.store(), call.run()
    ).awaitTermination()


@command("report", "archive", *_STORE_OPTIONS, *_REPORT_OPTIONS)
def report(call: Invocation) -> None:
    """Overwrite the results table with per-asset metrics for the lookback window."""
    archive_table = call.archive()
    store = call.store()
    args = call.args
    call.deliver(
        reports.write_trailing_report(
            archive_table, store, args.as_of_ms, args.lookback
        )
    )


@command("ticker", *_SOURCE_OPTIONS, *_STORE_OPTIONS, *_RESULT_OPTIONS)
def ticker(call: Invocation) -> None:
    """Show the time, name, symbol and price of each list response's first asset."""
    call.deliver(
        loads.read_ticker(call.capture(schemas.LIST_RESPONSE_SCHEMA), call.store())
    )


@command("live-ticker", *_SOURCE_OPTIONS, *_FOLDER_OPTIONS, *_STREAM_OPTIONS, "quiet")
def live_ticker(call: Invocation) -> None:
    """Log and print the first asset's price, or an error, for each incoming list response."""
    responses = call.capture_stream(schemas.LIST_RESPONSE_SCHEMA)
    print_fn = None if call.args.quiet else print_entries
    start_ticker(
        responses, call.folder_store(), call.run(), print_fn
    ).awaitTermination()


@command("spot", *_SOURCE_OPTIONS, *_RESULT_OPTIONS)
def spot(call: Invocation) -> None:
    """Pass through valid spot quotes and replace invalid ones with an error object."""
    call.deliver(spot_or_error(call.capture(schemas.SPOT_RESPONSE_SCHEMA)))


@command("replies", *_SOURCE_OPTIONS, *_STORE_OPTIONS, *_RESULT_OPTIONS)
def replies(call: Invocation) -> None:
    """Read captured relay replies as JSON Lines."""
    call.deliver(
        loads.read_replies(call.capture(schemas.RELAY_REPLY_SCHEMA), call.store())
    )


@command("json-lines", "source", *_RESULT_OPTIONS)
def json_lines(call: Invocation) -> None:
    """Read a folder of JSON Lines files and flag malformed lines."""
    call.deliver(scan_json_lines(call.spark, call.args.source))


@command("load-quotes", "source", *_FOLDER_OPTIONS, *_STREAM_OPTIONS)
def load_quotes(call: Invocation) -> None:
    """Incrementally load quotes from a folder of relay logs and quarantine all other lines."""
    lines = stream_lines(call.spark, call.args.source, call.args.batch_limit)
    start_quote_load(lines, call.folder_store(), call.run()).awaitTermination()


@command("sessions", *_CONSUMER_OPTIONS, *_FOLDER_OPTIONS)
def sessions(call: Invocation) -> None:
    """Sessionize each topic's messages into periods of uninterrupted collection."""
    start_sessions(call.messages(), call.folder_store(), call.run()).awaitTermination()


@command("delays", *_CONSUMER_OPTIONS, *_FOLDER_OPTIONS)
def delays(call: Invocation) -> None:
    """Track feed-to-broker latency percentiles."""
    store = call.folder_store()
    statistics.start_delivery_delays(
        call.messages(), store, call.run()
    ).awaitTermination()


@command("unique-ticks", *_CONSUMER_OPTIONS, *_FOLDER_OPTIONS)
def unique_ticks(call: Invocation) -> None:
    """Deduplicate ticks from the topics and write them to the store."""
    archiving.start_dedupe(
        call.messages(), call.folder_store(), call.run()
    ).awaitTermination()


@command("latest-quotes", *_CONSUMER_OPTIONS, *_FOLDER_OPTIONS)
def latest_quotes(call: Invocation) -> None:
    """Upsert the latest quote for each asset."""
    upserts.start_latest_quotes(
        call.messages(), call.folder_store(), call.run()
    ).awaitTermination()


@command("daily-summaries", *_CONSUMER_OPTIONS, *_FOLDER_OPTIONS, "archive", "handover")
def daily_summaries(call: Invocation) -> None:
    """Bootstrap daily totals from the archive, then update them incrementally from the topics."""
    ticks = call.archive().read()
    upserts.start_daily_summaries(
        call.messages(), call.folder_store(), call.run(), ticks, call.args.handover_ms
    ).awaitTermination()


@command("join-views", *_TOPIC_OPTIONS, *_STREAM_OPTIONS, *_FOLDER_OPTIONS)
def join_views(call: Invocation) -> None:
    """Join the supply and market view streams."""
    messages = call.topics().subscribe([schemas.SUPPLY_TOPIC, schemas.MARKET_TOPIC])
    upserts.start_view_join(
        messages, call.folder_store(), call.run()
    ).awaitTermination()


@command("jump-alerts", *_CONSUMER_OPTIONS, *_FOLDER_OPTIONS)
def jump_alerts(call: Invocation) -> None:
    """Append an alert whenever a price moves more than five percent in one tick."""
    alerts.start_jump_alerts(
        call.messages(), call.folder_store(), call.run()
    ).awaitTermination()


@command("breakouts", *_CONSUMER_OPTIONS, *_FOLDER_OPTIONS, "archive")
def breakouts(call: Invocation) -> None:
    """Append ticks priced outside their asset's previous-day range."""
    alerts.start_range_breakouts(
        call.messages(), call.folder_store(), call.run(), call.archive()
    ).awaitTermination()


@command("load-lists", *_SOURCE_OPTIONS, *_STORE_OPTIONS)
def load_lists(call: Invocation) -> None:
    """Store every entry of the list responses as a tick."""
    loads.load_list_entries(call.capture(schemas.LIST_RESPONSE_SCHEMA), call.store())


@command("recover", "topic", *_TOPIC_OPTIONS, *_STORE_OPTIONS)
def recover(call: Invocation) -> None:
    """Recover and store full ticks from a topic that contains both payload formats."""
    loads.recover_ticks(call.topics().read([call.args.topic]), call.store())


@command("backfill", "archive", *_FOLDER_OPTIONS, "days")
def backfill(call: Invocation) -> None:
    """Recompute the stored window statistics from the archive."""
    reports.backfill_windows(call.archive(), call.folder_store(), call.days())


@command("report-history", "archive", *_FOLDER_OPTIONS, "days")
def report_history(call: Invocation) -> None:
    """Recompute the stored history of the trailing report."""
    reports.write_report_history(call.archive(), call.folder_store(), call.days())


@command("asset-history", "archive", *_STORE_OPTIONS)
def asset_history(call: Invocation) -> None:
    """Rebuild the history table of each asset's symbols, names and explorers."""
    archive.write_asset_history(call.archive(), call.store())


@command("check", "archive", *_STORE_OPTIONS, "as_of", *_RESULT_OPTIONS)
def check(call: Invocation) -> None:
    """Count violations of the market consistency rules and quarantine the failing rows."""
    call.deliver(
        archive.check_consistency(call.archive(), call.store(), call.as_of_ms())
    )


@command("dedupe", "archive", *_STORE_OPTIONS)
def dedupe(call: Invocation) -> None:
    """Write a copy of the archive deduplicated by asset and timestamp."""
    archive.write_deduped_archive(call.archive(), call.store())


@command("repair", "archive", *_STORE_OPTIONS)
def repair(call: Invocation) -> None:
    """Write a copy of the archive with IDs, timestamp units and missing prices repaired."""
    archive.write_repaired_archive(call.archive(), call.store())


@command("merge-missed", "names", *_TOPIC_OPTIONS, *_STORE_OPTIONS, *_RESULT_OPTIONS)
def merge_missed(call: Invocation) -> None:
    """Insert ticks that are still retained in the topics but missing from the archive."""
    call.deliver(
        archive.merge_from_topics(call.topics().read(call.args.names), call.store())
    )


@command("migrate", "legacy", *_STORE_OPTIONS)
def migrate(call: Invocation) -> None:
    """Migrate valid rows from a legacy archive to the current archive."""
    _, counts = archive.migrate_legacy(call.legacy_rows(), call.store())
    print(counts)


@command("export", "archive", *_FOLDER_OPTIONS, *_RESULT_OPTIONS)
def export(call: Invocation) -> None:
    """Export the archive partitioned by UTC day and show the manifest."""
    call.deliver(archive.export_by_day(call.archive(), call.folder_store()))


@command("expire", *_FOLDER_OPTIONS, "as_of", "keep")
def expire(call: Invocation) -> None:
    """Replace archived ticks older than the retention period with hourly rollups."""
    retention.expire_ticks(call.folder_store(), call.as_of_ms(), call.args.keep)


@command("compact", *_FOLDER_OPTIONS, "as_of")
def compact(call: Invocation) -> None:
    """Compact small files in the archive partitions for completed days."""
    print("Compacted:", *retention.compact_days(call.folder_store(), call.as_of_ms()))


@command("replay", "archive_only", "jdbc", *_TOPIC_OPTIONS)
def replay(call: Invocation) -> None:
    """Replay archived ticks to their topics."""
    archive.replay_to_topics(call.archive(), call.topics())


@command("queries")
def list_queries(call: Invocation) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__}")


@command("query", "query", "data", *_RESULT_OPTIONS)
def run_query(call: Invocation) -> None:
    """Run a built-in query against a dataset folder."""
    call.deliver(discover_queries()[call.args.query](call.spark, call.args.data))
