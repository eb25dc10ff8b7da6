"""Table definitions for all job outputs."""

from tickloom.functions.figures import TOTALS_SCHEMA
from tickloom.schemas import (
    ASSET_RESPONSE_SCHEMA,
    BOOLEAN,
    DOUBLE,
    INT,
    LEGACY_TICK_SCHEMA,
    LIST_RESPONSE_SCHEMA,
    LONG,
    MESSAGE_SCHEMA,
    RELAY_REPLY_SCHEMA,
    STRING,
    TICK_SCHEMA,
    pick,
    record,
)
from tickloom.sources.layout import BY_HOUR, TableSpec

_REPORT_SCHEMA = record(
    id=STRING, average_price=DOUBLE, max_price=DOUBLE, total_volume=DOUBLE
)
_WINDOW_SCHEMA = record(
    start_ms=LONG,
    end_ms=LONG,
    avg_price_USD=DOUBLE,
    total_volume_USD=DOUBLE,
    max_price_USD=DOUBLE,
    tick_count=LONG,
)
_TOPIC_WINDOW_SCHEMA = record(record(topic=STRING), _WINDOW_SCHEMA)
_ALERT_SCHEMA = record(message_id=LONG, id=STRING, timestamp=LONG, price=DOUBLE)
_FILE_LINE_SCHEMA = record(file=STRING, line_no=LONG, line_text=STRING)

# Ticks.
ARCHIVE = TableSpec("crypto_assets", TICK_SCHEMA, time="timestamp", is_source=True)
LEGACY_ARCHIVE = TableSpec("legacy_assets", LEGACY_TICK_SCHEMA, is_source=True)
DEDUPED_ARCHIVE = TableSpec(
    "deduped_assets", record(TICK_SCHEMA, copies=LONG, versions=LONG), time="timestamp"
)
REPAIRED_ARCHIVE = TableSpec(
    "repaired_assets",
    record(
        TICK_SCHEMA, id_repaired=BOOLEAN, time_repaired=BOOLEAN, price_repaired=BOOLEAN
    ),
    time="timestamp",
)
ARCHIVE_EXPORT = TableSpec("exported_assets", TICK_SCHEMA, time="timestamp")
UNIQUE_TICKS = TableSpec("unique_ticks", TICK_SCHEMA, time="timestamp")
LIST_TICKS = TableSpec(
    "list_ticks",
    record(record(response_id=LONG, entry_no=INT), TICK_SCHEMA),
    time="timestamp",
)
RECOVERED_TICKS = TableSpec(
    "recovered_ticks",
    record(record(message_id=LONG), TICK_SCHEMA, time_from_arrival=BOOLEAN),
    time="timestamp",
)

# Reports over the archive.
PRICE_REPORT = TableSpec("price_analysis_results", _REPORT_SCHEMA)
REPORT_HISTORY = TableSpec(
    "price_report_history",
    record(record(as_of_ms=LONG), _REPORT_SCHEMA),
    time="as_of_ms",
)
ASSET_WINDOWS = TableSpec(
    "asset_windows", record(record(id=STRING), _WINDOW_SCHEMA), time="start_ms"
)
HOURLY_SUMMARIES = TableSpec(
    "hourly_summaries",
    record(record(id=STRING, hour_ms=LONG), TOTALS_SCHEMA),
    time="hour_ms",
)
ASSET_HISTORY = TableSpec(
    "asset_history",
    record(
        record(id=STRING, version=INT),
        pick(TICK_SCHEMA, ["symbol", "name", "explorer"]),
        valid_from_ms=LONG,
        valid_to_ms=LONG,
    ),
)

# Tables maintained by streaming jobs.
LIVE_WINDOWS = TableSpec("live_windows", _TOPIC_WINDOW_SCHEMA)
OPEN_WINDOWS = TableSpec(
    "open_windows",
    record(
        record(topic=STRING, start_ms=LONG, end_ms=LONG, last_ms=LONG), TOTALS_SCHEMA
    ),
)
CLOSED_WINDOWS = TableSpec("closed_windows", _TOPIC_WINDOW_SCHEMA, time="start_ms")
CURRENT_WINDOWS = TableSpec(
    "current_windows",
    _TOPIC_WINDOW_SCHEMA,
    keys=("topic", "start_ms"),
    time="start_ms",
    period=BY_HOUR,
)
FEED_SESSIONS = TableSpec(
    "feed_sessions",
    record(
        record(topic=STRING, first_ms=LONG, last_ms=LONG),
        pick(_WINDOW_SCHEMA, ["tick_count", "avg_price_USD", "max_price_USD"]),
        pick(TOTALS_SCHEMA, ["price_sum", "price_count"]),
    ),
    time="last_ms",
)
DELIVERY_DELAYS = TableSpec(
    "delivery_delays",
    record(
        start_ms=LONG,
        message_count=LONG,
        max_delay_ms=LONG,
        p50_ms=LONG,
        p90_ms=LONG,
        p99_ms=LONG,
    ),
    keys=("start_ms",),
    time="start_ms",
)
LATEST_QUOTES = TableSpec(
    "latest_quotes",
    record(
        record(id=STRING, message_id=LONG),
        pick(TICK_SCHEMA, ["timestamp", "priceUsd", "marketCapUsd", "volumeUsd24Hr"]),
        arrived_ms=LONG,
    ),
    keys=("id",),
)
DAILY_SUMMARIES = TableSpec(
    "daily_summaries",
    record(record(id=STRING, day_ms=LONG), TOTALS_SCHEMA),
    keys=("id", "day_ms"),
    time="day_ms",
)
JOINED_VIEWS = TableSpec(
    "joined_views",
    record(
        id=STRING,
        start_ms=LONG,
        supply_view=record(
            arrived_ms=LONG, message_id=LONG, supply=DOUBLE, marketCapUsd=DOUBLE
        ),
        market_view=record(
            arrived_ms=LONG, message_id=LONG, priceUsd=DOUBLE, volumeUsd24Hr=DOUBLE
        ),
    ),
    keys=("id", "start_ms"),
    time="start_ms",
    period=BY_HOUR,
)
PRICE_JUMPS = TableSpec(
    "price_jumps",
    record(_ALERT_SCHEMA, previous_ms=LONG, previous_price=DOUBLE, ratio=DOUBLE),
)
LAST_PRICES = TableSpec(
    "last_prices", pick(_ALERT_SCHEMA, ["id", "timestamp", "price"])
)
RANGE_BREAKOUTS = TableSpec(
    "range_breakouts", record(_ALERT_SCHEMA, side=STRING, broken_bound=DOUBLE)
)
SPOT_QUOTES = TableSpec(
    "spot_quotes",
    record(_FILE_LINE_SCHEMA, base=STRING, currency=STRING, amount=DOUBLE),
)
TICKER_LOG = TableSpec(
    "ticker_log", record(response_id=LONG, log_no=LONG, log_text=STRING, detail=STRING)
)
TICKER_LOG_END = TableSpec("ticker_log_end", record(log_no=LONG))

# Quarantine tables: rejected input records, stored in full with the rejection reason.
ASSET_REJECTS = TableSpec(
    "rejected_asset_responses",
    record(ASSET_RESPONSE_SCHEMA, reason=STRING, bad_field=STRING),
)
LIST_REJECTS = TableSpec(
    "rejected_list_responses",
    record(LIST_RESPONSE_SCHEMA, reason=STRING, missing_key=STRING, messages_sent=INT),
)
ENTRY_REJECTS = TableSpec(
    "rejected_list_entries",
    record(
        response_id=LONG,
        entry_no=INT,
        status=INT,
        content=STRING,
        reason=STRING,
        bad_field=STRING,
    ),
)
TICKER_FAILURES = TableSpec(
    "failed_ticker_responses", record(LIST_RESPONSE_SCHEMA, reason=STRING)
)
LIVE_TICKER_FAILURES = TableSpec("failed_live_ticker_responses", TICKER_FAILURES.schema)
REPLY_FAILURES = TableSpec("failed_replies", RELAY_REPLY_SCHEMA)
QUOTE_QUARANTINE = TableSpec(
    "quote_quarantine", record(_FILE_LINE_SCHEMA, outcome=STRING)
)
MESSAGE_REJECTS = TableSpec("rejected_messages", record(MESSAGE_SCHEMA, reason=STRING))
UNMERGED_MESSAGES = TableSpec("unmerged_messages", MESSAGE_REJECTS.schema)
UNRECOVERED_MESSAGES = TableSpec("unrecovered_messages", MESSAGE_REJECTS.schema)
KEYLESS_TICKS = TableSpec("keyless_ticks", TICK_SCHEMA)
IRREPARABLE_TICKS = TableSpec("irreparable_ticks", TICK_SCHEMA)
INCONSISTENT_TICKS = TableSpec(
    "inconsistent_ticks", record(TICK_SCHEMA, broken_rules=STRING)
)
LEGACY_QUARANTINE = TableSpec(
    "legacy_quarantine", record(LEGACY_TICK_SCHEMA, reason=STRING)
)
