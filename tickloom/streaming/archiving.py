"""Streams that append topic messages to tick tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.joins import LookupTable
from tickloom.operators.messages import (
    decode_legacy_ticks,
    decode_ticks,
    validate_messages,
)
from tickloom.operators.responses import watched_assets
from tickloom.operators.upkeep import covering_time_spans
from tickloom.operators.verdicts import accepted, rejected
from tickloom.schemas import TICK_FIELDS
from tickloom.scratch import cached
from tickloom.sources import catalog
from tickloom.sources.layout import TableSpec
from tickloom.sources.stores import FolderStore, Store
from tickloom.streaming.runner import StreamRun


def filter_watched_topics(messages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Filter `messages` to the topics of watched assets. The watchlist can be of any size."""
    topic_lookup = LookupTable(watched_assets(watchlist).toDF("topic"), ["topic"])
    return topic_lookup.join(messages, spread_by="message_id")


def start_archive(messages: DataFrame, store: Store, run: StreamRun) -> StreamingQuery:
    """Append one archive row per message, including malformed messages."""
    return _start_append_stream(decode_ticks(messages), store, catalog.ARCHIVE, run)


def start_legacy_archive(
    messages: DataFrame, store: Store, run: StreamRun
) -> StreamingQuery:
    """Append one row per message to the legacy archive, a separate table from the current one."""
    return _start_append_stream(
        decode_legacy_ticks(messages), store, catalog.LEGACY_ARCHIVE, run
    )


def _start_append_stream(
    ticks: DataFrame, store: Store, spec: TableSpec, run: StreamRun
) -> StreamingQuery:
    """Start a stream that appends `ticks` to the table.

    The table is created up front so that readers can tell an empty archive from a wrong path.
    """
    table = store.log(spec)
    table.create()
    return run.start(ticks, table.append)


def start_dedupe(
    messages: DataFrame, store: FolderStore, run: StreamRun
) -> StreamingQuery:
    """Append deduplicated ticks and quarantine invalid messages.

    Duplicates can arrive arbitrarily late, so a state store would have to retain every tick forever.
    The table already does, so each batch is deduplicated against the stored rows in its time range.
    """
    table = store.log(catalog.UNIQUE_TICKS)

    def append_new_ticks(validated_df: DataFrame, load_id: str) -> None:
        with cached(validated_df):
            ticks = accepted(validated_df).select(*TICK_FIELDS)
            existing_ticks = table.read_other_loads(covering_time_spans(ticks), load_id)
            table.append(ticks.distinct().subtract(existing_ticks), load_id)
            store.log(catalog.MESSAGE_REJECTS).append(rejected(validated_df), load_id)

    return run.start(validate_messages(messages), append_new_ticks)
