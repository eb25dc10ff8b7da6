"""Streaming sessionization of each topic's ticks. The sessions table is the only state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import END_OF_TIME, WINDOW, Span
from tickloom.operators.messages import decode_window_ticks
from tickloom.operators.sessions import (
    merge_partial_sessions,
    build_partial_sessions,
    with_session,
)
from tickloom.schemas import BOOLEAN, record
from tickloom.scratch import materialize
from tickloom.sources import catalog
from tickloom.sources.redo import RedoLog
from tickloom.sources.stores import FolderStore
from tickloom.streaming.runner import StreamRun


def start_sessions(
    messages: DataFrame, store: FolderStore, run: StreamRun, gap_ms: int = WINDOW
) -> StreamingQuery:
    """Maintain a table of sessions, partitioned by the day of their last tick.

    A late tick may merge two sessions. Each batch reads the sessions that end late enough to
    merge with it, and rewrites only the partitions that gain or lose a session.
    """
    table = store.table(catalog.FEED_SESSIONS)
    columns = table.spec.schema.names

    def build_updated_partitions(
        partial_sessions: DataFrame, earliest_ms: int
    ) -> DataFrame:
        recent_sessions = table.read_spans([Span(earliest_ms - gap_ms, END_OF_TIME)])
        combined_df = _with_tombstone_flag(recent_sessions, is_gone=True).unionByName(
            _with_tombstone_flag(partial_sessions, is_gone=False)
        )
        has_new_data = ~every("is_gone").over(Window.partitionBy("topic", "session"))
        affected_df = (
            with_session(combined_df, gap_ms)
            .withColumn("touched", has_new_data)
            .filter("touched")
        )
        merged_df = _with_tombstone_flag(
            merge_partial_sessions(affected_df), is_gone=False
        )
        changes_df = materialize(
            merged_df.union(affected_df.filter("is_gone").select(merged_df.columns))
        )

        existing_df = table.read_periods(table.count_by_period(changes_df))
        unchanged_df = existing_df.subtract(
            changes_df.filter("is_gone").select(columns)
        )
        return changes_df.unionByName(_with_tombstone_flag(unchanged_df, is_gone=False))

    def rewrite_partitions(staged_df: DataFrame, _: str) -> None:
        table.rewrite_periods(
            table.count_by_period(staged_df), staged_df.filter(~col("is_gone"))
        )

    redo_log = RedoLog(
        table.redo_folder,
        record(table.spec.schema, is_gone=BOOLEAN),
        rewrite_partitions,
    )

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        partial_sessions = materialize(build_partial_sessions(batch_df, gap_ms))
        earliest_ms = partial_sessions.agg(F.min("first_ms")).first()[0]
        if earliest_ms is not None:
            redo_log.commit(
                load_id, lambda: build_updated_partitions(partial_sessions, earliest_ms)
            )

    return run.start(decode_window_ticks(messages, ["priceUsd"]), merge_batch)


def feed_sessions(store: FolderStore) -> DataFrame:
    """Read the stored sessions with their price statistics."""
    return store.table(catalog.FEED_SESSIONS).read().drop("price_sum", "price_count")


def _with_tombstone_flag(sessions: DataFrame, is_gone: bool) -> DataFrame:
    """Add the `is_gone` tombstone flag.

    It marks a stored session, which is replaced by the merged session if a batch affects it.
    """
    return sessions.withColumn("is_gone", lit(is_gone))
