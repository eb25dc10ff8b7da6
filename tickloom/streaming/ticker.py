"""The streaming ticker: a sequentially numbered log with one entry per asset list response."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.asset_lists import leader_ticker, ticker_entries
from tickloom.operators.sequences import with_balanced_slices, with_running_sum
from tickloom.operators.verdicts import rejected
from tickloom.scratch import materialize
from tickloom.sources import catalog
from tickloom.sources.redo import RedoLog
from tickloom.sources.stores import FolderStore
from tickloom.streaming.runner import StreamRun

CAPTURE_ORDER = ("fetched_ms", "response_id")


def start_ticker(
    responses: DataFrame,
    store: FolderStore,
    run: StreamRun,
    show: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Log each response as its leading asset's price or an error, and store failures in full.

    Each batch is sorted in capture order and continues the previous batch's numbering, so batches
    should also arrive in that order. Entries and the last sequence number are committed together:
    a restart neither loses nor duplicates an entry. `show` is then called with the batch's entries,
    and is called again if the stream failed before the batch was marked complete.
    """
    ticker_log = store.log(catalog.TICKER_LOG)
    log_end_table = store.table(catalog.TICKER_LOG_END)

    def write_entries(entries: DataFrame, load_id: str) -> None:
        ticker_log.append(entries.sort("log_no"), load_id)
        log_end_table.overwrite(entries.agg(F.max("log_no").alias("log_no")))
        if show:
            show(entries)

    def assign_log_numbers(entries: DataFrame) -> DataFrame:
        log_end = log_end_table.read().first()
        sliced = materialize(with_balanced_slices(entries, [], CAPTURE_ORDER))
        numbered = with_running_sum(
            sliced, [], col("slice_no"), CAPTURE_ORDER, {"place": lit(1)}
        )
        return numbered.withColumn(
            "log_no", col("place") + (log_end.log_no if log_end else 0)
        )

    redo_log = RedoLog(ticker_log.redo_folder, ticker_log.spec.schema, write_entries)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        materialized = materialize(batch)
        if not materialized.isEmpty():
            store.log(catalog.LIVE_TICKER_FAILURES).append(
                rejected(materialized), load_id
            )
            redo_log.commit(
                load_id, lambda: assign_log_numbers(ticker_entries(materialized))
            )

    return run.start(leader_ticker(responses), write_batch)


def print_entries(entries: DataFrame) -> None:
    """Print log entries in order and untruncated. They are fetched one partition at a time."""
    lines = entries.sort("log_no").select(concat_ws(" ", "log_text", "detail"))
    for (line,) in lines.toLocalIterator():
        print(line)
