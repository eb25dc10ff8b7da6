"""Batch jobs that aggregate the archive into report tables."""

from pyspark.sql import DataFrame

from tickloom.functions.times import LOOKBACK, WINDOW, Span
from tickloom.operators.summaries import asset_summary, lookback_bounds, report_history
from tickloom.operators.windows import window_stats, with_event_time
from tickloom.sources import catalog
from tickloom.sources.folders import FolderTable
from tickloom.sources.layout import cluster_by_time
from tickloom.sources.stores import FolderStore, Store, TickSource


def write_trailing_report(
    archive: TickSource,
    store: Store,
    as_of_ms: int | None = None,
    lookback_ms: int = LOOKBACK,
) -> DataFrame:
    """Overwrite the report table with each asset's summary of the last `lookback_ms`.

    Returns the stored rows. If the archive has no ticks in that window, the table is emptied.
    """
    report_table = store.table(catalog.PRICE_REPORT)
    report_table.replace(
        asset_summary(archive.read_spans([lookback_bounds(as_of_ms, lookback_ms)]))
    )
    return report_table.read()


def backfill_windows(
    archive: TickSource, store: FolderStore, days: Span | None = None
) -> DataFrame:
    """Recompute per-asset window statistics for the given whole days (default: all days)."""
    ticks = archive.read_spans([days]) if days else archive.read()
    windows = window_stats(with_event_time(ticks), WINDOW, by=["id"])
    return _overwrite_days(store.table(catalog.ASSET_WINDOWS), windows, days)


def write_report_history(
    archive: TickSource, store: FolderStore, days: Span | None = None
) -> DataFrame:
    """Recompute the trailing reports for the given whole days (default: all days)."""
    if days:
        ticks = archive.read_spans([Span(days.first_ms - LOOKBACK, days.last_ms)])
        history = report_history(ticks).filter(days.holds("as_of_ms"))
    else:
        history = report_history(archive.read())
    return _overwrite_days(store.table(catalog.REPORT_HISTORY), history, days)


def _overwrite_days(table: FolderTable, df: DataFrame, days: Span | None) -> DataFrame:
    df = cluster_by_time(df, table.spec.time)
    if days:
        table.replace_span(df, days)
    else:
        table.replace(df)
    return table.read()
