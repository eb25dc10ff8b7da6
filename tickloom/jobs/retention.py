"""Archive retention: compact small files and roll up expired ticks into hourly summaries."""

import uuid
from functools import partial, reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, lit, struct, when

from tickloom.functions.expressions import create_empty_df
from tickloom.functions.figures import metrics_from_totals, merge_totals_aggs
from tickloom.functions.times import BEGINNING_OF_TIME, DAY, HOUR, Span
from tickloom.operators.summaries import hourly_totals
from tickloom.schemas import INT, STRING, TICK_FIELDS, TICK_KEY, record
from tickloom.sources import catalog
from tickloom.sources.folders import MERGED_LOAD_PREFIX
from tickloom.sources.redo import RedoLog
from tickloom.sources.stores import FolderStore

RETENTION = DAY
# Grace period after midnight during which late ticks may still be appended to the previous day.
COMPACTION_DELAY = 2 * HOUR
ROWS_PER_FILE = 2_000_000

# Each rewrite record holds either a summary, a retained tick or a load to replace.
# `files` is the target file count for the load's day, or null if unspecified.
_REWRITE_SCHEMA = record(
    summary=catalog.HOURLY_SUMMARIES.schema,
    kept=catalog.ARCHIVE.schema,
    replaced=record(period=STRING, load_id=STRING, files=INT),
)
# A column that is never null for each record type. Parquet has statistics for leaf fields but not
# for structs, so filtering on a field lets scans for the small record types skip the tick files.
_PART_MARKER_COLUMNS = {
    "summary": "summary.tick_count",
    "kept": "kept",
    "replaced": "replaced.period",
}


def expiry_cutoff(as_of_ms: int, retention_ms: int = RETENTION) -> int:
    """Return the latest hour boundary at least `retention_ms` before `as_of_ms`."""
    return (as_of_ms - retention_ms) // HOUR * HOUR


def expire_ticks(
    store: FolderStore, as_of_ms: int, retention_ms: int = RETENTION
) -> None:
    """Roll up ticks older than the cutoff into hourly summaries and delete them from the archive.

    Only day partitions with expired ticks are read and rewritten. The new contents of both tables
    are saved to a redo log before either is modified, so a rerun after a crash neither loses nor
    double-counts ticks. Nothing may be appended to a day while it is being rewritten.
    """
    archive = store.log(catalog.ARCHIVE)
    summaries = store.table(catalog.HOURLY_SUMMARIES)
    expired_span = Span(BEGINNING_OF_TIME, expiry_cutoff(as_of_ms, retention_ms) - 1)

    def build_records() -> DataFrame:
        days = archive.count_by_period(archive.read_spans([expired_span]))
        ticks = archive.read_loads(days)
        is_expired = expired_span.holds("timestamp").eqNullSafe(True)
        totals = summaries.read_periods(days).unionByName(
            hourly_totals(ticks.filter(is_expired))
        )
        return _build_rewrite_records(
            _merge_hourly_totals(totals),
            ticks.filter(~is_expired),
            archive.loads_of(ticks),
        )

    _rewrite_log(store).commit(uuid.uuid4().hex, build_records)


def compact_days(
    store: FolderStore,
    as_of_ms: int,
    delay_ms: int = COMPACTION_DELAY,
    rows_per_file: int = ROWS_PER_FILE,
) -> list[str]:
    """Compact day partitions that ended at least `delay_ms` ago, and return the compacted days.

    The archive stream writes small files for every micro-batch. Compacted files hold up to about
    `rows_per_file` rows, sorted by asset and time, which improves compression and lets a scan for
    one asset skip most files. A day is compacted only if that reduces its file count. As with
    expiry, a rerun completes an interrupted run.
    """
    archive = store.log(catalog.ARCHIVE)
    redo_log = _rewrite_log(store)
    empty_totals = create_empty_df(store.spark, catalog.HOURLY_SUMMARIES.schema)
    redo_log.recover()
    compacted_days = []
    for day in archive.fragmented_periods(as_of_ms - delay_ms):
        ticks = archive.read_loads([day])
        num_files = ceil(ticks.count() / rows_per_file)
        if num_files < archive.file_count(day):
            build_records = partial(
                _build_rewrite_records,
                empty_totals,
                ticks,
                archive.loads_of(ticks),
                num_files,
            )
            redo_log.commit(MERGED_LOAD_PREFIX + uuid.uuid4().hex, build_records)
            compacted_days.append(day)
    return compacted_days


def read_hourly_stats(store: FolderStore) -> DataFrame:
    """Return hourly metrics per asset, combining the summaries with the remaining raw ticks.

    `tier` is `summary` for any hour that has been rolled up, even if late ticks arrived afterwards.
    """
    summaries = (
        store.table(catalog.HOURLY_SUMMARIES).read().withColumn("is_folded", lit(True))
    )
    ticks = store.log(catalog.ARCHIVE).read().filter(col("timestamp").isNotNull())
    totals = summaries.unionByName(
        hourly_totals(ticks).withColumn("is_folded", lit(False))
    )
    tier = when(bool_or("is_folded"), "summary").otherwise("raw")
    return (
        totals.groupBy("id", "hour_ms")
        .agg(tier.alias("tier"), *merge_totals_aggs())
        .select("id", "hour_ms", "tier", "tick_count", *metrics_from_totals())
    )


def _build_rewrite_records(
    totals: DataFrame, kept: DataFrame, loads: DataFrame, files: int | None = None
) -> DataFrame:
    replaced_loads = loads.withColumn("files", lit(files).cast(INT))
    parts = zip(
        _REWRITE_SCHEMA.names,
        (totals, kept.select(*TICK_FIELDS), replaced_loads),
        strict=True,
    )
    struct_dfs = [df.select(struct("*").alias(name)) for name, df in parts]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)


def _rewrite_log(store: FolderStore) -> RedoLog:
    """Build the redo log that overwrites the summaries and ticks of each affected day."""
    archive = store.log(catalog.ARCHIVE)
    summaries = store.table(catalog.HOURLY_SUMMARIES)

    def apply_rewrite(records: DataFrame, change_id: str) -> None:
        totals, retained_ticks, replaced_loads = (
            records.filter(col(marker_col).isNotNull()).select(f"{part}.*")
            for part, marker_col in _PART_MARKER_COLUMNS.items()
        )
        summaries.replace_periods(totals)
        # This collects only the names of the subdirectories that were read, not data rows.
        days = (
            replaced_loads.groupBy("period", "files")
            .agg(collect_set("load_id"))
            .collect()
        )
        for day, num_files, load_ids in days:
            ticks = (
                _range_partition_ticks(retained_ticks, num_files)
                if num_files
                else retained_ticks
            )
            archive.rewrite_period(day, set(load_ids), ticks, change_id)

    return RedoLog(archive.redo_folder, _REWRITE_SCHEMA, apply_rewrite)


def _range_partition_ticks(ticks: DataFrame, files: int) -> DataFrame:
    """Range-partition and sort by asset and time, spreading skewed assets over files and tasks."""
    return ticks.repartitionByRange(files, *TICK_KEY).sortWithinPartitions(*TICK_KEY)


def _merge_hourly_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("id", "hour_ms").agg(*merge_totals_aggs())
