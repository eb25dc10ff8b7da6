"""Stateful streams that aggregate messages by time window.

The window statistics come in three forms, which differ in how they handle late ticks:

* live: every tick counts and all windows are emitted after each batch, so state is unbounded;
* closed: a window is appended once, when the watermark passes it, and then evicted from state;
* current: changed windows are upserted immediately, and evicted when the watermark passes them.

Use the last two for streams that run indefinitely.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, percentile_approx, try_subtract
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import LATENESS, WINDOW, floor_to
from tickloom.operators.messages import decode_window_ticks
from tickloom.operators.upkeep import first_per_key
from tickloom.operators.windows import (
    TimeUnit,
    is_behind_watermark,
    stats_from_totals,
    window_stats,
    window_totals,
    with_event_time,
    merge_on_time_arrivals,
)
from tickloom.schemas import BOOLEAN, record
from tickloom.sources import catalog
from tickloom.sources.folders import FolderTable
from tickloom.sources.redo import RedoLog
from tickloom.sources.stores import FolderStore, Store
from tickloom.streaming.runner import BatchWriter, OutputMode, StreamRun

_TOPIC_GROUP_KEYS = ("topic",)
_DELAY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_DELAY_ACCURACY = 2000


@dataclass(frozen=True)
class WindowConfig:
    """The window size, the allowed lateness, and the unit of payload timestamps."""

    size_ms: int = WINDOW
    lateness_ms: int = LATENESS
    unit: TimeUnit = "ms"

    def start(
        self,
        messages: DataFrame,
        run: StreamRun,
        mode: OutputMode,
        write_batch: BatchWriter,
    ) -> StreamingQuery:
        """Start a query that writes stats for all, changed or closed windows, based on `mode`."""
        ticks = with_event_time(decode_window_ticks(messages), self.unit)
        if mode == "complete":
            return run.start(
                window_stats(ticks, self.size_ms, _TOPIC_GROUP_KEYS), write_batch, mode
            )

        # Open windows are stored in a table in the checkpoint. One of them always holds the
        # latest event, so the watermark also survives a restart.
        state = FolderStore(ticks.sparkSession, run.checkpoint).table(
            catalog.OPEN_WINDOWS
        )

        def write_windows(windows: DataFrame, load_id: str) -> None:
            is_closed = is_behind_watermark(windows, self.lateness_ms)
            output_windows = windows.filter(
                is_closed if mode == "append" else col("is_changed")
            )
            write_batch(stats_from_totals(output_windows, _TOPIC_GROUP_KEYS), load_id)
            state.overwrite(windows.filter(~is_closed))

        def merge_with_state(batch: DataFrame) -> DataFrame:
            batch_totals = window_totals(batch, self.size_ms, _TOPIC_GROUP_KEYS)
            return merge_on_time_arrivals(
                state.read(), batch_totals, self.lateness_ms, _TOPIC_GROUP_KEYS
            )

        redo_log = RedoLog(
            state.redo_folder,
            record(state.spec.schema, is_changed=BOOLEAN),
            write_windows,
        )
        return run.start(
            ticks,
            lambda batch, load_id: redo_log.commit(
                load_id, partial(merge_with_state, batch)
            ),
        )


DEFAULT_WINDOW_CONFIG = WindowConfig()


def start_live_windows(
    messages: DataFrame,
    store: Store,
    run: StreamRun,
    windows: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> StreamingQuery:
    """Replace a table with all windows after each batch."""
    table = store.table(catalog.LIVE_WINDOWS)
    return windows.start(
        messages, run, "complete", lambda batch, _: table.replace(batch)
    )


def start_closed_windows(
    messages: DataFrame,
    store: Store,
    run: StreamRun,
    windows: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> StreamingQuery:
    """Append each window once it has closed. Ticks for a closed window are dropped."""
    return windows.start(
        messages, run, "append", store.log(catalog.CLOSED_WINDOWS).append
    )


def start_current_windows(
    messages: DataFrame,
    store: FolderStore,
    run: StreamRun,
    windows: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> StreamingQuery:
    """Upsert the windows that each batch changed. Ticks for a closed window are dropped."""
    upsert = _make_max_count_upsert_writer(
        store.table(catalog.CURRENT_WINDOWS), "tick_count"
    )
    return windows.start(messages, run, "update", upsert)


def start_delivery_delays(
    messages: DataFrame, store: FolderStore, run: StreamRun
) -> StreamingQuery:
    """Maintain feed-to-broker delay percentiles per arrival-time window.

    The state is one quantile sketch per window, regardless of its message count.
    """
    delay = try_subtract("arrived_ms", "timestamp")
    percentiles = percentile_approx(
        delay, list(_DELAY_QUANTILES.values()), _DELAY_ACCURACY
    )
    delay_stats = (
        decode_window_ticks(messages, fields=[])
        .groupBy(floor_to("arrived_ms", WINDOW).alias("start_ms"))
        .agg(
            count("*").alias("message_count"),
            F.max(delay).alias("max_delay_ms"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ),
        )
    )
    upsert = _make_max_count_upsert_writer(
        store.table(catalog.DELIVERY_DELAYS), "message_count"
    )
    return run.start(delay_stats, upsert, "update")


def _make_max_count_upsert_writer(table: FolderTable, count_col: str) -> BatchWriter:
    """Build an upsert writer that treats the highest `count_col` per key as the latest version."""
    deduplicate = partial(first_per_key, keys=table.spec.keys, order=[desc(count_col)])
    return partial(table.merge, combine=deduplicate)
