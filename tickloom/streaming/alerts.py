"""Streams that raise alerts on live prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.expressions import first_matching_label, reversed_order
from tickloom.functions.times import BEGINNING_OF_TIME, DAY, Span, floor_to, period_end
from tickloom.operators.joins import LookupTable
from tickloom.operators.messages import ARRIVAL_ORDER, decode_valid_ticks
from tickloom.operators.sequences import with_balanced_slices, with_preceding_max
from tickloom.operators.series import filter_priced_ticks
from tickloom.operators.upkeep import covering_time_spans, first_per_key
from tickloom.scratch import IterationCheckpointer, cached
from tickloom.sources import catalog
from tickloom.sources.redo import RedoLog
from tickloom.sources.stores import FolderStore, TickSource
from tickloom.streaming.runner import StreamRun

JUMP_THRESHOLD = 0.05


def extract_live_prices(messages: DataFrame) -> DataFrame:
    """Decode `messages` and return the valid ticks with a positive `price`."""
    ticks = decode_valid_ticks(messages, ["priceUsd"]).filter(col("priceUsd") > 0)
    return ticks.drop("topic").withColumnRenamed("priceUsd", "price")


def price_jumps(prices: DataFrame, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Return the ticks whose relative change from the asset's previous price exceeds `threshold`.

    A tick counts only if its timestamp is later than all that arrived before it, so late and
    duplicate ticks neither raise an alert nor serve as the previous price. `prices` must have a
    `slice_no` column that follows arrival order.
    """
    latest_tick_key = struct("timestamp", *map(reversed_order, ARRIVAL_ORDER), "price")
    with_previous_df = with_preceding_max(
        prices, ["id"], col("slice_no"), ARRIVAL_ORDER, {"previous": latest_tick_key}
    )
    price_changes = with_previous_df.filter(
        col("timestamp") > col("previous.timestamp")
    ).select(
        "message_id",
        "id",
        "timestamp",
        "price",
        col("previous.timestamp").alias("previous_ms"),
        col("previous.price").alias("previous_price"),
        (col("price") / col("previous.price")).alias("ratio"),
    )
    return price_changes.filter(~col("ratio").between(1 - threshold, 1 + threshold))


def start_jump_alerts(
    messages: DataFrame,
    store: FolderStore,
    run: StreamRun,
    threshold: float = JUMP_THRESHOLD,
) -> StreamingQuery:
    """Append an alert for each price jump. Batches must be delivered in arrival order.

    Per-key state would send all ticks of a high-volume asset through one task. Instead, each
    asset's last price is stored in a table and prepended to the next batch, which is then
    compared in parallel slices. Alerts and last prices are committed together.
    """
    alerts_table = store.log(catalog.PRICE_JUMPS)
    last_prices_table = store.table(catalog.LAST_PRICES)

    def write_result(result_df: DataFrame, load_id: str) -> None:
        is_alert = col("ratio").isNotNull()
        alerts_table.append(result_df.filter(is_alert), load_id)
        last_prices_table.overwrite(result_df.filter(~is_alert))

    def compute_alerts_and_last_prices(prices: DataFrame) -> DataFrame:
        latest_prices = first_per_key(
            prices, ["id"], [desc("timestamp"), *ARRIVAL_ORDER]
        )
        return price_jumps(prices, threshold).unionByName(
            latest_prices, allowMissingColumns=True
        )

    redo_log = RedoLog(alerts_table.redo_folder, alerts_table.spec.schema, write_result)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        redo_log.recover()
        previous_prices = last_prices_table.read().withColumns(
            {"arrived_ms": lit(BEGINNING_OF_TIME), "message_id": lit(0)}
        )
        with (
            cached(batch_df.unionByName(previous_prices)) as prices,
            cached(with_balanced_slices(prices, ["id"], ARRIVAL_ORDER)) as sliced_df,
        ):
            redo_log.commit(load_id, lambda: compute_alerts_and_last_prices(sliced_df))

    return run.start(extract_live_prices(messages), process_batch)


def start_range_breakouts(
    messages: DataFrame, store: FolderStore, run: StreamRun, archive: TickSource
) -> StreamingQuery:
    """Append the ticks priced outside their asset's range for the previous UTC day.

    The ranges are reloaded from `archive` whenever a batch contains a day they do not cover.
    """
    alerts_table, checkpointer = (
        store.log(catalog.RANGE_BREAKOUTS),
        IterationCheckpointer(),
    )
    loaded_spans: set[Span] = set()
    range_lookup: LookupTable | None = None

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        nonlocal loaded_spans, range_lookup
        with cached(batch_df) as prices:
            spans = set(map(_get_previous_days_span, covering_time_spans(prices)))
            if range_lookup is None or not spans <= loaded_spans:
                loaded_spans, ranges_df = spans, _compute_ranges_for_next_day(
                    archive.read_spans(sorted(spans))
                )
                range_lookup = LookupTable(
                    ranges_df, ["id", "day_ms"], save=checkpointer.advance
                )
            alerts_table.append(_detect_breakouts(prices, range_lookup), load_id)

    return run.start(extract_live_prices(messages), process_batch)


def _get_previous_days_span(span: Span) -> Span:
    return Span(span.first_ms // DAY * DAY - DAY, span.last_ms // DAY * DAY - 1)


def _compute_ranges_for_next_day(ticks: DataFrame) -> DataFrame:
    bounds = (F.min("priceUsd").alias("low"), F.max("priceUsd").alias("high"))
    next_day = period_end("timestamp", DAY).alias("day_ms")
    return filter_priced_ticks(ticks).groupBy("id", next_day).agg(*bounds)


def _detect_breakouts(prices: DataFrame, range_lookup: LookupTable) -> DataFrame:
    is_above = col("price") > col("high")
    is_below = col("price") < col("low")
    return (
        range_lookup.join(
            prices.withColumn("day_ms", floor_to("timestamp", DAY)), "message_id"
        )
        .filter(is_above | is_below)
        .withColumn(
            "side", first_matching_label({"above": is_above, "below": is_below})
        )
        .withColumn("broken_bound", when(is_above, col("high")).otherwise(col("low")))
    )
