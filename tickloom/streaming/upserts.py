"""Streams that upsert each batch into a keyed table.

These jobs accept arbitrarily late messages, so a watermark could never evict their state.
The target table serves as the state instead: each batch is reduced by key, then merged with
the stored rows of the affected periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.figures import metrics_from_totals, merge_totals_aggs
from tickloom.functions.json_values import variant_string
from tickloom.functions.numbers import parse_decimal
from tickloom.functions.times import WINDOW, floor_to
from tickloom.operators.messages import decode_valid_ticks, with_payload
from tickloom.operators.series import has_tick_key
from tickloom.operators.summaries import daily_totals
from tickloom.operators.upkeep import first_per_key
from tickloom.schemas import MARKET_TOPIC, STRING, SUPPLY_TOPIC, VARIANT, record
from tickloom.sources import catalog
from tickloom.sources.stores import FolderStore
from tickloom.streaming.runner import StreamRun

_SUPPLY_METRICS = ("supply", "marketCapUsd")
_MARKET_METRICS = ("priceUsd", "volumeUsd24Hr")


def start_latest_quotes(
    messages: DataFrame, store: FolderStore, run: StreamRun
) -> StreamingQuery:
    """Upsert each asset's latest tick with a positive price. Late ticks never replace newer ones."""
    table = store.table(catalog.LATEST_QUOTES)
    ticks = decode_valid_ticks(messages, ["priceUsd", "marketCapUsd", "volumeUsd24Hr"])
    quotes = ticks.filter(col("priceUsd") > 0).select(table.spec.schema.names)

    def deduplicate(df: DataFrame) -> DataFrame:
        order = [desc(name) for name in ("timestamp", "arrived_ms", "message_id")]
        return first_per_key(df, table.spec.keys, order)

    return run.start(
        quotes,
        lambda batch, load_id: table.merge(deduplicate(batch), load_id, deduplicate),
    )


def start_daily_summaries(
    messages: DataFrame,
    store: FolderStore,
    run: StreamRun,
    archive: DataFrame,
    handover_ms: int,
) -> StreamingQuery:
    """Maintain daily totals per asset: backfilled before `handover_ms`, streamed from then on.

    The backfill reads `archive` on the first start only.
    """
    table = store.table(catalog.DAILY_SUMMARIES)
    is_before_handover = col("timestamp") < handover_ms
    table.fill_once(daily_totals(archive.filter(has_tick_key() & is_before_handover)))

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.spec.keys).agg(*merge_totals_aggs())

    def upsert_batch(batch: DataFrame, load_id: str) -> None:
        table.merge(daily_totals(batch), load_id, merge_totals)

    ticks = decode_valid_ticks(messages, ["priceUsd", "volumeUsd24Hr"])
    return run.start(ticks.filter(~is_before_handover), upsert_batch)


def daily_summaries(store: FolderStore) -> DataFrame:
    """Compute the report metrics per asset and day from the stored totals."""
    totals = store.table(catalog.DAILY_SUMMARIES).read()
    return totals.select("id", "day_ms", "tick_count", *metrics_from_totals())


def start_view_join(
    messages: DataFrame, store: FolderStore, run: StreamRun
) -> StreamingQuery:
    """Upsert the latest supply view and market view per asset and arrival-time window.

    Both sides go through one aggregation rather than a join, so message pairs are never
    generated, and a view stays in its row however late the other side arrives.
    """
    table = store.table(catalog.JOINED_VIEWS)
    schema = record(
        id=VARIANT, **dict.fromkeys(_SUPPLY_METRICS + _MARKET_METRICS, STRING)
    )
    parsed = with_payload(
        messages.filter(col("topic").isin(SUPPLY_TOPIC, MARKET_TOPIC)), schema
    )
    views = parsed.select(
        variant_string(col("payload.id")).alias("id"),
        floor_to("arrived_ms", WINDOW).alias("start_ms"),
        _build_view_struct(SUPPLY_TOPIC, _SUPPLY_METRICS).alias("supply_view"),
        _build_view_struct(MARKET_TOPIC, _MARKET_METRICS).alias("market_view"),
    ).filter(col("id").isNotNull())

    def get_latest_views(df: DataFrame) -> DataFrame:
        aggs = [
            F.max(view_col).alias(view_col)
            for view_col in ("supply_view", "market_view")
        ]
        return df.groupBy(*table.spec.keys).agg(*aggs)

    return run.start(
        views,
        lambda batch, load_id: table.merge(
            get_latest_views(batch), load_id, get_latest_views
        ),
    )


def joined_views(store: FolderStore) -> DataFrame:
    """Flatten the stored supply and market views and add the implied market capitalisation."""
    supply = col("supply_view")
    market = col("market_view")
    views = store.table(catalog.JOINED_VIEWS).read()
    return views.select(
        "id",
        "start_ms",
        supply["message_id"].alias("supply_message_id"),
        market["message_id"].alias("market_message_id"),
        *(supply[name].alias(name) for name in _SUPPLY_METRICS),
        *(market[name].alias(name) for name in _MARKET_METRICS),
        (supply["supply"] * market["priceUsd"]).alias("implied_cap"),
    )


def _build_view_struct(topic: str, metrics: Sequence[str]) -> Column:
    """Build a struct that sorts in arrival order for messages on `topic`, or null otherwise."""
    metric_cols = [parse_decimal(col("payload")[name]).alias(name) for name in metrics]
    return when(col("topic") == topic, struct("arrived_ms", "message_id", *metric_cols))
