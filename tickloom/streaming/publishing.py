"""Streams that turn captured responses into topic messages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.asset_lists import fan_out_views, judge_leaders
from tickloom.operators.joins import LookupTable
from tickloom.operators.responses import (
    validate_responses,
    route_by_asset,
    watched_assets,
)
from tickloom.operators.verdicts import accepted, rejected
from tickloom.scratch import cached
from tickloom.sources import catalog
from tickloom.sources.stores import Store
from tickloom.sources.topics import Topics
from tickloom.streaming.runner import StreamRun


def start_ingest(
    responses: DataFrame,
    watchlist: DataFrame,
    topics: Topics,
    store: Store,
    run: StreamRun,
) -> StreamingQuery:
    """Publish each valid response for a watched asset as a tick, and quarantine invalid ones."""
    asset_lookup = LookupTable(watched_assets(watchlist), ["asset"])

    def publish_batch(validated_df: DataFrame, load_id: str) -> None:
        with cached(validated_df):
            topics.publish(route_by_asset(accepted(validated_df)), load_id)
            store.log(catalog.ASSET_REJECTS).append(rejected(validated_df), load_id)

    return run.start(
        validate_responses(asset_lookup.join(responses, spread_by="response_id")),
        publish_batch,
    )


def start_fan_out(
    responses: DataFrame, topics: Topics, store: Store, run: StreamRun
) -> StreamingQuery:
    """Publish each list's top asset in full and as two views, and quarantine invalid responses."""

    def publish_batch(validated_df: DataFrame, load_id: str) -> None:
        with cached(validated_df):
            topics.publish(fan_out_views(validated_df), load_id)
            store.log(catalog.LIST_REJECTS).append(rejected(validated_df), load_id)

    return run.start(judge_leaders(responses), publish_batch)
