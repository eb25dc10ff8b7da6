"""Ingestion queries that turn captured responses into ticks, messages and rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tickloom.jobs.runbook import run_all_stages
from tickloom.operators.messages import decode_ticks, decode_views
from tickloom.operators.responses import asset_requests
from tickloom.operators.spot import spot_or_error
from tickloom.plans.dataset import AS_OF_MS, Workspace
from tickloom.schemas import FULL_RECORD_TOPIC
from tickloom.sources import catalog
from tickloom.sources.captures import read_table, stream_table
from tickloom.streaming.publishing import start_fan_out, start_ingest

FEED_URL = "https://feed.example/v2/assets/"


def asset_request_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polling URL and destination topic for each watched asset."""
    return asset_requests(read_table(spark, data_dir, "watchlist"), FEED_URL)


def ingest_asset_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stream and return the ticks published for the watched assets."""
    workspace = Workspace(spark)
    responses = stream_table(spark, data_dir, "asset_responses")
    watchlist = read_table(spark, data_dir, "watchlist")
    start_ingest(
        responses, watchlist, workspace.topics, workspace.store, workspace.run
    ).awaitTermination()
    published = decode_ticks(workspace.topics.read(), keep=["message_id", "topic"])
    return published.withColumnRenamed("message_id", "response_id")


def fan_out_leading_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the full record, supply view and market view of each list's first asset."""
    workspace = Workspace(spark)
    responses = stream_table(spark, data_dir, "list_responses")
    start_fan_out(
        responses, workspace.topics, workspace.store, workspace.run
    ).awaitTermination()
    published = decode_views(workspace.topics.read(), keep=["message_id", "topic"])
    return published.withColumnRenamed("message_id", "response_id")


def spot_quote_or_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spot quote as the relay serves it: unchanged, or an error object if unusable."""
    return spot_or_error(read_table(spark, data_dir, "spot_responses"))


def responses_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on raw responses and return the trailing report."""
    workspace = Workspace(spark)
    responses = stream_table(spark, data_dir, "asset_responses")
    watchlist = read_table(spark, data_dir, "watchlist")
    return run_all_stages(
        responses,
        watchlist,
        workspace.topics,
        workspace.store,
        workspace.run.checkpoint,
        AS_OF_MS,
    )
