"""End-to-end pipeline: responses to topics, topics to statistics and archive, archive to report."""

from pyspark.sql import DataFrame

from tickloom.functions.times import LOOKBACK
from tickloom.jobs.reports import write_trailing_report
from tickloom.sources import catalog
from tickloom.sources.stores import Store
from tickloom.sources.topics import Topics
from tickloom.streaming.archiving import filter_watched_topics, start_archive
from tickloom.streaming.publishing import start_ingest
from tickloom.streaming.runner import StreamRun, await_all
from tickloom.streaming.statistics import start_live_windows


def run_all_stages(
    responses: DataFrame,
    watchlist: DataFrame,
    topics: Topics,
    store: Store,
    checkpoint: str,
    as_of_ms: int | None = None,
    lookback_ms: int = LOOKBACK,
) -> DataFrame:
    """Process the `responses` stream through every stage, and return the stored report.

    Each streaming query has its own checkpoint, so after an interruption the next call resumes
    every stage where it left off. The two topic consumers run concurrently.
    """
    run = StreamRun(checkpoint)
    start_ingest(
        responses, watchlist, topics, store, run.stage("ingest")
    ).awaitTermination()
    messages = filter_watched_topics(topics.subscribe(), watchlist)
    await_all(
        start_live_windows(messages, store, run.stage("live_windows")),
        start_archive(messages, store, run.stage("archive")),
    )
    return write_trailing_report(
        store.log(catalog.ARCHIVE), store, as_of_ms, lookback_ms
    )
