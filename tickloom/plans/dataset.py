"""Reference timestamps and dataset access helpers shared by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import HOUR, MINUTE
from tickloom.scratch import create_scratch_dir
from tickloom.sources import catalog
from tickloom.sources.captures import read_table
from tickloom.sources.stores import FolderStore, ExternalTickSource
from tickloom.sources.topics import FolderTopics
from tickloom.streaming.runner import StreamRun

# Queries run as of 2024-01-01 02:30 UTC so that their results are reproducible. The underlying
# jobs take these timestamps as arguments.
AS_OF_MS = 1_704_076_200_000
RESTART_MS = AS_OF_MS - 15 * MINUTE
HANDOVER_MS = AS_OF_MS - 30 * MINUTE
TRAINING_CUTOFF_MS = AS_OF_MS - 14 * HOUR - 30 * MINUTE


class Workspace:
    """An empty store, empty topics and a stream checkpoint for one run of a query."""

    def __init__(self, spark: SparkSession):
        scratch_dir = create_scratch_dir(spark, "query")
        self.store = FolderStore(spark, f"{scratch_dir}/tables")
        self.topics = FolderTopics(spark, create_scratch_dir(spark, "topics"))
        self.run = StreamRun(f"{scratch_dir}/checkpoint")


def archived_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's tick archive."""
    return read_table(spark, data_dir, "crypto_assets")


def archive_source(spark: SparkSession, data_dir: str) -> ExternalTickSource:
    """Wrap the dataset's tick archive as a source for jobs that read from a store."""
    return ExternalTickSource(archived_ticks(spark, data_dir))


def create_working_copy(spark: SparkSession, data_dir: str) -> FolderStore:
    """Copy the dataset's archive into a new store for jobs that modify it."""
    store = Workspace(spark).store
    store.log(catalog.ARCHIVE).append(archived_ticks(spark, data_dir))
    return store
