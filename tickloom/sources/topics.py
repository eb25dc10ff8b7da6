"""Topics of unkeyed messages, backed by Kafka or a directory. Both are read as `MESSAGE_SCHEMA`."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, unix_millis

from tickloom.schemas import MESSAGE_SCHEMA
from tickloom.sources.captures import read_capture, stream_capture
from tickloom.sources.folders import FolderLog
from tickloom.sources.layout import TableSpec
from tickloom.sources.paths import SharedPath

_KAFKA_SCHEME = "kafka://"
_PARTITION_BITS = 16


class FolderTopics:
    """All topics in one Parquet directory, with the topic as a column.

    Partitioning by topic would create a file per topic, task and batch, and there is a topic for
    every asset. Publishing is idempotent: a retried batch is stored only once.
    """

    def __init__(self, spark: SparkSession, path: str, batch_limit: int | None = None):
        parent, separator, name = path.rstrip("/").rpartition("/")
        self.spark = spark
        self._log = FolderLog(
            SharedPath(spark, parent + separator or "."),
            TableSpec(name, MESSAGE_SCHEMA),
        )
        self._files_per_batch = batch_limit

    def publish(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Send each row's `value` to its `topic`."""
        self._log.append(messages, load_id)

    def subscribe(self, topics: Sequence[str] = ()) -> DataFrame:
        """Stream the given topics (all by default), starting from the first message."""
        path = self._log.path
        if not path.exists():
            # A consumer may start before the first message is published.
            path.make_folder()
        schema = self._log.stored_schema
        messages = stream_capture(self.spark, str(path), schema, self._files_per_batch)
        return _filter_by_topics(messages.select(MESSAGE_SCHEMA.names), topics)

    def read(self, topics: Sequence[str] = ()) -> DataFrame:
        """Batch-read the messages currently in the given topics (all by default)."""
        return _filter_by_topics(
            read_capture(self.spark, str(self._log.path), MESSAGE_SCHEMA), topics
        )


def _filter_by_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    return messages.filter(col("topic").isin(list(topics))) if topics else messages


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster; requires Spark's `spark-sql-kafka` package.

    Publishing is at-least-once: the Kafka sink cannot deduplicate a retried batch.
    """

    spark: SparkSession
    servers: str
    batch_limit: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Send each row's `value` to its `topic`."""
        writer = messages.select("topic", "value").write.format("kafka")
        writer.options(**self._connection()).save()

    def subscribe(self, topics: Sequence[str] = ()) -> DataFrame:
        """Read the given topics (all by default) as one stream, from the earliest offsets."""
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(topics)
        )
        if self.batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", self.batch_limit)
        return convert_kafka_records(reader.load())

    def read(self, topics: Sequence[str] = ()) -> DataFrame:
        """Batch-read the messages currently in the given topics (all by default)."""
        reader = self.spark.read.format("kafka").options(**self.source_options(topics))
        return convert_kafka_records(reader.load())

    def source_options(self, topics: Sequence[str]) -> dict[str, str]:
        """Return the Kafka source options for reading the given topics (all if empty)."""
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "(?!__).*"}
        )
        # Spark would otherwise decode each Kafka partition in one task, regardless of its volume.
        parallelism = {"minPartitions": str(self.spark.sparkContext.defaultParallelism)}
        return {
            **subscription,
            **parallelism,
            "startingOffsets": "earliest",
            **self._connection(),
        }

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def convert_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to `MESSAGE_SCHEMA`.

    `message_id` combines the offset and partition to identify a message within its topic.
    """
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        "topic",
        unix_millis("timestamp").alias("arrived_ms"),
        "value",
    )


Topics = FolderTopics | KafkaTopics


def open_topics(
    spark: SparkSession,
    location: str,
    batch_limit: int | None = None,
    kafka_options: Mapping[str, str] | None = None,
) -> Topics:
    """Return `KafkaTopics` for `kafka://host:port[,host:port]`, otherwise `FolderTopics`.

    `batch_limit` caps the micro-batch size: in messages for Kafka, in files for a directory.
    """
    if location.startswith(_KAFKA_SCHEME):
        servers = location.removeprefix(_KAFKA_SCHEME)
        return KafkaTopics(spark, servers, batch_limit, kafka_options or {})
    return FolderTopics(spark, location, batch_limit)
