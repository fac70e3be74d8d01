"""Kafka source and sink. Requires the spark-sql-kafka connector on the session's classpath."""

import json
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, count, when

from tarnflow.sources.topics import DEFAULT_TOPIC, FolderTopics, Published, Topics

SERVERS_SETTING = "spark.tarnflow.kafkaServers"
SCHEME = "kafka://"
BATCH_MESSAGES_PER_CORE = 1_000_000
MIB = 1024 * 1024
# How far the clock that timestamps messages may lag behind the driver's clock.
CLOCK_SKEW_TOLERANCE_MS = 5000

# Client settings for acknowledged, compressed, idempotent writes and for committed-only reads.
PRODUCER_SETTINGS = {
    "acks": "all",
    "batch.size": 64 * 1024,
    "buffer.memory": 32 * MIB,
    "compression.type": "snappy",
    "enable.idempotence": "true",
    "linger.ms": 10,
    "retries": 10,
    "retry.backoff.ms": 1000,
}
CONSUMER_SETTINGS = {
    "fetch.max.bytes": 50 * MIB,
    "isolation.level": "read_committed",
    "max.partition.fetch.bytes": 10 * MIB,
}


@dataclass(frozen=True)
class KafkaTopics:
    """A Kafka cluster and the topics to subscribe to. `client_settings` extends or overrides the defaults.

    Preserving order requires a shuffle so that one task sends all messages for a key. With `keep_order=False`, each
    task sends its own partition without a shuffle.
    """

    spark: SparkSession
    servers: str
    topics: Sequence[str] = (DEFAULT_TOPIC,)
    start: Literal["earliest", "latest"] = "earliest"
    client_settings: Mapping[str, str] = field(default_factory=dict)
    keep_order: bool = True

    may_repeat_positions: ClassVar[bool] = False

    def publish(self, messages: DataFrame) -> Published:
        """Publish messages with at-least-once delivery: producer retries are idempotent, but task retries are not.

        Spark's Kafka writer returns no acknowledgements, so offsets are recovered by reading back recent messages.
        """
        metrics = Observation()
        since_ms = time.time_ns() // 1_000_000 - CLOCK_SKEW_TOLERANCE_MS
        agg_exprs = (
            count("*").alias("messages"),
            concat_ws(",", collect_set("topic")).alias("topics"),
        )
        records = to_records(messages, self.keep_order).observe(metrics, *agg_exprs)
        records.write.format("kafka").options(**self.write_options()).mode(
            "append"
        ).save()
        recent_records = (
            self.spark.read.format("kafka")
            .options(**self.tail_options(metrics.get["topics"], since_ms))
            .load()
        )
        return Published(
            metrics.get["messages"],
            from_records(recent_records).join(
                messages, ["topic", "msg_value"], "left_semi"
            ),
        )

    def read(self) -> DataFrame:
        """Read all committed messages still retained in the topics."""
        return from_records(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream at most `batch_size` messages per micro-batch. `start` applies only when there is no checkpoint."""
        return from_records(
            self.spark.readStream.format("kafka")
            .options(**self.stream_options(batch_size))
            .load()
        )

    def write_options(self) -> dict[str, object]:
        """Return the connector options for `publish`."""
        return self._options(PRODUCER_SETTINGS)

    def read_options(self) -> dict[str, object]:
        """Return the connector options for `read`. Large partitions are split into offset ranges across tasks."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return self._options(CONSUMER_SETTINGS) | {
            "subscribe": ",".join(self.topics),
            "minPartitions": parallelism,
        }

    def tail_options(self, topics: str, since_ms: int) -> dict[str, object]:
        """Return the connector options for reading the comma-separated `topics` starting at `since_ms`."""
        start_options = {
            "startingTimestamp": since_ms,
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return (
            self.read_options()
            | start_options
            | ({"subscribe": topics} if topics else {})
        )

    def stream_options(self, batch_size: int | None = None) -> dict[str, object]:
        """Return the connector options for `stream`."""
        batch_size = (
            batch_size
            or BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return self.read_options() | {
            "startingOffsets": self.start,
            "maxOffsetsPerTrigger": batch_size,
        }

    def _options(self, defaults: Mapping[str, object]) -> dict[str, object]:
        settings = {
            "bootstrap.servers": self.servers,
            **defaults,
            **self.client_settings,
        }
        return {f"kafka.{name}": value for name, value in settings.items()}


def open_topics(spark: SparkSession, uri: str) -> Topics:
    """Open Kafka topics for a kafka://SERVERS[/TOPICS] URI (comma-separated lists), or file-based topics otherwise."""
    if not uri.startswith(SCHEME):
        return FolderTopics(spark, uri)
    servers, _, topics = uri.removeprefix(SCHEME).partition("/")
    return KafkaTopics(spark, servers, (topics or DEFAULT_TOPIC).split(","))


def to_records(messages: DataFrame, keep_order: bool = True) -> DataFrame:
    """Convert messages to the Kafka connector's write schema.

    Kafka guarantees ordering only per producer, so all messages with the same key must be sent by the same task.
    """
    if keep_order:
        null_key_salt = when(col("msg_key").isNull(), col("sequence_no"))
        messages = messages.repartition(
            "topic", "msg_key", null_key_salt
        ).sortWithinPartitions("sequence_no")
    return messages.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )


def from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the `topic_messages` schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("appended_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def compute_offset_lag(end_offset_json: str, latest_offset_json: str) -> int | None:
    """Return the total lag between a progress report's `endOffset` and `latestOffset`, or None if not from Kafka."""
    if not latest_offset_json.endswith("}}"):
        return None
    consumed_offsets = json.loads(end_offset_json)
    return sum(
        max(latest_offset - consumed_offsets.get(topic, {}).get(partition, 0), 0)
        for topic, latest_offsets in json.loads(latest_offset_json).items()
        for partition, latest_offset in latest_offsets.items()
    )
