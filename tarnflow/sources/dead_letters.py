"""Dead-letter queue (DLQ) sinks, backed by a table or a dedicated topic."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, xxhash64

from tarnflow.schemas import POSITION_KEYS, TABLE_SCHEMAS
from tarnflow.sources.batch_table import BatchTable
from tarnflow.sources.topics import Topics

DEFAULT_DEAD_LETTER_TOPIC = "events-dlq"


class DeadLetterSink(Protocol):
    """Interface for sinks that accept batches of dead letters."""

    def write(self, df: DataFrame, batch_id: str) -> None:
        """Write rows with the columns `letter_id`, `letter_key`, `letter_body` and `appended_at`."""


def dead_letter_table(spark: SparkSession, root: str) -> BatchTable:
    """Return a dead-letter table with the schema that triage and replay expect."""
    return BatchTable(spark, root, TABLE_SCHEMAS["dead_letters"])


@dataclass(frozen=True)
class DeadLetterTopic:
    """A dead-letter topic whose messages are keyed by `letter_key`."""

    topics: Topics
    name: str = DEFAULT_DEAD_LETTER_TOPIC

    def read(self) -> DataFrame:
        """Read the topic's current dead letters. `letter_id` is a hash of the topic, partition and offset."""
        messages = self.topics.read().filter(col("topic") == self.name)
        return messages.select(
            shiftrightunsigned(xxhash64(*POSITION_KEYS), 1).alias("letter_id"),
            col("msg_key").cast("string").alias("letter_key"),
            col("msg_value").cast("string").alias("letter_body"),
            "appended_at",
        )

    def write(self, df: DataFrame, batch_id: str) -> None:
        """Publish a batch of dead letters."""
        self.topics.publish(
            df.select(
                lit(self.name).alias("topic"),
                col("letter_id").alias("sequence_no"),
                coalesce("letter_key", lit(batch_id)).cast("binary").alias("msg_key"),
                col("letter_body").cast("binary").alias("msg_value"),
            )
        )
