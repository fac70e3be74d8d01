"""Streaming producer: publish outbox rows as they arrive, and resume from the checkpoint after a restart."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tarnflow.functions.numbers import total
from tarnflow.plans.publish import (
    DEAD_LETTERED_EVENT_SCHEMA,
    SEND_BATCH_SIZE,
    publish_in_batches,
    make_batch_sender,
)
from tarnflow.retry import SEND_RETRY_POLICY, RetryPolicy
from tarnflow.schemas import TABLE_SCHEMAS
from tarnflow.sources.batch_table import BatchTable, make_unique_batch_id
from tarnflow.sources.dead_letters import DeadLetterSink
from tarnflow.sources.tables import stream_parquet
from tarnflow.sources.topics import Topics
from tarnflow.streaming.job import StreamJob, with_cached_batch

_COUNTERS = (
    "events_sent",
    "batches_sent",
    "failed_tries",
    "events_failed",
    "dead_letters",
)
# Files that arrive together are unordered, so read them all in one micro-batch to preserve per-user event order.
_UNLIMITED_FILES = 2**31 - 1


@dataclass(frozen=True)
class OutboxPublisher:
    """Publishes to `target` in batches of `batch_size` events, keeping its checkpoint and logs under `state_root`.

    A micro-batch is committed once all its events are sent or dead-lettered, and is never resent after that.
    A crash between sending and committing replays that one micro-batch, so delivery is at-least-once.
    """

    spark: SparkSession
    target: Topics
    dead_letters: DeadLetterSink
    state_root: str
    batch_size: int = SEND_BATCH_SIZE
    retries: RetryPolicy = SEND_RETRY_POLICY

    @property
    def deliveries(self) -> BatchTable:
        """Table of the broker-assigned partition and offset of each event, with the `delivery_acks` schema."""
        return BatchTable(
            self.spark, f"{self.state_root}/deliveries", TABLE_SCHEMAS["delivery_acks"]
        )

    @property
    def refused(self) -> BatchTable:
        """Table mapping each failed outbox row to its dead letter and its index within that dead letter."""
        return BatchTable(
            self.spark, f"{self.state_root}/refused", DEAD_LETTERED_EVENT_SCHEMA
        )

    @property
    def metrics(self) -> BatchTable:
        """Table with one row of counts per completed micro-batch."""
        return BatchTable(
            self.spark,
            f"{self.state_root}/metrics",
            ", ".join(f"{name} bigint" for name in _COUNTERS),
        )

    def job(self, outbox_path: str) -> StreamJob:
        """Build the job that streams outbox rows from a Parquet directory to the topics."""
        events = stream_parquet(
            self.spark, outbox_path, TABLE_SCHEMAS["outbox_events"], _UNLIMITED_FILES
        )
        return StreamJob(
            events, with_cached_batch(self._send), f"{self.state_root}/checkpoint"
        )

    def counters(self) -> dict[str, int]:
        """Return the counter totals across all runs."""
        return (
            self.metrics.read()
            .agg(*[total(name).alias(name) for name in _COUNTERS])
            .first()
            .asDict()
        )

    def _send(self, events: DataFrame, batch_id: str) -> None:
        if self.metrics.has(batch_id) or events.isEmpty():
            return
        send_batch = make_batch_sender(
            self.target,
            lambda acks: self.deliveries.write(acks, make_unique_batch_id(batch_id)),
        )
        report = publish_in_batches(
            events, send_batch, self.dead_letters, self.batch_size, self.retries
        )
        counters = report.counters()
        if counters["events_failed"]:
            self.refused.write(report.refused, make_unique_batch_id(batch_id))
        self.metrics.write_row(batch_id, **counters)
