"""Consumers that collect topic metrics without storing the messages."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    octet_length,
    try_divide,
    when,
    zeroifnull,
)

from tarnflow.functions.numbers import total
from tarnflow.operators.decode import decode_error, parse_messages
from tarnflow.operators.documents import with_pushdown_barrier, is_document
from tarnflow.schemas import PARTITION_KEYS
from tarnflow.scratch import materialize
from tarnflow.sources.batch_table import BatchTable
from tarnflow.sources.filesystem import StorePath
from tarnflow.sources.listing import list_files
from tarnflow.sources.topics import FolderTopics, Topics
from tarnflow.streaming.job import StreamJob

_COUNT_COLUMNS = ("events_processed", "rejected", "value_bytes")
_TOPIC_METRICS_SCHEMA = (
    "topic string, events_processed bigint, rejected bigint, value_bytes bigint, lag bigint, "
    "seconds double, events_per_s double"
)
_TAIL_COUNTS_SCHEMA = "topic string, partition_id bigint, received bigint, errors bigint, first_offset bigint, last_offset bigint"


class TopicMetricsCollector:
    """Decodes topics from the earliest offset, recording per-topic counts, throughput and lag after each batch."""

    def __init__(
        self, source: FolderTopics, root: str, batch_size: int | None = None
    ) -> None:
        self._source = source
        self.metrics = BatchTable(
            source.spark, f"{root}/metrics", _TOPIC_METRICS_SCHEMA
        )
        self._counted = BatchTable(
            source.spark, f"{root}/counted_files", "object_key string"
        )
        self.job = StreamJob(
            source.stream(batch_size), self._measure_batch, f"{root}/checkpoint"
        )

    def totals(self) -> DataFrame:
        """Return per-topic metrics aggregated across all batches."""
        has_rows = col("events_processed") + col("rejected") > 0
        processing_seconds = F.sum(when(has_rows, col("seconds")))
        return (
            self.metrics.read()
            .groupBy("topic")
            .agg(
                *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
                max_by("lag", "batch_id").alias("final_lag"),
                count_if(has_rows).alias("batches"),
                zeroifnull(
                    try_divide(F.sum("events_processed"), processing_seconds)
                ).alias("events_per_s"),
            )
        )

    def _measure_batch(self, messages: DataFrame, batch_id: str) -> None:
        """Write per-topic metrics for a batch. Lag is the sum of the backlog and the batch's negated row count."""
        start_time = time.monotonic()
        by_topic = parse_messages(messages, {}).groupBy("topic")
        counts = materialize(
            by_topic.agg(
                count_if(is_document()).alias("events_processed"),
                count_if(~is_document()).alias("rejected"),
                total(octet_length("msg_value")).alias("value_bytes"),
                (-count("*")).alias("lag"),
            )
        )
        elapsed_s = time.monotonic() - start_time
        metrics = (
            counts.unionByName(self._backlog(batch_id), allowMissingColumns=True)
            .groupBy("topic")
            .agg(
                *[total(name).alias(name) for name in _COUNT_COLUMNS],
                total("lag").alias("lag"),
                lit(elapsed_s).alias("seconds"),
                (total("events_processed") / elapsed_s).alias("events_per_s"),
            )
        )
        self.metrics.write(metrics, batch_id)

    def _backlog(self, batch_id: str) -> DataFrame:
        """Return rows that sum to each topic's `lag` before a batch: the previous lag, plus 1 per row in new files.

        Files are tracked by object key, so each is counted once regardless of its timestamp, and never rescanned.
        """
        previous_lag = self.metrics.read_previous(batch_id).select("topic", "lag")
        counted_files = self._counted.read().filter(col("batch_id") < batch_id)
        new_files = materialize(
            list_files(self._source.spark, self._source.root).join(
                counted_files, "object_key", "left_anti"
            )
        )
        self._counted.write(new_files, batch_id)
        return previous_lag.union(
            self._source.read([file.object_key for file in new_files.collect()]).select(
                "topic", lit(1)
            )
        )


class TopicTail:
    """Counts only the messages published after the consumer first subscribes."""

    def __init__(self, source: Topics, root: str) -> None:
        self._messages = source.stream()
        self._root = root
        self._counts = BatchTable(
            self._messages.sparkSession, f"{root}/counts", _TAIL_COUNTS_SCHEMA
        )

    def join(self) -> StreamJob:
        """Seek to the latest offsets on the first run only, and return a job that resumes from the checkpoint.

        Batches are evaluated lazily, so committing one with a no-op writer skips its messages without reading them.
        """
        checkpoint = f"{self._root}/checkpoint"
        joined_marker = StorePath(self._messages.sparkSession, f"{self._root}/_JOINED")
        if not joined_marker.exists():
            StreamJob(
                self._messages, lambda messages, batch_id: None, checkpoint
            ).drain()
            joined_marker.touch()
        return StreamJob(self._messages, self._count_batch, checkpoint)

    def totals(self) -> DataFrame:
        """Return per-partition counts of valid JSON values (of any type) and errors, with the offset range seen."""
        return _aggregate_partition_counts(self._counts.read())

    def _count_batch(self, messages: DataFrame, batch_id: str) -> None:
        is_valid_json = is_document() | (decode_error() == "not_object")
        counts = with_pushdown_barrier(
            parse_messages(messages, {}), readable=is_valid_json
        ).select(
            *PARTITION_KEYS,
            col("readable").cast("bigint").alias("received"),
            (~col("readable")).cast("bigint").alias("errors"),
            col("msg_offset").alias("first_offset"),
            col("msg_offset").alias("last_offset"),
        )
        self._counts.write(_aggregate_partition_counts(counts), batch_id)


def _aggregate_partition_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*PARTITION_KEYS).agg(
        F.sum("received").alias("received"),
        F.sum("errors").alias("errors"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )
