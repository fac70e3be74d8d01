"""Main consumer: ingest topic messages into the raw zone's day partitions and quarantine invalid messages."""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, try_divide

from tarnflow.functions.numbers import total
from tarnflow.operators.decode import message_line, route_messages
from tarnflow.operators.layout import DayCount, count_rows_by_day, gather_thin_days
from tarnflow.operators.letters import CONSUMER_EVENTS_FIELD, build_dead_letters
from tarnflow.operators.offsets import build_commits
from tarnflow.retry import SAVE_RETRY_POLICY, RetryPolicy
from tarnflow.schemas import (
    PARTITION_KEYS,
    POSITION_KEYS,
    RAW_WRITER_GROUP,
    TABLE_SCHEMAS,
)
from tarnflow.scratch import cached
from tarnflow.service_log import log_event, topic_list
from tarnflow.sources.batch_table import BatchTable, make_unique_batch_id
from tarnflow.sources.dead_letters import DeadLetterSink, dead_letter_table
from tarnflow.sources.filesystem import STORE_ERRORS, format_store_error
from tarnflow.sources.raw_zone import RawZone
from tarnflow.sources.topics import Topics
from tarnflow.streaming.dedup import OffsetBitmapIndex
from tarnflow.streaming.job import StreamJob

EVENTS_PER_DEAD_LETTER = 1000

_COUNTERS = ("events", "rejected", "failed_tries", "dead_letters")


class BatchNotStored(RuntimeError):
    """Raised when every attempt to write a batch to the raw zone fails."""


def get_quarantine_table(spark: SparkSession, root: str) -> BatchTable:
    """Return the table of invalid messages, with their original bytes and the rejection `reason`."""
    return BatchTable(spark, root, f"{TABLE_SCHEMAS['topic_messages']}, reason string")


@dataclass(frozen=True)
class RawIngest:
    """Ingests topics into `zone`, keeping its checkpoint and auxiliary tables under `state_root`.

    A batch that exhausts its write retries is dead-lettered, and the stream fails without committing it, so it is
    replayed on restart. To keep dead letters writable during such an outage, put `state_root` on separate storage
    or send them to a topic through `letter_sink`. `mirrors` receive a best-effort copy of every batch.
    """

    zone: RawZone
    state_root: str
    group: str = RAW_WRITER_GROUP
    retries: RetryPolicy = SAVE_RETRY_POLICY
    mirrors: Sequence[RawZone] = ()
    letter_sink: DeadLetterSink | None = None

    @property
    def quarantine(self) -> BatchTable:
        """Table of quarantined messages."""
        return get_quarantine_table(self.zone.spark, f"{self.state_root}/quarantine")

    @property
    def dead_letters(self) -> BatchTable:
        """Dead-letter table for failed batches, used unless `letter_sink` is set."""
        return dead_letter_table(self.zone.spark, f"{self.state_root}/dead_letters")

    @property
    def metrics(self) -> BatchTable:
        """Table of counts and durations, with one row per written batch and one per dead-lettered batch."""
        counters_ddl = ", ".join(f"{name} bigint" for name in _COUNTERS)
        return BatchTable(
            self.zone.spark,
            f"{self.state_root}/metrics",
            f"{counters_ddl}, seconds double",
        )

    @property
    def commits(self) -> BatchTable:
        """Consumer group offsets per partition after each written batch, in the format the lag and loss reports use."""
        return BatchTable(
            self.zone.spark,
            f"{self.state_root}/commits",
            TABLE_SCHEMAS["offset_commits"],
        )

    def job(self, source: Topics, batch_size: int | None = None) -> StreamJob:
        """Build the job that streams `source` into the zone, deduplicating redelivered offsets."""
        checkpoint = f"{self.state_root}/checkpoint"
        offset_index = (
            OffsetBitmapIndex(self.zone.spark, f"{checkpoint}/positions")
            if source.may_repeat_positions
            else None
        )
        return StreamJob(
            source.stream(batch_size),
            partial(self._store_batch, offset_index),
            checkpoint,
        )

    def counters(self) -> DataFrame:
        """Return a single row of metrics aggregated across all runs."""
        return self.metrics.read().agg(
            *[total(name).alias(name) for name in _COUNTERS],
            count_if(col("events") > 0).alias("batches"),
            try_divide(F.sum("events"), F.sum("seconds")).alias("events_per_s"),
        )

    def _store_batch(
        self, offset_index: OffsetBitmapIndex | None, messages: DataFrame, batch_id: str
    ) -> None:
        """Decode a batch once, write its valid and rejected rows, then commit offsets. Empty batches write nothing."""
        start_time = time.monotonic()
        is_valid = col("reason").isNull()
        with cached(route_messages(messages)) as routed:
            deduped = (
                offset_index.drop_seen(routed, batch_id) if offset_index else routed
            )
            day_counts = count_rows_by_day(deduped)
            rejected_count = day_counts.pop(None).rows if None in day_counts else 0
            failed_attempts = (
                self._save(deduped.filter(is_valid), day_counts, batch_id, start_time)
                if day_counts
                else 0
            )
            if rejected_count:
                self.quarantine.write(
                    deduped.filter(~is_valid).hint("rebalance"), batch_id
                )
            if day_counts or rejected_count:
                self._commit(routed, batch_id)
                self._record(
                    batch_id,
                    start_time,
                    events=_events(day_counts),
                    rejected=rejected_count,
                    failed_tries=failed_attempts,
                )

    def _commit(self, messages: DataFrame, batch_id: str) -> None:
        """Commit offsets, merged with the previous batch's so a late message with a low offset cannot rewind them."""
        previous_commits = self.commits.read_previous(batch_id)
        offsets = messages.select(
            *PARTITION_KEYS, (col("msg_offset") + 1).alias("next_offset")
        )
        by_partition = offsets.unionByName(
            previous_commits.select(*offsets.columns)
        ).groupBy(*PARTITION_KEYS)
        self.commits.write(
            build_commits(
                by_partition.agg(F.max("next_offset").alias("next_offset")), self.group
            ),
            batch_id,
        )

    def _save(
        self,
        messages: DataFrame,
        day_counts: Mapping[date, DayCount],
        batch_id: str,
        start_time: float,
    ) -> int:
        """Write the messages as raw lines with retries, and return the number of failed attempts."""
        log = partial(log_event, batch_id=batch_id, event_count=_events(day_counts))
        partitioned = gather_thin_days(
            messages.select("folder_day", message_line().alias("line_text")), day_counts
        )
        lines = partitioned.withColumn("batch_id", lit(batch_id))
        get_topics = cache(partial(topic_list, messages))
        for attempt in self.retries.attempts():
            error = _try_write(self.zone, lines)
            if error is None:
                log("save_ok", attempt=attempt)
                self._mirror(lines, batch_id)
                return attempt - 1
            log(
                "save_failed",
                logging.ERROR,
                attempt=attempt,
                error=error,
                topic=get_topics(),
            )

        with cached(self._letters(messages, batch_id, error)) as dead_letters:
            (self.letter_sink or self.dead_letters).write(dead_letters, batch_id)
            self._record(
                make_unique_batch_id(batch_id),
                start_time,
                failed_tries=attempt,
                dead_letters=dead_letters.count(),
            )
        log("save_dead_letter", logging.WARNING, error=error)
        raise BatchNotStored(
            f"Batch {batch_id} was dead-lettered after {attempt} tries: {error}"
        )

    def _mirror(self, lines: DataFrame, batch_id: str) -> None:
        for mirror in self.mirrors:
            error = _try_write(mirror, lines)
            if error is not None:
                log_event(
                    "mirror_failed",
                    logging.WARNING,
                    batch_id=batch_id,
                    mirror=mirror.root,
                    error=error,
                )

    def _letters(self, messages: DataFrame, batch_id: str, error: str) -> DataFrame:
        chunk = floor(col("msg_offset") / EVENTS_PER_DEAD_LETTER).alias("chunk")
        events = messages.select(
            *POSITION_KEYS, chunk, message_line().alias("event_json")
        )
        return build_dead_letters(
            events.withColumnRenamed("msg_offset", "sequence_no"),
            [*PARTITION_KEYS, "chunk"],
            CONSUMER_EVENTS_FIELD,
            key=lit(batch_id),
            batch_id=lit(batch_id),
            error=lit(error),
            original_topic=col("topic"),
            consumer_group=lit(self.group),
        )

    def _record(self, batch_id: str, start_time: float, **counts: int) -> None:
        self.metrics.write_row(
            batch_id,
            seconds=time.monotonic() - start_time,
            **dict.fromkeys(_COUNTERS, 0) | counts,
        )


def _events(day_counts: Mapping[date, DayCount]) -> int:
    return sum(day_count.rows for day_count in day_counts.values())


def _try_write(zone: RawZone, lines: DataFrame) -> str | None:
    """Attempt a single write. Return the storage error message, or None on success."""
    try:
        zone.write_as_partitioned(lines)
    except STORE_ERRORS as exc:
        return format_store_error(exc)
    return None
