"""Producer jobs: publish queued events, backfill a topic, and retry batches that the broker rejects."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    current_timestamp,
    least,
    lit,
    posexplode,
    unix_micros,
    when,
)

from tarnflow.functions.events import serialize_event_json
from tarnflow.functions.numbers import total, sum_if
from tarnflow.functions.times import format_instant
from tarnflow.operators.decode import parse_messages
from tarnflow.operators.documents import field
from tarnflow.operators.joins import Lookup
from tarnflow.operators.letters import PRODUCER_EVENTS_FIELD, build_dead_letters
from tarnflow.operators.ordered import id_block, with_row_number
from tarnflow.retry import SEND_RETRY_POLICY, RetryPolicy
from tarnflow.schemas import POSITION_KEYS
from tarnflow.scratch import materialize, materialize_with_metric, stage_table
from tarnflow.service_log import log_event, topic_list
from tarnflow.sources.batch_table import make_unique_batch_id
from tarnflow.sources.dead_letters import DeadLetterSink
from tarnflow.sources.filesystem import STORE_ERRORS, no_rows, format_store_error
from tarnflow.sources.topics import DEFAULT_TOPIC, Topics

SEND_BATCH_SIZE = 100
SEND_BATCH_KEYS = ["topic", "batch_no"]
DEAD_LETTERED_EVENT_SCHEMA = "letter_id bigint, element_no int, outbox_id bigint"

# Consumers of the dead-letter topic expect this error message in producer dead letters.
SEND_ERROR = "Failed to send to main topic after retries"

BatchSender = Callable[[DataFrame], DataFrame]


class BackfillResult(NamedTuple):
    """Counts of the rows a backfill sent and the rows it skipped because of a null timestamp."""

    sent: int
    skipped: int


@dataclass(frozen=True)
class SendReport:
    """The outcome of each batch: its `first_outbox_id`, `events`, `tries` and `status`.

    `refused` maps each dead-lettered event's `outbox_id` to its `letter_id` and `element_no` in that dead letter.
    """

    batches: DataFrame
    refused: DataFrame

    def counters(self) -> dict[str, int]:
        """Return the run's totals. Each batch that exhausted its retries counts as one dead letter."""
        is_sent = col("status") == "sent"
        totals = self.batches.agg(
            sum_if(is_sent, col("events")).alias("events_sent"),
            count_if(is_sent).alias("batches_sent"),
            total(col("tries") - is_sent.cast("int")).alias("failed_tries"),
            sum_if(~is_sent, col("events")).alias("events_failed"),
            count_if(~is_sent).alias("dead_letters"),
        )
        return totals.first().asDict()


def encode_messages(events: DataFrame) -> DataFrame:
    """Add the UTF-8 `msg_key` and `msg_value`. Keying by user keeps each user's events in one partition."""
    return events.withColumns(
        {
            "msg_key": col("user_id").cast("binary"),
            "msg_value": serialize_event_json().cast("binary"),
        }
    )


def publish_outbox(outbox: DataFrame, target: Topics, topic: str | None = None) -> int:
    """Publish every queued event unchanged, preserving queue order per user. `topic` overrides each event's topic.

    Returns the number of events sent.
    """
    messages = encode_messages(outbox).withColumnRenamed("outbox_id", "sequence_no")
    sent_count = target.publish(
        messages.withColumn("topic", lit(topic)) if topic else messages
    ).sent
    log_event("send_ok", event_count=sent_count)
    return sent_count


def build_delivery_log(messages: DataFrame) -> DataFrame:
    """Build a `delivery_acks` table with the broker position and append time of each published message."""
    parsed = parse_messages(messages, {"event_id": "string"})
    return parsed.select(
        *POSITION_KEYS,
        field("event_id").alias("event_id"),
        col("appended_at").alias("acked_at")
    )


def backfill_topic(
    events: DataFrame, target: Topics, topic: str = DEFAULT_TOPIC
) -> BackfillResult:
    """Republish processed events in timestamp order, skipping null timestamps, which consumers cannot partition."""
    has_timestamp = col("event_timestamp").isNotNull()
    messages = events.filter(has_timestamp).withColumns(
        {
            "topic": lit(topic),
            "sequence_no": unix_micros("event_timestamp"),
            "event_time": format_instant(col("event_timestamp")),
        }
    )
    result = BackfillResult(
        sent=target.publish(encode_messages(messages)).sent,
        skipped=events.filter(~has_timestamp).count(),
    )
    log_event("send_ok", event_count=result.sent, skipped_without_time=result.skipped)
    return result


def make_batch_sender(
    target: Topics, on_delivery: Callable[[DataFrame], None] | None = None
) -> BatchSender:
    """Create a sender for `publish_in_batches`. A write error fails all batches, as their delivery status is unknown.

    `on_delivery` is called with the `build_delivery_log` output for the published messages.
    """

    def send(messages: DataFrame) -> DataFrame:
        batches = messages.select(*SEND_BATCH_KEYS).distinct()
        try:
            published = target.publish(messages)
        except STORE_ERRORS as exc:
            log_event("broker_refused", logging.WARNING, error=format_store_error(exc))
            return batches
        if on_delivery:
            on_delivery(build_delivery_log(published.messages))
        return batches.limit(0)

    return send


def publish_in_batches(
    outbox: DataFrame,
    send: BatchSender,
    dead_letter_sink: DeadLetterSink,
    batch_size: int = SEND_BATCH_SIZE,
    retries: RetryPolicy = SEND_RETRY_POLICY,
) -> SendReport:
    """Publish each topic's events in batches, retry failed batches, and dead-letter those that exhaust their retries.

    `send` receives the messages of all pending batches, each with its `batch_no`. It publishes whole batches
    and returns one (`topic`, `batch_no`) row per failed batch. Each attempt is therefore a single parallel pass,
    regardless of the number of batches.
    """
    pending = batched = stage_table(
        _split_into_batches(outbox, batch_size), "send-batches"
    )
    failures_by_attempt = []
    dead_lettered_events = no_rows(outbox.sparkSession, DEAD_LETTERED_EVENT_SCHEMA)
    for attempt in retries.attempts():
        failed_batches = Lookup(send(pending).select(*SEND_BATCH_KEYS))
        if failed_batches.is_empty():
            break
        failures_by_attempt.append(failed_batches.rows)
        pending, pending_count = materialize_with_metric(
            failed_batches.join(pending, SEND_BATCH_KEYS, "left_semi"), count("*")
        )
        log_event(
            "send_failed",
            logging.WARNING,
            attempt=attempt,
            event_count=pending_count,
            topic=topic_list(failed_batches.rows),
        )
    else:
        log_event("send_gave_up", logging.ERROR, event_count=pending_count)
        dead_letters = materialize(_build_producer_dead_letters(pending))
        dead_letter_sink.write(dead_letters, make_unique_batch_id("send"))
        dead_lettered_events = dead_letters.select(
            "letter_id", posexplode("sequence_nos").alias("element_no", "outbox_id")
        )
        log_event("send_dead_letter", logging.WARNING, event_count=pending_count)

    report = SendReport(
        materialize(
            _summarize_batch_outcomes(batched, failures_by_attempt, retries.tries)
        ),
        dead_lettered_events,
    )
    counters = report.counters()
    if counters["events_sent"]:
        log_event("send_ok", event_count=counters["events_sent"], **counters)
    return report


def _split_into_batches(outbox: DataFrame, batch_size: int) -> DataFrame:
    numbered = with_row_number(outbox, ["topic"], ["outbox_id"], id_block("outbox_id"))
    return encode_messages(numbered).select(
        "topic",
        ceil(col("row_no") / batch_size).alias("batch_no"),
        col("outbox_id").alias("sequence_no"),
        "queued_at",
        "msg_key",
        "msg_value",
    )


def _build_producer_dead_letters(messages: DataFrame) -> DataFrame:
    return build_dead_letters(
        messages.withColumn("event_json", col("msg_value").cast("string")),
        SEND_BATCH_KEYS,
        PRODUCER_EVENTS_FIELD,
        key=current_timestamp().cast("decimal(18, 6)").cast("string"),
        error=lit(SEND_ERROR),
        producer_topic=col("topic"),
    )


def _summarize_batch_outcomes(
    batched: DataFrame, failures_by_attempt: list[DataFrame], max_attempts: int
) -> DataFrame:
    history = batched.select(
        *SEND_BATCH_KEYS, "sequence_no", lit(False).alias("refused")
    )
    for failed_batches in failures_by_attempt:
        history = history.unionByName(
            failed_batches.withColumn("refused", lit(True)), allowMissingColumns=True
        )
    failure_count = count_if("refused")
    return history.groupBy(*SEND_BATCH_KEYS).agg(
        F.min("sequence_no").alias("first_outbox_id"),
        count("sequence_no").alias("events"),
        least(failure_count + 1, lit(max_attempts)).cast("int").alias("tries"),
        when(failure_count < max_attempts, "sent")
        .otherwise("dead_lettered")
        .alias("status"),
    )
