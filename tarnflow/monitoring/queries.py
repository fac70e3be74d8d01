"""Monitoring reports that run on a directory of exported tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tarnflow.monitoring import (
    commits,
    counters,
    delivery,
    health,
    incidents,
    lag,
    letters,
    topics,
)
from tarnflow.sources.tables import read_for_parsing, read_table, read_tables


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag, per partition and in total.

    `lag` is the offset difference a broker would report. `waiting` counts actual messages, so it excludes offset gaps.
    """
    return lag.compute_current_lag(
        *read_tables(spark, data_dir, "topic_messages", "offset_commits")
    )


def consumer_time_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag in seconds, distinguishing slow partitions from stalled ones.

    Lag of up to an hour is ok. Above that, a group is behind if it still commits on the partition, otherwise stalled.
    """
    return lag.compute_time_lag(
        *read_tables(spark, data_dir, "topic_messages", "offset_commits")
    )


def lag_timeline(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = datetime(2025, 12, 27, 1, tzinfo=timezone.utc),
    last_hour: datetime = datetime(2026, 1, 6, tzinfo=timezone.utc),
) -> DataFrame:
    """Report each consumer group's hourly lag.

    Returns one row per group, topic and hour boundary, including idle hours, using only messages and commits strictly
    before that boundary.
    """
    return lag.compute_hourly_lag(
        *read_tables(spark, data_dir, "topic_messages", "offset_commits"),
        first_hour,
        last_hour
    )


def retention_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that a seven-day retention period would delete before each group has read them.

    Age is measured from the newest message across all topics. Only partitions with expiring messages are included.
    """
    return lag.count_expiring_messages(
        *read_tables(spark, data_dir, "topic_messages", "offset_commits")
    )


def commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the append-to-commit latency of messages for each consumer group.

    A message counts as committed at the earliest commit past its offset, even if the group later rewinds.
    """
    return commits.compute_commit_wait_times(
        *read_tables(spark, data_dir, "topic_messages", "offset_commits")
    )


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset rewinds, the number of messages reprocessed, and when each group caught up.

    Returns one row per commit with a lower offset than the previous one. `caught_up_at` is null until the previous
    offset is reached again.
    """
    return commits.find_rewinds(
        *read_tables(spark, data_dir, "offset_commits", "topic_messages")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset gaps in each partition, and whether the missing messages were acknowledged.

    Returns one row per range of missing offsets, with the broker timestamps of the messages on either side.
    """
    return topics.find_offset_gaps(
        *read_tables(spark, data_dir, "topic_messages", "delivery_acks")
    )


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's partition skew and the most frequent key in each partition.

    A `load_ratio` of 1 is the topic's mean. Keys are binary, so the most frequent key is hex-encoded.
    """
    return topics.compute_partition_skew(read_table(spark, data_dir, "topic_messages"))


def key_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each key maps to one partition, matches the payload's user id and has its events in time order.

    An event is out of order if an earlier offset with the same key and partition has a later event time.
    """
    return topics.audit_key_order(read_for_parsing(spark, data_dir, "topic_messages"))


def duplicate_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic's duplicate rows by cause: rereads, republished copies and altered copies.

    A reread has the same position. A republished copy has the same payload at a new position, and an altered copy
    shares only the event id.
    """
    return topics.count_duplicates_by_cause(
        read_for_parsing(spark, data_dir, "topic_messages")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which keys account for about 1% or more of a topic, without counting every key.

    Every key with at least 1% of a topic's keyed rows is included, and none with less than 0.5%.
    """
    return topics.estimate_hot_keys(read_table(spark, data_dir, "topic_messages"))


def lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find acknowledged events missing from the raw zone, and classify them as lost or still waiting.

    An event is lost once the raw writer has committed past every position at which it was acknowledged.
    """
    acks, offsets = read_tables(spark, data_dir, "delivery_acks", "offset_commits")
    return delivery.find_unstored_events(
        acks, read_for_parsing(spark, data_dir, "raw_lines"), offsets
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the queued events that were acknowledged, reached the topic, were stored, dead-lettered or went missing.

    Events are matched by trimmed id and attributed to the topic and day on which they were first enqueued. A missing
    event is not in any topic, raw file or dead letter.
    """
    return delivery.count_events_by_stage(
        outbox=read_table(spark, data_dir, "outbox_events"),
        acks=read_table(spark, data_dir, "delivery_acks"),
        messages=read_for_parsing(spark, data_dir, "topic_messages"),
        lines=read_for_parsing(spark, data_dir, "raw_lines"),
        letters=read_for_parsing(spark, data_dir, "dead_letters"),
    )


def ack_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile producer acknowledgements with the topic's message at each position.

    Each position is classified as a missing message, missing acknowledgement, unreadable message, id match or mismatch.
    """
    acks = read_table(spark, data_dir, "delivery_acks")
    return delivery.reconcile_acks_with_topic(
        acks, read_for_parsing(spark, data_dir, "topic_messages")
    )


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and cumulative consumer counters.

    Returns one row per process and UTC day. `save_failures` counts attempts, and `events_to_date` spans restarts.
    """
    return counters.aggregate_consumer_counters(
        read_table(spark, data_dir, "service_logs")
    )


def send_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily producer counters and delivery rates.

    Returns one row per process and UTC day. `send_failures` counts permanently failed batches, and the rate is a
    percentage of events.
    """
    return counters.aggregate_producer_counters(
        read_table(spark, data_dir, "service_logs")
    )


def interval_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each process's throughput between metric samples, accounting for restarts.

    Returns one row per sample that follows a process start or another sample. Rates are null if no time has elapsed.
    """
    return counters.compute_interval_throughput(
        read_table(spark, data_dir, "service_logs")
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the final outcome of each batch that failed to save.

    A batch is saved if any attempt succeeded, otherwise dead-lettered or unresolved. Only the first line of its first
    error is kept.
    """
    return incidents.summarize_failed_batches(
        read_table(spark, data_dir, "service_logs")
    )


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each process's bursts of warnings and errors, and when it recovered.

    A burst ends after five minutes with no warning or error. `recovered_at` is the next successful save or send.
    """
    return incidents.detect_error_bursts(read_table(spark, data_dir, "service_logs"))


def partition_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's consumer ownership history, including takeovers without a prior revocation.

    Returns one row per partition assignment. An assignment lasts until the partition is revoked from its owner or
    assigned again to any consumer.
    """
    return incidents.compute_ownership_intervals(
        read_table(spark, data_dir, "service_logs")
    )


def parse_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse consumer and producer dead letters into one table for triage.

    A dead letter matching neither schema is unreadable. `repeat_of` references the first one with the same body.
    """
    return letters.build_dead_letter_triage(
        read_for_parsing(spark, data_dir, "dead_letters")
    )


def dead_letter_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping dead letters into incidents.

    Dead letters are grouped if shared event ids link them, directly or transitively. `max_failures` is the maximum
    number of dead letters containing the same event.
    """
    return letters.group_dead_letter_incidents(
        read_for_parsing(spark, data_dir, "dead_letters")
    )


def process_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each producer's and consumer's start count and logging gaps, and whether it is still logging.

    `silences` counts gaps of more than an hour between log rows.
    """
    return health.check_liveness(read_table(spark, data_dir, "service_logs"))


def health_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours in which a topic's rate, lag or failures deviated from the baseline.

    Returns one row per alert, with the `observed` value, the `expected` value for that hour of day, and an anomaly
    `score` measuring the deviation.
    """
    tables = read_tables(
        spark, data_dir, "topic_messages", "offset_commits", "service_logs"
    )
    return health.detect_hourly_anomalies(health.compute_hourly_signals(*tables))
