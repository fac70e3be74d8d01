"""Round-trip tests for publishing, backfilling and saving events."""

import json
import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from tarnflow.monitoring.delivery import reconcile_acks_with_topic
from tarnflow.plans import queries
from tarnflow.plans.publish import (
    backfill_topic,
    build_delivery_log,
    publish_in_batches,
    publish_outbox,
    make_batch_sender,
)
from tarnflow.plans.save import (
    append_events,
    read_events,
    event_quarantine_table,
    save_batches,
)
from tarnflow.retry import SAVE_RETRY_POLICY, SEND_RETRY_POLICY, RetryPolicy
from tarnflow.schemas import EVENT_FIELDS
from tarnflow.sources.dead_letters import DeadLetterTopic, dead_letter_table
from tarnflow.sources.raw_zone import RawZone
from tarnflow.sources.topics import FolderTopics
from tarnflow.streaming.drills import crash_before_commit
from tarnflow.streaming.publisher import OutboxPublisher
from tarnflow.streaming.queries import stream_publish_outbox
from tests.support.rows import (
    DAY_1,
    list_data_files,
    append_source_file,
    read_table_rows,
    table,
    values,
)

NO_BACKOFF_POLICY = RetryPolicy(tries=3, pause_s=0)


def expected_payload_fields(row, timestamp):
    finite_amount = (
        row["amount"]
        if row["amount"] is not None and math.isfinite(row["amount"])
        else None
    )
    return tuple(
        (name, (row | {"timestamp": timestamp, "amount": finite_amount})[name])
        for name in EVENT_FIELDS
    )


def outbox(spark, num_events):
    return table(
        spark, "outbox_events", [{"event_id": f"e{i}"} for i in range(num_events)]
    )


def test_published_messages_match_outbox_rows(spark, awkward_dir):
    outbox_by_id = {
        row["outbox_id"]: row for row in read_table_rows(awkward_dir, "outbox_events")
    }
    published = queries.publish_events(spark, awkward_dir).collect()
    assert sorted(message.outbox_id for message in published) == sorted(outbox_by_id)
    for message in published:
        row = outbox_by_id[message.outbox_id]
        assert (message.topic, message.msg_key) == (row["topic"], row["user_id"])
        assert tuple(json.loads(message.msg_value).items()) == expected_payload_fields(
            row, row["event_time"]
        )
        assert not {"\r", "\n"} & set(message.msg_value)


def test_publish_preserves_partition_and_order_per_key_across_calls(
    spark, setting, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    user_ids = ["user_7" if i % 2 else f"user_{i % 480}" for i in range(1500)]
    outbox_df = table(
        spark, "outbox_events", [{"user_id": user_id} for user_id in user_ids]
    )
    topics = FolderTopics(spark, str(tmp_path))
    assert publish_outbox(outbox_df.where("outbox_id <= 900"), topics) == 900
    assert publish_outbox(outbox_df.where("outbox_id > 900"), topics) == 600

    published_pdf = topics.read().toPandas().sort_values("msg_offset")
    assert (
        published_pdf.groupby("partition_id").cumcount() == published_pdf.msg_offset
    ).all()
    assert published_pdf.groupby("msg_key").partition_id.nunique().max() == 1
    assert published_pdf.groupby("msg_key").sequence_no.is_monotonic_increasing.all()
    assert (
        published_pdf.groupby("partition_id")
        .msg_key.nunique()
        .reindex(range(12))
        .between(8, 35)
        .all()
    )


def test_delivery_log_reconciles_with_topic(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path))
    publish_outbox(outbox(spark, 5), topics, topic="other")
    audit = reconcile_acks_with_topic(
        build_delivery_log(topics.read()), topics.read()
    ).first()
    assert (audit.topic, audit.positions, audit.matched) == ("other", 5, 5)


def test_republished_messages_match_lake_rows(spark, awkward_dir):
    timestamped_rows = [
        row
        for row in read_table_rows(awkward_dir, "lake_events")
        if row["event_timestamp"]
    ]
    expected = [
        expected_payload_fields(
            row, row["event_timestamp"].replace(tzinfo=None).isoformat()
        )
        for row in timestamped_rows
    ]
    published = queries.republish_lake_events(spark, awkward_dir).collect()
    payloads = [json.loads(message.msg_value) for message in published]
    assert Counter(tuple(payload.items()) for payload in payloads) == Counter(expected)
    for message, payload in zip(published, payloads):
        assert message[:3] == (
            payload["user_id"],
            payload["event_id"],
            payload["timestamp"],
        )


def test_backfill_reports_rows_with_null_timestamp(spark, tmp_path):
    events_df = table(spark, "lake_events", [{}, {}, {"event_timestamp": None}])
    assert backfill_topic(events_df, FolderTopics(spark, str(tmp_path))) == (2, 1)


@pytest.mark.parametrize(
    ("policy", "pauses"), [(SAVE_RETRY_POLICY, [2, 2]), (SEND_RETRY_POLICY, [1, 2])]
)
def test_retry_policy_sleeps_only_between_attempts(monkeypatch, policy, pauses):
    sleep_calls = []
    monkeypatch.setattr("tarnflow.retry.sleep", sleep_calls.append)
    assert list(policy.attempts()) == [1, 2, 3]
    assert sleep_calls == pauses


def test_every_event_is_sent_or_dead_lettered_exactly_once(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    dlq = dead_letter_table(spark, str(tmp_path / "letters"))
    failed_batches_per_attempt = iter([[2, 3], [3], [3]])

    def flaky_send(messages_df):
        should_fail = col("batch_no").isin(next(failed_batches_per_attempt))
        topics.publish(messages_df.where(~should_fail))
        return messages_df.where(should_fail).select("topic", "batch_no").distinct()

    report = publish_in_batches(
        outbox(spark, 7), flaky_send, dlq, batch_size=2, retries=NO_BACKOFF_POLICY
    )
    outcomes = sorted(
        report.batches.select("batch_no", "events", "tries", "status").collect()
    )
    assert outcomes == [
        (1, 2, 1, "sent"),
        (2, 2, 2, "sent"),
        (3, 2, 3, "dead_lettered"),
        (4, 1, 1, "sent"),
    ]
    assert list(report.counters().values()) == [5, 3, 4, 2, 1]
    assert values(topics.read(), "sequence_no") == [1, 2, 3, 4, 7]
    (dead_letter,) = map(json.loads, values(dlq.read(), "letter_body"))
    assert set(dead_letter) == {"failed_events", "error", "timestamp", "producer_topic"}
    assert [
        failed_event["event_id"] for failed_event in dead_letter["failed_events"]
    ] == ["e4", "e5"]


def test_broker_outage_routes_all_batches_to_dead_letter_topic(spark, tmp_path):
    (tmp_path / "file").touch()
    send = make_batch_sender(FolderTopics(spark, str(tmp_path / "file" / "topics")))
    dlq = DeadLetterTopic(FolderTopics(spark, str(tmp_path / "other")))
    report = publish_in_batches(
        outbox(spark, 3), send, dlq, batch_size=2, retries=NO_BACKOFF_POLICY
    )
    assert report.counters()["events_failed"] == 3
    assert len(set(values(dlq.read(), "letter_id"))) == 2


def test_restarted_publisher_sends_no_duplicates_and_logs_every_delivery(
    spark, tmp_path
):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    outbox_dir = str(tmp_path / "outbox")
    publisher = OutboxPublisher(
        spark, topics, DeadLetterTopic(topics), str(tmp_path / "state"), batch_size=2
    )
    append_source_file(outbox(spark, 5).where("outbox_id <= 3"), outbox_dir)
    assert crash_before_commit(publisher.job(outbox_dir))
    append_source_file(outbox(spark, 5).where("outbox_id > 3"), outbox_dir)
    for _ in range(2):
        publisher.job(outbox_dir).drain()

    assert values(topics.read(), "sequence_no") == [1, 2, 3, 4, 5]
    deliveries_df = publisher.deliveries.read().select("msg_offset", "event_id")
    assert sorted(deliveries_df.collect()) == [(i, f"e{i}") for i in range(5)]
    assert list(publisher.counters().values()) == [5, 3, 0, 0, 0]


def test_outbox_stream_sends_or_dead_letters_each_event_once_across_outage(
    spark, sample_dir
):
    def build_expected_row(row):
        in_outage = (
            datetime(2026, 1, 1, 14)
            <= row["queued_at"].replace(tzinfo=None)
            < datetime(2026, 1, 1, 19)
        )
        fields = (row[name] for name in ("topic", "event_id", "user_id", "event_time"))
        return (row["outbox_id"], "dead_lettered" if in_outage else "sent", *fields)

    actual = sorted(stream_publish_outbox(spark, sample_dir).collect())
    assert [row[:3] + row[5:] for row in actual] == sorted(
        map(build_expected_row, read_table_rows(sample_dir, "outbox_events"))
    )
    assert {row[3:5] for row in actual if row.status == "dead_lettered"} == {
        (None, None)
    }
    next_offsets = Counter()
    for row in (row for row in actual if row.status == "sent"):
        assert row.msg_offset == next_offsets[row.topic, row.partition_id]
        next_offsets[row.topic, row.partition_id] += 1


def test_save_batches_is_idempotent(spark, tmp_path):
    events_df = table(spark, "outbox_events", [{}, {"event_time": "soon"}]).withColumn(
        "batch_id", lit("b1")
    )
    zone = RawZone(spark, str(tmp_path / "raw"))
    quarantine = event_quarantine_table(spark, str(tmp_path / "refused"))
    for _ in range(2):
        result_df = save_batches(events_df, zone, quarantine)
    assert result_df.collect() == [
        ("b1", "saved", 1, 1, 1, "year=2026/month=01/day=01")
    ]
    assert values(zone.files(), "object_key") == [
        "year=2026/month=01/day=01/events_b1.jsonl"
    ]
    assert values(zone.lines(), "folder_day") == [DAY_1]
    assert values(quarantine.read(), "outbox_id") == [2]

    save_batches(events_df.withColumn("event_time", lit("never")), zone, quarantine)
    assert (zone.lines().count(), quarantine.read().count()) == (0, 2)


def test_appending_empty_dataframe_writes_no_data_files(spark, tmp_path):
    append_events(outbox(spark, 0), str(tmp_path / "events"))
    assert not list_data_files(tmp_path)
    assert read_events(spark, str(tmp_path / "events")).isEmpty()
