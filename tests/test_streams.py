"""Test that streaming results match batch results despite out-of-order data, multiple micro-batches and crashes."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tarnflow.plain_sql import load_statements, with_views
from tarnflow.schemas import POSITION_KEYS, TABLE_SCHEMAS
from tarnflow.sources.tables import stream_parquet
from tarnflow.sources.topics import FolderTopics
from tarnflow.streaming import queries
from tarnflow.streaming.ack_timeouts import AckTimeoutMonitor
from tarnflow.streaming.aggregates import build_minute_metrics, build_user_state
from tarnflow.streaming.circuit_breaker import CircuitBreakers
from tarnflow.streaming.dedup import DeduplicatedEventSink
from tarnflow.streaming.drills import crash_before_commit
from tarnflow.streaming.meters import TopicMetricsCollector, TopicTail
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.rows import (
    event,
    append_source_file,
    write_files_incrementally,
    later,
    messages,
    table,
    values,
)

SECONDS_TO_MIDNIGHT = 12 * 3600


@pytest.fixture
def source(spark, tmp_path):
    """Return a function that opens a stream over an empty directory named after the given table."""

    def open_stream(table_name):
        (tmp_path / table_name).mkdir()
        return stream_parquet(
            spark, str(tmp_path / table_name), TABLE_SCHEMAS[table_name]
        )

    return open_stream


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a source table and drains the job."""

    def append_and_drain(job, table_name, *rows):
        append_source_file(table(spark, table_name, rows), tmp_path / table_name)
        job.drain()

    return append_and_drain


@pytest.fixture
def deliver_awkwardly(awkward_dir, tmp_path):
    """Return a function that streams the edge-case tables in three chunks, crashing before the second commits."""

    def run_with_crash(job, *table_names):
        for chunk_index, *_ in zip(
            *[
                write_files_incrementally(awkward_dir, name, tmp_path / name, 3)
                for name in table_names
            ]
        ):
            if chunk_index == 1:
                assert crash_before_commit(job)
            job.drain()

    return run_with_crash


def assert_matches_batch_result(actual_df, query_name, data_dir):
    assert_same_rows(
        actual_df.collect(),
        run_duckdb_query(load_statements()[query_name], data_dir)[1],
    )


def test_minute_metrics_match_batch_result(
    source, root, deliver_awkwardly, awkward_dir
):
    metrics = build_minute_metrics(source("topic_messages"), root)
    deliver_awkwardly(metrics.job, "topic_messages")
    assert_matches_batch_result(metrics.read(), "stream_minute_metrics", awkward_dir)


def test_watermark_drops_late_events_for_closed_windows(source, root, deliver):
    metrics = build_minute_metrics(source("topic_messages"), root, max_lateness="1 day")
    for day in ("2026-01-05", "2026-01-06", "2026-01-01"):
        deliver(
            metrics.job, "topic_messages", {"msg_value": event(timestamp=day).encode()}
        )
    assert values(metrics.read(), "events") == [1, 1]


def test_user_state_matches_batch_result(source, root, deliver_awkwardly, awkward_dir):
    user_state = build_user_state(source("lake_events"), root)
    deliver_awkwardly(user_state.job, "lake_events")
    assert_matches_batch_result(user_state.read(), "stream_user_state", awkward_dir)


def assert_one_message_for_each_id(deduplicated, data_dir):
    statement = "SELECT match_id, topic, partition_id, msg_offset, appended_at FROM decoded WHERE match_id IS NOT NULL"
    candidates = run_duckdb_query(with_views(statement), data_dir)[1]
    deduplicated = deduplicated.select(
        "event_id", *POSITION_KEYS, "appended_at"
    ).collect()
    assert sorted(row.event_id for row in deduplicated) == sorted(
        {event_id for event_id, *_ in candidates}
    )
    assert set(map(tuple, deduplicated)) <= set(candidates)


def test_deduplication_emits_each_event_once(
    spark, source, root, deliver_awkwardly, awkward_dir
):
    dedup_sink = DeduplicatedEventSink(source("topic_messages"), root)
    deliver_awkwardly(dedup_sink.job, "topic_messages")
    assert_one_message_for_each_id(dedup_sink.table.read(), awkward_dir)
    assert_one_message_for_each_id(
        queries.stream_dedup(spark, awkward_dir), awkward_dir
    )


def test_hot_key_is_deduplicated_before_shuffle(spark, source, root, tmp_path):
    dedup_sink = DeduplicatedEventSink(source("topic_messages"), root, memory="7 days")
    append_source_file(
        messages(spark, *[event("hot")] * 5000), tmp_path / "topic_messages"
    )
    query = dedup_sink.job.start("0 seconds")
    query.processAllAvailable()
    query.stop()
    assert values(dedup_sink.table.read(), "event_id") == ["hot"]
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_ack_timeouts_match_batch_result(source, root, deliver_awkwardly, awkward_dir):
    monitor = AckTimeoutMonitor(source("outbox_events"), source("delivery_acks"), root)
    deliver_awkwardly(monitor.job, "outbox_events", "delivery_acks")
    assert_matches_batch_result(
        monitor.unconfirmed().drop("deadline"), "stream_ack_timeouts", awkward_dir
    )


def test_ack_matches_event_across_midnight_in_either_arrival_order(
    source, root, deliver
):
    monitor = AckTimeoutMonitor(source("outbox_events"), source("delivery_acks"), root)
    sent_at = later(SECONDS_TO_MIDNIGHT - 10)
    deadline = later(SECONDS_TO_MIDNIGHT + 20)
    deliver(monitor.job, "delivery_acks", {"event_id": "a", "acked_at": deadline})
    deliver(
        monitor.job,
        "outbox_events",
        *({"event_id": event_id, "queued_at": sent_at} for event_id in "abc")
    )
    assert values(monitor.unconfirmed(), "event_id") == ["b", "c"]

    late_ack = {"event_id": "c", "acked_at": later(SECONDS_TO_MIDNIGHT + 20.000001)}
    deliver(
        monitor.job, "delivery_acks", {"event_id": "b", "acked_at": deadline}, late_ack
    )
    assert monitor.unconfirmed().select("event_id", "deadline").collect() == [
        ("c", deadline)
    ]


def test_ack_processing_prunes_alert_partitions_outside_timeout_window(
    source, root, deliver
):
    monitor = AckTimeoutMonitor(source("outbox_events"), source("delivery_acks"), root)
    next_week = later(7 * 24 * 3600)
    deliver(
        monitor.job,
        "outbox_events",
        {"event_id": "old"},
        {"event_id": "new", "queued_at": next_week},
    )
    (old_alerts_path,) = Path(root).glob("alerts/*/*/day=01/*/*.parquet")
    original_bytes = old_alerts_path.read_bytes()
    # Corrupt this Parquet file for one batch so that any attempt to read it fails.
    old_alerts_path.write_text("made up")
    deliver(monitor.job, "delivery_acks", {"event_id": "new", "acked_at": next_week})
    old_alerts_path.write_bytes(original_bytes)
    assert values(monitor.unconfirmed(), "event_id") == ["old"]


def test_circuit_breakers_match_batch_result(
    source, root, deliver_awkwardly, awkward_dir
):
    breakers = CircuitBreakers(source("service_logs"), root)
    deliver_awkwardly(breakers.job, "service_logs")
    assert_matches_batch_result(
        breakers.openings(), "stream_circuit_breaker", awkward_dir
    )


def test_circuit_breaker_opens_across_days_closes_and_is_recomputed_on_late_success(
    source, root, deliver
):
    breakers = CircuitBreakers(source("service_logs"), root)

    def log_and_get_openings(message, *hours):
        rows = [
            {"log_id": hour, "logged_at": later(hour * 3600), "message": message}
            for hour in hours
        ]
        deliver(breakers.job, "service_logs", *rows)
        return (
            breakers.openings()
            .select("opened_log_id", "failures", "closed_at")
            .collect()
        )

    assert log_and_get_openings("save_failed", 0, 30) == []
    assert log_and_get_openings("save_failed", 60, 61) == [(60, 4, None)]
    assert log_and_get_openings("save_ok", 90) == [(60, 4, later(90 * 3600))]
    assert log_and_get_openings("save_failed", 91) == [(60, 4, later(90 * 3600))]
    assert log_and_get_openings("save_ok", 1) == [(61, 3, later(90 * 3600))]


def test_metrics_collector_counts_each_batch_once_and_tracks_source_lag(
    spark, root, tmp_path
):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    for payloads in (["{}", "{}", None], ["{}", "[]"]):
        append_source_file(messages(spark, *payloads), topics.root)
    collector = TopicMetricsCollector(topics, root, batch_size=1)
    assert crash_before_commit(collector.job, after_batches=2)
    append_source_file(messages(spark, "{}"), topics.root)
    collector.job.drain()

    history_df = (
        collector.metrics.read()
        .orderBy("batch_id")
        .select("events_processed", "rejected", "lag")
    )
    assert history_df.collect() == [(2, 1, 2), (1, 1, 1), (1, 0, 0)]
    assert collector.totals().drop("events_per_s").collect() == [
        ("events", 4, 2, 10, 0, 3)
    ]


def test_new_file_with_old_mtime_counts_toward_lag(spark, root, tmp_path):
    topics = FolderTopics(spark, str(tmp_path / "topics"))
    append_source_file(messages(spark, "{}"), topics.root)
    collector = TopicMetricsCollector(topics, root, batch_size=1)
    collector.job.drain()
    for _ in range(2):
        append_source_file(messages(spark, "{}", "{}"), topics.root)
    for path in Path(topics.root).iterdir():
        os.utime(path, (1, 1))
    collector.job.drain()
    assert [
        row.lag for row in collector.metrics.read().orderBy("batch_id").collect()
    ] == [0, 2, 0]


def test_metrics_collector_totals_include_every_row(spark, awkward_dir):
    statement = """
        SELECT topic, count(*) FILTER (is_object), count(*) FILTER (NOT is_object), sum(octet_length(msg_value)), 0
        FROM decoded_reads GROUP BY topic
    """
    totals = queries.stream_ingest_counters(spark, awkward_dir).collect()
    assert_same_rows(
        [row[:5] for row in totals],
        run_duckdb_query(with_views(statement), awkward_dir)[1],
    )
    assert all(row.batches > 1 and row.events_per_s > 0 for row in totals)


def test_topic_tail_skips_reading_existing_messages_only_on_first_start(
    spark, root, tmp_path
):
    # This file is not valid Parquet, so any attempt to read it fails.
    (tmp_path / "topics").mkdir()
    (tmp_path / "topics" / "earlier.parquet").write_text("made up")
    tail = TopicTail(FolderTopics(spark, str(tmp_path / "topics")), root)
    tail.join()
    append_source_file(
        messages(spark, "null", "", first_offset=5).withColumn("topic", lit("late")),
        tmp_path / "topics",
    )
    tail.join().drain()
    assert tail.totals().collect() == [("late", 0, 1, 1, 5, 6)]
