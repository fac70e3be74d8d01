"""Test the main consumer under crashes, outages and restarts. Malformed messages are synthetic."""

import json
import os
from collections import Counter
from dataclasses import replace

import pytest

from tarnflow.operators.joins import BROADCAST_LIMIT_SETTING
from tarnflow.plain_sql import with_views
from tarnflow.plans.convert import ConversionResult
from tarnflow.retry import RetryPolicy
from tarnflow.scratch import cached
from tarnflow.sources.filesystem import STORE_ERRORS
from tarnflow.sources.processed_zone import ProcessedZone
from tarnflow.sources.raw_zone import RawZone
from tarnflow.sources.topics import FolderTopics
from tarnflow.streaming import queries
from tarnflow.streaming.dedup import OffsetBitmapIndex
from tarnflow.streaming.drills import (
    crash_before_commit,
    drain_until_failure,
    create_unwritable_zone,
)
from tarnflow.streaming.end_to_end import ingest_and_convert
from tarnflow.streaming.ingest import EVENTS_PER_DEAD_LETTER, BatchNotStored, RawIngest
from tests.support.compare import run_duckdb_query
from tests.support.rows import (
    DAY_1,
    DAY_2,
    list_data_files,
    event,
    get_executed_plan,
    append_source_file,
    messages,
    read_table_rows,
    table,
    values,
)


@pytest.fixture
def topics(spark, tmp_path):
    (tmp_path / "topics").mkdir()
    return FolderTopics(spark, str(tmp_path / "topics"))


@pytest.fixture
def ingest(spark, tmp_path):
    return RawIngest(
        RawZone(spark, str(tmp_path / "raw")),
        str(tmp_path / "state"),
        retries=RetryPolicy(3, pause_s=0),
    )


def read_stored_ids(zone):
    return sorted(
        json.loads(line)["event_id"] for line in values(zone.lines(), "line_text")
    )


def count_started_jobs(spark):
    return spark._jsc.sc().dagScheduler().numTotalJobs()


def get_valid_messages(data_dir):
    query = with_views(
        "SELECT written_day::VARCHAR, event_id, body FROM decoded WHERE reason IS NULL"
    )
    return run_duckdb_query(query, data_dir)[1]


def test_raw_zone_stores_each_valid_message_once(spark, awkward_dir):
    lines = queries.ingest_topic_to_raw(spark, awkward_dir).collect()
    actual = [
        ("-".join(line[:3]), line.event_id, repr(json.loads(line.line_text)))
        for line in lines
    ]
    expected = [
        (day, event_id, repr(json.loads(body)))
        for day, event_id, body in get_valid_messages(awkward_dir)
    ]
    assert Counter(actual) == Counter(expected)


def test_outage_recovery_stores_all_valid_messages(spark, awkward_dir):
    days = queries.ingest_outage_dead_letter(spark, awkward_dir).collect()
    assert {str(day.folder_day): day.stored for day in days} == Counter(
        day for day, *_ in get_valid_messages(awkward_dir)
    )
    assert all(
        0 <= day.dead_lettered <= day.stored and day.failed_tries == 3 for day in days
    )
    assert any(day.dead_lettered for day in days)


def test_broker_round_trip_loses_no_messages(spark, awkward_dir):
    result = queries.live_broker_io(spark, awkward_dir).first()
    assert (result.broker, result.sent, result.missing) == (
        "folder",
        len(read_table_rows(awkward_dir, "outbox_events")),
        0,
    )
    assert result.stored and result.quarantined


def test_crash_and_redelivered_offsets_create_no_duplicates(spark, topics, ingest):
    append_source_file(
        messages(spark, event("a"), b"\xff", first_offset=62), topics.root
    )
    append_source_file(
        messages(spark, event("a"), b"\xff", event("b"), event("b"), first_offset=62),
        topics.root,
    )
    append_source_file(
        messages(spark, event("early"), event("a"), first_offset=61), topics.root
    )
    job = ingest.job(topics, batch_size=1)
    assert crash_before_commit(job, after_batches=2)
    job.drain()

    assert read_stored_ids(ingest.zone) == ["a", "b", "b", "early"]
    assert ingest.quarantine.read().select(
        "msg_offset", "reason", "msg_value"
    ).collect() == [(63, "bad_utf8", b"\xff")]
    assert ingest.counters().select("events", "rejected", "batches").first() == (
        4,
        1,
        3,
    )
    assert [
        commit.next_offset
        for commit in ingest.commits.read().orderBy("committed_at").collect()
    ] == [64, 66, 66]
    files_before = list_data_files(ingest.zone.root)
    job.drain()
    assert list_data_files(ingest.zone.root) == files_before


def test_deduplication_shuffles_only_candidate_duplicates(spark, monkeypatch, tmp_path):
    offsets = [*range(200), 5, 9, 130, 130]
    batch = table(
        spark, "topic_messages", [{"msg_offset": offset} for offset in offsets]
    )
    shuffled_dfs = []
    original_distinct = type(batch).distinct
    monkeypatch.setattr(
        type(batch),
        "distinct",
        lambda df: shuffled_dfs.append(df) or original_distinct(df),
    )
    assert values(
        OffsetBitmapIndex(spark, str(tmp_path)).drop_seen(batch, "b"), "msg_offset"
    ) == list(range(200))
    assert set(values(*shuffled_dfs, "msg_offset")) == {5, 9, *range(128, 192)}


def test_deduplication_is_not_recomputed_per_output(spark, tmp_path):
    with cached(
        table(
            spark, "topic_messages", [{"msg_offset": offset} for offset in (1, 2, 2, 3)]
        )
    ) as batch:
        plan = get_executed_plan(
            OffsetBitmapIndex(spark, str(tmp_path)).drop_seen(batch, "b")
        )
    assert plan.count("InMemoryTableScan") == 1
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_deduplicates_messages_with_null_or_empty_values(
    spark, setting, tmp_path, broadcast_limit
):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    index = OffsetBitmapIndex(spark, str(tmp_path))

    def deduplicate(batch_id, *pairs):
        batch = table(
            spark,
            "topic_messages",
            [{"msg_offset": offset, "msg_value": value} for offset, value in pairs],
        )
        return Counter(
            map(
                tuple,
                index.drop_seen(batch, batch_id)
                .select("msg_offset", "msg_value")
                .collect(),
            )
        )

    first_batch = [
        (1, None),
        (1, None),
        (2, b""),
        (2, b""),
        (2, b""),
        (3, b"x"),
        (3, b"y"),
        (64, None),
    ]
    assert deduplicate("a", *first_batch) == Counter(set(first_batch))
    assert deduplicate("b", (1, None), (1, None), (64, None), (65, b"z")) == {
        (65, b"z"): 1
    }
    assert deduplicate("c") == {}


def test_source_with_unique_offsets_writes_no_deduplication_state(
    spark, monkeypatch, topics, ingest
):
    monkeypatch.setattr(FolderTopics, "may_repeat_positions", False)
    append_source_file(messages(spark, event("a"), event("b"), None), topics.root)
    assert crash_before_commit(ingest.job(topics))
    ingest.job(topics).drain()
    assert read_stored_ids(ingest.zone) == ["a", "b"]
    assert not list_data_files(f"{ingest.state_root}/checkpoint/positions")


def test_backlog_is_ingested_in_bounded_batches_by_default(
    spark, monkeypatch, topics, ingest
):
    monkeypatch.setattr("tarnflow.sources.tables.BATCH_BYTES_PER_CORE", 1)
    for offset, event_id in enumerate("ab"):
        append_source_file(
            messages(spark, event(event_id), first_offset=offset), topics.root
        )
    ingest.job(topics).drain()
    assert values(ingest.metrics.read(), "events") == [1, 1]


def test_restored_file_is_ingested_regardless_of_age(spark, topics, ingest):
    append_source_file(messages(spark, event("new"), first_offset=9), topics.root)
    ingest.job(topics).drain()
    append_source_file(messages(spark, event("restored")), topics.root)
    for name in list_data_files(topics.root):
        os.utime(f"{topics.root}/{name}", (0, 0))
    ingest.job(topics).drain()
    assert read_stored_ids(ingest.zone) == ["new", "restored"]


def test_empty_batch_writes_nothing(spark, topics, ingest):
    append_source_file(messages(spark), topics.root)
    ingest.job(topics).drain()
    assert not list_data_files(ingest.zone.root)
    assert ingest.metrics.read().isEmpty()


def test_failed_batch_is_dead_lettered_in_chunks_and_stored_after_restart(
    spark, caplog, topics, ingest
):
    ids = [f"{number:04d}" for number in range(EVENTS_PER_DEAD_LETTER + 5)]
    append_source_file(
        messages(spark, *map(event, ids), "{torn", first_offset=0), topics.root
    )
    assert drain_until_failure(
        replace(ingest, zone=create_unwritable_zone(spark)).job(topics), BatchNotStored
    )

    dead_letters = [
        json.loads(body) for body in values(ingest.dead_letters.read(), "letter_body")
    ]
    assert [len(dead_letter["events"]) for dead_letter in dead_letters] == [
        EVENTS_PER_DEAD_LETTER,
        5,
    ]
    assert [
        payload["event_id"]
        for dead_letter in dead_letters
        for payload in dead_letter["events"]
    ] == ids
    assert set(dead_letters[0]) == {
        "batch_id",
        "events",
        "error",
        "timestamp",
        "original_topic",
        "consumer_group",
    }
    assert ingest.commits.read().isEmpty()
    assert {
        record.details["topic"]
        for record in caplog.records
        if record.message == "save_failed"
    } == {"events"}

    ingest.job(topics).drain()
    assert read_stored_ids(ingest.zone) == ids
    assert values(ingest.zone.files(), "object_key")[0].endswith(
        f"/events_{dead_letters[0]['batch_id']}.jsonl"
    )
    assert ingest.counters().select(
        "failed_tries", "dead_letters", "rejected"
    ).first() == (3, 2, 1)


def test_write_to_unavailable_store_fails_before_shuffle(spark):
    lines = spark.createDataFrame(
        [(DAY_1, "b", event())], "folder_day date, batch_id string, line_text string"
    )
    jobs_before = count_started_jobs(spark)
    with pytest.raises(STORE_ERRORS):
        create_unwritable_zone(spark).write(lines)
    assert count_started_jobs(spark) == jobs_before


def test_failed_retries_do_not_reread_batch(spark, caplog, monkeypatch, topics, ingest):
    job_counts = []
    monkeypatch.setattr(
        "tarnflow.retry.sleep", lambda _: job_counts.append(count_started_jobs(spark))
    )
    rows = [{"topic": topic, "msg_value": event().encode()} for topic in "ba"] + [
        {"topic": "only-rejects"}
    ]
    append_source_file(table(spark, "topic_messages", rows), topics.root)
    assert drain_until_failure(
        replace(ingest, zone=create_unwritable_zone(spark)).job(topics), BatchNotStored
    )

    failures = [
        record.details for record in caplog.records if record.message == "save_failed"
    ]
    assert [(failure["attempt"], failure["topic"]) for failure in failures] == [
        (1, "a,b"),
        (2, "a,b"),
        (3, "a,b"),
    ]
    jobs_after_first_attempt, jobs_after_second_attempt = job_counts
    assert jobs_after_second_attempt == jobs_after_first_attempt


def test_outage_dead_letters_each_valid_message_in_first_batch_once(spark, tmp_path):
    source_dir = tmp_path / "topic_messages.parquet"
    first_batch = messages(spark, event("a"), event("a"), event(None), None, "")
    append_source_file(first_batch.union(first_batch), source_dir)
    for name in list_data_files(source_dir):
        os.utime(source_dir / name, (1, 1))
    append_source_file(
        first_batch.union(
            messages(
                spark, event("b"), event("c", timestamp="2026-01-02"), first_offset=9
            )
        ),
        source_dir,
    )
    days = queries.ingest_outage_dead_letter(spark, str(tmp_path))
    assert sorted(days.collect()) == [(DAY_1, 4, 3, 3), (DAY_2, 1, 0, 3)]


def test_successful_retry_writes_no_dead_letters(spark, monkeypatch, topics, ingest):
    original_write = RawZone.write_as_partitioned

    def write_then_fail_once(zone, lines):
        original_write(zone, lines)
        monkeypatch.setattr(RawZone, "write_as_partitioned", original_write)
        raise OSError("The connection broke before the store answered.")

    monkeypatch.setattr(RawZone, "write_as_partitioned", write_then_fail_once)
    append_source_file(messages(spark, event("a")), topics.root)
    ingest.job(topics).drain()
    assert read_stored_ids(ingest.zone) == ["a"]
    assert ingest.counters().select("failed_tries", "dead_letters").first() == (1, 0)


def test_mirror_write_failure_does_not_stop_consumer(spark, tmp_path, topics, ingest):
    healthy_mirror = RawZone(spark, str(tmp_path / "mirror"))
    append_source_file(messages(spark, event("a")), topics.root)
    replace(ingest, mirrors=[create_unwritable_zone(spark), healthy_mirror]).job(
        topics
    ).drain()
    assert read_stored_ids(ingest.zone) == read_stored_ids(healthy_mirror) == ["a"]


def test_calendar_boundary_dates_reach_processed_zone(spark, tmp_path, topics, ingest):
    days = ["0001-01-01", "1582-10-10", "9999-12-31"]
    processed = ProcessedZone(spark, str(tmp_path / "processed"))
    append_source_file(
        messages(spark, *[event(timestamp=f"{day}T00:00:00Z") for day in days]),
        topics.root,
    )
    ingest_and_convert(topics, ingest, processed)
    assert [
        day.isoformat() for day in values(processed.events.read(), "folder_day")
    ] == days
    assert ingest_and_convert(topics, ingest, processed) == ConversionResult()


def test_scheduled_runs_are_incremental_and_idempotent(spark, tmp_path, topics, ingest):
    processed = ProcessedZone(spark, str(tmp_path / "processed"))
    append_source_file(
        messages(
            spark, event("a"), event("b", amount="n/a"), event("c", timestamp="soon")
        ),
        topics.root,
    )
    ingest_and_convert(topics, ingest, processed)
    append_source_file(messages(spark, event("d"), first_offset=9), topics.root)
    ingest_and_convert(topics, ingest, processed)

    assert ingest_and_convert(topics, ingest, processed) == ConversionResult()
    assert values(processed.events.read(), "event_id") == ["a", "d"]
    assert values(ingest.quarantine.read(), "reason") == ["bad_timestamp"]
    assert values(processed.quarantine.read(), "reason") == ["bad_amount"]
