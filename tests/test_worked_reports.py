"""Report tests on small synthetic inputs with ties, offset rewinds, duplicates and nulls. Expected values are hand-computed."""

from functools import partial

import pytest

from tarnflow.functions.keys import RAW_PREFIX, day_partition_path
from tarnflow.loadtests.deliveries import compute_consumer_losses
from tarnflow.loadtests.report import build_configuration_reports, compute_error_rates
from tarnflow.monitoring import (
    commits,
    counters,
    delivery,
    health,
    incidents,
    lag,
    topics,
)
from tarnflow.plans.mirror import compare_days
from tarnflow.quality.raw_files import audit_converted_days
from tarnflow.sources.raw_zone import RawTable
from tests.support.compare import assert_same_rows
from tests.support.rows import DAY_1, DAY_2, DAY_3, NOON, event, later, table

SECONDS_PER_HOUR = 3600
WRITER_GROUP_TOPIC = ("raw-writer", "events")


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory taking column names and row tuples. Values for `*_at` columns are offsets in seconds."""

    def build_df(name, columns, *values):
        records = [dict(zip(columns.split(), row, strict=True)) for row in values]
        return table(
            spark,
            name,
            [
                {k: later(v) if k.endswith("_at") else v for k, v in row.items()}
                for row in records
            ],
        )

    return build_df


@pytest.fixture
def rewound(rows):
    """Partition 0 has an offset gap, a duplicate read and a rewind from 16 to 11; 1 has no commits; 2 has no messages."""
    message_rows = [
        (0, 10, 0, b"a"),
        (0, 11, 10, b"bb"),
        (0, 11, 10, b"bb"),
        (0, 15, SECONDS_PER_HOUR, None),
        (1, 7, 20, None),
    ]
    message_rows.append((1, 8, 169 * SECONDS_PER_HOUR, b""))
    messages = rows(
        "topic_messages", "partition_id msg_offset appended_at msg_value", *message_rows
    )
    commit_rows = [
        (0, 12, 40),
        (0, 16, SECONDS_PER_HOUR + 60),
        (0, 11, SECONDS_PER_HOUR + 60),
        (2, 5, 0),
    ]
    return messages, rows(
        "offset_commits", "partition_id next_offset committed_at", *commit_rows
    )


def assert_df_rows_equal(actual_df, *expected):
    assert_same_rows(actual_df.collect(), expected)


def test_lag_uses_latest_commit_not_highest_offset(rewound):
    expected = [(0, 16, 11, 5, 2, 7), (1, 9, None, 2, 2, 7), (2, None, 5, 0, 0, 7)]
    assert_df_rows_equal(
        lag.compute_current_lag(*rewound),
        *[WRITER_GROUP_TOPIC + row for row in expected],
    )


def test_hourly_lag_counts_only_records_strictly_before_the_hour(rewound):
    expected = [
        (NOON, 0, 0, 0),
        (later(SECONDS_PER_HOUR), 1, 1, 1),
        (later(2 * SECONDS_PER_HOUR), 6, 5, 2),
    ]
    assert_df_rows_equal(
        lag.compute_hourly_lag(*rewound, NOON, later(2 * SECONDS_PER_HOUR)),
        *[WRITER_GROUP_TOPIC + row for row in expected],
    )


def test_message_at_retention_boundary_does_not_expire(rewound):
    assert_df_rows_equal(
        lag.count_expiring_messages(*rewound),
        (*WRITER_GROUP_TOPIC, 0, 2, 1, 2, later(10)),
        (*WRITER_GROUP_TOPIC, 1, 1, 1, 0, later(20)),
    )


def test_lag_status_is_behind_with_recent_commits_and_stalled_without(rewound):
    assert_df_rows_equal(
        lag.compute_time_lag(*rewound, patience_s=168 * SECONDS_PER_HOUR),
        (
            *WRITER_GROUP_TOPIC,
            0,
            later(10),
            later(SECONDS_PER_HOUR + 60),
            169.0 * SECONDS_PER_HOUR - 10,
            "behind",
        ),
        (
            *WRITER_GROUP_TOPIC,
            1,
            later(20),
            None,
            169.0 * SECONDS_PER_HOUR - 20,
            "stalled",
        ),
    )


def test_offset_rewind_does_not_reset_commit_wait_time(rewound):
    assert_df_rows_equal(
        commits.compute_commit_wait_times(*rewound),
        (*WRITER_GROUP_TOPIC, 0, 3, 0, (40 + 30 + 60) / 3, 60.0),
    )


def test_event_is_lost_only_when_all_its_offsets_are_committed(rows, rewound):
    ack_rows = [
        (" lost", 0, 10, 9),
        ("lost", 0, 10, 5),
        ("twice", 0, 9, 1),
        ("twice", 0, 11, 2),
        ("unread", 1, 0, 3),
    ]
    acks = rows(
        "delivery_acks",
        "event_id partition_id msg_offset acked_at",
        *ack_rows,
        ("kept", 0, 1, 0),
        ("", 0, 2, 0),
    )
    lines = rows(
        "raw_lines",
        "line_text",
        (event("kept\t"),),
        (event("lost")[:-1],),
        (event("LOST"),),
    )
    expected = [
        ("lost", 1, later(5), "lost"),
        ("twice", 2, later(1), "waiting"),
        ("unread", 1, later(3), "waiting"),
    ]
    assert_df_rows_equal(
        delivery.find_unstored_events(acks, lines, rewound[1]), *expected
    )


def test_stage_counts_attribute_events_to_first_outbox_entry(rows):
    outbox = rows(
        "outbox_events",
        "event_id topic",
        ("a", "x"),
        (" a", "y"),
        ("b", "x"),
        ("7", "y"),
        (None, "z"),
    )
    actual_df = delivery.count_events_by_stage(
        outbox,
        rows("delivery_acks", "event_id", ("a",), ("a",), ("7",)),
        rows(
            "topic_messages", "msg_value", (event("a").encode(),), (event(7).encode(),)
        ),
        rows("raw_lines", "line_text", (event("a"),)),
        rows(
            "dead_letters",
            "letter_body",
            (f'{{"failed_events": [{event("a")}, {event("b")}]}}',),
        ),
    )
    assert_df_rows_equal(
        actual_df, ("x", DAY_1, 2, 1, 1, 1, 2, 0), ("y", DAY_1, 1, 1, 0, 0, 0, 1)
    )


def test_counts_duplicates_by_cause(rows):
    records = [
        (1, event("a")),
        (1, event("a")),
        (2, event("a")),
        (3, event(" a")),
        (4, event(5)),
        (5, event("b")),
    ]
    messages = rows(
        "topic_messages",
        "msg_offset msg_value",
        *[(offset, text.encode()) for offset, text in records],
    )
    assert_df_rows_equal(
        topics.count_duplicates_by_cause(messages), ("events", 6, 1, 1, 2, 1, 1)
    )


def test_order_audit_compares_utc_timestamps_within_key_and_partition(rows):
    make_event = partial(event, user_id="k")
    records = [
        (0, make_event(timestamp="2026-01-01T12:00")),
        (0, make_event(timestamp="2026-01-01T12:30+01:00")),
        (0, make_event(timestamp="?")),
    ]
    records += [
        (0, make_event(timestamp="2026-01-01T11:45")),
        (0, make_event()),
        (1, event(timestamp="2020-01-01")),
    ]
    messages = rows(
        "topic_messages",
        "partition_id msg_key msg_value",
        *[(p, b"k", text.encode()) for p, text in records],
    )
    assert_df_rows_equal(topics.audit_key_order(messages), ("events", "6b", 6, 2, 1, 2))


def test_partition_skew_breaks_top_key_ties_by_smallest_key(rows):
    message_rows = [
        (0, 1, b"\xff", b"ab"),
        (0, 1, b"\xff", b"ab"),
        (0, 2, b"a", None),
        (0, 3, None, b"c"),
        (1, 1, None, b""),
    ]
    actual_df = topics.compute_partition_skew(
        rows(
            "topic_messages", "partition_id msg_offset msg_key msg_value", *message_rows
        )
    )
    assert_df_rows_equal(
        actual_df,
        ("events", 0, 3, 3, 2, 0.75, 1.5, "61", 1),
        ("events", 1, 1, 0, 0, 0.25, 0.5, None, 0),
    )


def test_throughput_handles_unlogged_restart_and_equal_timestamps(rows):
    log_entries = [
        ("started", 0, None),
        ("metrics", 8, 1),
        ("metrics", 18, 101),
        ("metrics", 18, 101),
        ("metrics", 22, 6),
    ]
    logs = rows(
        "service_logs",
        "message logged_at extra",
        *[(*entry[:2], {"events_total": entry[2]}) for entry in log_entries],
    )
    actual_df = counters.compute_interval_throughput(logs.union(logs)).drop(
        "process_name", "logged_at"
    )
    assert_df_rows_equal(
        actual_df,
        (2, 1, 8.0, 0.125, 0.13),
        (3, 100, 10.0, 10.0, 10.1),
        (4, 0, 0.0, None, None),
        (5, 6, 4.0, 1.5, 1.5),
    )


def test_batch_saved_after_dead_lettering_counts_as_saved(rows):
    log_entries = [
        ("save_failed", 1, "a", "first\nmore"),
        ("save_failed", 1, "a", "second"),
        ("save_ok", 9.5, "a", None),
    ]
    log_entries += [
        ("save_dead_letter", 3, "a", ""),
        ("save_failed", 2, "b", None),
        ("save_ok", 0, "c", None),
    ]
    log_rows = [
        (message, logged_at, {"batch_id": batch_id, "error": error})
        for message, logged_at, batch_id, error in log_entries
    ]
    actual_df = incidents.summarize_failed_batches(
        rows("service_logs", "message logged_at extra", *log_rows)
    ).drop("process_name")
    assert_df_rows_equal(
        actual_df,
        ("a", later(1), 2, "first", "saved", 8.5),
        ("b", later(2), 1, None, "unresolved", None),
    )


def test_partition_ownership_ends_only_on_assignment_or_owner_revocation(rows):
    rebalance_entries = zip(
        "pqpqqp",
        ["assigned", "revoked", "assigned", "assigned", "revoked", "assigned"],
        range(6),
    )
    extra = {"topic": "events", "partitions": [3, 3, None]}
    logs = rows(
        "service_logs",
        "process_name message logged_at extra",
        *[(*entry, extra) for entry in rebalance_entries],
    )
    actual_df = incidents.compute_ownership_intervals(logs).select(
        "log_id", "owned_until", "ended_by"
    )
    assert_df_rows_equal(
        actual_df,
        (1, later(2), "reassigned"),
        (3, later(3), "takeover"),
        (4, later(4), "revoked"),
        (6, None, "open"),
    )


def test_liveness_counts_only_log_gaps_longer_than_one_hour(rows):
    log_rows = [
        ("p", "started", 0),
        ("p", "metrics", SECONDS_PER_HOUR),
        ("p", "started", 2 * SECONDS_PER_HOUR + 1),
        ("q", "metrics", SECONDS_PER_HOUR),
    ]
    actual_df = health.check_liveness(
        rows("service_logs", "process_name message logged_at", *log_rows)
    )
    assert_df_rows_equal(
        actual_df.drop("first_seen", "last_seen"),
        ("p", 2, 1, SECONDS_PER_HOUR + 1.0, True),
        ("q", 0, 0, 0.0, False),
    )


@pytest.fixture
def samples(rows):
    producer_samples = [
        ("producer", 0, event_no, 10.0 * event_no, None) for event_no in (1, 2, 3)
    ]
    producer_samples += [
        ("producer", 0, 4, 1.0, "timeout"),
        ("producer", 0, None, None, "refused"),
    ]
    consumer_samples = [
        ("consumer", 1, event_no, 1.0, None) for event_no in (1, 1, 2, 4)
    ] + [("consumer", 2, 3, 1.0, "bad")]
    columns = "run_id worker_role worker_id event_no latency_ms error_text"
    return rows(
        "load_samples",
        columns,
        *[(1, *sample) for sample in producer_samples + consumer_samples],
    )


def test_consumer_losses_match_sent_and_received_events_per_consumer(samples):
    assert_df_rows_equal(
        compute_consumer_losses(samples),
        (1, 1, 3, 2, 1, 1, 1, 1),
        (1, 2, 3, 0, 3, 0, 0, 1),
    )


def test_most_frequent_error_breaks_ties_lexicographically(samples):
    assert_df_rows_equal(
        compute_error_rates(samples),
        (1, "producer", 5, 2, 60.0, "refused", 1),
        (1, "consumer", 5, 1, 80.0, "bad", 1),
    )


def test_configuration_report_aggregates_runs_and_extrapolates_percentile(
    rows, samples
):
    columns = "run_id duration_s num_producers num_consumers target_eps"
    runs = rows("load_runs", columns, (1, 2, 1, 2, 9), (2, 4, 1, 2, 9), (3, 0, 5, 5, 5))
    assert_df_rows_equal(
        build_configuration_reports(runs, samples),
        (1, 2, 9, 2, 0.5, 40.0, 38.0),
        (5, 5, 5, 1, None, None, 0.0),
    )


def test_audit_classifies_late_events_as_converted_corrected_or_missing(rows):
    def build_key(day):
        return f"{RAW_PREFIX}{day_partition_path(day)}/a.jsonl"

    lines = [
        (build_key(DAY_1), event(event_id))
        for event_id in ("same", "same", "other", "absent")
    ] + [(build_key(DAY_2), event("x"))]
    lake_events = rows(
        "lake_events", "event_id device", ("same", "mobile"), ("other", "tablet")
    )
    raw_table = RawTable(rows("raw_lines", "object_key line_text", *lines))
    assert_df_rows_equal(
        audit_converted_days(
            raw_table, lake_events.select("folder_day").distinct(), lake_events
        ),
        (DAY_1, 3, 1, 1, 1),
    )


def test_compare_days_detects_changed_values_and_duplicate_rows(rows):
    source = rows(
        "lake_events",
        "folder_day event_id",
        (DAY_1, "a"),
        (DAY_1, "b"),
        (DAY_2, "c"),
        (DAY_3, "d"),
    )
    target = rows(
        "lake_events",
        "folder_day event_id",
        (DAY_1, "b"),
        (DAY_1, "a"),
        (DAY_2, "C"),
        *[(DAY_3, "d")] * 3,
    )
    assert_df_rows_equal(
        compare_days(source, target),
        (DAY_1, 2, 2, True),
        (DAY_2, 1, 1, False),
        (DAY_3, 1, 3, False),
    )
