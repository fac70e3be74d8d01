"""Boundary tests for report logic, using datasets small enough to verify by hand."""

from random import Random

import pytest

from tarnflow.analytics.journeys import sessionize_events, compute_purchase_funnel
from tarnflow.loadtests.report import build_run_reports
from tarnflow.monitoring.commits import find_rewinds
from tarnflow.monitoring.incidents import detect_error_bursts
from tarnflow.monitoring.topics import find_offset_gaps
from tarnflow.operators.joins import GROUP_LIMIT_SETTING
from tests.support.rows import later, table


def make_journey_events(spark, *steps):
    rows = [
        {"event_type": event_type, "event_timestamp": later(seconds)}
        for event_type, seconds in steps
    ]
    return table(spark, "lake_events", rows)


def test_run_at_threshold_meets_target_but_not_higher_grade(spark):
    outcomes = {1: (1001, 1), 2: (1000, 1), 3: (900, 9), 4: (899, 0), 5: (0, 0)}
    runs = [
        {"run_id": run_id, "duration_s": 10, "target_eps": 100} for run_id in outcomes
    ]
    samples = [
        {
            "run_id": run_id,
            "worker_role": "producer",
            "latency_ms": 100.0,
            "error_text": error,
        }
        for run_id, (sent, failed) in outcomes.items()
        for error in [None] * sent + ["timeout"] * failed
    ]
    report_df = build_run_reports(
        table(spark, "load_runs", runs), table(spark, "load_samples", samples)
    )
    assert report_df.orderBy("run_id").select(
        "throughput_met", "latency_ok", "reliability"
    ).collect() == [
        (True, False, "excellent"),
        (True, False, "good"),
        (True, False, "poor"),
        (False, False, "excellent"),
        (False, True, "poor"),
    ]


@pytest.mark.parametrize("group_limit", ["0", "100"])
def test_session_times_out_only_when_gap_exceeds_30_minutes(
    spark, setting, small_groups_count_as_large, group_limit
):
    setting(GROUP_LIMIT_SETTING, group_limit)
    clicks = [("click", seconds) for seconds in (0, 0, 1800, 3600, 5400.000001)]
    sessions_df = sessionize_events(
        make_journey_events(
            spark, *clicks, ("logout", 5401), ("purchase", 5402), ("login", 5403)
        )
    )
    actual_df = sessions_df.orderBy("session_no").select(
        "session_no", "events", "purchases", "logged_out"
    )
    assert actual_df.collect() == [
        (1, 3, 0, False),
        (2, 2, 0, True),
        (3, 1, 1, False),
        (4, 1, 0, False),
    ]


def test_funnel_steps_require_strictly_increasing_timestamps(spark):
    steps = [
        ("login", 10),
        ("click", 10),
        ("purchase", 15),
        ("click", 20),
        ("purchase", 20),
        ("purchase", 25),
    ]
    assert compute_purchase_funnel(make_journey_events(spark, *steps)).first()[1:] == (
        1,
        1,
        1,
        1.0,
        15.0,
    )


def test_error_burst_spans_five_minute_gap_and_intervening_success(spark):
    errors = [
        {"log_level": "ERROR", "message": "poll_failed", "logged_at": later(seconds)}
        for seconds in (0, 300, 600.000001)
    ]
    successes = [
        {"message": "save_ok", "logged_at": later(seconds)}
        for seconds in (100, 300, 301)
    ]
    bursts_df = detect_error_bursts(
        table(spark, "service_logs", errors + successes)
    ).orderBy("started_at")
    assert bursts_df.select("trouble_rows", "recovered_at").collect() == [
        (2, later(301)),
        (1, None),
    ]


def test_finds_offset_gaps_within_and_between_bitmap_words_and_over_large_ranges(spark):
    message_rows = [
        {"msg_offset": offset} for offset in (3, 5, *range(6, 128), 129, 2**33)
    ]
    ack_rows = [{"msg_offset": offset} for offset in (1, 4, 4, 5, 200, 2**32, 2**34)]
    gaps_df = find_offset_gaps(
        table(spark, "topic_messages", message_rows),
        table(spark, "delivery_acks", ack_rows),
    )
    expected = [(4, 4, 1), (128, 128, 0), (130, 2**33 - 1, 2)]
    assert sorted(gaps_df.select("gap_start", "gap_end", "acked").collect()) == expected


def test_finds_rewind_catch_up_at_any_distance_in_long_commit_history(spark):
    rng = Random(2)
    offsets = [0]
    for i in range(1, 9000):
        offsets.append(offsets[-1] + (-9000 if i in (10, 8000) else rng.randint(-2, 6)))
    expected = {
        i: next(
            (later(j) for j in range(i, len(offsets)) if offsets[j] >= offsets[i - 1]),
            None,
        )
        for i in range(1, len(offsets))
        if offsets[i] < offsets[i - 1]
    }
    rows = [
        {"commit_id": i, "next_offset": offset, "committed_at": later(i)}
        for i, offset in enumerate(offsets)
    ]
    rewinds_df = find_rewinds(
        table(spark, "offset_commits", rows), table(spark, "topic_messages", [])
    )
    assert dict(rewinds_df.select("commit_id", "caught_up_at").collect()) == expected
