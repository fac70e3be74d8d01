"""Test daily totals for a lake and its mirror bucket. All events and malformed lines are synthetic."""

import os
from pathlib import Path

import pytest

from tarnflow.functions.keys import day_partition_path, parse_partition_date
from tarnflow.sources.stores import Store
from tarnflow.streaming.queries import scheduled_lake_upkeep
from tarnflow.streaming.upkeep import Lake
from tests.support.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    event,
    get_executed_plan,
    append_source_file,
    later,
    table,
    write_raw_file,
)

FIRST_DAY = (DAY_1, 3, 2, 3, 5.0, 1, 1)
SECOND_DAY = (DAY_2, 1, 1, 0, None, 0, 0)


@pytest.fixture
def lake(spark, tmp_path):
    """Build a lake with three daily partitions.

    Day 1 has duplicates, a blank line and a null amount. Day 2 has only raw lines. Day 3 has no raw lines.
    """
    lake = Lake(spark, str(tmp_path / "lake"), str(tmp_path / "bucket"))
    write_raw_file(lake.raw.root, DAY_1, "a.jsonl", event(), event())
    write_raw_file(lake.raw.root, DAY_1, "_b.jsonl", "")
    write_raw_file(lake.raw.root, DAY_2, "a.jsonl", "{torn")
    write_raw_file(lake.raw_mirror.root, DAY_1, "a.jsonl", event())
    rows = [{"amount": 2.5}, {"amount": 2.5}, {"amount": None}, {"folder_day": DAY_3}]
    lake.processed.events.replace_days(table(spark, "lake_events", rows))
    lake.processed_mirror.replace_days(table(spark, "lake_events", rows[2:]))
    return lake


@pytest.fixture
def days_read(monkeypatch):
    """Record the partition dates scanned by each `day_totals` call."""
    calls, original_day_totals = [], Lake.day_totals

    def spy_day_totals(*args):
        totals = original_day_totals(*args)
        calls.append(
            {
                parse_partition_date(path[path.index("year=") :])
                for path in totals.inputFiles()
            }
        )
        return totals

    monkeypatch.setattr(Lake, "day_totals", spy_day_totals)
    return calls


def test_day_totals_aggregates_days_with_raw_lines_without_join(lake):
    totals = lake.day_totals()
    assert sorted(totals.collect()) == [FIRST_DAY, SECOND_DAY]
    assert "Join" not in get_executed_plan(totals)


def test_upkeep_cycles_skip_unchanged_partitions(spark, tmp_path, days_read):
    early = {
        "msg_offset": 1,
        "appended_at": later(-1),
        "msg_value": event("a").encode(),
    }
    late = {"msg_value": event(None, timestamp="2026-01-02T08:00:00").encode()}
    append_source_file(
        table(spark, "topic_messages", [early, early, late, {"msg_value": None}]),
        tmp_path / "topic_messages.parquet",
    )
    day_1_totals = (DAY_1, 1, 1, 1, None, 1, 1)
    day_2_totals = (DAY_2, 1, 1, 0, None, 1, 0)
    assert sorted(scheduled_lake_upkeep(spark, str(tmp_path)).collect()) == [
        (1, *day_1_totals, True),
        (2, *day_1_totals, False),
        (2, *day_2_totals, True),
        (3, *day_1_totals, False),
        (3, *day_2_totals, False),
    ]
    assert days_read == [{DAY_1}, {DAY_2}]


@pytest.mark.parametrize("listed_by_tasks", [True, False])
def test_measure_detects_external_changes(spark, monkeypatch, lake, listed_by_tasks):
    monkeypatch.setattr(Store, "shares_spark_settings", lambda store: listed_by_tasks)
    snapshot = lake.measure()
    assert lake.measure(snapshot) is snapshot

    edited_file = Path(lake.raw.root, day_partition_path(DAY_2), "a.jsonl")
    edited_file.write_text("{}\n{}\n")
    os.utime(edited_file, (1, 1))
    lake.processed_mirror.replace_days(table(spark, "lake_events", [{}, {}]))
    snapshot = lake.measure(snapshot)
    assert sorted(snapshot.totals.collect()) == [
        (DAY_1, 3, 2, 3, 5.0, 1, 2),
        (DAY_2, 2, 1, 0, None, 0, 0),
    ]

    write_raw_file(lake.raw_mirror.root, DAY_1, "superseded.jsonl", event())
    lake.processed.events.replace_days(
        table(spark, "lake_events", [{"folder_day": DAY_2}])
    )
    snapshot = lake.measure(snapshot)
    assert sorted(snapshot.totals.collect()) == [
        (DAY_1, 3, 2, 3, 5.0, 2, 2),
        (DAY_2, 2, 1, 1, None, 0, 0),
    ]

    edited_file.unlink()
    assert lake.measure(snapshot).totals.collect() == [(DAY_1, 3, 2, 3, 5.0, 2, 2)]


def test_totals_track_added_and_deleted_partition_files(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), str(tmp_path / "bucket"))
    empty = lake.measure()
    raw_file = write_raw_file(lake.raw.root, DAY_2, "a.jsonl", event())
    populated = lake.measure(empty)
    raw_file.unlink()
    assert [
        snapshot.totals.collect()
        for snapshot in (empty, populated, lake.measure(populated))
    ] == [[], [SECOND_DAY], []]
