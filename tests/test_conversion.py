"""Tests for conversion, merging and crash recovery on real directories. Malformed lines are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tarnflow.plans.convert import ConversionResult, Days, convert
from tarnflow.plans.dedup import deduplicate_events
from tarnflow.plans.merge import merge_days, merge_raw_events, read_merged_events
from tarnflow.schemas import CLEAN_COLUMNS
from tarnflow.sources.batch_table import BatchTable
from tarnflow.sources.day_table import DayTable
from tarnflow.sources.processed_zone import ProcessedZone
from tarnflow.sources.raw_zone import RawZone
from tarnflow.sources.tables import read_table
from tests.support.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    list_data_files,
    event,
    table,
    values,
    write_raw_file,
)


@pytest.fixture
def raw(spark, tmp_path):
    return RawZone(spark, str(tmp_path / "raw"))


@pytest.fixture
def zone(spark, tmp_path):
    return ProcessedZone(spark, str(tmp_path / "processed"))


def stop(*_):
    raise InterruptedError


def merge(raw, zone):
    return merge_raw_events(raw, raw.listing(), zone)


def list_partition_files(zone, day):
    return list_data_files(f"{zone.events.root}/year=2026/month=01/day={day.day:02d}")


def test_converts_all_files_in_partition_to_plain_parquet(spark, raw, zone):
    write_raw_file(
        raw.root,
        DAY_1,
        "events.jsonl",
        event("a"),
        "",
        "{torn",
        event("b", amount="n/a"),
    )
    write_raw_file(raw.root, DAY_1, "events_7.jsonl", event("c"), event(None))
    write_raw_file(raw.root, DAY_1, "events_8.jsonl.tmp", event("d"))

    assert convert(raw, zone) == ConversionResult(
        days=(DAY_1,), rows=2, quarantined=2, skipped_files=1
    )
    parquet_df = spark.read.parquet(zone.events.root)
    assert parquet_df.columns == [*CLEAN_COLUMNS, "year", "month", "day"]
    assert values(parquet_df, "event_id") == ["a", "c"]
    assert sorted(zone.quarantine.read().select("line_no", "reason").collect()) == [
        (3, "unparsed"),
        (4, "bad_amount"),
    ]
    assert values(zone.skipped_files(), "object_key") == [
        "year=2026/month=01/day=01/events_8.jsonl.tmp"
    ]

    convert(raw, zone, Days.ALL)
    assert (zone.events.read().count(), zone.quarantine.read().count()) == (2, 2)


def test_rebuilds_only_partitions_with_new_or_appended_files(raw, zone):
    for day in (DAY_1, DAY_2, DAY_3):
        write_raw_file(raw.root, day, "events.jsonl", event(f"first-{day.day}"))
    convert(raw, zone)
    files_before = list_partition_files(zone, DAY_3)
    write_raw_file(raw.root, DAY_1, "events.jsonl", event("appended"))
    write_raw_file(raw.root, DAY_2, "late.jsonl", event("late"))

    assert convert(raw, zone, Days.PENDING) == ConversionResult()
    assert convert(raw, zone).days == (DAY_1, DAY_2)
    assert values(zone.events.read(), "event_id") == [
        "appended",
        "first-1",
        "first-2",
        "first-3",
        "late",
    ]
    assert list_partition_files(zone, DAY_3) == files_before
    assert convert(raw, zone) == ConversionResult()


@pytest.mark.parametrize("which", [Days.CHANGED, Days.PENDING, Days.NEW])
def test_reprocesses_partition_after_crash_before_ledger_write(
    monkeypatch, raw, zone, which
):
    write_raw_file(raw.root, DAY_1, "events.jsonl", event("a"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "write", stop)
        convert(raw, zone, which)
    assert convert(raw, zone, which).days == (DAY_1,)
    assert values(zone.events.read(), "event_id") == ["a"]


@pytest.mark.parametrize("which", [Days.CHANGED, Days.NEW])
def test_large_backlog_is_committed_in_size_limited_steps(
    monkeypatch, raw, zone, which
):
    monkeypatch.setattr("tarnflow.plans.convert.STEP_BYTES_PER_CORE", 100)
    for day in (DAY_1, DAY_2, DAY_3):
        write_raw_file(raw.root, day, "events.jsonl", event(), "{torn")
    write_raw_file(raw.root, DAY_3, "stray.tmp", event())

    assert convert(raw, zone, which) == ConversionResult(
        days=(DAY_1, DAY_2, DAY_3), rows=3, quarantined=3, skipped_files=1
    )
    assert dict(zone.ledger.read().select("folder_day", "run").collect()) == {
        None: 1,
        DAY_1: 2,
        DAY_2: 2,
        DAY_3: 3,
    }
    assert convert(raw, zone, which) == ConversionResult()


def test_replayed_batch_is_not_treated_as_new_file(spark, raw, zone):
    lines_df = spark.createDataFrame(
        [(DAY_1, "b1", event())], "folder_day date, batch_id string, line_text string"
    )
    raw.write(lines_df)
    assert convert(raw, zone).rows == 1
    raw.write(lines_df)
    assert convert(raw, zone) == ConversionResult()


def test_late_file_does_not_rebuild_partition_with_expired_raw_files(raw, zone):
    expired_file = write_raw_file(raw.root, DAY_1, "old.jsonl", event("old"))
    write_raw_file(raw.root, DAY_2, "other.jsonl", event("other"))
    convert(raw, zone)
    expired_file.unlink()

    for name in ("late", "later"):
        write_raw_file(raw.root, DAY_1, f"{name}.jsonl", event(name))
        assert convert(raw, zone) == ConversionResult(held_days=(DAY_1,))
        assert merge_days(raw, zone, [DAY_1]) == [DAY_1]
        assert convert(raw, zone) == ConversionResult()
    assert values(zone.events.read(), "event_id") == ["late", "later", "old", "other"]
    assert not zone.is_protected(DAY_2)


def test_externally_written_partition_stays_protected_after_merge(raw, zone):
    external_file = write_raw_file(zone.events.root, DAY_1, "events.parquet")
    pq.write_table(
        pa.table({"event_id": ["old"], "event_type": ["click"]}), external_file
    )
    write_raw_file(raw.root, DAY_1, "late.jsonl", event("late"))

    assert convert(raw, zone).held_days == (DAY_1,)
    merge(raw, zone)
    assert convert(raw, zone).held_days == (DAY_1,)
    assert values(zone.events.read(), "event_id") == ["late", "old"]


@pytest.fixture
def corrections(spark, raw, zone):
    """Set up an update that moves an event from day 1 to day 2 and an insert on day 2. Return the expected rows."""
    days_by_id = {"moved": DAY_1, "beside": DAY_2, "apart": DAY_3}
    zone.events.replace_days(
        table(
            spark,
            "lake_events",
            [{"event_id": k, "folder_day": v} for k, v in days_by_id.items()],
        )
    )
    write_raw_file(
        raw.root,
        DAY_2,
        "events.jsonl",
        event("moved"),
        event("new"),
        event("moved", device="tablet"),
    )
    return [
        ("apart", "mobile", DAY_3, "kept"),
        ("beside", "mobile", DAY_2, "kept"),
        ("moved", "tablet", DAY_2, "updated"),
        ("new", "mobile", DAY_2, "inserted"),
    ]


def merged(zone):
    return sorted(
        read_merged_events(zone)
        .select("event_id", "device", "folder_day", "origin")
        .collect()
    )


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(
    raw, zone, corrections
):
    files_before = list_partition_files(zone, DAY_3)
    assert merge(raw, zone) == [DAY_1, DAY_2]
    assert merge(raw, zone) == []
    assert merged(zone) == corrections
    assert list_partition_files(zone, DAY_3) == files_before


def test_merge_recovers_from_crash_during_partition_overwrite(
    monkeypatch, raw, zone, corrections
):
    def clear_partitions_and_crash(day_table, df, days):
        day_table.replace_days(df.filter("false"), days)
        stop()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DayTable, "copy_days", clear_partitions_and_crash)
        merge(raw, zone)
    assert values(zone.events.read(), "event_id") == ["apart"]
    merge(raw, zone)
    assert merged(zone) == corrections


def test_merge_succeeds_after_old_journals_expire(raw, zone, corrections):
    retained_journal = Path(zone.meta_root, "merges", "merge-0000000002")
    retained_journal.mkdir(parents=True)
    for marker in ("_STAGED", "_APPLIED"):
        (retained_journal / marker).touch()
    merge(raw, zone)
    assert merged(zone) == corrections


def test_deduplication_is_idempotent(spark, awkward_dir):
    deduplicated_df = deduplicate_events(
        read_table(spark, awkward_dir, "lake_events")
    ).drop("copies")
    assert set(values(deduplicate_events(deduplicated_df), "copies")) == {1}
