"""Test jobs sharing a lake, in every run order and with interruptions. All events and malformed lines are synthetic."""

import os
import shutil
from datetime import datetime, timedelta
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tarnflow.functions.keys import RAW_PREFIX, day_partition_path
from tarnflow.plain_sql import with_views
from tarnflow.plans.compact import compact_zone
from tarnflow.plans.convert import (
    ConversionResult,
    Days,
    convert,
    convert_new_batches,
    adopt_existing_zone,
)
from tarnflow.plans.expire import RawExpiry
from tarnflow.plans.merge import merge_raw_events
from tarnflow.plans.mirror import mirror_days, mirror_folder
from tarnflow.quality.listings import compute_conversion_backlog, build_file_manifest
from tarnflow.schemas import TABLE_SCHEMAS
from tarnflow.sources import listing
from tarnflow.sources.batch_table import BatchTable
from tarnflow.sources.day_table import DayTable
from tarnflow.sources.filesystem import StorePath
from tarnflow.sources.processed_zone import ProcessedZone
from tarnflow.sources.raw_zone import RawZone
from tarnflow.sources.stores import Store, s3_options
from tarnflow.sources.tables import stream_parquet
from tarnflow.streaming.end_to_end import build_cleaning_job
from tarnflow.streaming.queries import scheduled_lake_upkeep
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    list_data_files,
    event,
    append_source_file,
    table,
    values,
    write_raw_file,
)


@pytest.fixture
def raw(spark, tmp_path):
    return RawZone(spark, str(tmp_path / "raw"))


@pytest.fixture
def other(spark, tmp_path):
    return RawZone(spark, str(tmp_path / "other"))


@pytest.fixture
def zone(spark, tmp_path):
    return ProcessedZone(spark, str(tmp_path / "processed"))


def save(raw, batch_id, **days_by_id):
    """Write a batch without repartitioning, spreading its rows over as many tasks and files as possible."""
    rows = [(day, batch_id, event(event_id)) for event_id, day in days_by_id.items()]
    raw.write_as_partitioned(
        raw.spark.createDataFrame(
            rows, "folder_day date, batch_id string, line_text string"
        )
    )


def read_lake_event_ids(zone):
    return values(zone.spark.read.parquet(zone.events.root), "event_id")


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize(
    ("which", "listed_by_tasks"),
    [(Days.CHANGED, True), (Days.NEW, True), (Days.NEW, False)],
)
def test_converts_files_with_hidden_or_special_character_names(
    monkeypatch, raw, zone, which, listed_by_tasks
):
    monkeypatch.setattr(Store, "shares_spark_settings", lambda store: listed_by_tasks)
    names = ["events_a", "_late", ".x", "", "b[1]{2}*"]
    for name in names:
        write_raw_file(raw.root, DAY_1, f"{name}.jsonl", event(name), "{torn")
    assert convert(raw, zone, which) == ConversionResult(
        days=(DAY_1,), rows=5, quarantined=5
    )
    assert read_lake_event_ids(zone) == sorted(names)
    assert values(zone.quarantine.read(), "line_no") == [2] * 5


@pytest.mark.parametrize(
    "order", list(permutations(["stream", "convert", "merge"])), ids="-".join
)
def test_stream_convert_and_merge_preserve_each_others_rows(
    spark, tmp_path, raw, zone, order
):
    days_by_id = {"a": DAY_1, "b": DAY_1, "c": DAY_2}
    rows = [
        {
            "object_key": f"{RAW_PREFIX}{day_partition_path(v)}/s.jsonl",
            "line_text": event(k),
        }
        for k, v in days_by_id.items()
    ]
    append_source_file(table(spark, "raw_lines", rows), tmp_path / "lines")
    write_raw_file(raw.root, DAY_1, "late.jsonl", event("late"))
    jobs = {
        "stream": build_cleaning_job(
            stream_parquet(spark, str(tmp_path / "lines"), TABLE_SCHEMAS["raw_lines"]),
            zone,
        ).drain,
        "convert": lambda: (convert(raw, zone), convert(raw, zone, Days.NEW)),
        "merge": lambda: merge_raw_events(raw, raw.listing(), zone),
    }
    for name in order:
        jobs[name]()
    assert read_lake_event_ids(zone) == ["a", "b", "c", "late"]


def test_replayed_or_corrected_batch_creates_no_duplicates_in_source_or_mirror(
    spark, raw, other
):
    for days_by_id in ({"a": DAY_1, "b": DAY_1, "c": DAY_2},) * 2 + (
        {"a": DAY_1, "c": DAY_3},
    ):
        save(raw, "b/1", **days_by_id)
        mirror_folder(spark, raw.root, other.root)
        for raw_zone in (raw, other):
            stored_rows = raw_zone.lines().select("line_text", "folder_day").collect()
            assert sorted(stored_rows) == [
                (event(event_id), day) for event_id, day in days_by_id.items()
            ]


def test_date_correction_clears_old_partition_in_lake_and_compacted_zone(
    raw, other, zone
):
    for day in (DAY_1, DAY_2):
        save(raw, "b", a=day)
        convert(raw, zone, Days.NEW)
        compact_zone(raw, other)
    assert (
        values(zone.events.read(), "folder_day")
        == values(other.lines(), "folder_day")
        == [DAY_2]
    )
    raw.write_empty("b")
    assert compact_zone(raw, other) == []
    assert other.lines().isEmpty()


def test_manifest_and_backlog_reflect_job_output(raw, zone):
    save(raw, "first", a=DAY_1, b=DAY_1, c=DAY_2)
    convert(raw, zone)
    save(raw, "second", d=DAY_2, e=DAY_3)
    manifest = (
        build_file_manifest(raw.objects()).select("folder_day", "batch_id").collect()
    )
    assert sorted(manifest) == [(DAY_1, "first")] * 2 + [
        (DAY_2, "first"),
        (DAY_2, "second"),
        (DAY_3, "second"),
    ]
    backlog_df = compute_conversion_backlog(raw.objects(), zone.objects()).select(
        "folder_day", "status"
    )
    assert dict(backlog_df.collect()) == {
        DAY_1: "current",
        DAY_2: "stale",
        DAY_3: "pending",
    }


@pytest.mark.parametrize("which", [Days.CHANGED, Days.NEW])
def test_conversion_resumes_from_compacted_zone_and_preserves_duplicates(
    raw, other, zone, which
):
    for name in ("one", "two"):
        write_raw_file(raw.root, DAY_1, f"{name}.jsonl", event("repeated"))
    convert(raw, zone, which)
    write_raw_file(raw.root, DAY_1, "unconverted.jsonl", event("waiting"))
    compact_zone(raw, other)
    assert convert(other, zone, which).days == (DAY_1,)
    write_raw_file(other.root, DAY_1, "late.jsonl", event("late"))
    assert convert(other, zone, which).days == (DAY_1,)
    assert convert(other, zone, which) == ConversionResult()
    assert read_lake_event_ids(zone) == ["late", "repeated", "repeated", "waiting"]


def test_compaction_extends_small_segments_but_skips_full_or_expired_ones(raw, other):
    def write_and_compact(name, *lines):
        path = write_raw_file(raw.root, DAY_1, f"{name}.jsonl", *lines)
        (segment,) = compact_zone(raw, other, file_bytes=100)
        return path, segment["lines"]

    assert [write_and_compact("a", "a")[1], write_and_compact("b", "b" * 60)[1]] == [
        1,
        2,
    ]
    expired_path, line_count = write_and_compact("c", "c")
    expired_path.unlink()
    assert [
        line_count,
        write_and_compact("d", "d")[1],
        write_and_compact("e", "e")[1],
    ] == [1, 1, 2]
    assert values(other.lines(), "line_text") == ["a", "b" * 60, "c", "d", "e"]


def test_incremental_run_lists_and_parses_only_new_batches(monkeypatch, raw, zone):
    save(raw, "old", a=DAY_1, b=DAY_2)
    assert convert_new_batches(raw, zone).rows == 2
    save(raw, "new", c=DAY_1)
    files_before = list_data_files(zone.events.root)
    scanned_paths = []
    original_glob = listing.literal_glob
    monkeypatch.setattr(
        listing,
        "literal_glob",
        lambda path: scanned_paths.append(path) or original_glob(path),
    )

    assert convert_new_batches(raw, zone) == ConversionResult(days=(DAY_1,), rows=1)
    assert set(scanned_paths) == {
        f"{raw.root}/{day_partition_path(DAY_1)}/events_new.jsonl"
    }
    assert files_before.items() < list_data_files(zone.events.root).items()
    assert convert(raw, zone) == ConversionResult()


def test_large_partition_is_appended_in_multiple_steps(monkeypatch, raw, zone):
    monkeypatch.setattr("tarnflow.plans.convert.STEP_BYTES_PER_CORE", 150)
    for name in "abcdef":
        write_raw_file(raw.root, DAY_1, f"{name}.jsonl", event(name))
    convert(raw, zone, Days.NEW)
    assert (read_lake_event_ids(zone), set(values(zone.ledger.read(), "run"))) == (
        list("abcdef"),
        {1, 2},
    )


def test_append_interrupted_mid_move_recovers_without_raw_files(monkeypatch, raw, zone):
    files = [
        write_raw_file(raw.root, day, "events.jsonl", event(f"e{day.day}"))
        for day in (DAY_1, DAY_2)
    ]
    move_in = StorePath.move_in
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            StorePath,
            "move_in",
            lambda dst, src, keys: stop(move_in(dst, src, dict([keys.popitem()]))),
        )
        convert(raw, zone, Days.NEW)
    files[0].unlink()
    assert convert(raw, zone, Days.NEW) == ConversionResult()
    assert read_lake_event_ids(zone) == ["e1", "e2"]


def test_does_not_append_to_partition_after_interrupted_rebuild(monkeypatch, raw, zone):
    write_raw_file(raw.root, DAY_1, "first.jsonl", event("a"))
    convert(raw, zone)
    write_raw_file(raw.root, DAY_1, "second.jsonl", event("b"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "write", stop)
        convert(raw, zone)
    convert(raw, zone, Days.NEW)
    assert read_lake_event_ids(zone) == ["a", "b"]


def test_untracked_rows_block_partition_conversion_until_zone_is_adopted(
    spark, raw, zone
):
    os.utime(write_raw_file(raw.root, DAY_1, "converted.jsonl", event("old")), (0, 0))
    zone.events.replace_days(
        table(spark, "lake_events", [{"event_id": "old"}, {"event_id": "older"}])
    )
    write_raw_file(raw.root, DAY_1, "late.jsonl", event("late"))
    assert [
        convert(raw, zone, mode).held_days for mode in (Days.CHANGED, Days.NEW)
    ] == [(DAY_1,)] * 2
    adopt_existing_zone(raw, zone, raw.listing(), zone.objects())
    assert [convert(raw, zone, mode).rows for mode in (Days.CHANGED, Days.NEW)] == [
        0,
        1,
    ]
    assert read_lake_event_ids(zone) == ["late", "old", "older"]


def test_expiry_releases_ingested_files_once_and_retains_files_with_uningested_rows(
    spark, tmp_path, raw, zone
):
    write_raw_file(
        raw.root,
        DAY_1,
        "covered.jsonl",
        event("a"),
        event("a"),
        "",
        "{torn",
        event(None),
    )
    convert(raw, zone)
    write_raw_file(
        raw.root, DAY_1, "differs.jsonl", event("a"), event("a", device="tablet")
    )
    write_raw_file(raw.root, DAY_2, "other_day.jsonl", event("a"))
    expiry = RawExpiry(spark, str(tmp_path / "expiry"))
    files_before = list_data_files(raw.root)

    def run_expiry(days_later):
        files_df = expiry.release(
            raw,
            raw.listing(),
            zone.events.read(),
            datetime.now() + timedelta(days_later),
        )
        return {
            Path(file.object_key).stem: (file.status, file.missing_lines)
            for file in files_df.collect()
        }

    retained = {"differs": ("held", 1), "other_day": ("held", 1)}
    assert [run_expiry(6), run_expiry(8), run_expiry(8)] == [
        {},
        retained | {"covered": ("expired", 0)},
        retained,
    ]
    assert sorted(
        expiry.quarantine.read().select("line_no", "line_text").collect()
    ) == [(4, "{torn"), (5, event(None))]
    assert values(expiry.released.read(), "object_key") == [
        f"{day_partition_path(DAY_1)}/covered.jsonl"
    ]
    assert list_data_files(raw.root) == files_before


def test_mirror_detects_empty_files_hidden_files_and_same_size_changes(
    spark, raw, other
):
    changed_path = write_raw_file(raw.root, DAY_1, "changed.jsonl", "one")
    write_raw_file(raw.root, DAY_1, "empty.jsonl")
    write_raw_file(raw.root, DAY_1, "_hidden.jsonl", "two")
    assert (
        values(mirror_folder(spark, raw.root, other.root), "status") == ["missing"] * 3
    )
    changed_path.write_text("uno\n")
    Path(other.root, day_partition_path(DAY_1), "_hidden.jsonl").write_text("dos\n")
    assert values(mirror_folder(spark, raw.root, other.root), "status") == [
        "differs",
        "differs",
        "in_sync",
    ]
    assert values(other.lines(), "line_text") == ["two", "uno"]


def test_mirror_resyncs_stale_or_missing_bucket_partitions(spark, tmp_path, zone):
    bucket = DayTable(spark, str(tmp_path / "bucket"))
    zone.events.replace_days(
        table(
            spark, "lake_events", [{"folder_day": day} for day in (DAY_1, DAY_2, DAY_3)]
        )
    )
    mirror_days(zone.events, bucket.root)
    assert set(list_data_files(bucket.root)) == set(list_data_files(zone.events.root))
    bucket.replace_days(zone.events.read([DAY_1]).withColumn("device", lit("stale")))
    shutil.rmtree(f"{bucket.root}/{day_partition_path(DAY_2)}")
    assert [mirror_days(zone.events, bucket.root) for _ in range(2)] == [
        [DAY_1, DAY_2],
        [],
    ]
    assert_same_rows(bucket.read().collect(), zone.events.read().collect())


def test_s3_options_are_derived_from_spark_s3a_settings():
    # The endpoints and credentials are dummy values.
    settings = {
        "fs.s3a.endpoint": "general.example.com",
        "fs.s3a.bucket.lake.endpoint": "store.example.com:9000",
        "fs.s3a.bucket.lake.connection.ssl.enabled": "false",
        "fs.s3a.endpoint.region": "us-east-1",
        "fs.s3a.access.key": "made-up-key",
        "fs.s3a.secret.key": "made-up-secret",
    }
    common_options = {
        "region": "us-east-1",
        "access_key": "made-up-key",
        "secret_key": "made-up-secret",
    }
    lake_options, other_options = (
        s3_options(settings.get, bucket) for bucket in ("lake", "other")
    )
    assert lake_options == common_options | {
        "endpoint_override": "store.example.com:9000",
        "scheme": "http",
    }
    assert other_options == common_options | {
        "endpoint_override": "general.example.com",
        "scheme": "https",
    }


def test_maintenance_cycles_keep_each_message_exactly_once_in_both_stores(
    spark, awkward_dir
):
    statement = """
        SELECT cycle_no, written_day, count(*) AS lines, 1, count(*) FILTER (kept) AS lake_rows,
            sum(amount) FILTER (kept AND trim(event_type, spaces) = 'purchase' AND isfinite(amount)),
            lines, lake_rows, bool_or(arrival = cycle_no)
        FROM (
            SELECT *, if(appended_at < TIMESTAMP '2026-01-01 12:00', 1, 2) AS arrival,
                event_id IS NOT NULL AND event_type IS NOT NULL AND NOT bad_amount AS kept
            FROM decoded WHERE reason IS NULL
        ) JOIN (VALUES (1), (2), (3)) cycles(cycle_no) ON arrival <= cycle_no
        GROUP BY cycle_no, written_day
    """
    expected = run_duckdb_query(with_views(statement), awkward_dir)[1]
    assert_same_rows(scheduled_lake_upkeep(spark, awkward_dir).collect(), expected)
