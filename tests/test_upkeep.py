"""Tests for compaction, mirroring, dead-letter replay and consumer group resume. Invalid dead letters are synthetic."""

import json

import pytest
from pyspark.errors import PythonException
from pyspark.sql import Observation
from pyspark.sql.functions import col, when

from tarnflow.plans import queries
from tarnflow.plans.compact import CompactionError, compact_zone
from tarnflow.plans.mirror import mirror_days, mirror_folder, mirror_lines
from tarnflow.plans.replay import replay_quarantine_table, replay_missing_events
from tarnflow.plans.resume import ConsumerGroup
from tarnflow.sources.day_table import DayTable
from tarnflow.sources.objects import write_line_objects
from tarnflow.sources.raw_zone import RawTable, RawZone
from tarnflow.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    DAY_1,
    DAY_2,
    list_data_files,
    event,
    messages,
    table,
    values,
    write_raw_file,
)


def test_compaction_report_matches_input_statistics(spark, awkward_dir):
    lines_pdf = RawTable(read_table(spark, awkward_dir, "raw_lines")).lines().toPandas()
    lines_pdf["stored_bytes"] = [
        len(f"{line}\n".encode()) for line in lines_pdf.line_text
    ]
    expected = [
        (
            day,
            group.object_key.nunique(),
            1,
            len(group),
            group.line_text.nunique(),
            sum(group.stored_bytes),
        )
        for day, group in lines_pdf.groupby("folder_day")
    ]
    assert_same_rows(queries.compact_raw_files(spark, awkward_dir).collect(), expected)


def test_compaction_preserves_lines_sizes_files_per_day_and_is_idempotent(
    spark, tmp_path
):
    for batch in range(12):
        write_raw_file(
            tmp_path / "raw",
            DAY_1,
            f"{batch}.jsonl",
            *["copy"] * 50,
            "",
            f" é{batch}\t",
        )
    write_raw_file(tmp_path / "raw", DAY_2, "quiet.jsonl", "one")
    source, target = (
        RawZone(spark, str(tmp_path / name)) for name in ("raw", "compacted")
    )
    report = compact_zone(source, target, file_bytes=1000)
    assert [(day["files_before"], day["files_after"]) for day in report] == [
        (12, 4),
        (1, 1),
    ]
    assert compact_zone(source, target, file_bytes=1000) == []
    assert len(list_data_files(target.root)) == 5
    assert_same_rows(
        *(
            zone.lines().select("folder_day", "line_text").collect()
            for zone in (target, source)
        )
    )


def test_compaction_preserves_byte_order_mark_and_carriage_returns(spark, tmp_path):
    line = {
        "object_key": "data/raw/events/year=0001/month=01/day=01/a.jsonl",
        "line_text": "\ufeff{}\r \r",
    }
    compact_zone(
        RawTable(table(spark, "raw_lines", [line])), RawZone(spark, str(tmp_path))
    )
    (name,) = list_data_files(tmp_path)
    assert (tmp_path / name).read_bytes() == f"{line['line_text']}\n".encode()


def test_compaction_detects_data_loss_and_rejects_source_as_target(
    spark, monkeypatch, tmp_path
):
    write_raw_file(tmp_path / "raw", DAY_1, "events.jsonl", "kept", "lost")
    source = RawZone(spark, str(tmp_path / "raw"))
    write = RawZone.write_as_partitioned
    monkeypatch.setattr(
        RawZone, "write_as_partitioned", lambda zone, lines: write(zone, lines.limit(1))
    )
    with pytest.raises(CompactionError, match="2026-01-01"):
        compact_zone(source, RawZone(spark, str(tmp_path / "compacted")))
    with pytest.raises(CompactionError, match="itself"):
        compact_zone(source, source)


def get_total_bytes_read(spark):
    """Return the cumulative bytes read from files by all tasks in the local Spark session."""
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


def test_compaction_scans_input_and_output_once_each(spark, tmp_path):
    file_size = (
        write_raw_file(
            tmp_path / "raw", DAY_1, "events.jsonl", *map(event, range(20_000))
        )
        .stat()
        .st_size
    )
    source, target = (
        RawZone(spark, str(tmp_path / name)) for name in ("raw", "compacted")
    )
    line_count = source.lines().count()
    bytes_read_before = get_total_bytes_read(spark)
    (day_report,) = compact_zone(source, target)
    assert round((get_total_bytes_read(spark) - bytes_read_before) / file_size) == 2
    assert (day_report["lines"], day_report["bytes"]) == (line_count, file_size)


def test_compaction_detects_lines_swapped_between_day_partitions(
    spark, monkeypatch, tmp_path
):
    write_raw_file(tmp_path / "raw", DAY_1, "events.jsonl", "one")
    write_raw_file(tmp_path / "raw", DAY_2, "events.jsonl", "two")
    swapped = {"folder_day": when(col("folder_day") == DAY_1, DAY_2).otherwise(DAY_1)}
    write = RawZone.write_as_partitioned
    monkeypatch.setattr(
        RawZone,
        "write_as_partitioned",
        lambda zone, lines: write(zone, lines.withColumns(swapped)),
    )
    with pytest.raises(CompactionError, match="2026-01-01, 2026-01-02"):
        compact_zone(
            *(RawZone(spark, str(tmp_path / name)) for name in ("raw", "compacted"))
        )


def test_compaction_tolerates_metrics_double_counted_by_task_retry(
    spark, monkeypatch, tmp_path
):
    class DoubleCountingObservation(Observation):
        @property
        def get(self):
            return {name: 2 * value for name, value in super().get.items()}

    monkeypatch.setattr("tarnflow.plans.compact.Observation", DoubleCountingObservation)
    write_raw_file(tmp_path / "raw", DAY_1, "events.jsonl", "copy", "copy", "")
    source, target = (
        RawZone(spark, str(tmp_path / name)) for name in ("raw", "compacted")
    )
    assert [day["lines"] for day in compact_zone(source, target)] == [3]
    assert values(target.lines(), "line_text") == ["", "copy", "copy"]


@pytest.mark.parametrize("content", ["", "\ufeff"])
def test_compaction_clears_day_partition_when_source_file_is_emptied(
    spark, tmp_path, content
):
    path = write_raw_file(tmp_path / "raw", DAY_1, "events.jsonl", "withdrawn")
    source, target = (
        RawZone(spark, str(tmp_path / name)) for name in ("raw", "compacted")
    )
    compact_zone(source, target)
    path.write_text(content, "utf-8")
    assert compact_zone(source, target) == []
    assert target.lines().isEmpty()


def test_compaction_fails_on_null_line_instead_of_treating_it_as_blank(spark, tmp_path):
    key = "data/raw/events/year=2026/month=01/day=01/a.jsonl"
    lines = table(
        spark,
        "raw_lines",
        [{"object_key": key, "line_text": text} for text in ("one", None)],
    )
    with pytest.raises(CompactionError, match="2026-01-01"):
        compact_zone(RawTable(lines), RawZone(spark, str(tmp_path)))


def mirror_keys(spark, root, keys, strict):
    local = table(
        spark, "raw_objects", [{"object_key": key, "size_bytes": 0} for key in keys]
    )
    lines = [
        {"object_key": keys[0], "line_no": number, "line_text": f"é {number}"}
        for number in range(30, 0, -1)
    ]
    return mirror_lines(
        local, local.limit(0), table(spark, "raw_lines", lines), str(root), strict
    )


def test_mirror_preserves_object_keys_and_line_order(spark, setting, tmp_path):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    for _ in range(2):
        mirror_keys(spark, tmp_path, ["a b/full.jsonl", "empty.jsonl"], strict=True)
    assert set(list_data_files(tmp_path)) == {"a b/full.jsonl", "empty.jsonl"}
    assert (tmp_path / "a b/full.jsonl").read_text("utf-8") == "".join(
        f"é {number}\n" for number in range(1, 31)
    )


def test_multipart_write_reassembles_large_files(spark, setting, tmp_path):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    line_counts = {"long.jsonl": 125, "longer.jsonl": 300, "short.jsonl": 9}
    rows = [
        {"object_key": key, "line_no": number, "line_text": f"{key} {number}"}
        for key, line_count in line_counts.items()
        for number in range(line_count, 0, -1)
    ]
    write_results = write_line_objects(
        table(spark, "raw_lines", rows), str(tmp_path), strict=True, lines_per_part=10
    )
    assert (
        dict(write_results.select("object_key", "copied_lines").collect())
        == line_counts
    )
    for key, line_count in line_counts.items():
        assert (tmp_path / key).read_text().splitlines() == [
            f"{key} {number}" for number in range(1, line_count + 1)
        ]


def test_mirror_does_not_truncate_target_when_source_lines_are_missing(spark, tmp_path):
    (tmp_path / "stale.jsonl").write_text("old\n")
    listing = [
        {"object_key": "stale.jsonl", "size_bytes": 9},
        {"object_key": "folder/", "size_bytes": 0},
    ]
    local = table(spark, "raw_objects", listing)
    mirror_lines(local, local.limit(0), table(spark, "raw_lines", []), str(tmp_path))
    assert (tmp_path / "stale.jsonl").read_text() == "old\n"


def test_copy_failure_raises_in_strict_mode_and_is_reported_in_best_effort_mode(
    spark, tmp_path
):
    (tmp_path / "bucket").mkdir()
    (tmp_path / "bucket" / "file").touch()
    keys = ["file/blocked.jsonl", "../outside.jsonl", "fine.jsonl"]
    with pytest.raises(PythonException):
        mirror_keys(spark, tmp_path / "bucket", keys, strict=True)
    report = mirror_keys(spark, tmp_path / "bucket", keys, strict=False)
    assert values(report.where("error IS NULL"), "object_key") == ["fine.jsonl"]
    assert set(list_data_files(tmp_path)) == {"bucket/file", "bucket/fine.jsonl"}


def test_mirror_folder_copies_only_new_or_changed_files_and_deletes_nothing(
    spark, tmp_path
):
    local = tmp_path / "local"
    bucket = tmp_path / "bucket"
    for root, names in (
        (local, ["same", "grown", "grown", "new"]),
        (bucket, ["same", "grown", "old"]),
    ):
        for name in names:
            write_raw_file(root, DAY_1, f"{name}.jsonl", name)
    first, second = (
        mirror_folder(spark, str(local), str(bucket)).select("status", "copied_lines")
        for _ in range(2)
    )
    assert sorted(first.collect()) == [
        ("bucket_only", 0),
        ("differs", 2),
        ("in_sync", 0),
        ("missing", 1),
    ]
    assert values(second, "status") == ["bucket_only", "in_sync", "in_sync", "in_sync"]


def test_mirror_days_overwrites_rebuilt_partition(spark, tmp_path):
    zone, bucket = (
        DayTable(spark, str(tmp_path / name)) for name in ("zone", "bucket")
    )
    zone.replace_days(
        table(
            spark,
            "lake_events",
            [{"event_id": "old"}, {"event_id": "other", "folder_day": DAY_2}],
        )
    )
    assert mirror_days(zone, bucket.root) == [DAY_1, DAY_2]
    zone.replace_days(table(spark, "lake_events", [{"event_id": "new"}]))
    assert mirror_days(zone, bucket.root) == [DAY_1]
    assert mirror_days(zone, bucket.root) == []
    assert values(bucket.read(), "event_id") == ["new", "other"]


def test_replay_stores_full_payload_of_missing_events_and_is_idempotent(
    spark, tmp_path
):
    zone = RawZone(spark, str(tmp_path / "raw"))
    quarantine = replay_quarantine_table(spark, str(tmp_path / "refused"))
    write_raw_file(zone.root, DAY_2, "events.jsonl", event(" stored"))
    missing_event = event("missing", unknown={"kept": [1, None]})
    bodies = [
        f'{{"events": [{event("stored")}, {missing_event}, 7, {event(" ")}]}}',
        f'{{"failed_events": [{missing_event}, {event("untimed", timestamp="soon")}]}}',
        '{"events": [',
    ]
    dead_letters = table(
        spark, "dead_letters", [{"letter_body": body} for body in bodies]
    )

    first, second = (
        values(replay_missing_events(dead_letters, zone, quarantine), "outcome")
        for _ in range(2)
    )
    assert first == ["already_stored", "bad_timestamp", "replayed"]
    assert second == ["already_stored", "already_stored", "bad_timestamp"]
    assert [json.loads(line) for line in values(zone.lines([DAY_1]), "line_text")] == [
        json.loads(missing_event)
    ]
    assert values(quarantine.read(), "reason") == [
        "bad_timestamp",
        "no_event_id",
        "not_object",
        "unreadable_letter",
    ]


def test_consumer_group_resumes_from_its_own_committed_offsets(spark, tmp_path):
    group = ConsumerGroup(spark, str(tmp_path), "audit/reader")
    commits = table(
        spark,
        "offset_commits",
        [{"group_id": "audit/reader", "next_offset": 2}, {"next_offset": 9}],
    )
    payloads = [event("read before"), event("a"), "{torn"]

    assert values(group.resume(messages(spark, *payloads), commits), "next_offset") == [
        4
    ]
    assert group.resume(messages(spark, *payloads), commits).isEmpty()
    assert values(
        group.resume(messages(spark, *payloads, event("b")), commits), "resumed_at"
    ) == [4]
    assert values(group.decoded.read(), "msg_offset") == [2, 4]
