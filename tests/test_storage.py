"""Tests for table layouts, the raw zone and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, when

from tarnflow.operators.layout import gather_thin_days
from tarnflow.scratch import materialize, create_scratch_folder, get_shared_folder
from tarnflow.sources.batch_table import BatchTable, make_numbered_batch_id
from tarnflow.sources.day_table import DayTable
from tarnflow.sources.raw_zone import RawZone
from tarnflow.sources.upsert_table import UpsertTable
from tests.support.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    list_data_files,
    table,
    values,
    write_raw_file,
)


def lake(spark, **days_by_id):
    return table(
        spark,
        "lake_events",
        [
            {"event_id": event_id, "folder_day": day}
            for event_id, day in days_by_id.items()
        ],
    )


def test_rewriting_batch_overwrites_only_that_batch(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path / "table"), "id bigint")
    assert batch_table.read().isEmpty()
    for batch_id, start in (("001", 0), ("002", 10), ("001", 20)):
        batch_table.write(spark.range(start, start + 1), batch_id)
    assert sorted(batch_table.read().collect()) == [(10, "002"), (20, "001")]
    assert batch_table.batch_ids(before="002") == ["001"]


def test_upsert_table_handles_snapshots_and_replays_without_reading_old_batches(
    spark, tmp_path
):
    state = UpsertTable(spark, str(tmp_path), "key string, value int", ["key"], every=2)
    changes = [
        ("a", 1, False),
        ("b", 1, False),
        ("a", 2, False),
        ("b", 0, True),
        ("c", 4, False),
    ]
    for batch_no in (0, 1, 2, 3, 3, 4):
        changes_df = spark.createDataFrame(
            [changes[batch_no]], "key string, value int, withdrawn boolean"
        )
        state.write(changes_df, make_numbered_batch_id("s", batch_no))

    assert sorted(state.read().collect()) == [("a", 2), ("c", 4)]
    assert sorted(state.read(before=make_numbered_batch_id("s", 3)).collect()) == [
        ("a", 2),
        ("b", 1),
    ]
    assert {Path(file).parent.name[-1] for file in state.read().inputFiles()} == {
        "3",
        "4",
    }


def test_incomplete_snapshot_is_ignored(spark, tmp_path):
    state = UpsertTable(spark, str(tmp_path), "id bigint", ["id"])
    state.write(spark.range(3), "s-1")
    (tmp_path / "snapshots" / "batch_id=s-1").mkdir(parents=True)
    assert values(state.read(), "id") == [0, 1, 2]


def test_replace_days_overwrites_only_specified_partitions(spark, tmp_path):
    day_table = DayTable(spark, str(tmp_path))
    day_table.replace_days(lake(spark, a=DAY_1, b=DAY_2, c=DAY_3))
    assert day_table.replace_days(lake(spark, d=DAY_1), [DAY_1, DAY_2]) == (1, [DAY_1])
    assert values(day_table.read(), "event_id") == ["c", "d"]


def test_read_range_prunes_partitions_across_year_boundary(spark, tmp_path):
    day_table = DayTable(spark, str(tmp_path))
    day_table.replace_days(
        lake(spark, a=date(2025, 12, 30), b=date(2025, 12, 31), c=DAY_1, d=DAY_2)
    )
    actual_df = day_table.read_range(date(2025, 12, 31), DAY_1)
    assert sorted(actual_df.select("event_id", "folder_day").collect()) == [
        ("b", date(2025, 12, 31)),
        ("c", DAY_1),
    ]
    assert len(actual_df.inputFiles()) == 2
    assert day_table.read_range(DAY_3).isEmpty()


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_skewed_partition_is_written_by_multiple_tasks(
    spark, setting, tmp_path, adaptive
):
    setting("spark.sql.adaptive.enabled", adaptive)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(40_000).withColumn(
        "folder_day", when(col("id") < 10, DAY_1).otherwise(DAY_2)
    )
    DayTable(spark, str(tmp_path), "id bigint").replace_days(df)
    file_partitions = [Path(name).parent.name for name in list_data_files(tmp_path)]
    assert file_partitions.count("day=01") == 1
    assert file_partitions.count("day=02") > 2


def test_small_partitions_are_consolidated_without_shuffling_large_ones(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("tarnflow.operators.layout.ROWS_WORTH_A_FILE", 500)
    day_col = when(col("id") % 100 == 0, DAY_1).otherwise(DAY_2)
    df = spark.range(3000, numPartitions=3).withColumn("folder_day", day_col)
    day_table = DayTable(spark, str(tmp_path), "id bigint")
    assert day_table.replace_days(df, layout=gather_thin_days) == (3000, [DAY_1, DAY_2])
    file_stats = (
        day_table.read()
        .groupBy("folder_day", input_file_name())
        .agg(F.min("id"), F.max("id"))
        .collect()
    )
    id_ranges = sorted(
        (folder_day, min_id, max_id) for folder_day, _, min_id, max_id in file_stats
    )
    assert id_ranges == [
        (DAY_1, 0, 2900),
        (DAY_2, 1, 999),
        (DAY_2, 1001, 1999),
        (DAY_2, 2001, 2999),
    ]


def test_raw_line_numbers_are_preserved_across_file_splits(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "1k")
    root = tmp_path / "zone with space"
    write_raw_file(root, DAY_1, "é %20+.jsonl", *range(1, 2001))
    write_raw_file(root, DAY_2, "short.jsonl", 1, "", 3)
    zone = RawZone(spark, str(root))
    lines = zone.numbered(zone.lines(), col("line_text") != "").collect()
    assert len(lines) == 2002
    assert all(line.line_no == int(line.line_text) for line in lines)
    assert {line.object_key for line in lines} == set(list_data_files(root))


def test_files_outside_partition_layout_are_listed_but_not_read(spark, tmp_path):
    for name in ("a.jsonl", "a.jsonl.tmp", "deeper/a.jsonl"):
        write_raw_file(tmp_path, DAY_1, name, name)
    (tmp_path / "loose.jsonl").write_text("loose\n")
    zone = RawZone(spark, str(tmp_path))
    assert values(zone.lines(), "line_text") == ["a.jsonl"]
    assert values(zone.files(), "folder_day") == [DAY_1, None, None, None]
    assert zone.lines([DAY_2]).isEmpty()


def test_scratch_space_and_checkpoints_use_shared_folder(spark):
    assert create_scratch_folder(spark, "test").startswith(get_shared_folder(spark))
    assert materialize(spark.range(3)).count() == 3
    assert get_shared_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
