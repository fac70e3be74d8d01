"""Tests for column pruning and predicate pushdown in the reports' Parquet scans."""

import re

import pytest

from tarnflow.catalog import discover_queries
from tarnflow.sources.raw_zone import RawTable
from tarnflow.sources.tables import read_for_parsing, read_table
from tests.support.rows import DAY_1, DAY_2, get_executed_plan


@pytest.fixture(autouse=True)
def whole_plans(setting):
    setting("spark.sql.maxMetadataStringLength", "2000")


def get_pushed_filters(df):
    return " ".join(
        re.findall(r"PushedFilters: (.*), ReadSchema", get_executed_plan(df))
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        *(
            (name, "msg_value")
            for name in ("consumer_lag", "lag_timeline", "commit_delay", "offset_gaps")
        ),
        ("ingest_counters", "error:"),
        ("retention_cohorts", "event_id"),
        ("raw_batch_summary", "line_text"),
    ],
)
def test_unused_wide_columns_are_pruned(spark, sample_dir, name, unread):
    read_schemas = re.findall(
        r"ReadSchema: (.*)",
        get_executed_plan(discover_queries()[name](spark, sample_dir)),
    )
    assert read_schemas
    assert unread not in " ".join(read_schemas)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("top_spenders", "EqualTo(event_type,purchase)"),
        ("send_counters", "In(message"),
        ("day_backlog", "local"),
    ],
)
def test_filters_are_pushed_down(spark, sample_dir, name, pushed):
    assert pushed in get_pushed_filters(discover_queries()[name](spark, sample_dir))


def test_date_range_is_pushed_down_to_raw_table_scan(spark, sample_dir):
    filters = get_pushed_filters(
        RawTable(read_table(spark, sample_dir, "raw_lines")).lines([DAY_2, DAY_1])
    )
    assert (
        "GreaterThanOrEqual(object_key,data/raw/events/year=2026/month=01/day=01)"
        in filters
    )


def test_only_unsplittable_tables_are_repartitioned_before_parsing(
    spark, sample_dir, tmp_path
):
    single_file_df = read_for_parsing(spark, sample_dir, "raw_lines")
    single_file_df.write.parquet(str(tmp_path / "raw_lines.parquet"))
    assert "Exchange" in get_executed_plan(single_file_df)
    assert "Exchange" not in get_executed_plan(
        read_for_parsing(spark, str(tmp_path), "raw_lines")
    )
