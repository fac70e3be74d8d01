"""Test every query against its reference SQL statement and on empty tables."""

import pytest

from tarnflow.catalog import discover_queries
from tarnflow.operators.joins import BROADCAST_LIMIT_SETTING
from tarnflow.plain_sql import load_statements
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.losses import losing_executor_data
from tests.support.rows import get_executed_plan

QUERIES = discover_queries()
STATEMENTS = load_statements()
EMPTY_INPUT_ROW_COUNTS = {
    "latency_percentiles": 2,
    "live_broker_io": 1,
    "traffic_forecast": 168,
}
LOOKUP_QUERIES = (
    "commit_rewinds",
    "consumer_lag",
    "offset_gaps",
    "parse_dead_letters",
    "upsert_late_events",
)
GROUP_SPLITTING_QUERIES = (
    *(
        "user_sessions",
        "purchase_funnel",
        "interval_throughput",
        "partition_ownership",
        "error_bursts",
    ),
    *(
        "raw_file_manifest",
        "load_test_report",
        "stream_ack_timeouts",
        "stream_circuit_breaker",
    ),
)


def assert_matches_statement(spark, query_name, data_dir):
    result_df = QUERIES[query_name](spark, data_dir)
    expected_columns, expected_rows = run_duckdb_query(STATEMENTS[query_name], data_dir)
    assert expected_rows
    assert result_df.columns == expected_columns
    assert_same_rows(result_df.collect(), expected_rows)
    return result_df


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_and_avoids_expensive_operators(spark, sample_dir, name):
    plan = get_executed_plan(assert_matches_statement(spark, name, sample_dir))
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_cases_without_leaking_session_state(
    spark, awkward_dir, name
):
    original_conf = spark.conf.getAll
    assert_matches_statement(spark, name, awkward_dir)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


@pytest.mark.parametrize("name", LOOKUP_QUERIES + GROUP_SPLITTING_QUERIES)
def test_query_matches_sql_on_large_data_code_paths(
    spark, setting, small_groups_count_as_large, awkward_dir, name
):
    setting(BROADCAST_LIMIT_SETTING, "0")
    assert_matches_statement(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    ["topic_to_lake", "upsert_late_events", "user_sessions", "replay_file_groups"],
)
def test_query_tolerates_repeated_executor_data_loss(
    spark, small_groups_count_as_large, awkward_dir, name
):
    with losing_executor_data(spark):
        assert_matches_statement(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
