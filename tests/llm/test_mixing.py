"""Tests hash thresholds against a sort-by-hash reference, and source targets against hand-computed values."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tarnflow.llm.addresses import address
from tarnflow.llm.mixing import CorpusMixer, assign_round_robin_weights
from tarnflow.llm.queries import source_mix
from tests.llm.support import read_table_rows

TOKEN_COUNT_SCHEMA = "doc_id bigint, source string, tokens bigint"
WEIGHT_SCHEMA = "source string, weight double"


def test_thresholds_match_sort_by_hash_and_samples_nest_across_budgets(
    spark, nothing_fits_a_broadcast
):
    rng = random.Random(3)
    rows = [
        (n, rng.choice(["hot", "hot", "cold", None]), rng.randrange(1, 90))
        for n in range(6000)
    ]
    docs_df = spark.createDataFrame(rows, TOKEN_COUNT_SCHEMA).withColumn(
        "hashed", address(col("doc_id"), 1)
    )
    mixer = CorpusMixer(docs_df, col("tokens"))
    weights_df = spark.createDataFrame(
        [("hot", 1.0), ("cold", 2.0), (None, 1.0)], WEIGHT_SCHEMA
    )
    mixed_df = mixer.with_copies(
        docs_df, mixer.thresholds(weights_df, [40_000, 90_000, 400_000], max_repeats=4)
    )

    rows_by_budget_source = defaultdict(list)
    copies_by_doc = defaultdict(list)
    for row in sorted(mixed_df.collect(), key=lambda row: (row.budget, row.hashed)):
        rows_by_budget_source[row.budget, row.source].append(row)
        copies_by_doc[row.doc_id].append(row.copies)
    assert len(rows_by_budget_source) == 9
    for group in rows_by_budget_source.values():
        epochs, remaining_tokens = divmod(round(group[0].target), group[0].source_size)
        for row in group:
            assert row.copies == epochs + (2 * remaining_tokens >= row.tokens)
            remaining_tokens -= row.tokens
    assert all(
        copies == sorted(copies) and len(copies) == 3
        for copies in copies_by_doc.values()
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs_df = spark.createDataFrame(
        [(1, "a", 10), (2, "b", 100), (3, "c", 1000), (4, "d", 0), (5, "e", 7)],
        TOKEN_COUNT_SCHEMA,
    )
    weights_df = spark.createDataFrame(
        [("a", 5.0), ("b", 1.0), ("b", 1.0), ("c", 1.0), ("d", 9.0), ("z", 9.0)],
        WEIGHT_SCHEMA,
    )
    thresholds_df = (
        CorpusMixer(docs_df, col("tokens"))
        .thresholds(weights_df, [620, 9999], max_repeats=2)
        .orderBy("budget", "stratum")
    )
    assert [row.target for row in thresholds_df.collect()] == pytest.approx(
        [20, 200, 400, 0, 0] + [20, 200, 2000, 0, 0]
    )


def test_take_returns_edge_case_rows_unchanged(spark):
    rows = [
        (1, "a", 4),
        (1, "a", 4),
        (None, "a", None),
        (2, None, 8),
        (3, "unweighted", 5),
    ]
    docs_df = spark.createDataFrame(rows, TOKEN_COUNT_SCHEMA).withColumns(
        {"size": lit("s"), "address": lit("x")}
    )
    mixer = CorpusMixer(docs_df, col("tokens"))
    thresholds_df = mixer.thresholds(
        spark.createDataFrame([("a", 2.0), (None, 1.0)], WEIGHT_SCHEMA),
        [24],
        max_repeats=2,
    )
    expected = [(*row, "s", "x") for row in rows[:3] + rows[:4]]
    assert Counter(map(tuple, mixer.take(docs_df, thresholds_df).collect())) == Counter(
        expected
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(
    spark, small_groups_count_as_large
):
    names = [*sorted([f"s{i}" for i in range(40)] + ["Z", "", "\uffff", "😀"]), None]
    sources_df = spark.createDataFrame(
        [(name,) for name in reversed(names)], "source string"
    )
    assert dict(assign_round_robin_weights(sources_df, (5, 2, 1)).collect()) == dict(
        zip(names, [5, 2, 1] * 15)
    )


def test_query_is_within_half_a_document_of_every_target(spark, sample_dir):
    actual = source_mix(spark, sample_dir).toPandas()
    sizes = {
        doc["doc_id"]: len(doc["text"].encode().split())
        for doc in read_table_rows(sample_dir, "documents")
    }
    assert dict(zip(actual["doc_id"], actual["size"])) == sizes
    source_stats = actual.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert source_stats["target"].sum() == pytest.approx(1.5 * sum(sizes.values()))
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2 + 1
    ).all()
    assert (actual["taken"] <= 2 * actual["size"]).all()
