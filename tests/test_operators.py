"""Test the skew-resistant operators against the naive implementations they replace."""

import re
import statistics
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    md5,
    repeat,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tarnflow.operators.components import (
    find_connected_components,
    group_by_shared_events,
)
from tarnflow.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    GROUP_LIMIT_SETTING,
    lookup_join,
    apply_bloom_filter,
)
from tarnflow.operators.ordered import with_running_aggregates, with_row_number
from tarnflow.operators.quantiles import exclusive_percentiles
from tests.support.compare import assert_same_rows
from tests.support.rows import get_executed_plan


@pytest.fixture
def largest_task_share(setting):
    """Return a function that measures the fraction of rows in the largest of 20 shuffle partitions."""
    setting("spark.sql.shuffle.partitions", "20")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting(GROUP_LIMIT_SETTING, "1000")

    def measure(df, computed_col):
        partition_stats = (
            df.groupBy(spark_partition_id())
            .agg(count("*"), F.max(computed_col))
            .collect()
        )
        return max(row[1] for row in partition_stats) / sum(
            row[1] for row in partition_stats
        )

    return measure


def skewed(spark, num_rows, hot_key=0):
    return spark.range(num_rows).withColumn(
        "key", when(col("id") % 2 == 0, hot_key).otherwise(col("id") % 101)
    )


@pytest.mark.parametrize("natural_blocks", [True, False])
def test_running_aggregates_match_window_functions(
    spark, small_groups_count_as_large, natural_blocks
):
    df = skewed(spark, 3000).withColumn(
        "value", when(col("id") % 7 > 0, F.hash("id") % 1000)
    )
    aggregates = {
        agg_fn.__name__: (agg_fn, col("value")) for agg_fn in (F.sum, F.min, F.max)
    }
    window = (
        Window.partitionBy("key")
        .orderBy(desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumns(
        {
            name: agg_fn(value).over(window)
            for name, (agg_fn, value) in aggregates.items()
        }
    )
    block = -floor(col("id") / 50) if natural_blocks else None
    actual = with_running_aggregates(df, ["key"], [desc("id")], block, **aggregates)
    assert_same_rows(actual.collect(), expected.collect())


@pytest.mark.parametrize("natural_blocks", [True, False])
def test_row_number_distributes_hot_key_across_partitions(
    spark, largest_task_share, natural_blocks
):
    block = floor(col("id") / 100) if natural_blocks else None
    numbered_df = with_row_number(skewed(spark, 20_000), ["key"], ["id"], block)
    assert largest_task_share(numbered_df, "row_no") < 0.1


def test_row_number_orders_by_string_column_without_explicit_blocks(
    spark, small_groups_count_as_large
):
    df = skewed(spark, 1000, hot_key=None).withColumn(
        "name", md5(col("id").cast("string"))
    )
    expected = df.withColumn(
        "row_no", row_number().over(Window.partitionBy("key").orderBy("name"))
    )
    assert_same_rows(
        with_row_number(df, ["key"], ["name"]).collect(), expected.collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_over_broadcast_limit_uses_equivalent_salted_join(
    spark, setting, small_groups_count_as_large, how
):
    facts = skewed(spark, 600).union(skewed(spark, 60, hot_key=None))
    lookup = spark.range(80).select(
        (col("id") % 60).cast("int").alias("key"), repeat(lit("x"), 100)
    )
    expected = facts.join(lookup, "key", how).collect()

    broadcast_df = lookup_join(facts, lookup, ["key"], how)
    setting(BROADCAST_LIMIT_SETTING, "8000")
    shuffled_df = lookup_join(facts, lookup, ["key"], how)
    assert "SortMergeJoin" not in get_executed_plan(broadcast_df)
    assert re.search(r"SortMergeJoin .*_salt", get_executed_plan(shuffled_df))
    assert_same_rows(broadcast_df.collect(), expected)
    assert_same_rows(shuffled_df.collect(), expected)


@pytest.mark.parametrize(
    ("word_bits", "most_strangers"), [(21, 0), (9, 1500), (1, 98_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, word_bits, most_strangers
):
    monkeypatch.setattr("tarnflow.operators.joins.SIEVE_WORD_BITS", word_bits)
    facts = spark.range(-50_000, 50_000).withColumn(
        "pair", struct(lit(None).cast("string"), col("id") % 7)
    )
    is_match = col("id") % 50 == 0
    filtered_df = apply_bloom_filter(
        facts,
        facts.filter(is_match).withColumn("id", col("id").cast("int")),
        ["id", "pair"],
    )
    true_positives, false_positives = filtered_df.agg(
        count_if(is_match), count_if(~is_match)
    ).first()
    assert filtered_df.columns == facts.columns
    assert true_positives == 2000 and false_positives <= most_strangers


@pytest.mark.parametrize("hot_key", [0, None])
def test_shuffled_lookup_join_distributes_hot_key_across_partitions(
    spark, setting, largest_task_share, hot_key
):
    setting(BROADCAST_LIMIT_SETTING, "0")
    lookup = spark.range(101).select(
        col("id").alias("key"), F.hash("id").alias("found")
    )
    assert (
        largest_task_share(
            lookup_join(skewed(spark, 20_000, hot_key), lookup, ["key"], "left"),
            "found",
        )
        < 0.25
    )


@pytest.mark.parametrize("group_limit", ["0", "19", "10000"])
def test_percentiles_match_statistics_quantiles(spark, setting, group_limit):
    setting(GROUP_LIMIT_SETTING, group_limit)
    rng = Random(3)
    groups = {
        size: [rng.lognormvariate(3, 1) - 20 for _ in range(size)]
        for size in (1, 2, 3, 18, 19, 98, 99, 500)
    }
    groups[0] = [5.0] * 700 + [5 + step * 1e-9 for step in range(300)]
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    expected = [
        (
            key,
            len(group),
            max(group),
            *(quantiles[percent - 1] for percent in (50, 95, 99)),
        )
        for key, group in groups.items()
        for quantiles in [
            statistics.quantiles(group, n=100) if len(group) > 1 else group * 99
        ]
    ]
    samples = spark.createDataFrame(rows, "key int, latency double")
    actual = exclusive_percentiles(samples, ["key"], samples.latency)
    assert_same_rows(actual.collect(), expected)


def test_connected_components_of_chain_star_and_pairs_across_partitions(spark):
    nodes = Random(5).sample(range(10_000), 900)
    chain = nodes[:400]
    star = nodes[400:800]
    pairs = list(zip(nodes[800::2], nodes[801::2]))
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:]), *pairs]
    expected = [
        (node, min(group))
        for group in (chain, star, *pairs)
        for node in group
        if node != min(group)
    ]
    actual = find_connected_components(
        spark.createDataFrame(edges, "node bigint, parent bigint"), edges_per_task=150
    )
    assert_same_rows(actual.collect(), expected)


def test_event_id_shared_by_all_holders_forms_single_component(spark):
    holder_events = spark.range(1, 20_001).select(
        col("id").alias("holder"), lit("hot").alias("event_id")
    )
    totals = group_by_shared_events(holder_events).agg(
        count("*"), F.max("component"), F.sum("own_ids"), F.min("most_holders")
    )
    assert totals.first() == (20_000, 1, 1, 20_000)
