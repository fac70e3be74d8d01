"""Exact percentiles for groups of any size.

Spark's `percentile` keeps every distinct value of a group in one task and uses the inclusive definition.
This module counts groups first and sorts the small ones directly. For large groups, a fine-grained histogram
locates the bins containing the target ranks, and only the values in those bins are shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    element_at,
    exists,
    floor,
    greatest,
    least,
    lit,
    log1p,
    signum,
    sort_array,
    when,
)

from tarnflow.operators.joins import lookup_join, split_by_group_size

BINS_PER_LOG_UNIT = 4096


def exclusive_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Return one row per non-null key with `samples`, `largest` and a column per percentile, such as `p95`.

    For sorted values x[1..n] and h = p(n+1), the percentile is linearly interpolated from x[j] and x[j+1], where j is
    floor(h) clamped to 1..n-1. Small samples therefore extrapolate. Null values are ignored.
    """
    small_df, large_df = split_by_group_size(
        df.select(*keys, value.alias("value")).dropna(), keys
    )
    small_result = _percentiles_by_sorting(small_df, keys, percentiles)
    return (
        small_result
        if large_df is None
        else small_result.unionByName(
            _percentiles_by_histogram(large_df, keys, percentiles)
        )
    )


def _percentiles_by_sorting(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    def value_at(rank: Column) -> Column:
        return element_at("sorted", rank.cast("int"))

    grouped_df = df.groupBy(*keys).agg(
        count("*").alias("samples"),
        F.max("value").alias("largest"),
        sort_array(collect_list("value")).alias("sorted"),
    )
    return grouped_df.select(
        *keys,
        "samples",
        "largest",
        *[_interpolate(percentile, value_at) for percentile in percentiles],
    )


def _percentiles_by_histogram(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    def value_at(rank: Column) -> Column:
        return F.min(when(col("last_rank") >= rank, col("value")))

    binned_df = df.withColumn(
        "bin", floor(signum("value") * log1p(F.abs("value")) * BINS_PER_LOG_UNIT)
    )
    ranks = [
        rank for percentile in percentiles for rank in _neighbour_ranks(percentile)
    ]
    candidates = lookup_join(
        binned_df, _find_rank_bins(binned_df, keys, ranks), [*keys, "bin"]
    )
    cumulative_window = Window.partitionBy(*keys, "bin").orderBy("value")
    return (
        candidates.groupBy(*candidates.columns)
        .count()
        .withColumn("last_rank", col("below") + F.sum("count").over(cumulative_window))
        .groupBy(*keys, "samples", "largest")
        .agg(*[_interpolate(percentile, value_at) for percentile in percentiles])
    )


def _find_rank_bins(
    binned_df: DataFrame, keys: Sequence[str], ranks: list[Column]
) -> DataFrame:
    """Return the bins containing the given ranks, with `below` counting the group's values in lower bins."""
    group_window = Window.partitionBy(*keys)
    return (
        binned_df.groupBy(*keys, "bin")
        .agg(count("*").alias("size"), F.max("value").alias("largest"))
        .withColumns(
            {
                "samples": F.sum("size").over(group_window),
                "largest": F.max("largest").over(group_window),
                "below": F.sum("size").over(group_window.orderBy("bin")) - col("size"),
            }
        )
        .filter(
            exists(
                array(*ranks),
                lambda rank: (rank - col("below")).between(1, col("size")),
            )
        )
    )


def _neighbour_ranks(percentile: int) -> tuple[Column, Column]:
    sample_count = col("samples")
    lower = greatest(
        least(floor((sample_count + 1) * percentile / 100), sample_count - 1), lit(1)
    )
    return lower, least(lower + 1, sample_count)


def _interpolate(percentile: int, value_at: Callable[[Column], Column]) -> Column:
    lower, upper = _neighbour_ranks(percentile)
    weight_pct = (col("samples") + 1) * percentile - lower * 100
    return (
        value_at(lower) + (value_at(upper) - value_at(lower)) * weight_pct / 100
    ).alias(f"p{percentile}")
