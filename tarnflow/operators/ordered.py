"""Ordered window calculations that stay parallel under heavy key skew.

A standard window sends all rows for a key to one task. Here, a hot key's rows are split into ordered blocks that
are processed independently. Only one summary row per block is combined across the whole key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    shiftright,
    spark_partition_id,
)

from tarnflow.operators.joins import split_by_group_size
from tarnflow.scratch import materialize

ID_BLOCK_BITS = 16

SortOrder = Sequence[Column | str]
RunningAggregate = tuple[Callable[[str], Column], Column]


def id_block(id_column: Column | str) -> Column:
    """Return the block number for an offset or ID. Each block covers at most 65,536 distinct values."""
    return shiftright(id_column, ID_BLOCK_BITS)


def with_range_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add a `block` number that is non-decreasing in `order_by` and splits rows evenly regardless of distribution.

    Blocks are Spark range partitions. The result is materialized because their boundaries come from sampling.
    """
    return materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "block", spark_partition_id()
        )
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    block: Column | None = None,
    **agg_specs: RunningAggregate
) -> DataFrame:
    """Add running aggregates over strictly preceding rows with the same key. Each key's first row gets null.

    Specify each as `name=(aggregate, value)`, where the aggregate is `F.sum`, `F.min` or `F.max`. To emulate `lag`,
    take the maximum of a struct that starts with the sort columns.

    If available, pass a `block` of bounded size that is non-decreasing in `order_by`, such as `id_block`. Otherwise,
    rows are first counted by key and large groups are split into range blocks.
    """
    aggregates = {name: agg_func(name) for name, (agg_func, _) in agg_specs.items()}
    values_df = rows.withColumns(
        {name: value for name, (_, value) in agg_specs.items()}
    )
    if block is not None:
        return _aggregate_preceding_by_block(
            values_df.withColumn("block", block), keys, order_by, aggregates
        )
    small_df, large_df = split_by_group_size(materialize(values_df), keys)
    aggregated_df = _aggregate_preceding(small_df, keys, order_by, aggregates)
    if large_df is None:
        return aggregated_df
    return aggregated_df.unionByName(
        _aggregate_preceding_by_block(
            with_range_blocks(large_df, keys, order_by), keys, order_by, aggregates
        )
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    block: Column | None = None,
) -> DataFrame:
    """Add `row_no`, the 1-based row number within each key."""
    counted_df = with_running_aggregates(
        rows, keys, order_by, block, row_no=(F.sum, lit(1))
    )
    return counted_df.withColumn("row_no", coalesce("row_no", lit(0)) + 1)


def _aggregate_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: aggregate.over(preceding_window)
            for name, aggregate in aggregates.items()
        }
    )


def _aggregate_preceding_by_block(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Compute running aggregates per block, prepending a seed row that summarizes earlier blocks to avoid a join."""
    summary_df = rows.groupBy(*keys, "block").agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    seed_rows = _aggregate_preceding(
        summary_df, keys, ["block"], aggregates
    ).withColumn("_seed", lit(True))
    seeded_df = rows.withColumn("_seed", lit(False)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    aggregated_df = _aggregate_preceding(
        seeded_df, [*keys, "block"], [desc("_seed"), *order_by], aggregates
    )
    return aggregated_df.filter(~col("_seed")).drop("_seed", "block")
