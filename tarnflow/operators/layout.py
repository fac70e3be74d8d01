"""Repartitioning strategies that control the file layout of date-partitioned writes.

Each strategy writes a low-volume day to one file and distributes a high-volume day across many tasks.
"""

from collections.abc import Callable, Mapping
from datetime import date
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    pmod,
    spark_partition_id,
)

from tarnflow.functions.keys import is_in_days
from tarnflow.functions.numbers import salt_hash

ROWS_WORTH_A_FILE = 100_000
MAX_ROWS_PER_FILE = 2_000_000

Layout = Callable[[DataFrame], DataFrame]


class DayCount(NamedTuple):
    """A day's row count and the number of Spark partitions containing those rows."""

    rows: int
    tasks: int


def spread_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance rows by day using AQE shuffle statistics. Suited to rows that are expensive to compute.

    If AQE is disabled, fall back to range partitioning by day and row hash.
    """
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return rows.hint("rebalance", "folder_day")
    return (
        rows.withColumn("_tie", salt_hash(*rows.columns))
        .repartitionByRange("folder_day", "_tie")
        .drop("_tie")
    )


def gather_thin_days(
    rows: DataFrame, counts: Mapping[date, DayCount] | None = None
) -> DataFrame:
    """Repartition days that would produce small files. Suited to cached or stored rows, which are cheap to count.

    Days with enough rows per task keep their partitioning. Most of a batch belongs to the current day, so only
    the few late-arriving events are shuffled.
    """
    counts = count_rows_by_day(rows) if counts is None else counts
    sparse_days = {
        day: count.rows
        for day, count in counts.items()
        if count.rows < ROWS_WORTH_A_FILE * count.tasks
    }
    if not sparse_days:
        return rows
    rows_per_task = (
        sum(sparse_days.values()) / rows.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_file = min(max(rows_per_task, ROWS_WORTH_A_FILE), MAX_ROWS_PER_FILE)
    repartitioned_df = repartition_by_day(
        rows,
        {day: ceil(num_rows / rows_per_file) for day, num_rows in sparse_days.items()},
    )
    return (
        repartitioned_df
        if len(sparse_days) == len(counts)
        else repartitioned_df.union(rows.filter(~is_in_days(sparse_days)))
    )


def count_rows_by_day(rows: DataFrame) -> dict[date | None, DayCount]:
    """Count the rows and Spark partitions for each day. Only these two counts per day are collected to the driver."""
    partition_counts = (
        rows.withColumn("task", spark_partition_id())
        .groupBy("folder_day", "task")
        .count()
    )
    daily_counts = partition_counts.groupBy("folder_day").agg(
        F.sum("count"), F.count("*")
    )
    return {
        day: DayCount(num_rows, num_partitions)
        for day, num_rows, num_partitions in daily_counts.collect()
    }


def repartition_by_day(rows: DataFrame, files_per_day: Mapping[date, int]) -> DataFrame:
    """Filter to the given days and distribute each day's rows evenly across dedicated partitions, one per file."""
    *start_ids, num_partitions = accumulate(files_per_day.values(), initial=0)
    days = lit([day.isoformat() for day in files_per_day]).cast("array<date>")
    day_index = array_position(days, col("folder_day")).cast("int") - 1
    offsets, counts = (
        lit(list(values)).cast("array<int>")
        for values in (start_ids, files_per_day.values())
    )
    salt = pmod(salt_hash(*rows.columns), get(counts, day_index)).cast("int")
    assigned_df = rows.filter(day_index >= 0).withColumn(
        "_file_no", get(offsets, day_index) + salt
    )
    return assigned_df.repartitionById(max(num_partitions, 1), "_file_no").drop(
        "_file_no"
    )
