"""Current and historical consumer group lag, and unread messages at risk of expiring."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    last,
    lead,
    lit,
    make_dt_interval,
    octet_length,
    sequence,
    when,
    zeroifnull,
)

from tarnflow.functions.numbers import total, sum_if
from tarnflow.functions.offsets import count_offsets_from, offset_bitmask, word_start
from tarnflow.functions.times import HOUR_S, period_index, period_start, seconds_between
from tarnflow.operators.offsets import (
    get_current_positions,
    is_unread,
    last_committed_offset,
    subscriptions,
    join_consumer_groups,
)
from tarnflow.schemas import GROUP_PARTITION_KEYS, PARTITION_KEYS, POSITION_KEYS

RETENTION_HOURS = 168
LAG_THRESHOLD_S = HOUR_S


def compute_current_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute offset lag and actual unread messages (`waiting`) per group and partition, plus each group's total lag.

    Offsets are packed into 64-bit bitmap words before the shuffle, which also deduplicates them.
    """
    bitmaps = messages.groupBy(*PARTITION_KEYS, word_start()).agg(
        bit_or(offset_bitmask()).alias("present"),
        F.min("msg_offset").alias("lowest"),
        F.max("msg_offset").alias("highest"),
    )
    positions = get_current_positions(commits)
    partitions = (
        join_consumer_groups(bitmaps, positions)
        .unionByName(positions, allowMissingColumns=True)
        .groupBy(*GROUP_PARTITION_KEYS)
        .agg(
            (F.max("highest") + 1).alias("end_offset"),
            F.max("position").alias("committed_offset"),
            _lag(F.min("lowest"), F.max("highest"), F.max("position")).alias("lag"),
            total(count_offsets_from(col("present"), col("position"))).alias("waiting"),
        )
    )
    return partitions.withColumn(
        "group_lag", F.sum("lag").over(Window.partitionBy("group_id"))
    )


def compute_time_lag(
    messages: DataFrame, commits: DataFrame, patience_s: int = LAG_THRESHOLD_S
) -> DataFrame:
    """Compute the age of the oldest unread message per group and partition, relative to the newest message.

    Above `patience_s` the group is behind, or stalled if it also has no commit on that partition within `patience_s`.
    """
    partitions = (
        join_consumer_groups(messages, get_current_positions(commits))
        .groupBy(*GROUP_PARTITION_KEYS, "last_commit_at")
        .agg(F.min(when(is_unread(), col("appended_at"))).alias("oldest_waiting_at"))
    )
    lag_s = zeroifnull(seconds_between("oldest_waiting_at", "now"))
    status = (
        when(lag_s <= patience_s, "ok")
        .when(seconds_between("last_commit_at", "now") <= patience_s, "behind")
        .otherwise("stalled")
    )
    return partitions.withColumn(
        "now", messages.agg(F.max("appended_at")).scalar()
    ).select(
        *GROUP_PARTITION_KEYS,
        "oldest_waiting_at",
        "last_commit_at",
        lag_s.alias("behind_s"),
        status.alias("status")
    )


def compute_hourly_lag(
    messages: DataFrame, commits: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Compute lag per group and topic at each hour boundary, using only messages and commits strictly before it.

    Both inputs are pre-aggregated by partition and hour before any sorting.
    """
    first_index, last_index = (
        int(hour.timestamp() // HOUR_S) for hour in (first_hour, last_hour)
    )

    def effective_hour(time_col: str) -> Column:
        return greatest(period_index(time_col, HOUR_S) + 1, lit(first_index)).alias(
            "hour"
        )

    group_topics = subscriptions(commits)
    appended = messages.groupBy(*PARTITION_KEYS, effective_hour("appended_at")).agg(
        F.min("msg_offset").alias("lowest"), F.max("msg_offset").alias("highest")
    )
    committed = commits.groupBy(
        *GROUP_PARTITION_KEYS, effective_hour("committed_at")
    ).agg(last_committed_offset().alias("position"))
    changes = appended.join(group_topics, "topic").unionByName(
        committed, allowMissingColumns=True
    )

    running_window = Window.partitionBy(*GROUP_PARTITION_KEYS).orderBy("hour")
    position = last("position", ignorenulls=True).over(running_window)
    lag_intervals = changes.filter(col("hour") <= last_index).select(
        "group_id",
        "topic",
        col("hour").alias("from_hour"),
        (lead("hour", default=last_index + 1).over(running_window) - 1).alias(
            "to_hour"
        ),
        _lag(
            F.min("lowest").over(running_window),
            F.max("highest").over(running_window),
            position,
        ).alias("lag"),
    )
    zero_fill = group_topics.withColumns(
        {"from_hour": lit(first_index), "to_hour": lit(last_index), "lag": lit(0)}
    )
    return (
        lag_intervals.unionByName(zero_fill)
        .filter(col("from_hour") <= col("to_hour"))
        .withColumn("hour", explode(sequence("from_hour", "to_hour")))
        .groupBy("group_id", "topic", period_start(col("hour"), HOUR_S).alias("as_of"))
        .agg(
            F.sum("lag").alias("total_lag"),
            F.max("lag").alias("max_lag"),
            count_if(col("lag") > 0).alias("lagging_partitions"),
        )
    )


def count_expiring_messages(
    messages: DataFrame, commits: DataFrame, retention_hours: int = RETENTION_HOURS
) -> DataFrame:
    """Count the messages that retention would delete from each partition, and how many each group has not read."""
    retention_cutoff = messages.agg(
        F.max("appended_at") - make_dt_interval(hours=lit(retention_hours))
    ).scalar()
    expiring = (
        messages.filter(col("appended_at") < retention_cutoff)
        .select(
            *POSITION_KEYS,
            "appended_at",
            octet_length("msg_value").alias("value_bytes")
        )
        .distinct()
    )
    return (
        join_consumer_groups(expiring, get_current_positions(commits))
        .groupBy(*GROUP_PARTITION_KEYS)
        .agg(
            count("*").alias("expiring"),
            count_if(is_unread()).alias("unread"),
            sum_if(is_unread(), col("value_bytes")).alias("unread_bytes"),
            F.min(when(is_unread(), col("appended_at"))).alias("oldest_unread_at"),
        )
    )


def _lag(min_offset: Column, max_offset: Column, committed_offset: Column) -> Column:
    return greatest(max_offset + 1 - coalesce(committed_offset, min_offset), lit(0))
