"""Message offsets and the committed positions of consumer groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    current_timestamp,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tarnflow.functions.offsets import offset_bitmask, word_start
from tarnflow.operators.joins import Lookup
from tarnflow.schemas import GROUP_PARTITION_KEYS, PARTITION_KEYS


def count_distinct_offsets(
    messages: DataFrame, group_keys: Sequence[Column | str], *extra_aggregates: Column
) -> DataFrame:
    """Return partial counts of distinct offsets by topic partition and `group_keys`.

    Callers must sum the partial counts. `extra_aggregates` must be insensitive to duplicates, like min or max.
    """
    distinct_offsets = bit_count(bit_or(offset_bitmask())).alias("messages")
    return messages.groupBy(*PARTITION_KEYS, word_start(), *group_keys).agg(
        distinct_offsets, *extra_aggregates
    )


def build_commits(
    positions: DataFrame, group_id: str, not_before: Column | None = None
) -> DataFrame:
    """Build a group's commit records from each partition's `next_offset`, timestamped now or `not_before` if later."""
    committed_at = (
        current_timestamp()
        if not_before is None
        else greatest(current_timestamp(), not_before)
    )
    commit_id = shiftrightunsigned(
        xxhash64(lit(group_id), current_timestamp(), *PARTITION_KEYS, "next_offset"), 1
    )
    return positions.withColumns(
        {
            "commit_id": commit_id,
            "group_id": lit(group_id),
            "committed_at": committed_at,
        }
    )


def last_committed_offset() -> Column:
    """Return an aggregate for the most recently committed offset, which is not the highest one after a rewind."""
    return F.max(struct("committed_at", "commit_id", "next_offset"))["next_offset"]


def get_current_positions(commits: DataFrame) -> DataFrame:
    """Return `position` and `last_commit_at` for each consumer group and partition with a commit."""
    grouped_commits = commits.groupBy(*GROUP_PARTITION_KEYS)
    return grouped_commits.agg(
        last_committed_offset().alias("position"),
        F.max("committed_at").alias("last_commit_at"),
    )


def get_group_positions(commits: DataFrame, group_id: str) -> DataFrame:
    """Return one consumer group's `position` in each partition where it has committed an offset."""
    return get_current_positions(commits.filter(col("group_id") == group_id)).select(
        *PARTITION_KEYS, "position"
    )


def subscriptions(commits: DataFrame) -> DataFrame:
    """Return distinct (`group_id`, `topic`) pairs. A group that commits on a topic consumes all of its partitions."""
    return commits.select("group_id", "topic").distinct()


def join_consumer_groups(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Join each row to every group subscribed to its topic, adding the group's `position` in that partition, if any."""
    lookup = Lookup(positions)
    return lookup.join(
        lookup.reduced(subscriptions).join(df, ["topic"]), GROUP_PARTITION_KEYS, "left"
    )


def is_unread() -> Column:
    """Check whether a message is at or after `position`. A group with no position starts at the earliest offset."""
    return col("position").isNull() | (col("msg_offset") >= col("position"))
