"""The topic interface, and an implementation that emulates a broker with a folder of Parquet files."""

from dataclasses import dataclass
from typing import ClassVar, NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from tarnflow.functions.numbers import salt_hash
from tarnflow.operators.joins import lookup_join
from tarnflow.schemas import PARTITION_KEYS, POSITION_KEYS
from tarnflow.scratch import materialize_with_metric
from tarnflow.sources.filesystem import StorePath, read_parquet_or_empty
from tarnflow.sources.tables import stream_parquet

DEFAULT_TOPIC = "events"
DEFAULT_PARTITIONS = 12
MESSAGE_COLUMNS = (*POSITION_KEYS, "appended_at", "msg_key", "msg_value")

_STORED_MESSAGE_SCHEMA = (
    "msg_offset bigint, appended_at timestamp, msg_key binary, msg_value binary, sequence_no bigint, "
    "topic string, partition_id bigint"
)
# Spark reads the partition value of an empty topic name back as null.
_EMPTY_TOPIC_FILL = {"topic": ""}


class Published(NamedTuple):
    """The number of messages sent, and a lazy DataFrame of them with broker-assigned positions and timestamps."""

    sent: int
    messages: DataFrame


class Topics(Protocol):
    """Interface for publishing and consuming messages."""

    may_repeat_positions: ClassVar[bool]

    def publish(self, messages: DataFrame) -> Published:
        """Append rows of `topic`, `msg_key` and `msg_value`, ordered by `sequence_no` within each key."""

    def read(self) -> DataFrame:
        """Read the currently available messages with their position, `appended_at`, `msg_key` and `msg_value`."""

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream messages with the same columns as `read`."""


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored in topic=/partition_id= folders. Supports one publisher at a time.

    Can also read an unpartitioned export of messages. Exports may overlap, so positions may be duplicated.
    """

    spark: SparkSession
    root: str
    partitions: int = DEFAULT_PARTITIONS

    may_repeat_positions: ClassVar[bool] = True

    def publish(self, messages: DataFrame) -> Published:
        """Append messages, hash-partitioned by key. Messages with a null key may go to any partition.

        Each partition's offsets are contiguous from 0. A hot partition is numbered and written in parallel: each
        task handles one range of the sequence, with offsets starting where the previous range ends.
        """
        key = col("msg_key")
        partition_hash = when(key.isNull(), xxhash64("sequence_no")).otherwise(
            xxhash64(key)
        )
        sorted_df, sent_count = materialize_with_metric(
            messages.select("topic", "sequence_no", "msg_key", "msg_value")
            .withColumn("partition_id", pmod(partition_hash, lit(self.partitions)))
            .withColumn("tie", salt_hash("msg_value"))
            .repartitionByRange(*PARTITION_KEYS, "sequence_no", "tie")
            .drop("tie")
            .sortWithinPartitions(*PARTITION_KEYS, "sequence_no")
            .withColumns(
                {"range": spark_partition_id(), "row": monotonically_increasing_id()}
            )
            .withColumn("appended_at", current_timestamp()),
            count("*"),
        )
        output_df = lookup_join(
            sorted_df, self._range_shifts(sorted_df), [*PARTITION_KEYS, "range"]
        )
        output_df = output_df.withColumn("msg_offset", col("row") + col("shift")).drop(
            "range", "row", "shift"
        )
        output_df.write.mode("append").partitionBy(*PARTITION_KEYS).parquet(self.root)
        return Published(sent_count, output_df)

    def read(self, files: list[str] | None = None) -> DataFrame:
        """Read all messages, or only the given files under the root, including the publisher's `sequence_no`."""
        if files and StorePath(self.spark, self.root).is_file():
            files = None
        return read_parquet_or_empty(
            self.spark, self.root, _STORED_MESSAGE_SCHEMA, files
        ).fillna(_EMPTY_TOPIC_FILL)

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream from the earliest message, `batch_size` files at a time."""
        messages = stream_parquet(
            self.spark, self.root, _STORED_MESSAGE_SCHEMA, batch_size
        )
        return messages.fillna(_EMPTY_TOPIC_FILL).select(*MESSAGE_COLUMNS)

    def _range_shifts(self, sorted_df: DataFrame) -> DataFrame:
        """Compute the `shift` that converts a `row` number to an offset, for each `range` of each partition."""
        end_offsets = (
            self.read()
            .groupBy(*PARTITION_KEYS)
            .agg((F.max("msg_offset") + 1).alias("end"))
        )
        ranges = sorted_df.groupBy(*PARTITION_KEYS, "range").agg(
            count("*").alias("rows"), F.max("row").alias("last_row")
        )
        range_end = zeroifnull("end") + F.sum("rows").over(
            Window.partitionBy(*PARTITION_KEYS).orderBy("range")
        )
        shift = (range_end - col("last_row") - 1).alias("shift")
        return ranges.join(end_offsets, list(PARTITION_KEYS), "left").select(
            *PARTITION_KEYS, "range", shift
        )
