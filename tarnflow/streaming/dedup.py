"""Deduplicate streams: redelivered messages by offset, and republished events by event id."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    col,
    count,
    pandas_udf,
    when,
    zeroifnull,
)

from tarnflow.functions.offsets import offset_bitmask, word_start
from tarnflow.functions.times import utc_day
from tarnflow.operators.decode import filter_messages_with_id
from tarnflow.operators.joins import Lookup
from tarnflow.schemas import PARTITION_KEYS, TABLE_SCHEMAS
from tarnflow.scratch import materialize
from tarnflow.sources.batch_table import BatchTable
from tarnflow.sources.day_table import DayTable
from tarnflow.streaming.job import StreamJob

_BITMAP_KEY = [*PARTITION_KEYS, "word_start"]
_BITMAP_SCHEMA = (
    "topic string, partition_id bigint, word_start bigint, bits bigint, doubled bigint"
)


class OffsetBitmapIndex:
    """Permanent index of the offsets a stream has delivered, stored as one bit per offset.

    Duplicates share a broker timestamp, so a batch reads only the day partitions its own messages fall in.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._words = DayTable(spark, root, _BITMAP_SCHEMA)

    def drop_seen(self, messages: DataFrame, batch_id: str) -> DataFrame:
        """Record a batch's offsets, and deduplicate its messages within the batch and against earlier batches.

        Duplicates are detected on the compact bitmaps, so only duplicated payloads are shuffled. These are
        deduplicated eagerly, so each use of the result takes one pass over the batch and no shuffle.
        """
        days = self._words.add_batch(_build_offset_bitmaps(messages), batch_id).days
        current = self._words.read(days, only=batch_id)
        previous = self._words.read(days, before=batch_id).select(
            *_BITMAP_KEY, "folder_day", col("bits").alias("earlier")
        )
        duplicate_lookup = Lookup(
            current.join(previous, [*_BITMAP_KEY, "folder_day"], "left")
            .select(
                *_BITMAP_KEY,
                "doubled",
                col("bits").bitwiseAND(zeroifnull("earlier")).alias("seen"),
            )
            .where(col("doubled").bitwiseOR(col("seen")) != 0)
            .groupBy(*_BITMAP_KEY)
            .agg(bit_or("doubled").alias("doubled"), bit_or("seen").alias("seen"))
        )
        if duplicate_lookup.is_empty():
            return messages
        is_seen, is_duplicate = (
            zeroifnull(name).bitwiseAND(offset_bitmask()) != 0
            for name in ("seen", "doubled")
        )
        unseen = duplicate_lookup.join(
            messages.select("*", word_start()), _BITMAP_KEY, "left"
        ).where(~is_seen)
        unique, duplicates = (
            unseen.where(condition).select(*messages.columns)
            for condition in (~is_duplicate, is_duplicate)
        )
        return unique.union(materialize(duplicates.distinct()))


def _build_offset_bitmaps(messages: DataFrame) -> DataFrame:
    """Build bitmaps of the offsets that are present (`bits`) and those that may be duplicated (`doubled`).

    Offsets that occur twice cancel out under XOR. If they do not account for all extra rows, every offset present
    in the bitmap word is flagged as a possible duplicate.
    """
    bits = bit_or(offset_bitmask())
    even_count_bits = bits.bitwiseXOR(bit_xor(offset_bitmask()))
    duplicate_bits = when(
        count("*") == bit_count(bits) + bit_count(even_count_bits), even_count_bits
    ).otherwise(bits)
    by_word = messages.groupBy(
        *PARTITION_KEYS, word_start(), utc_day("appended_at").alias("folder_day")
    )
    return by_word.agg(bits.alias("bits"), duplicate_bits.alias("doubled"))


def deduplicate_events(events: DataFrame, memory: str | None = None) -> DataFrame:
    """Keep the first message for each `event_id`. Seen ids are held in the state store and survive restarts.

    Ids are retained indefinitely unless `memory` sets a watermark delay, such as "7 days". Messages appended more
    than that long before the latest one are then dropped.

    Spark shuffles all duplicates of an id to one task. To limit skew, each Arrow batch is deduplicated first, which
    shrinks a hot key with a third of all rows by a factor of thousands. Only the ids are sent to Python.
    """

    def is_first_occurrence(ids: pd.Series) -> pd.Series:
        return ~ids.duplicated()

    prefiltered = events.where(
        pandas_udf(is_first_occurrence, "boolean").asNondeterministic()("event_id")
    )
    if memory is None:
        return prefiltered.dropDuplicates(["event_id"])
    return prefiltered.withWatermark(
        "appended_at", memory
    ).dropDuplicatesWithinWatermark(["event_id"])


class DeduplicatedEventSink:
    """Appends the first message for each event id, with its payload, to a table under `root`."""

    def __init__(
        self, messages: DataFrame, root: str, memory: str | None = None
    ) -> None:
        schema = f"event_id string, {TABLE_SCHEMAS['topic_messages']}"
        self.table = BatchTable(messages.sparkSession, f"{root}/events", schema)
        events = deduplicate_events(filter_messages_with_id(messages), memory)
        self.job = StreamJob(events, self.table.write, f"{root}/checkpoint")
