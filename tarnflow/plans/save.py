"""Write events as JSON Lines without going through a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    lit,
    min_by,
    when,
)

from tarnflow.functions.events import serialize_event_json
from tarnflow.functions.keys import day_partition_path_column
from tarnflow.functions.times import written_day
from tarnflow.operators.documents import with_pushdown_barrier
from tarnflow.schemas import WIRE_EVENT_SCHEMA
from tarnflow.scratch import materialize_with_metric
from tarnflow.sources.batch_table import BatchTable
from tarnflow.sources.filesystem import StorePath, no_rows
from tarnflow.sources.raw_zone import RawZone


def event_quarantine_table(spark: SparkSession, root: str) -> BatchTable:
    """Return the quarantine table for outbox events without a valid timestamp to partition by."""
    return BatchTable(spark, root, "outbox_id bigint, reason string, line_text string")


def save_batches(events: DataFrame, zone: RawZone, quarantine: BatchTable) -> DataFrame:
    """Write all outbox batches in one pass, partitioned by the date as written in each event's timestamp.

    Rows must have a `batch_id`. Returns one result row per batch. Saving a batch again overwrites it.
    """
    events_with_day = with_pushdown_barrier(
        events, folder_day=written_day(col("event_time"))
    )
    lines = events_with_day.withColumn("line_text", serialize_event_json())
    is_valid = col("folder_day").isNotNull()
    zone.write(lines.filter(is_valid))
    quarantine.write(
        lines.filter(~is_valid)
        .withColumn("reason", lit("bad_timestamp"))
        .hint("rebalance", "batch_id")
    )
    results = events_with_day.groupBy("batch_id").agg(
        when(bool_or(is_valid), "saved").otherwise("no-op").alias("status"),
        count_if(is_valid).alias("event_count"),
        count_if(~is_valid).alias("quarantined"),
        count_distinct("folder_day").alias("day_folders"),
        day_partition_path_column(
            min_by("folder_day", when(is_valid, col("outbox_id")))
        ).alias("first_folder"),
    )
    results, no_op_count = materialize_with_metric(
        results, count_if(col("status") == "no-op")
    )
    for batch in (
        results.filter(col("status") == "no-op").collect() if no_op_count else ()
    ):
        zone.write_empty(batch.batch_id)
    return results


def append_events(events: DataFrame, folder: str) -> None:
    """Append events unchanged to an unpartitioned folder. Writes nothing if `events` is empty."""
    if not events.isEmpty():
        events.select(serialize_event_json()).write.mode("append").text(folder)


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read appended events back. The explicit schema keeps all-digit IDs as strings."""
    exists = StorePath(spark, folder).exists()
    events = (
        spark.read.schema(WIRE_EVENT_SCHEMA).json(folder)
        if exists
        else no_rows(spark, WIRE_EVENT_SCHEMA)
    )
    return events.withColumnRenamed("timestamp", "event_time")
