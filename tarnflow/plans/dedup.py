"""Deduplicate the processed zone by event id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tarnflow.schemas import CLEAN_EVENT_SCHEMA
from tarnflow.sources.day_table import DayTable

DEDUP_ORDER = (
    "folder_day",
    "event_timestamp",
    "event_type",
    "user_id",
    "device",
    "location",
    "amount",
)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first row per event id by `DEDUP_ORDER` (ascending, nulls last), with the id's row count in `copies`.

    Rows with an empty id cannot be matched, so all are kept. Unlike a ranking window, `min` is partially
    aggregated before the shuffle, so heavily duplicated events do not cause skew.
    """
    sort_keys = [key for name in DEDUP_ORDER for key in (col(name).isNull(), col(name))]
    deduplicated = (
        events.filter(col("event_id") != "")
        .groupBy("event_id")
        .agg(F.min(struct(*sort_keys)).alias("first"), count("*").alias("copies"))
        .select("event_id", *[f"first.{name}" for name in DEDUP_ORDER], "copies")
    )
    events_without_id = events.filter(col("event_id") == "").withColumn(
        "copies", lit(1)
    )
    return events_without_id.unionByName(deduplicated)


def write_deduplicated_events(events: DataFrame, target_root: str) -> DayTable:
    """Write the deduplicated events under a new root, partitioned by day."""
    target = DayTable(
        events.sparkSession, target_root, f"{CLEAN_EVENT_SCHEMA}, copies bigint"
    )
    target.replace_days(deduplicate_events(events))
    return target
