"""Replay dead-lettered events into the raw zone, skipping those that are already stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    posexplode_outer,
    struct,
    to_json,
    try_variant_get,
    when,
)

from tarnflow.functions.times import written_day
from tarnflow.functions.variants import is_object
from tarnflow.operators.decode import filter_lines_with_id
from tarnflow.operators.joins import lookup_join
from tarnflow.operators.letters import parse_dead_letters, with_element_id
from tarnflow.scratch import materialize
from tarnflow.sources.batch_table import BatchTable, make_unique_batch_id
from tarnflow.sources.raw_zone import RawZone

WHOLE_DEAD_LETTER_INDEX = -1
_ENTRY_KEYS = ["letter_id", "element_no"]


def replay_quarantine_table(spark: SparkSession, root: str) -> BatchTable:
    """Return the quarantine table for invalid array elements and unparseable dead letters.

    Unparseable dead letters use `WHOLE_DEAD_LETTER_INDEX` as their `element_no`.
    """
    return BatchTable(
        spark, root, "letter_id bigint, element_no int, reason string, line_text string"
    )


def replay_missing_events(
    dead_letters: DataFrame,
    zone: RawZone,
    quarantine: BatchTable,
    other_lines: DataFrame | None = None,
) -> DataFrame:
    """Write dead-lettered events missing from both the zone and `other_lines`, preserving all of their fields.

    Returns one row per event ID: its first `letter_id` and `side`, its dead letter count (`letters`), the `outcome`
    and, if replayed, its `folder_day`. Idempotent: a rerun finds the events already stored and adds nothing.
    """
    entries = materialize(_explode_dead_letters(dead_letters))
    stored_lines = zone.lines().select("line_text")
    if other_lines is not None:
        stored_lines = stored_lines.union(other_lines.select("line_text"))
    events = materialize(
        _resolve_replay_outcomes(entries.filter(col("reason").isNull()), stored_lines)
    )

    batch_id = make_unique_batch_id("replay")
    zone.write(
        events.filter(col("outcome") == "replayed").withColumn(
            "batch_id", lit(batch_id)
        )
    )
    bad_timestamp_events = events.withColumnRenamed("outcome", "reason").filter(
        col("reason") == "bad_timestamp"
    )
    rejected = entries.filter(col("reason").isNotNull()).unionByName(
        bad_timestamp_events, allowMissingColumns=True
    )
    quarantine.write(
        rejected.join(quarantine.read(), _ENTRY_KEYS, "left_anti").hint("rebalance"),
        batch_id,
    )
    return events.select(
        "event_id", "letter_id", "side", "letters", "outcome", "folder_day"
    )


def _explode_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Return one row per array element or unparseable dead letter, with a `reason` if it cannot be replayed."""
    is_unreadable = col("side") == "unreadable"
    element = col("element")
    elements = (
        parse_dead_letters(dead_letters)
        .withColumn("unread_body", when(is_unreadable, col("letter_body")))
        .select(
            "letter_id",
            "side",
            "unread_body",
            posexplode_outer("elements").alias("element_no", "element"),
        )
        .filter(is_unreadable | col("element_no").isNotNull())
    )
    reason = (
        when(is_unreadable, "unreadable_letter")
        .when(is_object(element), "no_event_id")
        .otherwise("not_object")
    )
    return with_element_id(elements).select(
        "letter_id",
        coalesce("element_no", lit(WHOLE_DEAD_LETTER_INDEX)).alias("element_no"),
        "side",
        "event_id",
        written_day(try_variant_get(element, "$.timestamp", "string")).alias(
            "folder_day"
        ),
        coalesce(to_json(element), "unread_body").alias("line_text"),
        when(col("event_id").isNull(), reason).alias("reason"),
    )


def _resolve_replay_outcomes(entries: DataFrame, stored_lines: DataFrame) -> DataFrame:
    events = entries.groupBy("event_id").agg(
        F.min(struct(*_ENTRY_KEYS, "side", "folder_day", "line_text")).alias("first"),
        count_distinct("letter_id").alias("letters"),
    )
    matches = lookup_join(
        filter_lines_with_id(stored_lines),
        events.select("event_id"),
        ["event_id"],
        "left_semi",
    )
    stored_ids = matches.select("event_id").distinct()
    outcome = (
        when(col("stored"), "already_stored")
        .when(col("first.folder_day").isNull(), "bad_timestamp")
        .otherwise("replayed")
    )
    return (
        events.join(stored_ids.withColumn("stored", lit(True)), "event_id", "left")
        .select("event_id", "first.*", "letters", outcome.alias("outcome"))
        .withColumn("folder_day", when(col("outcome") == "replayed", col("folder_day")))
    )
