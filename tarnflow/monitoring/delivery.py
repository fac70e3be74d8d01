"""Track event delivery from the outbox to the raw zone.

Sources are unioned and aggregated rather than joined. This needs one shuffle for any number of sources, and
duplicate ids are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from tarnflow.functions.numbers import count_by_value, sum_if
from tarnflow.functions.text import match_id
from tarnflow.functions.times import utc_day
from tarnflow.operators.decode import (
    filter_lines_with_id,
    filter_messages_with_id,
    parse_messages,
)
from tarnflow.operators.documents import with_pushdown_barrier, field, is_document
from tarnflow.operators.joins import lookup_join
from tarnflow.operators.letters import extract_dead_letter_event_ids
from tarnflow.operators.offsets import get_group_positions, is_unread
from tarnflow.schemas import PARTITION_KEYS, POSITION_KEYS, RAW_WRITER_GROUP

ACK_CLASSES = ("message_missing", "unacked", "unreadable", "matched", "wrong_event")
AUDIT_MEASURES = ("acked", "committed", "lag", "quarantined", "lost", "waiting")


def find_unstored_events(
    acks: DataFrame, lines: DataFrame, commits: DataFrame, group: str = RAW_WRITER_GROUP
) -> DataFrame:
    """Find acknowledged events that are missing from the raw zone.

    An event is `lost` if `group` has committed past all of its offsets, and `waiting` otherwise.
    """
    acks_with_positions = lookup_join(
        _with_match_ids(acks),
        get_group_positions(commits, group),
        PARTITION_KEYS,
        "left",
    )
    acked = acks_with_positions.groupBy("event_id", *POSITION_KEYS).agg(
        F.min("acked_at").alias("acked_at"), bool_or(is_unread()).alias("unread")
    )
    stored = filter_lines_with_id(lines).select("event_id")
    return (
        acked.unionByName(stored, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            count("*").alias("positions"),
            F.min("acked_at").alias("first_acked_at"),
            when(bool_or("unread"), "waiting").otherwise("lost").alias("status"),
            bool_or(col("acked_at").isNull()).alias("stored"),
        )
        .filter(~col("stored"))
        .drop("stored")
    )


def audit_deliveries(
    messages: DataFrame,
    acks: DataFrame,
    commits: DataFrame,
    lines: DataFrame,
    quarantined: DataFrame,
    group: str = RAW_WRITER_GROUP,
) -> DataFrame:
    """Count `acked`, `committed`, `lag` and `quarantined` deliveries and `lost` and `waiting` event ids per topic."""
    positions = get_group_positions(commits, group)
    unstored = find_unstored_events(acks, lines, commits, group)
    sources_by_measure = {
        "acked": acks,
        "lag": lookup_join(
            messages.select(*POSITION_KEYS), positions, PARTITION_KEYS, "left"
        ).filter(is_unread()),
        "quarantined": quarantined,
    }
    unstored_acks = lookup_join(
        _with_match_ids(acks), unstored.select("event_id", "status"), ["event_id"]
    )
    counts = positions.select(
        "topic", lit("committed").alias("measure"), col("position").alias("amount")
    )
    counts = counts.union(
        unstored_acks.select("topic", "status", "event_id")
        .distinct()
        .withColumn("event_id", lit(1))
    )
    for measure, source in sources_by_measure.items():
        counts = counts.union(source.select("topic", lit(measure), lit(1)))
    totals = [
        sum_if(col("measure") == measure, col("amount")).alias(measure)
        for measure in AUDIT_MEASURES
    ]
    return counts.groupBy("topic").agg(*totals)


def count_events_by_stage(
    outbox: DataFrame,
    acks: DataFrame,
    messages: DataFrame,
    lines: DataFrame,
    letters: DataFrame,
) -> DataFrame:
    """Count the queued events that reached each stage, and those that went missing, per topic and queue day.

    Each event is attributed to its first outbox row. That row is joined back by `outbox_id` afterwards, so the large
    aggregation uses only fixed-width values and avoids a sort.
    """
    stages = {
        "acked": _with_match_ids(acks),
        "in_topic": filter_messages_with_id(messages),
        "stored": filter_lines_with_id(lines),
        "dead_lettered": extract_dead_letter_event_ids(letters),
    }
    stage_flags = _with_match_ids(outbox).select("event_id", "outbox_id")
    for stage, events in stages.items():
        stage_flags = stage_flags.unionByName(
            events.select("event_id", lit(True).alias(stage)), allowMissingColumns=True
        )
    return (
        stage_flags.groupBy("event_id")
        .agg(
            F.min("outbox_id").alias("outbox_id"),
            *[F.max(stage).alias(stage) for stage in stages],
        )
        .join(
            outbox.select(
                "outbox_id", "topic", utc_day("queued_at").alias("queue_day")
            ),
            "outbox_id",
        )
        .groupBy("topic", "queue_day")
        .agg(
            count("*").alias("queued"),
            *[count(stage).alias(stage) for stage in stages],
            count_if(coalesce("in_topic", "stored", "dead_lettered").isNull()).alias(
                "vanished"
            ),
        )
    )


def reconcile_acks_with_topic(acks: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile producer acks with the topic's messages at each offset, and count the outcomes per partition."""
    acked_events = acks.select(*POSITION_KEYS, "event_id", lit(True).alias("acked"))
    topic_events = parse_messages(messages, {"event_id": "string"}).select(
        *POSITION_KEYS,
        field("event_id").alias("event_id"),
        is_document().alias("readable"),
    )
    match_status = (
        when(F.max("readable").isNull(), "message_missing")
        .when(F.max("acked").isNull(), "unacked")
        .when(~F.max("readable"), "unreadable")
        .when(F.max(col("acked") & col("readable")), "matched")
        .otherwise("wrong_event")
    )
    return (
        acked_events.unionByName(topic_events, allowMissingColumns=True)
        .groupBy(*POSITION_KEYS, "event_id")
        .agg(F.max("acked").alias("acked"), F.max("readable").alias("readable"))
        .groupBy(*POSITION_KEYS)
        .agg(match_status.alias("verdict"))
        .groupBy(*PARTITION_KEYS)
        .agg(
            count("*").alias("positions"), *count_by_value(col("verdict"), ACK_CLASSES)
        )
    )


def _with_match_ids(df: DataFrame) -> DataFrame:
    renamed = df.withColumnRenamed("event_id", "sent_id")
    return with_pushdown_barrier(renamed, event_id=match_id(col("sent_id"))).filter(
        col("event_id").isNotNull()
    )
