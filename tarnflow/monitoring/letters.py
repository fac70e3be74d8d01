"""Triage of the dead-letter topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, nullif, sha2, when

from tarnflow.functions.variants import as_number, is_object
from tarnflow.operators.components import group_by_shared_events
from tarnflow.operators.documents import field
from tarnflow.operators.joins import lookup_join
from tarnflow.operators.letters import extract_dead_letter_event_ids, parse_dead_letters


def build_dead_letter_triage(dead_letters: DataFrame) -> DataFrame:
    """Normalize consumer and producer dead letters into one table, linking duplicates to the first by body SHA-256."""
    parsed = parse_dead_letters(
        dead_letters.withColumn("digest", sha2("letter_body", 256))
    )
    duplicates = (
        parsed.groupBy("digest")
        .agg(F.min("letter_id").alias("original"), count("digest").alias("copies"))
        .filter(col("copies") > 1)
    )
    object_count = array_size(F.filter("elements", is_object))
    detail_columns = {
        "source_topic": when(
            col("side") == "consumer", field("original_topic")
        ).otherwise(field("producer_topic")),
        "batch_id": field("batch_id"),
        "consumer_group": field("consumer_group"),
        "error": field("error"),
        "failed_epoch_s": as_number(field("timestamp")),
        "events": object_count.cast("bigint"),
        "other_elements": (array_size("elements") - object_count).cast("bigint"),
    }
    is_readable = col("side") != "unreadable"
    normalized = parsed.select(
        "digest",
        "letter_id",
        "side",
        *[
            when(is_readable, value).alias(name)
            for name, value in detail_columns.items()
        ]
    )
    return lookup_join(normalized, duplicates, ["digest"], "left").select(
        "letter_id",
        "side",
        *detail_columns,
        nullif("original", "letter_id").alias("repeat_of")
    )


def group_dead_letter_incidents(dead_letters: DataFrame) -> DataFrame:
    """Group dead letters that share event ids into incidents, and count the distinct events affected."""
    components = group_by_shared_events(
        extract_dead_letter_event_ids(dead_letters).withColumnRenamed(
            "letter_id", "holder"
        )
    )
    append_times = dead_letters.select(col("letter_id").alias("holder"), "appended_at")
    return (
        components.join(append_times, "holder")
        .groupBy(col("component").alias("incident_id"))
        .agg(
            count("*").alias("letters"),
            F.sum("own_ids").alias("events"),
            F.max("most_holders").alias("max_failures"),
            F.min("appended_at").alias("first_at"),
            F.max("appended_at").alias("last_at"),
        )
    )
