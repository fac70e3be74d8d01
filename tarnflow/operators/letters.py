"""Serialize and parse dead-letter records.

Consumer dead letters list their events under `events`; producer dead letters use `failed_events`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    current_timestamp,
    explode,
    flatten,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    substr,
    try_variant_get,
    when,
    xxhash64,
)

from tarnflow.functions.events import json_object
from tarnflow.functions.text import match_id
from tarnflow.functions.variants import as_list, as_string
from tarnflow.operators.documents import (
    with_pushdown_barrier,
    field,
    materialize_nested,
    parse_documents,
)

CONSUMER_EVENTS_FIELD = "events"
PRODUCER_EVENTS_FIELD = "failed_events"

_EVENT_LIST_FIELDS = {
    CONSUMER_EVENTS_FIELD: "variant",
    PRODUCER_EVENTS_FIELD: "variant",
}
_STRING_FIELDS = (
    "batch_id",
    "error",
    "original_topic",
    "producer_topic",
    "consumer_group",
)
_BODY_FIELDS = (
    _EVENT_LIST_FIELDS
    | dict.fromkeys(_STRING_FIELDS, "string")
    | {"timestamp": "variant"}
)


def build_dead_letters(
    events: DataFrame,
    chunk_keys: Sequence[str],
    events_field: str,
    key: Column,
    **header: Column,
) -> DataFrame:
    """Aggregate (`sequence_no`, `event_json`) rows into one dead letter per `chunk_keys` group.

    The grouping must bound the size of each record. Events are embedded verbatim in sequence order, alongside the
    `header` fields and the write time in epoch seconds. `sequence_nos` identifies the included events.
    """
    sorted_events = sort_array(collect_list(struct("sequence_no", "event_json")))
    header_json = json_object(**header, timestamp=current_timestamp().cast("double"))
    body = concat(
        lit(f'{{"{events_field}":['),
        array_join("listed.event_json", ","),
        lit("],"),
        substr(header_json, lit(2)),
    )
    return (
        events.groupBy(*chunk_keys)
        .agg(sorted_events.alias("listed"))
        .select(
            shiftrightunsigned(xxhash64(key, *chunk_keys), 1).alias("letter_id"),
            key.alias("letter_key"),
            body.alias("letter_body"),
            current_timestamp().alias("appended_at"),
            col("listed.sequence_no").alias("sequence_nos"),
        )
    )


def parse_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Parse each body into its originating `side`, its events as `elements`, and the other fields as `document`."""
    event_lists = {name: as_list(field(name)) for name in _EVENT_LIST_FIELDS}
    side = (
        when(col(CONSUMER_EVENTS_FIELD).isNotNull(), "consumer")
        .when(col(PRODUCER_EVENTS_FIELD).isNotNull(), "producer")
        .otherwise("unreadable")
    )
    parsed_df = parse_documents(
        dead_letters, col("letter_body"), _BODY_FIELDS
    ).withColumns(event_lists)
    header = col("document").dropFields(*event_lists)
    classified_df = parsed_df.withColumns(
        {"side": side, "elements": coalesce(*event_lists), "document": header}
    )
    return materialize_nested(classified_df.drop(*event_lists))


def with_element_id(elements: DataFrame) -> DataFrame:
    """Add the `event_id` of each `element`, or null unless the element is an object with a non-blank string ID."""
    raw_id_df = elements.withColumn(
        "_sent_id", as_string(try_variant_get("element", "$.event_id", "variant"))
    )
    return with_pushdown_barrier(raw_id_df, event_id=match_id(col("_sent_id"))).drop(
        "_sent_id"
    )


def extract_dead_letter_event_ids(dead_letters: DataFrame) -> DataFrame:
    """Return a (`letter_id`, `event_id`) row for each event with a valid ID in either event list."""
    event_lists = array_compact(
        array(
            as_list(field(CONSUMER_EVENTS_FIELD)), as_list(field(PRODUCER_EVENTS_FIELD))
        )
    )
    parsed_df = parse_documents(dead_letters, col("letter_body"), _EVENT_LIST_FIELDS)
    elements = parsed_df.select(
        "letter_id", explode(flatten(event_lists)).alias("element")
    )
    return materialize_nested(
        with_element_id(elements).filter(col("event_id").isNotNull()).drop("element")
    )
