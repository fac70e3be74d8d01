"""Decode message bytes and raw lines into event fields, for both batch and streaming jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, replace, try_validate_utf8, when

from tarnflow.functions.numbers import parse_number
from tarnflow.functions.text import match_id
from tarnflow.functions.times import parse_instant, written_day
from tarnflow.functions.variants import as_string
from tarnflow.operators.documents import (
    NUMERIC_TEXT,
    with_pushdown_barrier,
    field,
    is_document,
    is_json,
    parse_documents,
)
from tarnflow.schemas import EVENT_FIELDS

DECODE_ERRORS = ("null_value", "bad_utf8", "bad_json", "not_object")
TEXT_FIELDS = ("event_id", "event_type", "user_id", "device", "location")

# Producers may send IDs as numbers and amounts as strings, so every field is read as a string first.
SENT_EVENT_FIELD_TYPES = dict.fromkeys(EVENT_FIELDS, "string") | {
    "amount": NUMERIC_TEXT
}


def message_text() -> Column:
    """Return `msg_value` as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("msg_value").cast("string"))


def parse_messages(
    messages: DataFrame, fields: Mapping[str, str] = SENT_EVENT_FIELD_TYPES
) -> DataFrame:
    """Parse `msg_value` into `document`. Fewer `fields` parse faster; an empty mapping still detects JSON objects."""
    return parse_documents(messages, message_text(), fields)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into `document`."""
    return parse_documents(lines, col("line_text"), SENT_EVENT_FIELD_TYPES)


def decode_error() -> Column:
    """Return a parsed message's first decode error, or null. Only messages that failed to parse are rechecked."""
    text = message_text()
    return (
        when(is_document(), None)
        .when(col("msg_value").isNull(), "null_value")
        .when(text.isNull(), "bad_utf8")
        .when(text.startswith("{") | ~is_json(text), "bad_json")
        .otherwise("not_object")
    )


def with_event_fields(parsed_df: DataFrame) -> DataFrame:
    """Add the event fields as sent, plus a `bad_amount` flag for non-numeric amounts."""
    text_columns = {name: field(name) for name in TEXT_FIELDS}
    events_df = parsed_df.withColumns(
        text_columns
        | {"event_time": field("timestamp"), "amount": parse_number(field("amount"))}
    )
    return events_df.withColumn(
        "bad_amount", field("amount").isNotNull() & col("amount").isNull()
    )


def with_event_timestamp(parsed_df: DataFrame) -> DataFrame:
    """Parse the event's timestamp into `event_timestamp`, which is null if the timestamp is invalid."""
    return with_pushdown_barrier(
        parsed_df, event_timestamp=parse_instant(field("timestamp"))
    )


def with_normalized_event_id(df: DataFrame, text: Column) -> DataFrame:
    """Add `event_id` from JSON text, normalized for matching across stores. Only non-blank strings are valid IDs."""
    raw_id_df = parse_documents(df, text, {"event_id": "variant"}).withColumn(
        "_sent_id", as_string(field("event_id"))
    )
    return with_pushdown_barrier(raw_id_df, event_id=match_id(col("_sent_id"))).drop(
        "document", "_sent_id"
    )


def filter_messages_with_id(messages: DataFrame) -> DataFrame:
    """Return the messages that have a valid event ID, adding it as `event_id`."""
    return with_normalized_event_id(messages, message_text()).filter(
        col("event_id").isNotNull()
    )


def filter_lines_with_id(lines: DataFrame) -> DataFrame:
    """Return the raw lines that have a valid event ID, adding it as `event_id`."""
    return with_normalized_event_id(lines, col("line_text")).filter(
        col("event_id").isNotNull()
    )


def route_messages(messages: DataFrame) -> DataFrame:
    """Assign each message either a `folder_day` partition or a rejection `reason`."""
    dated_df = with_pushdown_barrier(
        parse_messages(messages, {"timestamp": "string"}),
        folder_day=written_day(field("timestamp")),
    )
    reason = when(
        col("folder_day").isNull(), coalesce(decode_error(), lit("bad_timestamp"))
    )
    return dated_df.select(*messages.columns, "folder_day", reason.alias("reason"))


def message_line() -> Column:
    """Format a valid message as a single line, using the original payload to preserve unknown fields.

    Strict JSON allows unescaped line breaks only between tokens, so replacing them with spaces is safe.
    """
    line = col("msg_value").cast("string")
    for line_break in "\r\n":
        line = replace(line, lit(line_break), lit(" "))
    return line
