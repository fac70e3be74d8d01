"""Profile the message payloads sent by producers.

Messages are deduplicated by topic, partition and offset. Deduplication runs after parsing, so that only a few narrow
columns are shuffled instead of the payloads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    inline,
    lit,
    map_keys,
    map_values,
    transform,
    when,
)

from tarnflow.functions.numbers import sum_if
from tarnflow.functions.times import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    seconds_between,
    utc_day,
    written_day,
)
from tarnflow.functions.variants import json_type, type_tag
from tarnflow.operators.decode import (
    DECODE_ERRORS,
    decode_error,
    message_text,
    parse_messages,
    with_event_fields,
    with_event_timestamp,
)
from tarnflow.operators.documents import (
    field,
    is_document,
    materialize_nested,
    parse_documents,
)
from tarnflow.operators.offsets import count_distinct_offsets
from tarnflow.schemas import EVENT_FIELDS, POSITION_KEYS


def decode_events(messages: DataFrame) -> DataFrame:
    """Return the position and untrimmed event fields of every message that is a JSON object."""
    events = with_event_fields(parse_messages(messages).filter(is_document()))
    fields = (
        "event_id",
        "event_type",
        "user_id",
        "event_time",
        "device",
        "location",
        "amount",
        "bad_amount",
    )
    return events.select(*POSITION_KEYS, *fields).distinct()


def count_daily_rejects(messages: DataFrame) -> DataFrame:
    """Count decode failures per topic and day, broken down by error type."""
    group_columns = [
        utc_day("appended_at").alias("append_day"),
        decode_error().alias("error"),
    ]
    error = col("error")
    message_count = col("messages")
    return (
        count_distinct_offsets(parse_messages(messages, {}), group_columns)
        .groupBy("topic", "append_day")
        .agg(
            F.sum(message_count).alias("messages"),
            *[
                sum_if(error == name, message_count).alias(name)
                for name in DECODE_ERRORS
            ],
            sum_if(error.isNull(), message_count).alias("decoded"),
            (sum_if(error.isNotNull(), message_count) / F.sum(message_count)).alias(
                "reject_rate"
            ),
        )
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile every top-level field name and JSON type, including fields that the converter would drop.

    Messages are first aggregated by shape (field names and types), so only the few distinct shapes are exploded.
    """
    objects = parse_messages(messages, {}).filter(is_document()).drop("document")
    wrapped = parse_documents(
        objects, concat(lit('{"sent":'), message_text(), lit("}")), {"sent": "variant"}
    )
    members = wrapped.withColumn("members", field("sent").cast("map<string, variant>"))
    shape_columns = [
        map_keys("members").alias("names"),
        transform(map_values("members"), type_tag).alias("tags"),
    ]
    shapes = count_distinct_offsets(
        members,
        shape_columns,
        F.min("appended_at").alias("first"),
        F.max("appended_at").alias("last"),
    )
    return materialize_nested(
        shapes.select(
            "messages",
            "first",
            "last",
            inline(arrays_zip("names", "tags")).alias("field_name", "tag"),
        )
        .groupBy("field_name", json_type(col("tag")).alias("json_type"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
            col("field_name").isin(*EVENT_FIELDS).alias("documented"),
        )
    )


def profile_arrival_delays(messages: DataFrame) -> DataFrame:
    """Summarize arrival delays per day and delay bucket, and count the events that belong to an earlier day."""
    parsed = parse_messages(messages, {"timestamp": "string"})
    arrivals = with_event_timestamp(parsed).filter(col("event_timestamp").isNotNull())
    delay = seconds_between("event_timestamp", "appended_at")
    bucket = (
        when(delay < 0, "early")
        .when(delay < MINUTE_S, "under_1m")
        .when(delay < HOUR_S, "under_1h")
        .when(delay < DAY_S, "under_1d")
        .otherwise("days_late")
    )
    day = utc_day("appended_at")
    group_columns = [
        day.alias("append_day"),
        bucket.alias("band"),
        (written_day(field("timestamp")) < day).alias("is_past"),
    ]
    return (
        count_distinct_offsets(arrivals, group_columns, F.max(delay).alias("delay_s"))
        .groupBy("append_day", "band")
        .agg(
            F.sum("messages").alias("messages"),
            F.max("delay_s").alias("max_delay_s"),
            sum_if(col("is_past"), col("messages")).alias("past_day"),
        )
    )
