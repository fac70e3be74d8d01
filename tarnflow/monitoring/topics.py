"""Topic data quality checks: offset gaps, partition skew, per-user ordering and duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    from_json,
    getbit,
    inline,
    lit,
    max_by,
    min_by,
    octet_length,
    sha2,
    shiftleft,
    struct,
    unhex,
    when,
    zeroifnull,
)

from tarnflow.functions.numbers import total, sum_if
from tarnflow.functions.offsets import (
    offset_bitmask,
    run_ends,
    set_bit_positions,
    word_start,
)
from tarnflow.functions.text import lower_hex
from tarnflow.functions.variants import as_string
from tarnflow.operators.decode import (
    message_text,
    parse_messages,
    with_event_timestamp,
    with_normalized_event_id,
)
from tarnflow.operators.documents import field
from tarnflow.operators.joins import lookup_join
from tarnflow.operators.ordered import with_running_aggregates, id_block
from tarnflow.schemas import PARTITION_KEYS, POSITION_KEYS
from tarnflow.scratch import materialize

HOT_SHARE = 0.01


def find_offset_gaps(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets in each partition, and count how many offsets in each were acknowledged.

    Candidate offsets are grouped by their preceding message, so each group holds the acknowledged offsets of one gap
    and the message that ends it. Only the two messages bounding each gap are then looked up for their timestamps.
    """
    offset = col("msg_offset")
    is_message = col("is_message")
    candidates = _gap_boundary_offsets(messages, acks)
    with_previous = with_running_aggregates(
        candidates,
        PARTITION_KEYS,
        [offset],
        id_block(offset),
        before=(F.max, when(is_message, offset)),
    )
    gaps = (
        with_previous.filter(~(is_message & col("follows_message")))
        .groupBy(*PARTITION_KEYS, "before")
        .agg(
            F.max(when(is_message, offset)).alias("after"),
            count_if(~is_message).alias("acked"),
        )
        .filter(col("after") > col("before") + 1)
    )
    boundaries = lookup_join(
        messages,
        gaps.withColumn("msg_offset", explode(array("before", "after"))),
        POSITION_KEYS,
    )
    return boundaries.groupBy(
        *PARTITION_KEYS,
        (col("before") + 1).alias("gap_start"),
        (col("after") - 1).alias("gap_end"),
        (col("after") - col("before") - 1).alias("missing"),
        "acked",
    ).agg(
        min_by("appended_at", offset).alias("before_at"),
        max_by("appended_at", offset).alias("after_at"),
    )


def _gap_boundary_offsets(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Return both ends of each contiguous offset range in a bitmap word, plus acknowledged offsets with no message."""
    present = col("present")
    bit_index = col("place")
    bitmaps = (
        messages.select(
            *PARTITION_KEYS,
            word_start(),
            offset_bitmask().alias("present"),
            lit(0).alias("acked"),
        )
        .union(acks.select(*PARTITION_KEYS, word_start(), lit(0), offset_bitmask()))
        .groupBy(*PARTITION_KEYS, "word_start")
        .agg(bit_or("present").alias("present"), bit_or("acked").alias("acked"))
    )
    candidate_mask = run_ends(present).bitwiseOR(
        col("acked").bitwiseAND(bitwise_not(present))
    )
    return bitmaps.withColumn(
        "place", explode(set_bit_positions(candidate_mask))
    ).select(
        *PARTITION_KEYS,
        (col("word_start") + bit_index).alias("msg_offset"),
        (getbit(present, bit_index) == 1).alias("is_message"),
        (getbit(shiftleft(present, 1), bit_index) == 1).alias("follows_message"),
    )


def compute_partition_skew(messages: DataFrame) -> DataFrame:
    """Measure each topic's partition skew from keying by user, and find the most frequent key in each partition."""
    key_stats = (
        messages.select(
            *POSITION_KEYS, "msg_key", octet_length("msg_value").alias("value_bytes")
        )
        .distinct()
        .groupBy(*PARTITION_KEYS, "msg_key")
        .agg(count("*").alias("messages"), total("value_bytes").alias("value_bytes"))
    )
    ranked_key = when(
        col("msg_key").isNotNull(), struct(-col("messages"), "msg_key", "messages")
    )
    partition_stats = key_stats.groupBy(*PARTITION_KEYS).agg(
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        count("msg_key").alias("distinct_keys"),
        F.min(ranked_key).alias("top"),
    )
    topic_window = Window.partitionBy("topic")
    return partition_stats.withColumns(
        {
            "share": col("messages") / F.sum("messages").over(topic_window),
            "load_ratio": col("messages") / avg("messages").over(topic_window),
            "top_key_hex": lower_hex("top.msg_key"),
            "top_key_messages": zeroifnull("top.messages"),
        }
    ).drop("top")


def audit_key_order(messages: DataFrame) -> DataFrame:
    """Count the partitions used, user id mismatches and out-of-order events for each message key."""
    parsed = parse_messages(
        messages.dropna(subset=["msg_key"]),
        {"user_id": "string", "timestamp": "string"},
    )
    # A user id must be a JSON string. Only the few messages that do not match their key are reparsed to check the type.
    has_string_user_id = as_string(
        from_json(message_text(), "user_id variant")["user_id"]
    ).isNotNull()
    user_mismatch = when(
        field("user_id").cast("binary") != col("msg_key"), has_string_user_id
    )
    event_ts = col("event_timestamp")
    offset = col("msg_offset")
    keyed = materialize(
        with_event_timestamp(parsed)
        .select(
            *POSITION_KEYS,
            lower_hex("msg_key").alias("key_hex"),
            user_mismatch.alias("other_user"),
            event_ts,
        )
        .distinct()
    )
    ordered = with_running_aggregates(
        keyed,
        [*PARTITION_KEYS, "key_hex"],
        [offset],
        id_block(offset),
        latest=(F.max, event_ts),
    )
    return ordered.groupBy("topic", "key_hex").agg(
        count("*").alias("messages"),
        count_distinct("partition_id").alias("partitions_used"),
        count_if("other_user").alias("wrong_user"),
        count_if(event_ts < col("latest")).alias("out_of_order"),
    )


def count_duplicates_by_cause(messages: DataFrame) -> DataFrame:
    """Count each topic's rereads, messages without an id, distinct events, altered copies and republished copies.

    Payloads are compared by SHA-256, so only a 32-byte digest is shuffled for each.
    """
    digest = unhex(sha2("msg_value", 256)).alias("digest")
    events = (
        with_normalized_event_id(messages, message_text())
        .groupBy(*POSITION_KEYS, "event_id", digest)
        .agg(count("*").alias("rows"))
        .groupBy("topic", "event_id", "digest")
        .agg(F.sum("rows").alias("rows"), count("*").alias("messages"))
        .groupBy("topic", "event_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("messages").alias("messages"),
            count("*").alias("versions"),
        )
    )
    has_id = col("event_id").isNotNull()
    return events.groupBy("topic").agg(
        F.sum("rows").alias("rows_read"),
        F.sum(col("rows") - col("messages")).alias("reread"),
        sum_if(~has_id, col("messages")).alias("without_id"),
        count_if(has_id).alias("events"),
        sum_if(has_id, col("versions") - 1).alias("altered"),
        sum_if(has_id, col("messages") - col("versions")).alias("republished"),
    )


def estimate_hot_keys(messages: DataFrame, min_share: float = HOT_SHARE) -> DataFrame:
    """Estimate which keys have at least `min_share` of a topic's keyed rows, using a fixed-size frequent-items sketch.

    With 40/min_share counters, the estimation error is below a tenth of `min_share`. A cutoff at 75% of `min_share`
    therefore reports every hot key, and none with less than half that share.
    """
    top_k = lit(round(2 / min_share))
    max_items_tracked = lit(round(40 / min_share))
    topic_stats = (
        messages.filter(col("msg_key").isNotNull())
        .groupBy("topic")
        .agg(
            call_function(
                "approx_top_k", lower_hex("msg_key"), top_k, max_items_tracked
            ).alias("frequent"),
            count("*").alias("keyed_rows"),
        )
    )
    key_estimates = topic_stats.select(
        "topic", inline("frequent").alias("key_hex", "estimated_rows"), "keyed_rows"
    )
    return key_estimates.filter(
        col("estimated_rows") >= 0.75 * min_share * col("keyed_rows")
    )
