"""The event format and the declared schemas of the platform's tables."""

# Field names and allowed values of the documented event format.
EVENT_FIELDS = (
    "event_id",
    "event_type",
    "user_id",
    "timestamp",
    "device",
    "location",
    "amount",
)
EXPECTED_EVENT_MIX = {"click": 0.5, "login": 0.2, "logout": 0.1, "purchase": 0.2}
DEVICES = ("mobile", "desktop", "tablet")
LOCATIONS = (
    "USA",
    "Canada",
    "UK",
    "Germany",
    "France",
    "India",
    "China",
    "Brazil",
    "Australia",
)
AMOUNT_RANGE = (10.0, 500.0)

WIRE_EVENT_SCHEMA = (
    "event_id string, event_type string, user_id string, timestamp string, "
    "device string, location string, amount double"
)
CLEAN_EVENT_SCHEMA = (
    "event_id string, event_type string, user_id string, event_timestamp timestamp, "
    "device string, location string, amount double"
)
CLEAN_COLUMNS = (
    "event_id",
    "event_type",
    "user_id",
    "event_timestamp",
    "device",
    "location",
    "amount",
)

# Messages that producers and consumers log when a batch attempt succeeds or fails.
SUCCESS_MESSAGES = ("save_ok", "send_ok")
FAILURE_MESSAGES = ("save_failed", "send_failed")

# The consumer group that writes to the raw zone.
RAW_WRITER_GROUP = "raw-writer"

PARTITION_KEYS = ("topic", "partition_id")
POSITION_KEYS = (*PARTITION_KEYS, "msg_offset")
GROUP_PARTITION_KEYS = ("group_id", *PARTITION_KEYS)

TABLE_SCHEMAS = {
    "outbox_events": (
        "outbox_id bigint, topic string, queued_at timestamp, event_id string, event_type string, "
        "user_id string, event_time string, device string, location string, amount double"
    ),
    "topic_messages": (
        "topic string, partition_id bigint, msg_offset bigint, appended_at timestamp, "
        "msg_key binary, msg_value binary"
    ),
    "delivery_acks": (
        "topic string, partition_id bigint, msg_offset bigint, event_id string, acked_at timestamp"
    ),
    "offset_commits": (
        "commit_id bigint, group_id string, topic string, partition_id bigint, next_offset bigint, "
        "committed_at timestamp"
    ),
    "raw_lines": "object_key string, line_no bigint, line_text string",
    "raw_objects": (
        "object_key string, store_name string, size_bytes bigint, checksum string, modified_at timestamp"
    ),
    "processed_objects": "object_key string, size_bytes bigint, modified_at timestamp",
    "lake_events": f"{CLEAN_EVENT_SCHEMA}, folder_day date",
    "dead_letters": "letter_id bigint, letter_key string, letter_body string, appended_at timestamp",
    "service_logs": (
        "log_id bigint, process_name string, logged_at timestamp, log_level string, message string, "
        "extra struct<batch_id: string, attempt: int, event_count: bigint, events_total: bigint, "
        "topic: string, partitions: array<int>, error: string>"
    ),
    "load_runs": (
        "run_id bigint, started_at timestamp, duration_s int, target_eps int, num_producers int, "
        "num_consumers int"
    ),
    "load_samples": (
        "sample_id bigint, run_id bigint, worker_role string, worker_id bigint, event_no bigint, "
        "sampled_at timestamp, latency_ms double, error_text string"
    ),
}
