"""Streaming queries that run to completion on exported tables. Each returns the output it wrote to scratch storage."""

from dataclasses import replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    octet_length,
    posexplode,
    try_variant_get,
)

from tarnflow.functions.events import is_purchase
from tarnflow.functions.keys import (
    DAY_PARTITION_COLUMNS,
    day_partition_values,
    is_in_days,
)
from tarnflow.functions.times import written_day
from tarnflow.monitoring.delivery import audit_deliveries
from tarnflow.operators.decode import (
    parse_lines,
    parse_messages,
    route_messages,
    with_event_fields,
)
from tarnflow.operators.letters import parse_dead_letters
from tarnflow.plans.publish import publish_outbox
from tarnflow.retry import SEND_RETRY_POLICY
from tarnflow.schemas import POSITION_KEYS, TABLE_SCHEMAS
from tarnflow.scratch import materialize, create_scratch_folder
from tarnflow.sources.dead_letters import DEFAULT_DEAD_LETTER_TOPIC, DeadLetterTopic
from tarnflow.sources.kafka import SERVERS_SETTING, KafkaTopics
from tarnflow.sources.processed_zone import ProcessedZone
from tarnflow.sources.raw_zone import RawZone
from tarnflow.sources.tables import (
    read_for_parsing,
    read_table,
    stream_for_parsing,
    stream_parquet,
    stream_table,
    table_path,
)
from tarnflow.sources.topics import FolderTopics
from tarnflow.streaming.ack_timeouts import AckTimeoutMonitor
from tarnflow.streaming.aggregates import build_minute_metrics, build_user_state
from tarnflow.streaming.circuit_breaker import CircuitBreakers
from tarnflow.streaming.dedup import DeduplicatedEventSink
from tarnflow.streaming.drills import (
    TopicsInOutage,
    crash_before_commit,
    drain_until_failure,
    prepare_batched_source,
    create_unwritable_zone,
)
from tarnflow.streaming.end_to_end import build_cleaning_job, ingest_and_convert
from tarnflow.streaming.ingest import BatchNotStored, RawIngest, get_quarantine_table
from tarnflow.streaming.meters import TopicMetricsCollector, TopicTail
from tarnflow.streaming.publisher import OutboxPublisher
from tarnflow.streaming.upkeep import Lake


def ingest_topic_to_raw(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Stream the topics into the raw zone as JSON lines partitioned by day, and return its contents.

    Returns one row per stored line. An offset that is read twice is stored once, but an event that is sent twice is
    stored twice.
    """
    ingest = _create_ingest(spark)
    ingest.job(_open_exported_topics(spark, data_dir), batch_size).drain()
    lines = _read_stored_events(ingest.zone).withColumns(
        day_partition_values(col("folder_day"))
    )
    return lines.select(*DAY_PARTITION_COLUMNS, "event_id", "line_text")


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that the consumer cannot store, and return each with its position and reason.

    The reason is the first failed check: missing value, invalid UTF-8, invalid JSON, not an object, or no valid
    timestamp.
    """
    quarantine = get_quarantine_table(spark, create_scratch_folder(spark, "quarantine"))
    routed = route_messages(read_for_parsing(spark, data_dir, "topic_messages"))
    quarantine.write(routed.filter(col("reason").isNotNull()).distinct(), "export")
    value_bytes = octet_length("msg_value").cast("bigint")
    return quarantine.read().select(
        *POSITION_KEYS, "appended_at", "reason", value_bytes.alias("value_bytes")
    )


def ingest_restart_replay(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Simulate a crash between write and commit, then restart and count the output records by day.

    Quarantined messages are counted in the row with a null day.
    """
    ingest = _create_ingest(spark)
    job = ingest.job(*_prepare_replay_source(spark, data_dir, batches))
    crash_before_commit(job, after_batches=2)
    job.drain()
    job.drain()
    stored = _read_stored_events(ingest.zone).select("folder_day", "event_id")
    all_records = stored.unionByName(
        ingest.quarantine.read().select("reason"), allowMissingColumns=True
    )
    return all_records.groupBy("folder_day").agg(
        count("*").alias("messages"), count_distinct("event_id").alias("event_ids")
    )


def ingest_outage_dead_letter(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Simulate a raw zone outage followed by a restart, and count stored and dead-lettered events by day.

    The first batch is dead-lettered after three attempts. It is not committed, so the restart also stores it.
    """
    ingest = _create_ingest(spark)
    source, batch_size = _prepare_replay_source(spark, data_dir, batches)
    failing_ingest = replace(ingest, zone=create_unwritable_zone(spark))
    drain_until_failure(failing_ingest.job(source, batch_size), BatchNotStored)
    ingest.job(source, batch_size).drain()

    elements = parse_dead_letters(ingest.dead_letters.read()).select(
        explode("elements").alias("event")
    )
    dead_lettered = elements.select(
        written_day(try_variant_get("event", "$.timestamp", "string")), lit(False)
    )
    stored = ingest.zone.lines().select("folder_day", lit(True).alias("is_stored"))
    return (
        stored.union(dead_lettered)
        .groupBy("folder_day")
        .agg(
            count_if("is_stored").alias("stored"),
            count_if(~col("is_stored")).alias("dead_lettered"),
        )
        .withColumn("failed_tries", ingest.counters().select("failed_tries").scalar())
    )


def topic_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and conversion, and aggregate the processed zone by day and event type.

    An event must pass both stages: the consumer requires a valid timestamp, and the converter requires an id, a type
    and a parseable amount.
    """
    processed = ProcessedZone(spark, create_scratch_folder(spark, "processed"))
    ingest_and_convert(
        _open_exported_topics(spark, data_dir), _create_ingest(spark), processed
    )
    return (
        processed.events.read()
        .groupBy("folder_day", "event_type")
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            F.sum("amount").alias("amount_total"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )
    )


def scheduled_lake_upkeep(
    spark: SparkSession,
    data_dir: str,
    first_cycle_at: datetime = datetime(2026, 1, 1, 12, tzinfo=timezone.utc),
) -> DataFrame:
    """Run three cycles of ingestion, conversion, compaction and mirroring, and report daily lake totals after each.

    The first cycle receives the messages appended before `first_cycle_at`, the second the rest, and the third none.
    """
    topics = FolderTopics(spark, create_scratch_folder(spark, "topics"))
    lake = Lake(
        spark,
        create_scratch_folder(spark, "lake"),
        create_scratch_folder(spark, "bucket"),
    )
    messages = read_table(spark, data_dir, "topic_messages")
    in_first_cycle = col("appended_at") < first_cycle_at
    reports, snapshot = [], None
    for cycle_no, arrival_filter in enumerate(
        (in_first_cycle, ~in_first_cycle, None), 1
    ):
        if arrival_filter is not None:
            messages.filter(arrival_filter).write.mode("append").parquet(topics.root)
        is_changed = is_in_days(lake.run_cycle(topics).grown_days)
        snapshot = lake.measure(snapshot)
        reports.append(
            snapshot.totals.select(
                lit(cycle_no).alias("cycle_no"), "*", is_changed.alias("changed")
            )
        )
    return reduce(DataFrame.union, reports)


def stream_publish_outbox(
    spark: SparkSession,
    data_dir: str,
    outage_start: datetime = datetime(2026, 1, 1, 14, tzinfo=timezone.utc),
    outage_end: datetime = datetime(2026, 1, 1, 19, tzinfo=timezone.utc),
    pause_s: float = 0.05,
) -> DataFrame:
    """Publish outbox events queued before, during and after a broker outage, restarting between phases.

    Returns one row per queued event, sent or dead-lettered. The retry delay is short because the outage is simulated.
    """
    outbox = create_scratch_folder(spark, "outbox")
    folder = create_scratch_folder(spark, "publisher")
    topics, unavailable_topics = (
        cls(spark, f"{folder}/topics") for cls in (FolderTopics, TopicsInOutage)
    )
    queued_at = col("queued_at")
    in_outage = (queued_at >= outage_start) & (queued_at < outage_end)
    for phase_filter, broker in (
        (queued_at < outage_start, topics),
        (in_outage, unavailable_topics),
        (queued_at >= outage_end, topics),
    ):
        read_table(spark, data_dir, "outbox_events").filter(phase_filter).write.mode(
            "append"
        ).parquet(outbox)
        retry_policy = replace(SEND_RETRY_POLICY, pause_s=pause_s)
        publisher = OutboxPublisher(
            spark,
            broker,
            DeadLetterTopic(broker),
            f"{folder}/state",
            retries=retry_policy,
        )
        publisher.job(outbox).drain()
    return _read_published_events(topics, publisher.refused.read())


def publish_ingest_audit(
    spark: SparkSession,
    data_dir: str,
    first_ingest_at: datetime = datetime(2026, 1, 2, tzinfo=timezone.utc),
) -> DataFrame:
    """Audit the publisher's delivery log against the consumer's commits, while it lags and after it catches up.

    Only events queued before `first_ingest_at` are ingested before the first audit.
    """
    outbox = create_scratch_folder(spark, "outbox")
    topics = FolderTopics(spark, create_scratch_folder(spark, "topics"))
    publisher = OutboxPublisher(
        spark,
        topics,
        DeadLetterTopic(topics),
        create_scratch_folder(spark, "publisher"),
    )
    ingest = _create_ingest(spark)

    def publish(condition: Column) -> None:
        read_table(spark, data_dir, "outbox_events").filter(condition).write.mode(
            "append"
        ).parquet(outbox)
        publisher.job(outbox).drain()

    def audit(audit_no: int) -> DataFrame:
        ingest_outputs = (
            ingest.commits.read(),
            ingest.zone.lines(),
            ingest.quarantine.read(),
        )
        totals = audit_deliveries(
            topics.read(), publisher.deliveries.read(), *ingest_outputs
        )
        return materialize(totals.select(lit(audit_no).alias("audit_no"), "*"))

    publish(col("queued_at") < first_ingest_at)
    ingest.job(topics).drain()
    publish(col("queued_at") >= first_ingest_at)
    lagging_audit = audit(1)
    ingest.job(topics).drain()
    return lagging_audit.union(audit(2))


def live_broker_io(
    spark: SparkSession, data_dir: str, topic: str = "events-round-trip"
) -> DataFrame:
    """Publish the outbox to one topic, ingest that topic, and reconcile the sent and received counts.

    Uses the Kafka cluster configured in `spark.tarnflow.kafkaServers`, or a folder-backed broker if that is unset.
    The `broker` column reports which was used.
    """
    servers = spark.conf.get(SERVERS_SETTING, None)
    if servers:
        broker = KafkaTopics(spark, servers, [topic], start="latest")
    else:
        broker = FolderTopics(spark, create_scratch_folder(spark, "topics"))
    ingest = _create_ingest(spark)
    ingest.job(broker).drain()
    sent_count = publish_outbox(
        read_table(spark, data_dir, "outbox_events"), broker, topic
    )
    ingest.job(broker).drain()
    return ingest.counters().select(
        lit("kafka" if servers else "folder").alias("broker"),
        lit(sent_count).cast("bigint").alias("sent"),
        col("events").alias("stored"),
        col("rejected").alias("quarantined"),
        (sent_count - col("events") - col("rejected")).alias("missing"),
    )


def stream_raw_to_lake(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Clean raw lines in a stream that crashes and restarts once, and aggregate the processed zone by day.

    The output matches a single batch conversion. `null_times` counts rows with an invalid timestamp.
    """
    landing, batch_size = prepare_batched_source(
        spark, data_dir, "raw_lines", batches, "object_key", "line_no"
    )
    processed = ProcessedZone(spark, create_scratch_folder(spark, "processed"))
    job = build_cleaning_job(
        stream_parquet(spark, landing, TABLE_SCHEMAS["raw_lines"], batch_size),
        processed,
    )
    crash_before_commit(job)
    job.drain()
    return (
        processed.events.read()
        .groupBy("folder_day")
        .agg(
            count("*").alias("events"),
            count_if(col("event_timestamp").isNull()).alias("null_times"),
            count_if(is_purchase()).alias("purchases"),
            F.sum("amount").alias("amount_total"),
        )
    )


def stream_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts and rates by type in 60-second event-time windows.

    All rows are counted, including duplicates and arbitrarily late data. Types are trimmed, and a missing type is null.
    """
    table = build_minute_metrics(
        stream_for_parsing(spark, data_dir, "topic_messages"),
        create_scratch_folder(spark, "minutes"),
    )
    table.job.drain()
    return table.read()


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each user, upserted from the event stream.

    Rows without a user or a timestamp are ignored. The last type and device come from the latest event by event time,
    not arrival order.
    """
    table = build_user_state(
        stream_table(spark, data_dir, "lake_events"),
        create_scratch_folder(spark, "users"),
    )
    table.job.drain()
    return table.read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by event id and return the message retained for each id.

    Ids are trimmed and compared across topics. Messages without a non-blank string id are dropped.
    """
    sink = DeduplicatedEventSink(
        stream_for_parsing(spark, data_dir, "topic_messages"),
        create_scratch_folder(spark, "unique"),
    )
    sink.job.drain()
    return sink.table.read().select("event_id", *POSITION_KEYS, "appended_at")


def stream_tail(
    spark: SparkSession,
    data_dir: str,
    joined_at: datetime = datetime(2026, 1, 3, tzinfo=timezone.utc),
) -> DataFrame:
    """Return per-partition totals for a consumer that starts from the latest offsets at `joined_at`.

    Any valid JSON value counts as `received`, even if it is not an event. Everything else counts as an error.
    """
    folder = create_scratch_folder(spark, "tail")
    topics = FolderTopics(spark, f"{folder}/topics")
    messages = read_table(spark, data_dir, "topic_messages")
    messages.filter(col("appended_at") < joined_at).write.parquet(topics.root)
    tail = TopicTail(topics, f"{folder}/reader")
    job = tail.join()
    messages.filter(col("appended_at") >= joined_at).write.mode("append").parquet(
        topics.root
    )
    job.drain()
    return tail.totals()


def stream_ingest_counters(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Return a streaming consumer's counters, throughput and lag for each topic.

    Lag is the topic's unread row count. Throughput is based on the time spent decoding batches containing the topic.
    """
    source, batch_size = _prepare_replay_source(spark, data_dir, batches)
    collector = TopicMetricsCollector(
        source, create_scratch_folder(spark, "meter"), batch_size
    )
    collector.job.drain()
    return collector.totals()


def stream_ack_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sends that were not acknowledged within 30 seconds.

    An acknowledgement must match on topic and exact id, and may confirm multiple sends.
    """
    sends, acks = (
        stream_table(spark, data_dir, name)
        for name in ("outbox_events", "delivery_acks")
    )
    monitor = AckTimeoutMonitor(sends, acks, create_scratch_folder(spark, "ack-watch"))
    monitor.job.drain()
    return monitor.unconfirmed().drop("deadline")


def stream_circuit_breaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each circuit breaker opening (three consecutive failures of a process) and the time of the next success.

    An opening is identified by the log id of the third failure. `failures` is the length of the whole failure streak.
    """
    breakers = CircuitBreakers(
        stream_table(spark, data_dir, "service_logs"),
        create_scratch_folder(spark, "breakers"),
    )
    breakers.job.drain()
    return breakers.openings()


def _create_ingest(spark: SparkSession) -> RawIngest:
    folder = create_scratch_folder(spark, "ingest")
    return RawIngest(RawZone(spark, f"{folder}/raw"), f"{folder}/state")


def _open_exported_topics(spark: SparkSession, data_dir: str) -> FolderTopics:
    return FolderTopics(spark, table_path(data_dir, "topic_messages"))


def _prepare_replay_source(
    spark: SparkSession, data_dir: str, batches: int
) -> tuple[FolderTopics, int]:
    """Return a source of the exported messages and the batch size that splits it into `batches` micro-batches."""
    folder, batch_size = prepare_batched_source(
        spark, data_dir, "topic_messages", batches, "appended_at", *POSITION_KEYS
    )
    return FolderTopics(spark, folder), batch_size


def _read_stored_events(zone: RawZone) -> DataFrame:
    return with_event_fields(parse_lines(zone.lines()))


def _read_published_events(topics: FolderTopics, failed_sends: DataFrame) -> DataFrame:
    """Read sent and dead-lettered events from the topics. A dead letter is published with its id as `sequence_no`."""
    messages = topics.read().withColumn("letter_id", col("sequence_no"))
    is_dead_letter = col("topic") == DEFAULT_DEAD_LETTER_TOPIC
    sent = with_event_fields(parse_messages(messages.filter(~is_dead_letter))).select(
        col("sequence_no").alias("outbox_id"),
        lit("sent").alias("status"),
        *POSITION_KEYS,
        "event_id",
        "user_id",
        "event_time",
    )
    dead_letters = parse_dead_letters(
        messages.filter(is_dead_letter).withColumn(
            "letter_body", col("msg_value").cast("string")
        )
    )
    elements = dead_letters.select(
        "letter_id", "document", posexplode("elements").alias("element_no", "event")
    )
    fields = [
        try_variant_get("event", f"$.{name}", "string")
        for name in ("event_id", "user_id", "timestamp")
    ]
    dead_lettered = elements.join(failed_sends, ["letter_id", "element_no"]).select(
        "outbox_id",
        lit("dead_lettered"),
        "document.producer_topic",
        lit(None),
        lit(None),
        *fields,
    )
    return sent.union(dead_lettered)
