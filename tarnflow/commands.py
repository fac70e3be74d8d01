"""Job entry points for schedulers. Each takes paths and returns a summary; its parameters define the CLI arguments."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tarnflow.catalog import discover_queries
from tarnflow.functions.numbers import total
from tarnflow.monitoring.delivery import audit_deliveries
from tarnflow.plans.bucket_lake import BucketLake
from tarnflow.plans.compact import compact_zone
from tarnflow.plans.convert import Days, convert_folders, adopt_existing_zone
from tarnflow.plans.dedup import write_deduplicated_events
from tarnflow.plans.expire import RETENTION, RawExpiry
from tarnflow.plans.merge import merge_days, merge_raw_events
from tarnflow.plans.mirror import mirror_days, mirror_folder
from tarnflow.plans.publish import (
    SEND_BATCH_SIZE,
    backfill_topic,
    publish_in_batches,
    publish_outbox,
    make_batch_sender,
)
from tarnflow.plans.replay import replay_quarantine_table, replay_missing_events
from tarnflow.plans.resume import ConsumerGroup
from tarnflow.plans.save import event_quarantine_table, save_batches
from tarnflow.retry import SAVE_RETRY_POLICY, SEND_RETRY_POLICY, RetryPolicy
from tarnflow.schemas import CLEAN_EVENT_SCHEMA, RAW_WRITER_GROUP, TABLE_SCHEMAS
from tarnflow.sources.day_table import DayTable
from tarnflow.sources.dead_letters import (
    DEFAULT_DEAD_LETTER_TOPIC,
    DeadLetterTopic,
    dead_letter_table,
)
from tarnflow.sources.filesystem import no_rows
from tarnflow.sources.kafka import open_topics
from tarnflow.sources.processed_zone import ProcessedZone
from tarnflow.sources.raw_zone import RawZone
from tarnflow.sources.tables import stream_parquet
from tarnflow.sources.topics import DEFAULT_TOPIC
from tarnflow.streaming.ack_timeouts import AckTimeoutMonitor
from tarnflow.streaming.aggregates import build_minute_metrics, build_user_state
from tarnflow.streaming.circuit_breaker import CircuitBreakers
from tarnflow.streaming.dedup import DeduplicatedEventSink
from tarnflow.streaming.ingest import RawIngest
from tarnflow.streaming.job import StreamJob
from tarnflow.streaming.publisher import OutboxPublisher
from tarnflow.streaming.service import serve
from tarnflow.streaming.upkeep import Lake

Summary = dict[str, object]


def publish(
    spark: SparkSession,
    outbox: str,
    broker: str,
    dead_letters: str | None = None,
    dead_letter_topic: str | None = None,
    batch_size: int = SEND_BATCH_SIZE,
) -> Summary:
    """Publish a Parquet outbox once. With a dead-letter path or topic, failed batches are retried, then sent there."""
    events = _read_outbox(spark, outbox)
    target = open_topics(spark, broker)
    if not dead_letters and not dead_letter_topic:
        return {"events_sent": publish_outbox(events, target)}
    dead_letter_sink = (
        dead_letter_table(spark, dead_letters)
        if dead_letters
        else DeadLetterTopic(target, dead_letter_topic)
    )
    return publish_in_batches(
        events, make_batch_sender(target), dead_letter_sink, batch_size
    ).counters()


def produce(
    spark: SparkSession,
    outbox: str,
    broker: str,
    state: str,
    every: str | None = None,
    dead_letter_topic: str = DEFAULT_DEAD_LETTER_TOPIC,
    batch_size: int = SEND_BATCH_SIZE,
    tries: int = SEND_RETRY_POLICY.tries,
    pause_s: float = SEND_RETRY_POLICY.pause_s,
) -> Summary:
    """Incrementally publish a Parquet outbox and log each delivery. With a trigger interval, run until stopped."""
    target = open_topics(spark, broker)
    retry_policy = RetryPolicy(tries, pause_s, SEND_RETRY_POLICY.growth)
    publisher = OutboxPublisher(
        spark,
        target,
        DeadLetterTopic(target, dead_letter_topic),
        state,
        batch_size,
        retry_policy,
    )
    _run_job(publisher.job(outbox), every)
    return publisher.counters()


def save(
    spark: SparkSession, outbox: str, raw: str, quarantine: str, batch_id: str
) -> Summary:
    """Write a Parquet outbox directly to the raw zone as one batch. Rerunning the same batch overwrites it."""
    events = _read_outbox(spark, outbox).withColumn("batch_id", lit(batch_id))
    result = save_batches(
        events, RawZone(spark, raw), event_quarantine_table(spark, quarantine)
    ).first()
    return (
        result.asDict()
        if result
        else {"batch_id": batch_id, "status": "no-op", "event_count": 0}
    )


def load_bucket(
    spark: SparkSession, outbox: str, bucket: str, batch_id: str
) -> Summary:
    """Load a Parquet outbox into a bucket as one batch and convert it. Fails if the bucket is missing or unwritable."""
    lake = BucketLake(spark, bucket)
    return asdict(
        lake.load(_read_outbox(spark, outbox).withColumn("batch_id", lit(batch_id)))
    )


def backfill(
    spark: SparkSession,
    processed: str,
    broker: str,
    first_day: date,
    last_day: date,
    topic: str = DEFAULT_TOPIC,
) -> Summary:
    """Republish a date range from the processed zone."""
    events = DayTable(spark, processed).read_range(first_day, last_day)
    return backfill_topic(events, open_topics(spark, broker), topic)._asdict()


def ingest(
    spark: SparkSession,
    broker: str,
    raw: str,
    state: str,
    batch_size: int | None = None,
    every: str | None = None,
    group: str = RAW_WRITER_GROUP,
    tries: int = SAVE_RETRY_POLICY.tries,
    pause_s: float = SAVE_RETRY_POLICY.pause_s,
    mirrors: Sequence[str] = (),
    dead_letter_broker: str | None = None,
) -> Summary:
    """Ingest topic messages into the raw zone. With a trigger interval such as "60 seconds", run until stopped."""
    consumer = RawIngest(
        RawZone(spark, raw),
        state,
        group,
        RetryPolicy(tries, pause_s),
        [RawZone(spark, root) for root in mirrors],
        (
            DeadLetterTopic(open_topics(spark, dead_letter_broker))
            if dead_letter_broker
            else None
        ),
    )
    _run_job(consumer.job(open_topics(spark, broker), batch_size), every)
    return consumer.counters().first().asDict()


def upkeep(spark: SparkSession, broker: str, lake: str, bucket: str) -> Summary:
    """Run one lake maintenance cycle: ingest, convert and compact new data, and mirror both zones to the bucket."""
    data_lake = Lake(spark, lake, bucket)
    cycle = asdict(data_lake.run_cycle(open_topics(spark, broker)))
    return cycle | {
        "files": _count_labels(data_lake.manifest().select("status")),
        "days": _count_labels(data_lake.backlog().select("status")),
    }


def audit(
    spark: SparkSession,
    broker: str,
    producer_state: str,
    raw: str,
    consumer_state: str,
    group: str = RAW_WRITER_GROUP,
) -> Summary:
    """Report consumer lag and lost events per topic, using the `produce` delivery log and `ingest` offset commits."""
    topics = open_topics(spark, broker)
    consumer = RawIngest(RawZone(spark, raw), consumer_state)
    acks = OutboxPublisher(
        spark, topics, DeadLetterTopic(topics), producer_state
    ).deliveries.read()
    consumer_outputs = (
        consumer.commits.read(),
        consumer.zone.lines(),
        consumer.quarantine.read(),
    )
    totals = audit_deliveries(topics.read(), acks, *consumer_outputs, group)
    return {"topics": [topic.asDict() for topic in totals.orderBy("topic").collect()]}


def resume(
    spark: SparkSession,
    broker: str,
    group: str,
    target: str,
    commits: str | None = None,
) -> Summary:
    """Resume a consumer group from its committed offsets under the target, or from a Parquet table of prior commits."""
    schema = TABLE_SCHEMAS["offset_commits"]
    prior_commits = (
        spark.read.schema(schema).parquet(commits)
        if commits
        else no_rows(spark, schema)
    )
    progress = ConsumerGroup(spark, target, group).resume(
        open_topics(spark, broker).read(), prior_commits
    )
    return (
        progress.agg(
            total("messages").alias("messages"), total("decoded").alias("decoded")
        )
        .first()
        .asDict()
    )


def convert(
    spark: SparkSession,
    raw: str,
    processed: str,
    days: Days = Days.CHANGED,
    merge_held: bool = False,
    adopt: bool = False,
) -> Summary:
    """Convert new raw files or whole days to clean Parquet. Can adopt another converter's zone and merge held days."""
    if adopt:
        raw_zone = RawZone(spark, raw)
        processed_zone = ProcessedZone(spark, processed)
        adopt_existing_zone(
            raw_zone, processed_zone, raw_zone.listing(), processed_zone.objects()
        )
    result = convert_folders(spark, raw, processed, days)
    if merge_held and result.held_days:
        merge_days(
            RawZone(spark, raw), ProcessedZone(spark, processed), result.held_days
        )
    return asdict(result)


def merge(spark: SparkSession, raw: str, processed: str) -> Summary:
    """Upsert all raw events into the processed zone by id, so that corrections replace existing records."""
    raw_zone = RawZone(spark, raw)
    return {
        "days": merge_raw_events(
            raw_zone, raw_zone.listing(), ProcessedZone(spark, processed)
        )
    }


def compact(spark: SparkSession, raw: str, target: str) -> Summary:
    """Sync the raw zone to a compacted copy with a few large files per day."""
    return {
        "files": sum(
            day["files_after"]
            for day in compact_zone(RawZone(spark, raw), RawZone(spark, target))
        )
    }


def expire(
    spark: SparkSession,
    raw: str,
    processed: str,
    as_of: datetime | None = None,
    max_age_days: int = RETENTION.days,
) -> Summary:
    """List expired raw files for deletion if their events are in the processed zone, and archive unconverted lines."""
    raw_zone = RawZone(spark, raw)
    processed_zone = ProcessedZone(spark, processed)
    expiry = RawExpiry(spark, f"{processed_zone.meta_root}/expiry")
    as_of = as_of or datetime.now(timezone.utc)
    files = expiry.release(
        raw_zone,
        raw_zone.listing(),
        processed_zone.events.read(),
        as_of,
        timedelta(max_age_days),
    )
    return _count_labels(files.select("status")) | {
        "deletion_list": expiry.released.root
    }


def dedup(spark: SparkSession, processed: str, target: str) -> Summary:
    """Deduplicate the processed zone by event id and write the result to the target path."""
    deduplicated = write_deduplicated_events(
        DayTable(spark, processed).read(), target
    ).read()
    return (
        deduplicated.agg(
            F.sum("copies").alias("rows_before"), count("*").alias("rows_after")
        )
        .first()
        .asDict()
    )


def mirror_raw(
    spark: SparkSession, raw: str, bucket: str, best_effort: bool = False
) -> Summary:
    """Copy raw files to a bucket if they are missing or differ there."""
    report = mirror_folder(spark, raw, bucket, strict=not best_effort)
    return _count_labels(
        report.select(
            when(col("error").isNotNull(), "refused").otherwise(col("status"))
        )
    )


def mirror_processed(spark: SparkSession, processed: str, bucket: str) -> Summary:
    """Sync the processed zone's day partitions to a bucket if they are missing or differ there."""
    return {"days": mirror_days(DayTable(spark, processed), bucket)}


def replay(
    spark: SparkSession,
    letters: str,
    raw: str,
    quarantine: str,
    from_broker: bool = False,
) -> Summary:
    """Replay events missing from the raw zone, reading from a dead-letter table or a broker's dead-letter topic."""
    source = (
        DeadLetterTopic(open_topics(spark, letters))
        if from_broker
        else dead_letter_table(spark, letters)
    )
    events = replay_missing_events(
        source.read(), RawZone(spark, raw), replay_quarantine_table(spark, quarantine)
    )
    return _count_labels(events.select("outcome"))


def watch_minutes(
    spark: SparkSession,
    broker: str,
    target: str,
    every: str | None = None,
    max_lateness: str | None = None,
) -> Summary:
    """Maintain a table of per-minute metrics by event type."""
    metrics = build_minute_metrics(
        open_topics(spark, broker).stream(), target, max_lateness
    )
    _run_job(metrics.job, every)
    return {"windows": metrics.read().count()}


def watch_unique(
    spark: SparkSession,
    broker: str,
    target: str,
    every: str | None = None,
    memory: str | None = None,
) -> Summary:
    """Deduplicate the stream by event id, appending the first message for each id to a table."""
    sink = DeduplicatedEventSink(open_topics(spark, broker).stream(), target, memory)
    _run_job(sink.job, every)
    return {"events": sink.table.read().count()}


def watch_users(
    spark: SparkSession, events: str, target: str, every: str | None = None
) -> Summary:
    """Maintain one current-state row per user from a Parquet stream of cleaned events."""
    users = build_user_state(stream_parquet(spark, events, CLEAN_EVENT_SCHEMA), target)
    _run_job(users.job, every)
    return {"users": users.read().count()}


def watch_acks(
    spark: SparkSession, outbox: str, acks: str, target: str, every: str | None = None
) -> Summary:
    """Maintain a table of unconfirmed sends from Parquet streams of sends and acknowledgements."""
    sends = stream_parquet(spark, outbox, TABLE_SCHEMAS["outbox_events"])
    monitor = AckTimeoutMonitor(
        sends, stream_parquet(spark, acks, TABLE_SCHEMAS["delivery_acks"]), target
    )
    _run_job(monitor.job, every)
    return {"unconfirmed": monitor.unconfirmed().count()}


def watch_breakers(
    spark: SparkSession, logs: str, target: str, every: str | None = None
) -> Summary:
    """Maintain a table of circuit breaker trips from a Parquet stream of service logs."""
    breakers = CircuitBreakers(
        stream_parquet(spark, logs, TABLE_SCHEMAS["service_logs"]), target
    )
    _run_job(breakers.job, every)
    return {"open": breakers.openings().filter(col("closed_at").isNull()).count()}


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> Summary:
    """Run a query on exported tables. Show the first rows, or write the full result to a new Parquet directory."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name!r}. Choose from: {', '.join(queries)}"
        )
    result = queries[name](spark, tables)
    if output:
        result.write.parquet(output)
    else:
        result.show()
    return {"query": name, "output": output}


COMMANDS = (
    publish,
    produce,
    save,
    load_bucket,
    backfill,
    ingest,
    upkeep,
    audit,
    resume,
    convert,
    merge,
    compact,
    expire,
    dedup,
    mirror_raw,
    mirror_processed,
    replay,
    watch_minutes,
    watch_unique,
    watch_users,
    watch_acks,
    watch_breakers,
    query,
)


def _read_outbox(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["outbox_events"]).parquet(path)


def _run_job(job: StreamJob, every: str | None) -> None:
    if every:
        serve(job, every)
    else:
        job.drain()


def _count_labels(labels: DataFrame) -> Summary:
    """Count rows per label. Assumes low cardinality, since the counts are collected to the driver."""
    return dict(labels.toDF("label").groupBy("label").count().collect())
