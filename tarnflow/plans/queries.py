"""Batch jobs that run on a directory of exported tables. Each writes to scratch space and returns its output."""

from dataclasses import replace
from datetime import date, datetime, timezone
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from tarnflow.functions.events import is_purchase
from tarnflow.functions.keys import (
    DAY_PARTITION_COLUMNS,
    day_partition_values,
    is_in_days,
)
from tarnflow.functions.times import utc_day
from tarnflow.operators.decode import parse_messages, with_event_fields
from tarnflow.operators.joins import Lookup, lookup_join
from tarnflow.plans.bucket_lake import BucketLake
from tarnflow.plans.compact import compact_zone
from tarnflow.plans.convert import Days, convert, adopt_existing_zone
from tarnflow.plans.dedup import write_deduplicated_events
from tarnflow.plans.expire import RawExpiry
from tarnflow.plans.merge import merge_raw_events, read_merged_events
from tarnflow.plans.mirror import compare_days, mirror_days, mirror_lines
from tarnflow.plans.publish import (
    SEND_BATCH_KEYS,
    BatchSender,
    backfill_topic,
    publish_in_batches,
    publish_outbox,
)
from tarnflow.plans.replay import replay_quarantine_table, replay_missing_events
from tarnflow.plans.resume import ConsumerGroup
from tarnflow.plans.save import (
    append_events,
    read_events,
    event_quarantine_table,
    save_batches,
)
from tarnflow.retry import SEND_RETRY_POLICY
from tarnflow.schemas import PARTITION_KEYS
from tarnflow.scratch import materialize, create_scratch_folder
from tarnflow.sources.day_table import DayTable
from tarnflow.sources.dead_letters import dead_letter_table
from tarnflow.sources.filesystem import create_local_dataframe
from tarnflow.sources.listing import get_converted_days, filter_by_store
from tarnflow.sources.processed_zone import ProcessedZone
from tarnflow.sources.raw_zone import RawTable, RawZone
from tarnflow.sources.tables import read_for_parsing, read_table, read_tables
from tarnflow.sources.topics import FolderTopics, Topics


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox as JSON messages keyed by user, and read the topics back.

    Returns one row per queued event. Events are sent without validation, trimming or deduplication. Each message is
    assigned to one of twelve partitions based only on its key.
    """
    topics = FolderTopics(spark, create_scratch_folder(spark, "topics"))
    publish_outbox(read_table(spark, data_dir, "outbox_events"), topics)
    return topics.read().select(
        col("sequence_no").alias("outbox_id"),
        *PARTITION_KEYS,
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
    )


def publish_with_failures(
    spark: SparkSession,
    data_dir: str,
    outage_start: datetime = datetime(2026, 1, 1, 14, tzinfo=timezone.utc),
    outage_end: datetime = datetime(2026, 1, 1, 19, tzinfo=timezone.utc),
    pause_s: float = 0.05,
) -> DataFrame:
    """Publish in batches during a simulated broker outage, and report which were sent or dead-lettered.

    Returns one row per batch of 100 in a topic. A batch containing an event queued during the outage fails all three
    attempts. The retry delay is short because no real broker has to recover.
    """
    folder = create_scratch_folder(spark, "broker-outage")
    send = _make_sender_with_outage(
        FolderTopics(spark, f"{folder}/topics"), outage_start, outage_end
    )
    report = publish_in_batches(
        read_table(spark, data_dir, "outbox_events"),
        send,
        dead_letter_table(spark, f"{folder}/dead_letters"),
        retries=replace(SEND_RETRY_POLICY, pause_s=pause_s),
    )
    return report.batches


def _read_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the outbox and assign one `batch_id` per topic and queue day."""
    batch_id = concat_ws("_", "topic", utc_day("queued_at").cast("string"))
    return read_table(spark, data_dir, "outbox_events").withColumn("batch_id", batch_id)


def _make_sender_with_outage(
    topics: Topics, start: datetime, end: datetime
) -> BatchSender:
    """Return a sender that rejects any batch containing an event queued during the outage."""

    def send(messages: DataFrame) -> DataFrame:
        during_outage = (col("queued_at") >= start) & (col("queued_at") < end)
        batches = materialize(
            messages.groupBy(*SEND_BATCH_KEYS).agg(
                bool_or(during_outage).alias("refused")
            )
        )
        accepted_batches = Lookup(batches.filter(~col("refused")))
        if not accepted_batches.is_empty():
            topics.publish(
                accepted_batches.join(messages, SEND_BATCH_KEYS, "left_semi")
            )
        return batches.filter("refused")

    return send


def republish_lake_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a topic from the processed zone, and read the messages back.

    Publishes one message per row with a non-null timestamp. Timestamps are serialized in UTC without an offset.
    """
    topics = FolderTopics(spark, create_scratch_folder(spark, "backfill"))
    backfill_topic(read_table(spark, data_dir, "lake_events"), topics)
    return with_event_fields(parse_messages(topics.read())).select(
        col("msg_key").cast("string"),
        "event_id",
        "event_time",
        col("msg_value").cast("string"),
    )


def save_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outbox directly to day partitions, one batch per topic and queue day, and return the batch results.

    Events without a valid timestamp are quarantined. `first_folder` is the partition of the earliest queued event
    that was written. A batch that wrote no events is reported as a no-op.
    """
    folder = create_scratch_folder(spark, "saved")
    events = _read_daily_batches(spark, data_dir)
    return save_batches(
        events,
        RawZone(spark, f"{folder}/raw"),
        event_quarantine_table(spark, f"{folder}/quarantine"),
    )


def object_store_only_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and convert the outbox within a single store, and count raw lines and cleaned events per day.

    Uses the store backing the cluster's shared directory. `store` is its URI scheme, so `file` means that the run
    used the local filesystem instead of a bucket.
    """
    lake = BucketLake(spark, create_scratch_folder(spark, "bucket"), allow_local=True)
    lake.load(_read_daily_batches(spark, data_dir))
    line_counts = (
        lake.raw.lines().groupBy("folder_day").agg(count("*").alias("raw_lines"))
    )
    event_counts = (
        lake.processed.events.read()
        .groupBy("folder_day")
        .agg(count("*").alias("events"))
    )
    return (
        line_counts.join(event_counts, "folder_day", "full")
        .fillna(0)
        .withColumn("store", lit(lake.store))
    )


def append_events_to_folder(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Append the events queued before `split_at` to a folder, append the rest, and read the folder back.

    All values round-trip unchanged, except amounts that JSON cannot represent.
    """
    folder = create_scratch_folder(spark, "appended")
    outbox = read_table(spark, data_dir, "outbox_events")
    append_events(outbox.filter(col("queued_at") < split_at), folder)
    append_events(outbox.filter(col("queued_at") >= split_at), folder)
    return read_events(spark, folder)


def resume_from_commits(
    spark: SparkSession, data_dir: str, group: str = "audit-reader"
) -> DataFrame:
    """Resume a consumer group, and return its message counts and offsets per partition.

    The group starts at its most recent commit, even after a rewind. Undecodable messages still advance the offset.
    """
    consumer = ConsumerGroup(spark, create_scratch_folder(spark, "groups"), group)
    commits = consumer.resume(
        *read_tables(spark, data_dir, "topic_messages", "offset_commits")
    )
    return commits.select(
        *PARTITION_KEYS,
        "resumed_at",
        "first_offset",
        "messages",
        "decoded",
        "next_offset",
    )


def convert_raw_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw day partitions, write them to the Parquet zone, and read it back.

    Returns one row per valid line, including duplicates. `folder_day` comes from the file path, not the event time.
    """
    zone = ProcessedZone(spark, create_scratch_folder(spark, "processed"))
    convert(RawTable.read(spark, data_dir), zone, Days.ALL)
    return zone.events.read()


def convert_pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert only the raw days missing from the processed listing, and return a summary of every raw day.

    A listed day is skipped even if it has newer raw files; `missed_late_events` counts the events missed as a result.
    """
    source = RawTable.read(spark, data_dir)
    zone = ProcessedZone(spark, create_scratch_folder(spark, "processed"))
    converted_days = get_converted_days(
        read_table(spark, data_dir, "processed_objects")
    )
    run = convert(source, zone, Days.PENDING, skip_days=converted_days)

    files = source.files().filter(col("folder_day").isNotNull())
    return (
        files.unionByName(zone.events.read(), allowMissingColumns=True)
        .groupBy("folder_day")
        .agg(
            when(is_in_days(run.days), "converted")
            .otherwise("skipped")
            .alias("status"),
            count("object_key").alias("files"),
            F.sum("size").alias("lines"),
            count("event_id").alias("rows_written"),
            F.sum("amount").alias("amount_total"),
        )
    )


def refresh_late_days(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2026, 1, 2, tzinfo=timezone.utc),
) -> DataFrame:
    """Convert the files that existed at `first_run_at`, then all files twice; return file and row counts per day.

    Each run rebuilds only the days that have new files, so the third writes nothing. Unlisted files count as late.
    """
    source = RawTable.read(spark, data_dir)
    listing = filter_by_store(read_table(spark, data_dir, "raw_objects"), "local")
    early_keys = listing.filter(col("modified_at") < first_run_at).select("object_key")
    zone = ProcessedZone(spark, create_scratch_folder(spark, "processed"))

    def count_rows_by_day(alias: str) -> DataFrame:
        return zone.events.read().groupBy("folder_day").agg(count("*").alias(alias))

    convert(
        replace(
            source,
            rows=lookup_join(source.rows, early_keys, ["object_key"], "left_semi"),
        ),
        zone,
    )
    first_run_counts = materialize(count_rows_by_day("rows_first"))
    is_late = col("run") >= zone.ledger.next_batch_no()
    convert(source, zone)
    convert(source, zone)

    files = zone.ledger.read().filter(col("folder_day").isNotNull())
    return (
        files.groupBy("folder_day")
        .agg(
            count_if(~is_late).alias("early_files"),
            count_if(is_late).alias("late_files"),
        )
        .join(first_run_counts, "folder_day", "left")
        .join(count_rows_by_day("rows_final"), "folder_day", "left")
        .fillna(0)
        .withColumn("last_run", when(col("late_files") > 0, 2).otherwise(1))
    )


def convert_after_raw_expiry(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2026, 1, 2, tzinfo=timezone.utc),
    expired_before: datetime = datetime(2025, 12, 30, tzinfo=timezone.utc),
) -> DataFrame:
    """Adopt an existing Parquet zone, incrementally load late files while old ones expire, and read the zone back.

    The first run reads the files that existed at `first_run_at`. The other two read all unexpired files. Existing
    rows are never modified, and nothing is merged by ID.
    """
    source = RawTable.read(spark, data_dir)
    listing = filter_by_store(read_table(spark, data_dir, "raw_objects"), "local")
    zone = ProcessedZone(spark, create_scratch_folder(spark, "processed"))
    zone.events.copy_days(read_table(spark, data_dir, "lake_events"))
    adopt_existing_zone(
        source, zone, listing, read_table(spark, data_dir, "processed_objects")
    )

    def filter_source(cutoff: datetime, join_type: str) -> RawTable:
        older_keys = listing.filter(col("modified_at") < cutoff).select("object_key")
        return replace(
            source, rows=lookup_join(source.rows, older_keys, ["object_key"], join_type)
        )

    for snapshot in (
        filter_source(first_run_at, "left_semi"),
        *[filter_source(expired_before, "left_anti")] * 2,
    ):
        convert(snapshot, zone, Days.NEW)
    return zone.events.read()


def expire_raw_files(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 1, 6, tzinfo=timezone.utc),
) -> DataFrame:
    """Identify raw files past the seven-day retention period whose events are verified to be in the processed zone.

    Returns one row per file: skipped (not a day partition file), recent, held (has missing lines), or expired.
    """
    source = RawTable.read(spark, data_dir)
    listing = filter_by_store(read_table(spark, data_dir, "raw_objects"), "local")
    expiry = RawExpiry(spark, create_scratch_folder(spark, "expiry"))
    expiry_results = expiry.release(
        source, listing, read_table(spark, data_dir, "lake_events"), as_of
    )
    default_status = when(col("folder_day").isNull(), "skipped").otherwise("recent")
    files = source.files().join(expiry_results, "object_key", "left")
    return files.select(
        "object_key",
        coalesce("status", default_status).alias("status"),
        col("size").alias("lines"),
        "missing_lines",
        zeroifnull("freed_bytes").alias("freed_bytes"),
    )


def upsert_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw events into a copy of the processed zone, and return every row with its origin.

    Keeps the version from the most recently modified file, breaking ties by highest object key and line number. That
    version replaces all existing rows with the same ID, across all day partitions.
    """
    zone = ProcessedZone(spark, create_scratch_folder(spark, "merged"))
    zone.events.copy_days(read_table(spark, data_dir, "lake_events"))
    listing = filter_by_store(read_table(spark, data_dir, "raw_objects"), "local")
    merge_raw_events(RawTable.read(spark, data_dir), listing, zone)
    return read_merged_events(zone)


def dedup_lake_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the processed zone deduplicated by event ID, and read it back.

    Keeps the row from the earliest day; `copies` is the original row count for its ID. Rows with an empty ID are all
    kept.
    """
    events = read_table(spark, data_dir, "lake_events")
    deduplicated_table = write_deduplicated_events(
        events, create_scratch_folder(spark, "deduplicated")
    )
    return deduplicated_table.read().select(*events.columns, "copies")


def read_lake_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 11, 28),
    last_day: date = date(2025, 12, 3),
) -> DataFrame:
    """Write the processed zone partitioned by day, and read purchases from only the partitions in a date range.

    The range applies to the partition date, so rows whose event time is null or on another day are included.
    """
    table = DayTable(spark, create_scratch_folder(spark, "processed"))
    table.copy_days(read_table(spark, data_dir, "lake_events"))
    purchases = table.read_range(first_day, last_day).filter(is_purchase())
    return purchases.withColumns(day_partition_values(col("folder_day"))).select(
        *DAY_PARTITION_COLUMNS,
        "event_id",
        "user_id",
        "event_timestamp",
        "device",
        "location",
        "amount",
    )


def compact_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw zone, and return per-day statistics for the compacted files.

    Blank, malformed and duplicate lines are preserved. `bytes` includes newline characters.
    """
    source = RawTable(read_table(spark, data_dir, "raw_lines"))
    target = RawZone(spark, create_scratch_folder(spark, "compacted"))
    daily_stats = compact_zone(
        source, target, measures=[count_distinct("line_text").alias("distinct_lines")]
    )
    count_columns = ("files_before", "files_after", "lines", "distinct_lines", "bytes")
    schema = ", ".join(
        ["folder_day date", *(f"{name} bigint" for name in count_columns)]
    )
    return create_local_dataframe(
        spark, map(itemgetter("folder_day", *count_columns), daily_stats), schema
    )


def mirror_to_object_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy new or changed raw files to the bucket, and report the action taken for each key.

    Files are compared by size, and by checksum when both are known. Files found only in the bucket are reported but
    not deleted.
    """
    listing = read_table(spark, data_dir, "raw_objects")
    lines = read_table(spark, data_dir, "raw_lines")
    bucket_root = create_scratch_folder(spark, "bucket")
    return mirror_lines(
        filter_by_store(listing, "local"),
        filter_by_store(listing, "bucket"),
        lines,
        bucket_root,
    ).drop("error")


def mirror_lake_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed zone by day, mirror it to the bucket, and compare row counts and checksums per day."""
    folder = create_scratch_folder(spark, "mirrored")
    events = read_table(spark, data_dir, "lake_events")
    zone = DayTable(spark, f"{folder}/processed")
    bucket = DayTable(spark, f"{folder}/bucket")
    zone.copy_days(events)
    mirror_days(zone, bucket.root)
    return compare_days(events, bucket.read())


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead-lettered events that are missing from the raw zone, and return each event's outcome.

    Returns one row per event ID, taken from the first dead letter containing it. The outcome is `already_stored`,
    `bad_timestamp` or `replayed`.
    """
    folder = create_scratch_folder(spark, "replayed")
    return replay_missing_events(
        read_for_parsing(spark, data_dir, "dead_letters"),
        RawZone(spark, f"{folder}/raw"),
        replay_quarantine_table(spark, f"{folder}/quarantine"),
        other_lines=read_for_parsing(spark, data_dir, "raw_lines"),
    )
