"""Data quality reports that run on a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.quality import lake, listings, payloads, raw_files
from tarnflow.sources.listing import get_converted_days
from tarnflow.sources.raw_zone import RawTable
from tarnflow.sources.tables import read_for_parsing, read_table, read_tables


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic messages into typed event fields with their topic, partition and offset.

    Returns one row per message that is a JSON object. Values are not trimmed, and non-numeric amounts are set to null
    and flagged.
    """
    return payloads.decode_events(read_for_parsing(spark, data_dir, "topic_messages"))


def reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report decode failures per topic and day, broken down by error type.

    Days are based on broker append time in UTC. Any JSON object counts as decoded, regardless of its field values.
    """
    return payloads.count_daily_rejects(
        read_for_parsing(spark, data_dir, "topic_messages")
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that producers send.

    Returns one row per top-level field name and type, with when it was first and last seen. Fields that are not
    `documented` are never written to the Parquet zone.
    """
    return payloads.profile_payload_fields(
        read_for_parsing(spark, data_dir, "topic_messages")
    )


def arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late events arrive in the topics.

    Delay is measured from event time to broker append time and bucketed per day. `past_day` counts events that belong
    to an earlier day's partition.
    """
    return payloads.profile_arrival_delays(
        read_for_parsing(spark, data_dir, "topic_messages")
    )


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the processed zone that violate the event format, by day and rule.

    Returns a row for every day and rule, even without violations. One event may violate several rules.
    """
    return lake.count_rule_violations(read_table(spark, data_dir, "lake_events"))


def event_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's event type distribution with the expected one.

    Unknown types count as `other`. `day_drift` is the share of events that would have to change type to match.
    """
    return lake.compute_event_mix_drift(read_table(spark, data_dir, "lake_events"))


def conflicting_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs with conflicting versions, which deduplication would silently resolve.

    The partition day is excluded from the comparison. `differing` lists the columns in which the versions differ.
    """
    return lake.find_id_conflicts(read_table(spark, data_dir, "lake_events"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that cleaning drops or modifies in each raw day partition.

    Each line is classified as blank, unparseable, invalid amount, missing required field, or kept. The last three
    counts apply to kept lines and may overlap.
    """
    return raw_files.count_line_outcomes(
        RawTable(read_for_parsing(spark, data_dir, "raw_lines"))
    )


def folder_day_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare partition dates with the UTC dates of their events.

    Returns one row per observed pair of dates. The UTC date is null for events without a valid timestamp.
    """
    return raw_files.compare_folder_and_utc_days(
        RawTable(read_for_parsing(spark, data_dir, "raw_lines"))
    )


def raw_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's line count in the raw zone with the count logged as saved.

    A batch is ok, short or in surplus, or unlogged if no count is known. Logged batches without files are included.
    """
    lines, logs = read_tables(spark, data_dir, "raw_lines", "service_logs")
    return raw_files.reconcile_batches_with_logs(RawTable(lines), logs)


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct event count per raw day partition, as a cheap check for duplicates.

    The row with a null day covers all days. Only lines with a non-blank string ID are counted.
    """
    return raw_files.estimate_duplication(
        RawTable(read_for_parsing(spark, data_dir, "raw_lines"))
    )


def missed_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw events per converted day that match, differ from, or are missing from the processed zone.

    A converter that skips already converted days never picks up the `corrected` and `missing` events.
    """
    listing, events = read_tables(spark, data_dir, "processed_objects", "lake_events")
    source = RawTable(read_for_parsing(spark, data_dir, "raw_lines"))
    return raw_files.audit_converted_days(source, get_converted_days(listing), events)


def replay_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw files that share event IDs.

    Returns one row per file that shares an ID with another. Each group is a connected component, identified by its
    smallest object key.
    """
    return raw_files.group_overlapping_files(
        read_for_parsing(spark, data_dir, "raw_lines")
    )


def raw_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw files with their day and Parquet target, flagging those that the converter skips.

    Covers the local .jsonl files under the raw prefix. `file_no` ranks a day's files by key.
    """
    return listings.build_file_manifest(read_table(spark, data_dir, "raw_objects"))


def day_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days are pending conversion, stale or current.

    A day is `stale` if a local raw file was modified after its conversion, and `processed_only` if no raw files
    remain.
    """
    return listings.compute_conversion_backlog(
        *read_tables(spark, data_dir, "raw_objects", "processed_objects")
    )


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize storage usage and small files by store, zone and month.

    Objects outside any month partition are reported as `unfiled`, and the `all` row is the area's total. Small files
    are those under 4 KiB.
    """
    return listings.summarize_usage_by_month(
        *read_tables(spark, data_dir, "raw_objects", "processed_objects")
    )
