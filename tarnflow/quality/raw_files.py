"""Data quality audits for raw zone files. They accept either a live raw zone or a table of its lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tarnflow.functions.keys import raw_file_batch
from tarnflow.functions.numbers import count_by_value
from tarnflow.functions.times import has_utc_offset, utc_day
from tarnflow.operators.clean import (
    OUTCOMES,
    clean_lines,
    is_valid_line,
    clean_lines_with_flags,
)
from tarnflow.operators.components import group_by_shared_events
from tarnflow.operators.decode import (
    filter_lines_with_id,
    parse_lines,
    with_event_timestamp,
)
from tarnflow.operators.documents import field, is_document
from tarnflow.operators.joins import lookup_join
from tarnflow.schemas import CLEAN_COLUMNS
from tarnflow.scratch import materialize
from tarnflow.sources.raw_zone import RawSource

# 2^16 HyperLogLog registers give a standard error of 0.4%.
ID_SKETCH_BITS = 16


def count_line_outcomes(source: RawSource) -> DataFrame:
    """Count each day's lines by cleaning outcome, along with the valid lines that cleaning modified."""
    return (
        clean_lines_with_flags(source.lines())
        .groupBy("folder_day")
        .agg(
            count("*").alias("lines"),
            *count_by_value(col("outcome"), OUTCOMES),
            count_if(is_valid_line() & col("was_trimmed")).alias("trimmed"),
            count_if(is_valid_line() & col("event_timestamp").isNull()).alias(
                "null_times"
            ),
            count_if(is_valid_line() & col("amount_cleared")).alias("amounts_cleared"),
        )
    )


def compare_folder_and_utc_days(source: RawSource) -> DataFrame:
    """Compare partition dates, which use the date as written in the timestamp, with the events' UTC dates."""
    events = with_event_timestamp(parse_lines(source.lines()).filter(is_document()))
    has_valid_offset = col("event_timestamp").isNotNull() & has_utc_offset(
        field("timestamp")
    )
    return (
        events.groupBy("folder_day", utc_day("event_timestamp").alias("utc_day"))
        .agg(
            count("*").alias("events"), count_if(has_valid_offset).alias("with_offset")
        )
        .withColumn("days_off", datediff("utc_day", "folder_day"))
    )


def reconcile_batches_with_logs(source: RawSource, logs: DataFrame) -> DataFrame:
    """Reconcile each batch's stored line count with the event count in its latest `save_ok` log record."""
    stored_counts = (
        source.lines()
        .groupBy("object_key", "folder_day")
        .count()
        .withColumn("batch_id", raw_file_batch(col("object_key")))
        .dropna(subset=["batch_id"])
        .groupBy("batch_id")
        .agg(
            count("*").alias("files"),
            F.sum("count").alias("lines"),
            F.min("folder_day").alias("first_day"),
            F.max("folder_day").alias("last_day"),
        )
    )
    logged_counts = (
        logs.filter((col("message") == "save_ok") & col("extra.batch_id").isNotNull())
        .groupBy("extra.batch_id")
        .agg(
            max_by("extra.event_count", struct("logged_at", "log_id")).alias(
                "logged_count"
            )
        )
    )
    status = (
        when(col("logged_count").isNull(), "unlogged")
        .when(col("lines") == col("logged_count"), "ok")
        .when(col("lines") < col("logged_count"), "short")
        .otherwise("surplus")
    )
    return (
        stored_counts.join(logged_counts, "batch_id", "full")
        .fillna(0, ["files", "lines"])
        .withColumn("status", status)
    )


def estimate_duplication(source: RawSource) -> DataFrame:
    """Estimate distinct events and the duplicate rate per day, using HyperLogLog to avoid shuffling event IDs.

    The rollup row, which has a null `folder_day`, covers all days.
    """
    daily_sketches = (
        filter_lines_with_id(source.lines())
        .groupBy("folder_day")
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("event_id", ID_SKETCH_BITS).alias("ids"),
        )
    )
    approx_distinct = least(hll_sketch_estimate(hll_union_agg("ids")), F.sum("lines"))
    return daily_sketches.rollup("folder_day").agg(
        F.sum("lines").alias("lines"),
        approx_distinct.alias("distinct_events"),
        (1 - approx_distinct / F.sum("lines")).alias("duplicate_share"),
    )


def audit_converted_days(
    source: RawSource, converted_days: DataFrame, lake: DataFrame
) -> DataFrame:
    """Reconcile raw events with the lake for already converted days, which incremental runs skip.

    Each event ID in a day counts as `converted` if the lake contains one of its raw versions, `corrected` if the
    lake contains the ID only with different content, and `missing` otherwise.
    """
    version = struct(*CLEAN_COLUMNS).alias("version")
    lines = lookup_join(
        source.lines(), converted_days.select("folder_day"), ["folder_day"], "left_semi"
    )
    events_with_id = clean_lines(lines).filter(
        is_valid_line() & (col("event_id") != "")
    )
    raw_versions = materialize(
        events_with_id.select("folder_day", "event_id", version).distinct()
    )
    lake_events = lookup_join(
        lake, raw_versions.select("event_id").distinct(), ["event_id"], "left_semi"
    )
    lake_versions = materialize(
        lake_events.select(version, lit("converted").alias("fate")).distinct()
    )
    lake_ids = lake_versions.select(
        "version.event_id", lit("corrected").alias("other_fate")
    ).distinct()
    status = coalesce("fate", "other_fate", lit("missing"))
    return (
        raw_versions.join(lake_versions, "version", "left")
        .groupBy("folder_day", "event_id")
        .agg(F.max("fate").alias("fate"))
        .join(lake_ids, "event_id", "left")
        .groupBy("folder_day")
        .agg(
            count("*").alias("events"),
            *count_by_value(status, ("converted", "corrected", "missing")),
        )
    )


def group_overlapping_files(lines: DataFrame) -> DataFrame:
    """Group files into connected components by shared event IDs. Each group is one replay to clean up."""
    file_events = filter_lines_with_id(lines).select(
        col("object_key").alias("holder"), "event_id"
    )
    overlapping_files = materialize(
        group_by_shared_events(file_events).filter(col("shared_ids") > 0)
    )
    groups = overlapping_files.groupBy("component").agg(
        count("*").alias("group_files"), F.sum("own_ids").alias("group_events")
    )
    return lookup_join(overlapping_files, groups, ["component"]).select(
        col("holder").alias("object_key"),
        col("component").alias("group_key"),
        "group_files",
        "group_events",
        "shared_ids",
    )
