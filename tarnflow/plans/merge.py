"""Upsert late, redelivered and corrected raw events into the processed zone by event id.

A merge overwrites partitions of the table it reads from, and their existing rows may have no other copy. The new
partition contents are therefore staged in a journal directory before being applied. If a previous merge left an
unfinished journal, it is applied before the new merge starts.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    max_by,
    struct,
    when,
)

from tarnflow.functions.keys import is_in_days
from tarnflow.operators.clean import clean_lines, is_valid_line
from tarnflow.operators.joins import lookup_join
from tarnflow.plans.convert import get_quarantine_lines
from tarnflow.schemas import CLEAN_COLUMNS, CLEAN_EVENT_SCHEMA
from tarnflow.scratch import cached, materialize
from tarnflow.sources.batch_table import make_numbered_batch_id
from tarnflow.sources.day_table import DayTable
from tarnflow.sources.filesystem import StorePath
from tarnflow.sources.processed_zone import ProcessedZone
from tarnflow.sources.raw_zone import RawSource, RawZone

_CONTENT_COLUMNS = (*CLEAN_COLUMNS[1:], "folder_day")
_STAGED, _APPLIED = "_STAGED", "_APPLIED"


def merge_days(
    raw_zone: RawZone, zone: ProcessedZone, days: Sequence[date]
) -> list[date]:
    """Merge files for days held by the converter and record them in the ledger. Returns the rewritten days."""
    files = zone.against_ledger(raw_zone.origins(raw_zone.files(days)))
    rewritten_days = merge_raw_events(raw_zone, raw_zone.listing(days), zone, days)
    zone.protect(days)
    zone.record(files.filter(col("changed") & is_in_days(days)))
    return rewritten_days


def merge_raw_events(
    source: RawSource,
    file_times: DataFrame,
    zone: ProcessedZone,
    days: Sequence[date] | None = None,
) -> list[date]:
    """Upsert the latest raw version of each event, replacing all rows with its id. Returns the rewritten days.

    Reads the raw files for `days`, or all files by default. `file_times` maps each `object_key` to its `modified_at`;
    unlisted files are treated as oldest. Merged rows are stored with an extra `origin` column. Rewritten days are
    marked as protected so that the converter skips them.
    """
    zone.finish_appends()
    journal_root = f"{zone.meta_root}/merges"
    previous_journals = StorePath(zone.spark, journal_root).child_names()
    if previous_journals:
        _apply(f"{journal_root}/{previous_journals[-1]}", zone)

    with cached(clean_lines(source.lines(days))) as lines:
        zone.quarantine.replace_days(get_quarantine_lines(source, lines))
        incoming = source.numbered(lines, is_valid_line() & (col("event_id") != ""))
        latest_versions = materialize(_get_latest_versions(incoming, file_times))

    last_merge_no = (
        int(previous_journals[-1].rpartition("-")[2]) if previous_journals else 0
    )
    journal_path = (
        f"{journal_root}/{make_numbered_batch_id('merge', last_merge_no + 1)}"
    )
    _stage_changes(
        journal_path,
        zone,
        materialize(_changes(latest_versions, _with_origin(zone).read())),
    )
    return _apply(journal_path, zone)


def read_merged_events(zone: ProcessedZone) -> DataFrame:
    """Read the zone's events with their `origin`: "inserted" or "updated" for merged rows, otherwise "kept"."""
    return (
        _with_origin(zone)
        .read()
        .fillna({"origin": "kept"})
        .select("event_id", *_CONTENT_COLUMNS, "origin")
    )


def _with_origin(zone: ProcessedZone) -> DayTable:
    return replace(zone.events, schema=f"{CLEAN_EVENT_SCHEMA}, origin string")


def _get_latest_versions(incoming: DataFrame, file_times: DataFrame) -> DataFrame:
    with_modified_at = lookup_join(
        incoming, file_times.select("object_key", "modified_at"), ["object_key"], "left"
    )
    latest_version = max_by(
        struct(*_CONTENT_COLUMNS), struct("modified_at", "object_key", "line_no")
    )
    return with_modified_at.groupBy("event_id").agg(latest_version.alias("new"))


def _changes(latest_versions: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Return the versions not already applied by a previous merge, with the `days` each one affects."""
    matched_events = (
        lookup_join(
            existing_events,
            latest_versions.select("event_id"),
            ["event_id"],
            "left_semi",
        )
        .groupBy("event_id")
        .agg(
            collect_set("folder_day").alias("old_days"),
            when(count("*") == 1, max_by(struct(*_CONTENT_COLUMNS), "origin")).alias(
                "merged_before"
            ),
        )
    )
    return (
        latest_versions.join(matched_events, "event_id", "left")
        .filter(~col("new").eqNullSafe(col("merged_before")))
        .select(
            "event_id",
            "new.*",
            when(col("old_days").isNull(), "inserted")
            .otherwise("updated")
            .alias("origin"),
            array_append(coalesce("old_days", array()), col("new.folder_day")).alias(
                "days"
            ),
        )
    )


def _stage_changes(journal_path: str, zone: ProcessedZone, changes: DataFrame) -> None:
    if changes.isEmpty():
        return
    changes.select(explode("days").alias("folder_day")).distinct().write.parquet(
        f"{journal_path}/days"
    )
    table = _with_origin(zone)
    days = _list_staged_days(journal_path, table)
    zone.protect(days)
    existing_rows = table.read(days)
    unchanged_rows = lookup_join(
        existing_rows, changes.select("event_id"), ["event_id"], "left_anti"
    )
    unchanged_rows.unionByName(changes.drop("days")).write.parquet(
        f"{journal_path}/rows"
    )
    StorePath(table.spark, f"{journal_path}/{_STAGED}").touch()


def _apply(journal_path: str, zone: ProcessedZone) -> list[date]:
    table = _with_origin(zone)
    markers = StorePath(table.spark, journal_path).child_names()
    if _STAGED not in markers or _APPLIED in markers:
        return []
    days = _list_staged_days(journal_path, table)
    table.copy_days(table.spark.read.parquet(f"{journal_path}/rows"), days)
    StorePath(table.spark, f"{journal_path}/{_APPLIED}").touch()
    return days


def _list_staged_days(journal_path: str, table: DayTable) -> list[date]:
    days = table.spark.read.schema("folder_day date").parquet(f"{journal_path}/days")
    return sorted(row.folder_day for row in days.collect())
