"""Convert raw JSON lines to cleaned Parquet.

Each day partition is either rebuilt from all its files or has the rows from its new files appended. A rebuild writes
the partition before recording its files in the ledger, so an interruption leaves it pending. An append is committed
as a unit. Neither path loses or duplicates rows.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, pmod

from tarnflow.functions.keys import parse_partition_date, is_in_days
from tarnflow.functions.numbers import total, sum_if
from tarnflow.operators.clean import clean_lines, should_quarantine, is_valid_line
from tarnflow.operators.joins import lookup_join
from tarnflow.operators.layout import gather_thin_days
from tarnflow.scratch import cached
from tarnflow.service_log import log_event
from tarnflow.sources.listing import get_converted_days
from tarnflow.sources.processed_zone import STREAMED, ProcessedZone
from tarnflow.sources.raw_zone import RawSource, RawZone

# Large backlogs are converted and committed in steps to limit cache size and the work lost on interruption.
STEP_BYTES_PER_CORE = 512 * 1024 * 1024
TAKEOVER = "takeover"


class Days(Enum):
    """Selects which day partitions a run converts."""

    NEW = "new"  # Append only unconverted files. A day is rebuilt if one of its files has grown.
    CHANGED = "changed"  # Rebuild days with a file that is new or has grown.
    PENDING = "pending"  # Build days that were never converted. Late-arriving files for other days are deferred.
    ALL = "all"  # Rebuild every day that has raw files, overwriting any existing data.


@dataclass(frozen=True)
class ConversionResult:
    """Summary of a run. `held_days` have new files but need a merge, as converting could lose or duplicate rows."""

    days: tuple[date, ...] = ()
    held_days: tuple[date, ...] = ()
    rows: int = 0
    quarantined: int = 0
    skipped_files: int = 0


def convert_folders(
    spark: SparkSession,
    raw_root: str,
    processed_root: str,
    selection: Days = Days.CHANGED,
) -> ConversionResult:
    """Convert the JSON-lines files under `raw_root` to Parquet under `processed_root`."""
    return convert(
        RawZone(spark, raw_root), ProcessedZone(spark, processed_root), selection
    )


def convert(
    source: RawSource,
    zone: ProcessedZone,
    selection: Days = Days.CHANGED,
    skip_days: DataFrame | None = None,
) -> ConversionResult:
    """List all raw files and convert the selected days, excluding any `folder_day` in `skip_days`."""
    files = zone.against_ledger(source.origins(source.files()))
    if skip_days is not None:
        files = lookup_join(files, skip_days, ["folder_day"], "left_anti")
    return _convert(source, zone, files, selection)


def convert_new_batches(raw_zone: RawZone, zone: ProcessedZone) -> ConversionResult:
    """Incrementally append the batches written since the last call, without listing partition directories.

    Only the first call for a zone also picks up files from other writers. Use `convert` to pick up later ones.
    """
    with raw_zone.new_batches(f"{zone.meta_root}/converted_batches") as batches:
        if not zone.ledger.batch_ids():
            result = convert(raw_zone, zone, Days.NEW)
        elif batches:
            files = raw_zone.files_at(
                [key for keys in batches.values() for key in keys]
            )
            result = _convert(
                raw_zone,
                zone,
                zone.against_ledger(raw_zone.origins(files)),
                Days.NEW,
                may_rebuild=False,
            )
        else:
            result = ConversionResult()
        for batch_id, keys in list(batches.items()):
            if any(parse_partition_date(key) in result.held_days for key in keys):
                del batches[batch_id]
    return result


def adopt_existing_zone(
    source: RawSource,
    zone: ProcessedZone,
    file_times: DataFrame,
    processed_objects: DataFrame,
) -> None:
    """Adopt a zone written by another converter, marking raw files unmodified since their day's conversion as done.

    `file_times` maps each `object_key` to its `modified_at`. Afterwards, `Days.NEW` also appends to the
    inherited days. Subsequent calls are no-ops.
    """
    if not zone.ledger.has(TAKEOVER):
        zone.inherit(zone.events.days())
        with_modified_at = source.files().join(
            file_times.select("object_key", "modified_at"), "object_key"
        )
        with_converted_at = lookup_join(
            with_modified_at, get_converted_days(processed_objects), ["folder_day"]
        )
        zone.record(
            source.origins(
                with_converted_at.filter(col("modified_at") <= col("converted_at"))
            ),
            TAKEOVER,
        )


def get_quarantine_lines(source: RawSource, cleaned_lines: DataFrame) -> DataFrame:
    """Return the cleaned lines to quarantine, with their line number and `reason`."""
    return source.numbered(cleaned_lines, should_quarantine()).withColumnRenamed(
        "outcome", "reason"
    )


def _convert(
    source: RawSource,
    zone: ProcessedZone,
    files: DataFrame,
    selection: Days,
    may_rebuild: bool = True,
) -> ConversionResult:
    day_states = _collect_day_states(files, source.bytes_per_size)
    skipped_files = day_states.pop(None).new_files if None in day_states else 0
    append_days, rebuild_days, held_days = _choose_days(
        day_states, zone, selection, may_rebuild
    )
    changed_files = files.filter("changed")
    if skipped_files:
        zone.record(changed_files.filter(col("folder_day").isNull()))
        log_event(
            "convert_skipped_files",
            logging.WARNING,
            files=skipped_files,
            ledger=zone.ledger.root,
        )
    if held_days:
        log_event("convert_held_days", logging.WARNING, days=held_days)

    step_bytes = STEP_BYTES_PER_CORE * zone.spark.sparkContext.defaultParallelism
    step_counts = []
    for days, _ in _steps(
        {day: day_states[day].bytes for day in rebuild_days}, step_bytes
    ):
        step_counts.append(
            _rebuild_days(source, zone, changed_files.filter(is_in_days(days)), days)
        )
    for days, num_shards in _steps(
        {day: day_states[day].new_bytes for day in append_days}, step_bytes
    ):
        new_files = changed_files.filter(is_in_days(days) & col("size").isNotNull())
        for shard in range(num_shards):
            step_counts.append(
                _append_to_days(
                    source,
                    zone,
                    new_files.filter(
                        pmod(F.hash("stored_in"), lit(num_shards)) == shard
                    ),
                    days,
                )
            )

    row_count, quarantined_count = map(sum, zip((0, 0), *step_counts))
    if step_counts:
        log_event(
            "convert_ok",
            days=len(append_days + rebuild_days),
            event_count=row_count,
            quarantined=quarantined_count,
        )
    return ConversionResult(
        tuple(sorted(append_days + rebuild_days)),
        tuple(held_days),
        row_count,
        quarantined_count,
        skipped_files,
    )


def _rebuild_days(
    source: RawSource,
    zone: ProcessedZone,
    changed_files: DataFrame,
    days: Sequence[date],
) -> tuple[int, int]:
    with zone.rebuilding(days), cached(clean_lines(source.lines(days))) as lines:
        row_count = zone.events.replace_days(
            lines.filter(is_valid_line()), days, gather_thin_days
        ).rows
        quarantined_count = zone.quarantine.replace_days(
            get_quarantine_lines(source, lines), days
        ).rows
        zone.record(changed_files)
    return row_count, quarantined_count


def _append_to_days(
    source: RawSource, zone: ProcessedZone, files: DataFrame, days: Sequence[date]
) -> tuple[int, int]:
    with cached(clean_lines(source.lines_of(files, days))) as lines:
        return zone.append(
            lines.filter(is_valid_line()), get_quarantine_lines(source, lines), files
        )


def _steps(
    bytes_by_day: Mapping[date, int], step_bytes: int
) -> Iterator[tuple[list[date], int]]:
    """Yield (days, step count) for groups of days that fit in `step_bytes`. An oversized day gets its own group."""
    days, group_bytes = [], 0
    for day, day_bytes in bytes_by_day.items():
        if days and group_bytes + day_bytes > step_bytes:
            yield days, group_bytes // step_bytes + 1
            days, group_bytes = [], 0
        days = [*days, day]
        group_bytes = group_bytes + day_bytes
    if days:
        yield days, group_bytes // step_bytes + 1


def _collect_day_states(
    files: DataFrame, bytes_per_size: int
) -> dict[date | None, Row]:
    """Aggregate file statistics, collecting one row per day with files to the driver regardless of file count."""
    is_present = col("size").isNotNull()
    is_recorded = col("recorded").isNotNull()
    has_new_data = is_present & col("changed")
    day_states = files.groupBy("folder_day").agg(
        (total("size") * bytes_per_size).alias("bytes"),
        (sum_if(has_new_data, col("size")) * bytes_per_size).alias("new_bytes"),
        count_if(is_present).alias("files"),
        count_if(has_new_data).alias("new_files"),
        count_if(is_recorded).alias("converted_files"),
        count_if(is_recorded & ~is_present | (col("recorded") == STREAMED)).alias(
            "lost_files"
        ),
        (
            bool_or(has_new_data & is_recorded)
            | bool_or(has_new_data & col("compacted")) & bool_or(is_recorded)
        ).alias("mixes_old_and_new"),
    )
    return {
        row.folder_day: row for row in day_states.filter(col("files") > 0).collect()
    }


def _choose_days(
    day_states: dict[date, Row], zone: ProcessedZone, selection: Days, may_rebuild: bool
) -> list[list[date]]:
    """Return the days to append to, the days to rebuild, and the pending days held because neither is safe."""
    if selection is Days.ALL:
        return [[], sorted(day_states), []]
    append_days, rebuild_days, held_days = [], [], []
    is_adopted = zone.ledger.has(TAKEOVER)
    existing_days = set(zone.events.days())
    partially_rebuilt_days = zone.half_rebuilt_days()
    for day, state in sorted(day_states.items()):
        if not state.new_files or selection is Days.PENDING and state.converted_files:
            continue
        is_tracked = state.converted_files or day in partially_rebuilt_days
        is_inherited = day in existing_days and (
            not is_tracked or zone.is_inherited(day)
        )
        if zone.is_protected(day) or is_inherited and not is_adopted:
            held_days.append(day)
        elif (
            selection is Days.NEW
            and not state.mixes_old_and_new
            and day not in partially_rebuilt_days
        ):
            append_days.append(day)
        else:
            (
                rebuild_days
                if may_rebuild and not (state.lost_files or is_inherited)
                else held_days
            ).append(day)
    return [append_days, rebuild_days, held_days]
