"""Compact each day's small raw batch files into a few large files in a second raw zone.

Each day is stored as segments. New files are merged into the last segment while it is small and its source files
still exist; otherwise a new segment is started. A run's cost therefore scales with the new data, not the whole day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    ltrim,
    octet_length,
    shiftright,
    when,
    xxhash64,
)

from tarnflow.functions.keys import parse_partition_date
from tarnflow.operators.layout import repartition_by_day
from tarnflow.scratch import materialize
from tarnflow.sources.raw_zone import (
    COMPACTED_BATCH,
    RawSource,
    RawZone,
    compacted_batch_id,
)

TARGET_FILE_BYTES = 64 * 1024 * 1024
BYTE_ORDER_MARK = "\ufeff"


class CompactionError(RuntimeError):
    """Raised when the compacted files do not, or would not, contain exactly the input lines."""


def compact_zone(
    source: RawSource,
    target: RawZone,
    file_bytes: int = TARGET_FILE_BYTES,
    days: Sequence[date] | None = None,
    measures: Sequence[Column] = (),
) -> list[dict]:
    """Rewrite lines missing from the target, byte for byte, into files of about `file_bytes` and verify the output.

    Returns `folder_day`, `files_before`, `files_after`, `lines` and `bytes` for each segment written, plus any
    `measures`, which are aggregates over the lines read back from the target. The source is not modified. The target
    tracks which source files it contains, so the converter can be switched over to it at any time.
    """
    if source == target:
        raise CompactionError("Compacting a zone into itself would double its lines.")
    files = materialize(source.files(days).filter(col("folder_day").isNotNull()))
    pending_files = materialize(
        _find_files_to_compact(
            files, target.compactions.read(days), file_bytes / 2 / source.bytes_per_size
        )
    )
    aggregates = (
        count("*").alias("files"),
        count("size").alias("present"),
        F.sum("size").alias("size"),
    )
    segments = sorted(
        pending_files.groupBy("folder_day", "segment").agg(*aggregates).collect()
    )
    if incomplete_days := [
        str(segment.folder_day)
        for segment in segments
        if segment.present < segment.files
    ]:
        raise CompactionError(
            f"A compacted file has changed while others are gone, on {', '.join(incomplete_days)}."
        )

    segment_stats = []
    while segments:
        # Each day almost always has just one pending segment, so a single pass is usually enough.
        segment_by_day = {segment.folder_day: segment for segment in segments}
        segment_keys = [
            f"{day} {segment.segment}" for day, segment in segment_by_day.items()
        ]
        segment_files = pending_files.filter(
            concat_ws(" ", "folder_day", "segment").isin(segment_keys)
        )
        segment_stats += _rewrite_segments(
            source, target, segment_files, segment_by_day, file_bytes, measures
        )
        segments = [
            segment
            for segment in segments
            if segment != segment_by_day[segment.folder_day]
        ]
    return segment_stats


def compact_new_batches(source: RawZone, target: RawZone) -> list[date]:
    """List and compact only the days with new batches since the last call. Return the days that gained data."""
    with source.new_batches(f"{target.root}/_meta/compacted_batches") as batches:
        days = sorted(
            {parse_partition_date(key) for keys in batches.values() for key in keys}
        )
        return (
            sorted(
                {
                    segment["folder_day"]
                    for segment in compact_zone(source, target, days=days)
                }
            )
            if days
            else []
        )


def _find_files_to_compact(
    files: DataFrame, compactions: DataFrame, size_threshold: float
) -> DataFrame:
    """Return all files, with their `segment`, in segments that have a new or modified file."""
    source_key = col("source_key").alias("object_key")
    compacted_files = compactions.select(
        source_key, "folder_day", "segment", "source_size"
    ).distinct()
    all_files = files.join(compacted_files, ["object_key", "folder_day"], "full")
    is_closed = (F.sum("source_size") >= size_threshold) | bool_or(col("size").isNull())
    segments = all_files.groupBy("folder_day", "segment").agg(
        is_closed.cast("int").alias("closed")
    )
    open_segments = segments.groupBy("folder_day").agg(
        F.max(col("segment") + col("closed")).alias("open")
    )
    assigned_files = all_files.join(open_segments, "folder_day").withColumn(
        "segment", coalesce("segment", "open", lit(0))
    )
    is_new_or_modified = col("size").isNotNull() & ~col("size").eqNullSafe(
        col("source_size")
    )
    changed_segments = (
        assigned_files.filter(is_new_or_modified)
        .select("folder_day", "segment")
        .distinct()
    )
    return assigned_files.join(
        changed_segments, changed_segments.columns, "left_semi"
    ).select(*files.columns, "segment")


def _rewrite_segments(
    source: RawSource,
    target: RawZone,
    files: DataFrame,
    segments: dict[date, Row],
    file_bytes: int,
    measures: Sequence[Column],
) -> list[dict]:
    """Write one segment per day, with one task per output file. Record compaction metadata only after verification."""
    days = sorted(segments)
    lines = source.lines_of(files, days)
    files_per_day = {
        day: size // file_bytes + 1
        for day, size in _get_bytes_by_day(source, lines, segments).items()
    }
    day_position = array_position(
        lit([day.isoformat() for day in days]), col("folder_day").cast("string")
    )
    segment = get(
        lit([segments[day].segment for day in days]), day_position.cast("int") - 1
    )
    input_metrics = Observation()
    repartitioned_df = repartition_by_day(
        lines.observe(input_metrics, *_fingerprint_aggregates()), files_per_day
    )
    output_keys = target.write_as_partitioned(
        repartitioned_df.withColumn("segment", segment).withColumn(
            "batch_id", compacted_batch_id()
        )
    )

    output_fingerprints = _collect_daily_fingerprints(
        target.lines_at(output_keys), *measures
    )
    output_totals = {
        name: sum(row[name] for row in output_fingerprints.values())
        for name in ("lines", "bytes", "checksum")
    }
    if not output_fingerprints or output_totals != input_metrics.get:
        _check_each_day(lines, output_fingerprints)
    for day in set(days).difference(output_fingerprints):
        target.write_empty(f"{COMPACTED_BATCH}-{day}-{segments[day].segment}")

    new_records = source.origins(
        files.withColumn("source_size", col("size"))
    ).withColumnRenamed("stored_in", "source_key")
    unchanged_records = materialize(
        target.compactions.read(days).filter(col("segment") != segment)
    )
    target.compactions.replace_days(
        unchanged_records.unionByName(new_records.select(*unchanged_records.columns))
    )
    file_stats = (
        target.files_at(output_keys)
        .select("folder_day", F.size("parts"), "size")
        .collect()
    )
    return [
        output_fingerprints[day].asDict()
        | {
            "files_before": segments[day].files,
            "files_after": files_after,
            "bytes": size,
        }
        for day, files_after, size in sorted(file_stats)
    ]


def _get_bytes_by_day(
    source: RawSource, lines: DataFrame, segments: dict[date, Row]
) -> dict[date, int]:
    """Return bytes per day. Listed sizes in other units give only an estimate, so in that case measure the lines."""
    if source.bytes_per_size == 1:
        return {day: segment.size for day, segment in segments.items()}
    return dict(
        lines.groupBy("folder_day")
        .agg(*_fingerprint_aggregates())
        .select("folder_day", "bytes")
        .collect()
    )


def _check_each_day(lines: DataFrame, actual: dict[date, Row]) -> None:
    """Re-read the input and raise if any day differs. All may match, since task retries inflate observed metrics."""
    expected = _collect_daily_fingerprints(lines)
    if mismatched_days := [
        str(day)
        for day, fingerprint in sorted(expected.items())
        if actual.get(day, ())[: len(fingerprint)] != fingerprint
    ]:
        raise CompactionError(
            f"The compacted lines differ from the input on {', '.join(mismatched_days)}."
        )


def _collect_daily_fingerprints(lines: DataFrame, *measures: Column) -> dict[date, Row]:
    fingerprints_df = lines.groupBy("folder_day").agg(
        *_fingerprint_aggregates(), *measures
    )
    return {row.folder_day: row for row in fingerprints_df.collect()}


def _fingerprint_aggregates() -> list[Column]:
    """Return aggregates for line count, byte count and an order-independent checksum of each line's day and text.

    Leading byte-order marks are excluded: they are written like any text, but Spark skips one at the start of a file.
    """
    line = col("line_text")
    text = when(
        line.startswith(BYTE_ORDER_MARK), ltrim(line, lit(BYTE_ORDER_MARK))
    ).otherwise(line)
    return [
        count("*").alias("lines"),
        (F.sum(octet_length(text)) + count("*")).alias("bytes"),
        F.sum(shiftright(xxhash64("folder_day", text), 44)).alias("checksum"),
    ]
