"""The raw zone: JSON lines partitioned by day, read either from files or from a table of their lines."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from posixpath import basename, dirname
from typing import ClassVar, Protocol
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)

from tarnflow.functions import keys
from tarnflow.functions.keys import (
    RAW_PREFIX,
    RAW_SUFFIX,
    day_partition_path,
    is_in_days,
)
from tarnflow.operators.documents import with_pushdown_barrier
from tarnflow.operators.joins import lookup_join
from tarnflow.operators.layout import spread_by_day
from tarnflow.sources.day_table import DayTable
from tarnflow.sources.filesystem import StorePath, parallel_map
from tarnflow.sources.listing import list_hidden_keys, list_files, list_zone, scan_files
from tarnflow.sources.objects import read_line_objects
from tarnflow.sources.tables import has_too_few_row_groups, read_table, table_path

COMPACTED_BATCH = "compacted"

# A day folder contains named JSONL files, and may contain batch folders written by earlier versions of this library.
_DAY_FILE_PATTERN = r"[^/]*\.jsonl|batch_id=[^/]+/part-[^/]+"
_LINEAGE_SCHEMA = (
    "object_key string, size bigint, source_key string, source_size bigint, segment int"
)


class RawSource(Protocol):
    """Raw zone interface used by the converter and the compactor. `bytes_per_size` converts a file's size to bytes."""

    bytes_per_size: ClassVar[int]

    def files(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return each file's `object_key`, `folder_day` (null unless it is a day file), `size` and `parts` keys."""

    def origins(self, files: DataFrame) -> DataFrame:
        """Replace compacted files with their source files, flagged `compacted` and linked to them by `stored_in`."""

    def lines(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read `object_key`, `folder_day` and `line_text` from the day files of the given days (all by default)."""

    def lines_of(self, files: DataFrame, days: Sequence[date]) -> DataFrame:
        """Like `lines`, but read only the `parts` of the given files, which must all belong to `days`."""

    def numbered(self, lines: DataFrame, condition: Column) -> DataFrame:
        """Return the rows matching `condition` with their `line_no`. Requires the unfiltered output of `lines`."""


def select_day_file_lines(lines: DataFrame) -> DataFrame:
    """Filter a table of raw lines to those from day files, and add their `folder_day`."""
    return _filter_day_files(lines, keys.raw_file_day(col("object_key")))


def compacted_batch_id() -> Column:
    """Return the batch id under which a `segment` of a `folder_day` is stored."""
    return concat_ws("-", lit(COMPACTED_BATCH), "folder_day", "segment")


@dataclass(frozen=True)
class RawTable:
    """A raw zone backed by a table of `object_key`, `line_no` and `line_text`. File size is measured in lines.

    If `deal_out` is set, the requested lines are repartitioned across all cores.
    """

    rows: DataFrame
    deal_out: bool = False

    bytes_per_size: ClassVar[int] = 256

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RawTable":
        """Read the `raw_lines` table from a folder of exported tables."""
        needs_repartition = has_too_few_row_groups(
            spark, table_path(data_dir, "raw_lines")
        )
        return cls(read_table(spark, data_dir, "raw_lines"), needs_repartition)

    def files(self, days: Sequence[date] | None = None) -> DataFrame:
        """List the files by scanning only the key column."""
        key = col("object_key")
        sizes = self._near(days).groupBy(key).agg(count("*").alias("size"))
        files = sizes.withColumns(
            {"folder_day": keys.raw_file_day(key), "parts": array(key)}
        )
        return files if days is None else files.filter(is_in_days(days))

    def origins(self, files: DataFrame) -> DataFrame:
        """Treat every file as its own source, since a table has no compaction lineage."""
        return files.withColumns(
            {"stored_in": col("object_key"), "compacted": _is_compacted()}
        )

    def lines(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the lines of day files."""
        lines = self._day_lines(self._near(days))
        return lines if days is None else lines.filter(is_in_days(days))

    def lines_of(self, files: DataFrame, days: Sequence[date]) -> DataFrame:
        """Read the lines of the given files."""
        return self._day_lines(
            lookup_join(
                self._near(days), _explode_part_keys(files), ["object_key"], "left_semi"
            )
        )

    def numbered(self, lines: DataFrame, condition: Column) -> DataFrame:
        """Filter lines by `condition`. The table already contains line numbers."""
        return lines.filter(condition)

    def _near(self, days: Sequence[date] | None) -> DataFrame:
        """Filter to the key range spanning `days`. Keys sort by day, so the scan can skip row groups outside it."""
        if days is None:
            return self.rows
        min_prefix, max_prefix = (
            RAW_PREFIX + day_partition_path(agg(days, default=date.min))
            for agg in (min, max)
        )
        return self.rows.filter(col("object_key").between(min_prefix, f"{max_prefix}~"))

    def _day_lines(self, df: DataFrame) -> DataFrame:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return select_day_file_lines(
            df.repartition(parallelism) if self.deal_out else df
        )


@dataclass(frozen=True)
class RawZone:
    """A raw zone backed by a file store. Object keys are relative to `root`, and file size is measured in bytes.

    A batch's lines for a day are stored in `events_<batch>.jsonl`, plus numbered parts if several tasks wrote them.
    """

    spark: SparkSession
    root: str

    bytes_per_size: ClassVar[int] = 1

    @property
    def compactions(self) -> DayTable:
        """Lineage of each file compacted into this zone: the file it was read from and its target `segment`."""
        return DayTable(self.spark, f"{self.root}/_meta/compactions", _LINEAGE_SCHEMA)

    def write(self, lines: DataFrame) -> None:
        """Write each `line_text` under its `folder_day` and `batch_id`.

        Rewriting a batch reuses its keys. Files that it no longer needs are truncated, so that a corrected batch
        also overwrites the previous version in any replica of the zone.
        """
        self.write_as_partitioned(
            spread_by_day(lines.select("folder_day", "batch_id", "line_text"))
        )

    def write_as_partitioned(self, lines: DataFrame) -> list[str]:
        """Like `write`, but preserve the caller's partitioning. Returns the keys of the written files."""
        with StorePath(
            self.spark, f"{self.root}/_meta/staging"
        ).new_subfolder() as staging_dir:
            # Spark runs a write's shuffles before accessing the store, so write an empty marker file to fail fast.
            StorePath(self.spark, f"{staging_dir}/_STARTED").write_lines([])
            output_df = lines.select(
                "line_text",
                concat_ws("_", "folder_day", F.hex("batch_id")).alias("file"),
            )
            output_df.write.mode("append").partitionBy("file").text(staging_dir)
            moves, keys_by_batch = {}, defaultdict(set)
            for folder, staged_keys in groupby(
                StorePath(self.spark, staging_dir).keys_like("file=*/part-*"), dirname
            ):
                day, _, batch_hex = folder.removeprefix("file=").partition("_")
                batch_id = _encode_batch_id(bytes.fromhex(batch_hex).decode())
                for part_no, staged_key in enumerate(staged_keys):
                    moves[staged_key] = keys.raw_file_key(
                        date.fromisoformat(day), batch_id, part_no
                    )
                    keys_by_batch[batch_id].add(moves[staged_key])
            stale_keys = parallel_map(
                lambda batch_id: self._claim(batch_id, keys_by_batch[batch_id]),
                keys_by_batch,
            )
            StorePath(self.spark, self.root).move_in(staging_dir, moves)
            self._write_no_lines(set().union(*stale_keys))
        return list(moves.values())

    def write_empty(self, batch_id: str) -> None:
        """Write an empty batch by truncating its existing files. This is a no-op if the batch never had any lines."""
        self._write_no_lines(self._claim(_encode_batch_id(batch_id), set()))

    @contextmanager
    def new_batches(self, progress_folder: str) -> Iterator[dict[str, list[str]]]:
        """Yield the object keys of each batch that a reader has not yet processed, without listing any day folder.

        Batches still in the mapping when the block completes are marked as processed in the reader's `progress_folder`.
        """
        processed = StorePath(self.spark, progress_folder).child_names()
        pending = sorted(
            set(self._batch_record("").child_names()).difference(processed)
        )
        batches = dict(
            zip(
                pending,
                parallel_map(
                    lambda batch_id: self._batch_record(batch_id).read_lines(), pending
                ),
            )
        )
        yield batches
        parallel_map(
            lambda batch_id: StorePath(
                self.spark, f"{progress_folder}/{batch_id}"
            ).touch(),
            batches,
        )

    def listing(self, days: Sequence[date] | None = None) -> DataFrame:
        """List the `object_key`, `size_bytes` and `modified_at` of files in the given days, or in the whole zone."""
        return list_zone(self.spark, self.root, _to_day_folders(days))

    def objects(self, store_name: str = "local") -> DataFrame:
        """Return the zone as a `raw_objects` table for the listing reports."""
        key = concat(lit(RAW_PREFIX), "object_key")
        columns = {
            "object_key": key,
            "store_name": lit(store_name),
            "checksum": lit(None).cast("string"),
        }
        return self.listing().withColumns(columns)

    def files(self, days: Sequence[date] | None = None) -> DataFrame:
        """List files without reading them. Parts count as one file, since a replay may split the lines differently."""
        return _group_file_parts(self.listing(days))

    def files_at(self, object_keys: Sequence[str]) -> DataFrame:
        """Like `files`, but for the given object keys."""
        return _group_file_parts(list_files(self.spark, self.root, object_keys))

    def origins(self, files: DataFrame) -> DataFrame:
        """Resolve source files from compaction lineage, so ledgers stay valid when readers move to compacted files."""
        stored = files.withColumn("compacted", _is_compacted()).withColumnsRenamed(
            {"object_key": "stored_in"}
        )
        file_name = concat(
            lit(f"/{keys.BATCH_FILE_PREFIX}"), compacted_batch_id(), lit(RAW_SUFFIX)
        )
        lineage = self.compactions.read().select(
            concat(keys.day_partition_path_column(col("folder_day")), file_name).alias(
                "stored_in"
            ),
            struct("object_key", "size").alias("origin"),
        )
        key = coalesce("origin.object_key", "stored_in")
        size = coalesce("origin.size", "size")
        return (
            stored.join(lineage, "stored_in", "left")
            .withColumns({"object_key": key, "size": size})
            .drop("origin")
        )

    def lines(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the lines of day files. Large files are read in parallel, and only the given days are listed."""
        return self._read(
            _to_day_folders(days),
            list_hidden_keys(self.spark, self.root, _to_day_folders(days)),
        )

    def lines_of(self, files: DataFrame, days: Sequence[date]) -> DataFrame:
        """Read the lines of the given files without listing. Keys are collected to the driver, as in any file scan."""
        return self.lines_at(
            [row.object_key for row in _explode_part_keys(files).collect()]
        )

    def lines_at(self, object_keys: Sequence[str]) -> DataFrame:
        """Like `lines`, but for the given object keys."""
        hidden_keys = {
            key for key in object_keys if basename(key).startswith(("_", "."))
        }
        return self._read(sorted(set(object_keys) - hidden_keys), sorted(hidden_keys))

    def numbered(self, lines: DataFrame, condition: Column) -> DataFrame:
        """Derive line numbers for the matching rows from scan order, which is consecutive within a file split."""
        split_keys = ["object_key", "split_start"]
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("object_key").orderBy("split_start")
        )
        splits = (
            lines.groupBy(*split_keys)
            .agg(count("*").alias("lines"), F.max("scan_no").alias("last_scan_no"))
            .select(
                *split_keys, (cumulative_lines - col("last_scan_no")).alias("shift")
            )
        )
        return (
            lines.filter(condition)
            .join(splits, split_keys)
            .withColumn("line_no", col("scan_no") + col("shift"))
        )

    def _read(
        self, visible_paths: Sequence[str] | None, hidden_keys: Sequence[str]
    ) -> DataFrame:
        lines = scan_files(
            self.spark, self.root, "text", visible_paths, "{*.jsonl,part-*}"
        ).select(
            "object_key",
            col("value").alias("line_text"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("scan_no"),
        )
        if hidden_keys:
            hidden_lines = read_line_objects(self.spark, self.root, hidden_keys)
            lines = lines.union(
                hidden_lines.select("object_key", "line_text", lit(0), "line_no")
            )
        return _filter_day_files(lines, _folder_day())

    def _claim(self, batch_id: str, object_keys: set[str]) -> set[str]:
        """Record a batch's keys in its manifest before the files appear. Returns stale keys from earlier writes."""
        manifest = self._batch_record(batch_id)
        previous_keys = set(manifest.read_lines())
        if not object_keys <= previous_keys:
            manifest.write_lines(sorted(previous_keys | object_keys))
        return previous_keys - object_keys

    def _write_no_lines(self, object_keys: set[str]) -> None:
        for key in object_keys:
            StorePath(self.spark, f"{self.root}/{key}").write_lines([])

    def _batch_record(self, batch_id: str) -> StorePath:
        return StorePath(self.spark, f"{self.root}/_meta/batches/{batch_id}")


def _encode_batch_id(batch_id: str) -> str:
    if batch_id in ("", ".", ".."):
        raise ValueError(f"{batch_id!r} cannot name a batch.")
    return quote(batch_id, safe="")


def _to_day_folders(days: Sequence[date] | None) -> list[str] | None:
    return None if days is None else [day_partition_path(day) for day in days]


def _group_file_parts(listing: DataFrame) -> DataFrame:
    parts = listing.withColumn("folder_day", _folder_day()).withColumnRenamed(
        "object_key", "part"
    )
    return parts.groupBy(
        keys.logical_file_key(col("part")).alias("object_key"), "folder_day"
    ).agg(F.sum("size_bytes").alias("size"), collect_list("part").alias("parts"))


def _explode_part_keys(files: DataFrame) -> DataFrame:
    return files.select(explode("parts").alias("object_key"))


def _is_compacted() -> Column:
    return col("object_key").contains(f"/{keys.BATCH_FILE_PREFIX}{COMPACTED_BATCH}-")


def _folder_day() -> Column:
    return keys.extract_partition_date(col("object_key"), "", _DAY_FILE_PATTERN)


def _filter_day_files(lines: DataFrame, folder_day: Column) -> DataFrame:
    return with_pushdown_barrier(lines, folder_day=folder_day).filter(
        col("folder_day").isNotNull()
    )
