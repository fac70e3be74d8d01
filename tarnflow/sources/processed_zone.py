"""The processed zone: cleaned events partitioned by day, and their metadata."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from tarnflow.functions.keys import (
    PROCESSED_FILE,
    day_partition_path,
    extract_partition_date,
    processed_key,
    relative_raw_key,
)
from tarnflow.operators.layout import gather_thin_days
from tarnflow.scratch import materialize
from tarnflow.sources.batch_table import BatchTable, make_numbered_batch_id
from tarnflow.sources.day_table import DayTable
from tarnflow.sources.filesystem import StorePath, parallel_map
from tarnflow.sources.listing import list_zone

QUARANTINE_LINE_SCHEMA = (
    "object_key string, line_no bigint, reason string, line_text string"
)
# Sentinel size in the ledger for a file converted by a streaming job, regardless of how much the file grows.
STREAMED = -1

_SEEN_FILE_SCHEMA = "object_key string, size bigint, folder_day date, run int"
_QUARANTINE = "_meta/quarantine"
_LEDGER = "_meta/ledger"
_STAGED = "_STAGED"


class ProcessedZone:
    """Holds the `events` table, a `quarantine` of invalid lines, and a `ledger` of the raw files each run processed.

    All writers put files directly in the day folders, and metadata is stored under `_meta`, which Spark ignores.
    The root can therefore always be read as a single plain Parquet table.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.meta_root = f"{root}/_meta"
        self.events = DayTable(spark, root)
        self.quarantine = DayTable(
            spark, f"{root}/{_QUARANTINE}", QUARANTINE_LINE_SCHEMA
        )
        self.ledger = BatchTable(spark, f"{root}/{_LEDGER}", _SEEN_FILE_SCHEMA)

    def objects(self) -> DataFrame:
        """Return the zone as a `processed_objects` table for the listing reports, aggregated to one row per day."""
        day = extract_partition_date(col("object_key"), "", "[^/]+")
        files = list_zone(self.spark, self.events.root).filter(day.isNotNull())
        return files.groupBy(processed_key(day).alias("object_key")).agg(
            F.sum("size_bytes").alias("size_bytes"),
            F.max("modified_at").alias("modified_at"),
        )

    def against_ledger(self, files: DataFrame) -> DataFrame:
        """Compare raw files to the ledger, returning `size` (null if deleted), `recorded` size and a `changed` flag."""
        self.finish_appends()
        agg_exprs = [
            F.max(name).alias(name) for name in files.columns if name != "folder_day"
        ]
        recorded_size = col("recorded")
        return materialize(
            files.unionByName(
                self.ledger.read().withColumnRenamed("size", "recorded"),
                allowMissingColumns=True,
            )
            .groupBy(
                relative_raw_key(col("object_key")).alias("relative_key"), "folder_day"
            )
            .agg(*agg_exprs, max_by("recorded", "run").alias("recorded"))
            .withColumn(
                "changed",
                ~col("size").eqNullSafe(recorded_size)
                & ~recorded_size.eqNullSafe(STREAMED),
            )
        )

    def record(self, files: DataFrame, batch_id: str | None = None) -> None:
        """Record each file's `size` in the ledger under the next run number."""
        run_no = self.ledger.next_batch_no()
        self.ledger.write(
            files.withColumn("run", lit(run_no)),
            batch_id or make_numbered_batch_id("run", run_no),
        )

    def append(
        self,
        events: DataFrame,
        quarantine_lines: DataFrame,
        files: DataFrame,
        batch_id: str | None = None,
    ) -> tuple[int, int]:
        """Append events and quarantined lines by day, record their source files, and return both row counts.

        All output is staged and then moved into place, with the ledger entry last. A failure during staging leaves
        the zone unchanged. After a later failure, the next writer completes the moves without needing the raw files.
        """
        run_no = self.ledger.next_batch_no()
        with self._meta("appends").new_subfolder() as staging_dir:
            staged = ProcessedZone(self.spark, staging_dir)
            event_count = staged.events.replace_days(
                events, layout=gather_thin_days
            ).rows
            quarantined_count = staged.quarantine.replace_days(quarantine_lines).rows
            staged.ledger.write(
                files.withColumn("run", lit(run_no)),
                batch_id or make_numbered_batch_id("run", run_no),
            )
            staged._meta(_STAGED).touch()
            self._move_in(staged)
        return event_count, quarantined_count

    def finish_appends(self) -> None:
        """Commit any interrupted `append` whose output was fully staged."""
        for name in self._meta("appends").child_names():
            staged = ProcessedZone(self.spark, f"{self.meta_root}/appends/{name}")
            if staged._meta(_STAGED).exists():
                self._move_in(staged)

    def skipped_files(self) -> DataFrame:
        """Return the raw files skipped because their path has no partition date, with the `run` that found them."""
        skipped = self.ledger.read().filter(
            col("folder_day").isNull() & col("size").isNotNull()
        )
        return skipped.select("object_key", "run")

    def protect(self, days: Iterable[date]) -> None:
        """Mark days as merged by id. Reconverting their files would revert or duplicate rows."""
        parallel_map(lambda day: self._meta(f"protected/{day}").touch(), days)

    def is_protected(self, day: date) -> bool:
        """Return whether a day was merged by id."""
        return self._meta(f"protected/{day}").exists()

    def inherit(self, days: Iterable[date]) -> None:
        """Mark days as containing another converter's rows, which may not be reproducible from the raw files."""
        parallel_map(lambda day: self._meta(f"inherited/{day}").touch(), days)

    def is_inherited(self, day: date) -> bool:
        """Return whether a day is marked as inherited or contains another converter's single Parquet file."""
        single_file = StorePath(
            self.spark, f"{self.events.root}/{day_partition_path(day)}/{PROCESSED_FILE}"
        )
        return single_file.exists() or self._meta(f"inherited/{day}").exists()

    @contextmanager
    def rebuilding(self, days: Iterable[date]) -> Iterator[None]:
        """Mark days as being rebuilt. They remain in `half_rebuilt_days` unless the block completes successfully."""
        other_days = self.half_rebuilt_days().difference(days)
        self._meta("rebuilding").write_lines(other_days.union(days))
        yield
        self._meta("rebuilding").write_lines(other_days)

    def half_rebuilt_days(self) -> set[date]:
        """Return the partially rebuilt days, which may contain rows from files not yet recorded in the ledger."""
        return set(map(date.fromisoformat, self._meta("rebuilding").read_lines()))

    def _move_in(self, staged: "ProcessedZone") -> None:
        data_keys = [
            *staged.events.file_keys(),
            *(f"{_QUARANTINE}/{key}" for key in staged.quarantine.file_keys()),
        ]
        ledger_keys = [
            f"{_LEDGER}/batch_id={batch_id}" for batch_id in staged.ledger.batch_ids()
        ]
        for keys in (data_keys, ledger_keys):
            StorePath(self.spark, self.events.root).move_in(
                staged.events.root, dict(zip(keys, keys))
            )

    def _meta(self, key: str) -> StorePath:
        return StorePath(self.spark, f"{self.meta_root}/{key}")
