"""Scheduled, incremental lake maintenance whose cost scales with the amount of changed data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_distinct, lit, xxhash64

from tarnflow.functions.keys import (
    PROCESSED_PREFIX,
    RAW_PREFIX,
    is_in_days,
    extract_partition_date,
)
from tarnflow.plans.compact import compact_new_batches
from tarnflow.plans.convert import ConversionResult
from tarnflow.plans.mirror import mirror_days, mirror_folder
from tarnflow.quality.listings import compute_conversion_backlog, build_file_manifest
from tarnflow.scratch import materialize
from tarnflow.sources.day_table import DayTable
from tarnflow.sources.listing import list_zone
from tarnflow.sources.processed_zone import ProcessedZone
from tarnflow.sources.raw_zone import RawZone
from tarnflow.sources.topics import Topics
from tarnflow.streaming.end_to_end import ingest_and_convert
from tarnflow.streaming.ingest import RawIngest


@dataclass(frozen=True)
class CycleResult:
    """A cycle's conversion result, the raw partitions with new lines, and the files and days mirrored to the bucket."""

    conversion: ConversionResult
    grown_days: list[date]
    mirrored_files: int
    mirrored_days: list[date]


@dataclass(frozen=True)
class LakeSnapshot:
    """A point-in-time snapshot of a lake's `day_totals`, with a checksum of each day's file listing."""

    totals: DataFrame
    listings: dict[date, int]


class Lake:
    """A data lake that cleans `landing` batches into `processed`, compacts them into `raw`, and mirrors both zones.

    Each step tracks its own progress, so an interrupted cycle is completed by the next one. After a cycle completes,
    its batch files in `landing` are no longer needed and can be expired by the storage lifecycle policy.
    """

    def __init__(self, spark: SparkSession, root: str, bucket_root: str) -> None:
        raw = RAW_PREFIX.rstrip("/")
        processed = PROCESSED_PREFIX.rstrip("/")
        self.landing = RawZone(spark, f"{root}/landing")
        self.ingest = RawIngest(self.landing, f"{root}/state")
        self.raw = RawZone(spark, f"{root}/{raw}")
        self.raw_mirror = RawZone(spark, f"{bucket_root}/{raw}")
        self.processed = ProcessedZone(spark, f"{root}/{processed}")
        self.processed_mirror = DayTable(spark, f"{bucket_root}/{processed}")

    def run_cycle(self, source: Topics) -> CycleResult:
        """Ingest, convert and compact new data, then sync the raw and processed zones to the bucket."""
        conversion = ingest_and_convert(source, self.ingest, self.processed)
        updated_days = compact_new_batches(self.landing, self.raw)
        files = mirror_folder(self.raw.spark, self.raw.root, self.raw_mirror.root)
        copied_count = files.filter(col("status").isin("missing", "differs")).count()
        return CycleResult(
            conversion,
            updated_days,
            copied_count,
            mirror_days(self.processed.events, self.processed_mirror.root),
        )

    def manifest(self) -> DataFrame:
        """Return the raw zone's file manifest. See `build_file_manifest`."""
        return build_file_manifest(self.raw.objects())

    def backlog(self) -> DataFrame:
        """Return the landing zone's conversion backlog. See `compute_conversion_backlog`."""
        return compute_conversion_backlog(
            self.landing.objects(), self.processed.objects()
        )

    def day_totals(self, days: Sequence[date] | None = None) -> DataFrame:
        """Aggregate lines, files, rows and amounts across both zones and their mirrors, for each day with raw lines.

        If `days` is given, only those partitions are read.
        """
        zone_dfs = [
            self.raw.lines(days).select("folder_day", "object_key"),
            self.processed.events.read(days).select(
                "folder_day", "amount", lit(True).alias("lake_row")
            ),
            self.raw_mirror.lines(days).select(
                "folder_day", lit(True).alias("bucket_line")
            ),
            self.processed_mirror.read(days).select(
                "folder_day", lit(True).alias("bucket_row")
            ),
        ]
        combined = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            zone_dfs,
        )
        totals = combined.groupBy("folder_day").agg(
            count("object_key").alias("stored_lines"),
            count_distinct("object_key").alias("raw_files"),
            count("lake_row").alias("lake_rows"),
            F.sum("amount").alias("amount_total"),
            count("bucket_line").alias("bucket_lines"),
            count("bucket_row").alias("bucket_rows"),
        )
        return totals.filter(col("stored_lines") > 0)

    def measure(self, previous: LakeSnapshot | None = None) -> LakeSnapshot:
        """Snapshot the current `day_totals`, reading only the partitions that changed since `previous`.

        Changes are detected from the storage file listings, including changes that no cycle made or reported.
        """
        checksums = self._day_listings()
        if previous is None:
            return LakeSnapshot(materialize(self.day_totals()), checksums)
        if checksums == previous.listings:
            return previous
        unchanged_days = {
            day for day in checksums if checksums[day] == previous.listings.get(day)
        }
        totals = self.day_totals(sorted(checksums.keys() - unchanged_days)).union(
            previous.totals.filter(is_in_days(unchanged_days))
        )
        return LakeSnapshot(materialize(totals.hint("rebalance")), checksums)

    def _day_listings(self) -> dict[date, int]:
        """Collect one checksum per day, computed over file keys, sizes and timestamps in the lake and the bucket."""
        zones = (
            self.raw,
            self.processed.events,
            self.raw_mirror,
            self.processed_mirror,
        )
        listings = [
            list_zone(zone.spark, zone.root).withColumn("root", lit(zone.root))
            for zone in zones
        ]
        files = reduce(DataFrame.union, listings)
        files_by_day = files.groupBy(
            extract_partition_date(col("object_key"), "", ".+").alias("folder_day")
        )
        return dict(
            files_by_day.agg(bit_xor(xxhash64(*files.columns)))
            .dropna(subset=["folder_day"])
            .collect()
        )
