"""Incrementally sync a zone to an object store, copying only missing or changed objects.

In strict mode a failed copy fails the job. Otherwise it is reported in the `error` column and other copies continue.
"""

import logging
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from tarnflow.functions.keys import is_in_days, extract_partition_date
from tarnflow.operators.joins import lookup_join
from tarnflow.scratch import materialize, materialize_with_metric
from tarnflow.service_log import log_event
from tarnflow.sources.batch_table import BatchTable, make_unique_batch_id
from tarnflow.sources.day_table import DayTable
from tarnflow.sources.filesystem import STORE_ERRORS
from tarnflow.sources.objects import (
    copy_objects,
    list_objects,
    with_checksums,
    write_line_objects,
)

_FILE_VERSION_COLUMNS = ["object_key", "size_bytes", "modified_at"]
_CHECKSUM_SCHEMA = (
    "object_key string, size_bytes bigint, modified_at timestamp, checksum string"
)


def compare_listings(local_listing: DataFrame, bucket_listing: DataFrame) -> DataFrame:
    """Return the `local` entry, `bucket` entry and `status` per `object_key`. Checksums are compared if both exist."""

    def nest_metadata(listing: DataFrame, alias: str) -> DataFrame:
        return listing.select(
            "object_key", struct("size_bytes", "checksum").alias(alias)
        )

    def field_differs(name: str) -> Column:
        return col("local")[name] != col("bucket")[name]

    status = (
        when(col("local").isNull(), "bucket_only")
        .when(col("bucket").isNull(), "missing")
        .when(field_differs("size_bytes") | field_differs("checksum"), "differs")
        .otherwise("in_sync")
    )
    joined = nest_metadata(local_listing, "local").join(
        nest_metadata(bucket_listing, "bucket"), "object_key", "full"
    )
    return joined.withColumn("status", status)


def mirror_lines(
    local_listing: DataFrame,
    bucket_listing: DataFrame,
    lines: DataFrame,
    bucket_root: str,
    strict: bool = True,
) -> DataFrame:
    """Mirror a zone represented by object listings and a table of lines. Returns the outcome for each key."""
    plan, bytes_to_copy = _build_copy_plan(local_listing, bucket_listing)
    is_empty_file = (col("size_bytes") == 0) & ~col("object_key").endswith("/")
    empty_files = local_listing.filter(is_empty_file).select(
        "object_key", lit(0).alias("line_no")
    )
    content = lines.unionByName(empty_files, allowMissingColumns=True)
    lines_to_copy = lookup_join(
        content, _get_keys_to_copy(plan), ["object_key"], "left_semi"
    )
    return _materialize_report(
        plan, write_line_objects(lines_to_copy, bucket_root, strict, bytes_to_copy)
    )


def mirror_folder(
    spark: SparkSession, source_root: str, bucket_root: str, strict: bool = True
) -> DataFrame:
    """Mirror files with stable names, such as raw zone files, detecting changes by size and checksum."""
    plan, bytes_to_copy = _compare_folders(spark, source_root, bucket_root)
    return _materialize_report(
        plan,
        copy_objects(
            _get_keys_to_copy(plan), source_root, bucket_root, strict, bytes_to_copy
        ),
    )


def mirror_days(source: DayTable, bucket_root: str) -> list[date]:
    """Sync a Parquet table's day partitions to the bucket and return the days written.

    Files are copied under the same keys unless the bucket partition has files absent from the source, as after a
    rebuild. Copying would then duplicate rows, so the partition is compared by content and overwritten if it differs.
    """
    target = DayTable(source.spark, bucket_root, source.schema)
    plan, bytes_to_copy = _compare_folders(source.spark, source.root, bucket_root)
    files = plan.withColumn(
        "folder_day", extract_partition_date(col("object_key"), "", ".+")
    ).dropna(subset=["folder_day"])
    day_states = files.groupBy("folder_day").agg(
        bit_xor(xxhash64("object_key", "local", "bucket")).alias("listings"),
        bool_or(_needs_copy()).alias("due"),
        bool_or(col("status") == "bucket_only").alias("surplus"),
        count("local").alias("own_files"),
    )
    verified_days = BatchTable(
        source.spark,
        f"{bucket_root}/_meta/equal_days",
        "folder_day date, listings bigint",
    )
    unverified_days = materialize(
        day_states.join(verified_days.read(), ["folder_day", "listings"], "left_anti")
    )
    candidates = sorted(unverified_days.filter(col("own_files") > 0).collect())

    days_to_copy = [row.folder_day for row in candidates if row.due and not row.surplus]
    if days_to_copy:
        materialize(
            copy_objects(
                _get_keys_to_copy(files.filter(is_in_days(days_to_copy))),
                source.root,
                bucket_root,
                True,
                bytes_to_copy,
            )
        )
    days_to_overwrite = days_to_compare = [
        row.folder_day for row in candidates if row.surplus
    ]
    if days_to_compare:
        comparison = compare_days(
            source.read(days_to_compare), target.read(days_to_compare)
        )
        days_to_overwrite = [
            row.folder_day for row in comparison.filter(~col("identical")).collect()
        ]
        target.copy_days(source.read(days_to_overwrite), days_to_overwrite)
        verified_days.write(
            unverified_days.filter(
                is_in_days(set(days_to_compare).difference(days_to_overwrite))
            ),
            make_unique_batch_id("run"),
        )
    return sorted(days_to_copy + days_to_overwrite)


def compare_days(source: DataFrame, mirrored: DataFrame) -> DataFrame:
    """Return `source_rows`, `mirrored_rows` and a checksum-based `identical` flag for each `folder_day`."""
    sign = col("side")
    checksum_diff = F.sum(sign * xxhash64(*source.columns).cast("decimal(19, 0)"))
    return (
        source.withColumn("side", lit(1))
        .unionByName(mirrored.withColumn("side", lit(-1)))
        .groupBy("folder_day")
        .agg(
            count_if(sign > 0).alias("source_rows"),
            count_if(sign < 0).alias("mirrored_rows"),
            (checksum_diff == 0).alias("identical"),
        )
    )


def _compare_folders(
    spark: SparkSession, source_root: str, bucket_root: str
) -> tuple[DataFrame, int]:
    roots = {"local": source_root, "bucket": bucket_root}
    checksum_caches = {
        side: BatchTable(
            spark, f"{bucket_root}/_meta/checksums/{side}", _CHECKSUM_SCHEMA
        )
        for side in roots
    }
    return _build_copy_plan(
        *[
            _list_with_checksums(root, checksum_caches[side])
            for side, root in roots.items()
        ]
    )


def _list_with_checksums(root: str, checksum_cache: BatchTable) -> DataFrame:
    """List files with checksums, reading only those not cached for their size and mtime. Caching is best-effort."""
    listing = list_objects(checksum_cache.spark, root).join(
        checksum_cache.read().drop("batch_id").distinct(), _FILE_VERSION_COLUMNS, "left"
    )
    is_cache_miss = col("checksum").isNull()
    listing, uncached_bytes = materialize_with_metric(
        listing, F.sum(when(is_cache_miss, col("size_bytes") + 1))
    )
    if not uncached_bytes:
        return listing
    new_checksums = materialize(
        with_checksums(
            listing.filter(is_cache_miss).drop("checksum"), root, uncached_bytes
        )
    )
    with suppress(*STORE_ERRORS):
        checksum_cache.write(
            new_checksums.hint("rebalance"), make_unique_batch_id("run")
        )
    return listing.filter(~is_cache_miss).unionByName(new_checksums)


def _build_copy_plan(
    local_listing: DataFrame, bucket_listing: DataFrame
) -> tuple[DataFrame, int]:
    """Return the listing comparison and the total bytes to copy."""
    return materialize_with_metric(
        compare_listings(local_listing, bucket_listing),
        F.sum(when(_needs_copy(), col("local.size_bytes"))),
    )


def _needs_copy() -> Column:
    return col("status").isin("missing", "differs")


def _get_keys_to_copy(plan: DataFrame) -> DataFrame:
    return plan.filter(_needs_copy()).select("object_key")


def _materialize_report(plan: DataFrame, copy_results: DataFrame) -> DataFrame:
    """Run the copies by materializing their results, so that reading the report does not trigger them again."""
    copy_results, failed_count = materialize_with_metric(copy_results, count("error"))
    if failed_count:
        log_event("mirror_failed", logging.WARNING, files=failed_count)
    return (
        plan.drop("local", "bucket")
        .join(copy_results, "object_key", "left")
        .fillna(0, ["copied_lines", "copied_bytes"])
    )
