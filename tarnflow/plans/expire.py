"""Raw zone retention: mark old files for deletion once their events are verified to be in the processed zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)

from tarnflow.functions.keys import is_in_days
from tarnflow.functions.numbers import total
from tarnflow.operators.clean import clean_lines, is_valid_line
from tarnflow.operators.joins import lookup_join
from tarnflow.schemas import CLEAN_COLUMNS
from tarnflow.scratch import materialize, stage_table
from tarnflow.sources.batch_table import BatchTable, make_numbered_batch_id
from tarnflow.sources.processed_zone import QUARANTINE_LINE_SCHEMA
from tarnflow.sources.raw_zone import RawSource

RETENTION = timedelta(days=7)


class RawExpiry:
    """Tracks deletable files in `released` and their unconverted lines in `quarantine`, both stored under `root`.

    Nothing is deleted here. The `released` table is the input for the object store's own batch deletion.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.released = BatchTable(
            spark, f"{root}/released", "object_key string, freed_bytes bigint"
        )
        self.quarantine = BatchTable(
            spark, f"{root}/quarantine", QUARANTINE_LINE_SCHEMA
        )

    def release(
        self,
        source: RawSource,
        file_times: DataFrame,
        processed_events: DataFrame,
        as_of: datetime,
        max_age: timedelta = RETENTION,
    ) -> DataFrame:
        """Reconcile unreleased partition files older than `max_age` per `file_times`, and release those that pass.

        A valid line is missing if no row in `processed_events` matches it on all columns, including `folder_day`.
        Returns each file's `missing_lines`, `status` ("held" if any are missing, else "expired") and `freed_bytes`.
        """
        old_files = file_times.filter(col("modified_at") < as_of - max_age).join(
            self.released.read(), "object_key", "anti"
        )
        part_files = (
            source.files()
            .select(explode("parts").alias("object_key"), "folder_day")
            .dropna()
        )
        candidates = materialize(
            part_files.join(old_files, "object_key", "left_semi").withColumn(
                "parts", array("object_key")
            )
        )
        days = [
            row.folder_day
            for row in candidates.select("folder_day").distinct().collect()
        ]

        raw_lines = source.lines_of(candidates, days)
        row_hash = unhex(sha2(_row_comparison_key(), 256))
        lines = stage_table(
            clean_lines(raw_lines.withColumn("sent", col("line_text"))).select(
                *raw_lines.drop("line_text").columns,
                col("outcome").alias("reason"),
                when(is_valid_line(), row_hash).alias("content"),
                when(~is_valid_line(), col("sent")).alias("line_text"),
                (octet_length("sent") + 1).alias("bytes"),
            ),
            "expiring-lines",
        )
        file_statuses = materialize(
            _reconcile_lines(
                lines,
                processed_events.filter(is_in_days(days)).select(
                    row_hash.alias("content")
                ),
            )
        )

        expired_files = file_statuses.filter(col("status") == "expired")
        unconverted_lines = source.numbered(lines, ~col("reason").isin("kept", "blank"))
        batch_id = make_numbered_batch_id("run", self.released.next_batch_no())
        self.quarantine.write(
            lookup_join(
                unconverted_lines, expired_files, ["object_key"], "left_semi"
            ).hint("rebalance"),
            batch_id,
        )
        self.released.write(expired_files, batch_id)
        return file_statuses


def _reconcile_lines(lines: DataFrame, processed_hashes: DataFrame) -> DataFrame:
    """Compute each file's status. Hashes are deduplicated before the anti join; only missing ones are joined back."""
    missing_hashes = (
        lines.select("content")
        .dropna()
        .distinct()
        .join(processed_hashes.distinct(), "content", "left_anti")
    )
    flagged_lines = lookup_join(
        lines, missing_hashes.withColumn("missing", lit(True)), ["content"], "left"
    )
    missing_count = count("missing")
    return flagged_lines.groupBy("object_key").agg(
        when(missing_count > 0, "held").otherwise("expired").alias("status"),
        missing_count.alias("missing_lines"),
        when(missing_count > 0, 0).otherwise(total("bytes")).alias("freed_bytes"),
    )


def _row_comparison_key() -> Column:
    """Build a JSON key for exact, null-safe comparison of cleaned rows, with microsecond timestamp precision."""
    normalized = {
        "event_timestamp": unix_micros("event_timestamp"),
        "amount": col("amount") + 0.0,
    }
    return to_json(
        struct(
            *[normalized.get(name, col(name)).alias(name) for name in CLEAN_COLUMNS],
            "folder_day",
        )
    )
