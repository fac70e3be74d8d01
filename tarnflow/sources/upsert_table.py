"""A Parquet table with one current row per key, maintained by a streaming job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from tarnflow.sources.batch_table import BatchTable
from tarnflow.sources.filesystem import StorePath

BATCHES_PER_SNAPSHOT = 30


class UpsertTable:
    """A merge-on-read table. Each batch writes only its changed keys, and periodic snapshots compact all prior batches.

    Write cost therefore scales with the changes and read cost with the table size, however long the stream has run.
    Folders older than the latest snapshot are no longer read and can be expired by the store's lifecycle rules.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        every: int = BATCHES_PER_SNAPSHOT,
    ) -> None:
        self._keys = keys
        self._every = every
        self._changes = BatchTable(
            spark, f"{root}/changes", f"{schema}, withdrawn boolean"
        )
        self._snapshots = BatchTable(spark, f"{root}/snapshots", self._changes.schema)

    def write(self, changes: DataFrame, batch_id: str) -> None:
        """Upsert at most one row per key. A row with `withdrawn` set to true is a tombstone that deletes its key."""
        self._changes.write(_with_withdrawn_flag(changes), batch_id)
        if len(self._live_batches()[1]) >= self._every:
            self._snapshots.write(_with_withdrawn_flag(self.read()), batch_id)
            self._completion_marker(batch_id).touch()

    def read(self, before: str | None = None) -> DataFrame:
        """Return the latest row for each key, optionally using only the batches earlier than `before`."""
        snapshot_ids, change_ids = self._live_batches(before)
        df = self._changes.read(change_ids)
        if snapshot_ids:
            df = df.union(self._snapshots.read(snapshot_ids))
        if len(snapshot_ids + change_ids) > 1:
            latest = max_by(struct(*df.columns), "batch_id")
            df = df.groupBy(*self._keys).agg(latest.alias("latest")).select("latest.*")
        return df.filter(~col("withdrawn")).drop("withdrawn", "batch_id")

    def _live_batches(self, before: str | None = None) -> tuple[list[str], list[str]]:
        """Return the ids of the latest complete snapshot, if any, and of the change batches after it."""
        change_ids = self._changes.batch_ids(before)
        for snapshot_id in reversed(self._snapshots.batch_ids(before)):
            if self._completion_marker(snapshot_id).exists():
                return [snapshot_id], [
                    batch_id for batch_id in change_ids if batch_id > snapshot_id
                ]
        return [], change_ids

    def _completion_marker(self, snapshot_id: str) -> StorePath:
        return StorePath(
            self._snapshots.spark,
            f"{self._snapshots.root}/batch_id={snapshot_id}/_COMPLETE",
        )


def _with_withdrawn_flag(df: DataFrame) -> DataFrame:
    return df if "withdrawn" in df.columns else df.withColumn("withdrawn", lit(False))
