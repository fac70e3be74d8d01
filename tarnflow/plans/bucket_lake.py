"""A data lake stored entirely in one bucket, with no durable state on local disks."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tarnflow.plans.convert import ConversionResult, convert_new_batches
from tarnflow.plans.save import event_quarantine_table, save_batches
from tarnflow.sources.filesystem import STORE_ERRORS, StorePath, format_store_error
from tarnflow.sources.processed_zone import ProcessedZone
from tarnflow.sources.raw_zone import RawZone


class StoreUnavailable(OSError):
    """Raised when the lake has no usable, writable storage."""


class BucketLake:
    """The `raw` and `processed` zones and the `quarantine` under one root, such as `s3a://bucket/lake`.

    Every read and write goes by the session's Hadoop settings for that store. Opening the lake tries a write, so a
    missing connector, wrong keys or a read-only bucket stop a job before it has read anything. So does a root that
    turns out to be a machine's own disk, unless `allow_local` is on. `store` is the scheme of the root.
    """

    def __init__(
        self, spark: SparkSession, root: str, allow_local: bool = False
    ) -> None:
        try:
            self.store = urlsplit(StorePath(spark, root).uri()).scheme
            if self.store == "file" and not allow_local:
                raise OSError("it is a local folder")
            with StorePath(spark, root).new_subfolder() as probe_dir:
                StorePath(spark, f"{probe_dir}/written").write_lines([])
        except STORE_ERRORS as exc:
            raise StoreUnavailable(
                f"Cannot keep a lake in {root!r}: {format_store_error(exc)}"
            ) from exc
        self.raw = RawZone(spark, f"{root}/data/raw/events")
        self.processed = ProcessedZone(spark, f"{root}/data/processed/events")
        self.quarantine = event_quarantine_table(
            spark, f"{root}/data/quarantine/events"
        )

    def load(self, events: DataFrame) -> ConversionResult:
        """Save outbox rows that have a `batch_id` and convert those batches. Reloading a batch is idempotent.

        The call fails if the store rejects a write. There is no fallback storage.
        """
        save_batches(events, self.raw, self.quarantine)
        return convert_new_batches(self.raw, self.processed)
