"""Shared streaming job definition: a streaming DataFrame, a batch writer, and a checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarnflow.scratch import cached
from tarnflow.session import with_defaults
from tarnflow.sources.batch_table import make_numbered_batch_id

# State grows with the number of keys, so use RocksDB to keep it on local disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchWriter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is configured and ready to run.

    Spark determines a batch's contents before `store_batch` runs, and commits progress only after it returns. An
    interrupted batch is replayed with the same rows and id, so writers that overwrite by batch id get
    exactly-once semantics. Batch ids have a prefix derived from the checkpoint's query id, which prevents a new
    stream from overwriting an old stream's batches.
    """

    rows: DataFrame
    store_batch: BatchWriter
    checkpoint: str
    output_mode: str = "append"

    def start(self, interval: str) -> StreamingQuery:
        """Run in the background, triggering one micro-batch per `interval`, such as "60 seconds"."""
        return self._start(processingTime=interval)

    def drain(self) -> None:
        """Process all data currently available in the source, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger_options: object) -> StreamingQuery:
        spark = self.rows.sparkSession

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.store_batch(
                batch_df,
                make_numbered_batch_id(query_id.rpartition("-")[2], batch_number),
            )

        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger_options)
        )
        with with_defaults(spark, _get_state_settings(spark)):
            return writer.option("checkpointLocation", self.checkpoint).start()


def with_cached_batch(store_batch: BatchWriter) -> BatchWriter:
    """Wrap a writer to cache its batch, so the source is read and counted only once across multiple actions."""

    def store_cached(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            store_batch(batch_df, batch_id)

    return store_cached


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, matching shuffle partitions to the default parallelism in local mode.

    Each shuffle partition has its own state store, so Spark's default of 200 is excessive on a single machine.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(sc.defaultParallelism)
        }
    return STATE_SETTINGS
