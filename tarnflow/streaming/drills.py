"""Utilities for recovery drills: replay recorded traffic in batches and inject faults."""

from dataclasses import dataclass, replace
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnflow.functions.numbers import salt_hash
from tarnflow.scratch import create_scratch_folder
from tarnflow.sources.dead_letters import DEFAULT_DEAD_LETTER_TOPIC
from tarnflow.sources.filesystem import StorePath
from tarnflow.sources.raw_zone import RawZone
from tarnflow.sources.tables import read_table, table_path
from tarnflow.sources.topics import FolderTopics, Published
from tarnflow.streaming.job import StreamJob


class PlannedCrash(RuntimeError):
    """Raised to simulate a crash during a recovery drill."""


@dataclass(frozen=True)
class TopicsInOutage(FolderTopics):
    """Simulates an outage of every topic except the dead-letter topic."""

    def publish(self, messages: DataFrame) -> Published:
        """Publish dead letters, or raise `ConnectionError` if any message targets another topic."""
        if not messages.filter(col("topic") != DEFAULT_DEAD_LETTER_TOPIC).isEmpty():
            raise ConnectionError("The topics are down for a drill.")
        return super().publish(messages)


def prepare_batched_source(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    num_batches: int,
    *order_by: str,
) -> tuple[str, int]:
    """Return the source path and files per trigger needed to stream a table in about `num_batches` batches.

    A table with enough files is streamed in place. Otherwise, a scratch copy is range-partitioned on `order_by`.
    """
    df = read_table(spark, data_dir, table_name)
    num_files = len(df.inputFiles())
    if num_files >= num_batches:
        return table_path(data_dir, table_name), num_files // num_batches
    replay_path = f"{create_scratch_folder(spark, 'replay')}/{table_name}"
    parallelism = spark.sparkContext.defaultParallelism
    partitioned = df.withColumn("tie", salt_hash()).repartitionByRange(
        num_batches * parallelism, *order_by, "tie"
    )
    partitioned.drop("tie").write.parquet(replay_path)
    return replay_path, parallelism


def crash_before_commit(job: StreamJob, after_batches: int = 1) -> bool:
    """Run a job and crash it between writing a batch and committing it. Return whether the crash occurred."""
    batch_counter = count(1)

    def store_then_crash(batch_df: DataFrame, batch_id: str) -> None:
        job.store_batch(batch_df, batch_id)
        if next(batch_counter) == after_batches:
            raise PlannedCrash(f"Stopping before batch {batch_id} is committed.")

    return drain_until_failure(replace(job, store_batch=store_then_crash), PlannedCrash)


def drain_until_failure(job: StreamJob, expected_error: type[Exception]) -> bool:
    """Drain a job and return whether it failed with `expected_error`. Other errors are re-raised."""
    try:
        job.drain()
    except StreamingQueryException as exc:
        if f"{expected_error.__name__}:" not in str(exc):
            raise
        return True
    return False


def create_unwritable_zone(spark: SparkSession) -> RawZone:
    """Create a raw zone where every write fails, because its parent path is a file rather than a directory."""
    blocking_file = f"{create_scratch_folder(spark, 'outage')}/store"
    StorePath(spark, blocking_file).touch()
    return RawZone(spark, f"{blocking_file}/raw")
