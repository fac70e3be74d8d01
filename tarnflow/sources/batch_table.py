"""Parquet tables partitioned by batch ID."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tarnflow.sources.filesystem import (
    StorePath,
    read_parquet_or_empty,
    overwrite_partitions,
)


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by `batch_id`. Rewriting a batch overwrites its partition."""

    spark: SparkSession
    root: str
    schema: str

    def write(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Cast `df` to the table schema and write it under `batch_id`, defaulting to its own `batch_id` column."""
        schema_cols = [
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self.schema)
        ]
        batch_col = col("batch_id") if batch_id is None else lit(batch_id)
        overwrite_partitions(
            df.select(*schema_cols, batch_col.alias("batch_id")),
            self.root,
            ["batch_id"],
        )

    def write_row(self, batch_id: str, **values: object) -> None:
        """Write a single-row batch."""
        df = self.spark.range(1, numPartitions=1)
        self.write(
            df.withColumns({name: lit(value) for name, value in values.items()}),
            batch_id,
        )

    def read(self, batch_ids: Sequence[str] | None = None) -> DataFrame:
        """Read all batches, or only the given ones, including the `batch_id` column. The given batches must exist."""
        partition_dirs = (
            None
            if batch_ids is None
            else [f"batch_id={batch_id}" for batch_id in batch_ids]
        )
        return read_parquet_or_empty(
            self.spark, self.root, f"{self.schema}, batch_id string", partition_dirs
        )

    def batch_ids(self, before: str | None = None) -> list[str]:
        """Return the sorted batch IDs. A replayed batch passes its own ID as `before` to exclude its first attempt."""
        stored_ids = StorePath(self.spark, self.root).partition_values("batch_id")
        return [
            batch_id for batch_id in stored_ids if before is None or batch_id < before
        ]

    def has(self, batch_id: str) -> bool:
        """Check whether a batch exists, without listing partitions."""
        return StorePath(self.spark, f"{self.root}/batch_id={batch_id}").exists()

    def read_previous(self, batch_id: str) -> DataFrame:
        """Read the latest batch with the same prefix that precedes a numbered batch, without listing partitions."""
        prefix, _, batch_no = batch_id.rpartition("-")
        previous_ids = (
            make_numbered_batch_id(prefix, previous_no)
            for previous_no in reversed(range(int(batch_no)))
        )
        return self.read(list(islice(filter(self.has, previous_ids), 1)))

    def next_batch_no(self) -> int:
        """Return the next batch number: the count of stored batches plus one."""
        return len(self.batch_ids()) + 1


def make_numbered_batch_id(prefix: str, batch_no: int) -> str:
    """Build a batch ID that is stable across replays and sorts by batch number within its prefix."""
    return f"{prefix}-{batch_no:010d}"


def make_unique_batch_id(prefix: str) -> str:
    """Generate a unique batch ID for a write that must never overwrite an existing batch."""
    return f"{prefix}-{uuid.uuid4().hex}"
