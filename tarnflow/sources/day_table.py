"""Parquet tables partitioned by year, month and day: the processed zone, its auxiliary tables and stream history."""

from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, count, lit
from pyspark.sql.types import StructType

from tarnflow.functions.keys import (
    DAY_PARTITION_GLOB,
    DAY_PARTITION_COLUMNS,
    day_partition_path,
    day_partition_values,
)
from tarnflow.operators.layout import Layout, gather_thin_days, spread_by_day
from tarnflow.schemas import CLEAN_EVENT_SCHEMA
from tarnflow.sources.filesystem import (
    StorePath,
    no_rows,
    read_parquet_or_empty,
    overwrite_partitions,
)


class WriteResult(NamedTuple):
    """The number of rows written and the day partitions they were written to."""

    rows: int
    days: list[date]


@dataclass(frozen=True)
class DayTable:
    """A table partitioned by the date in `folder_day`. The data files contain the columns in `schema`."""

    spark: SparkSession
    root: str
    schema: str = CLEAN_EVENT_SCHEMA

    def replace_days(
        self, df: DataFrame, days: Iterable[date] = (), layout: Layout = spread_by_day
    ) -> WriteResult:
        """Overwrite the day partitions present in `df`.

        Existing partitions in `days` that receive no rows are truncated. All other partitions are unchanged.
        """
        result = self._write(df, layout)
        for day in self._present(set(days).difference(result.days)):
            no_rows(self.spark, self.schema).write.mode("overwrite").parquet(
                f"{self.root}/{day_partition_path(day)}"
            )
        return result

    def copy_days(self, df: DataFrame, days: Iterable[date] = ()) -> WriteResult:
        """Like `replace_days`, for data read directly from Parquet that may already be ordered by day."""
        return self.replace_days(df, days, gather_thin_days)

    def add_batch(
        self, df: DataFrame, batch_id: str, layout: Layout = spread_by_day
    ) -> WriteResult:
        """Write rows to a `batch_id` subpartition of each day. Replaying the batch overwrites those subpartitions.

        Intended for a stream's history table. Spark requires a uniform partition depth, so the table must have no
        other writers.
        """
        return self._write(df, layout, batch_id=batch_id)

    def read(
        self,
        days: Iterable[date] | None = None,
        before: str | None = None,
        only: str | None = None,
    ) -> DataFrame:
        """Read the table, including `folder_day`. If `days` is given, other partitions are not listed.

        For tables written with `add_batch`, `before` selects strictly earlier batches and `only` selects one batch.
        """
        partition_dirs = (
            None
            if days is None
            else [day_partition_path(day) for day in self._present(days)]
        )
        partition_schema = ", ".join(
            f"{column} string" for column in (*DAY_PARTITION_COLUMNS, "batch_id")
        )
        df = read_parquet_or_empty(
            self.spark, self.root, f"{self.schema}, {partition_schema}", partition_dirs
        )
        if before is not None:
            df = df.filter(col("batch_id") < before)
        if only is not None:
            df = df.filter(col("batch_id") == only)
        return df.select(
            *self._columns(),
            concat_ws("-", *DAY_PARTITION_COLUMNS).try_cast("date").alias("folder_day"),
        )

    def read_range(self, first_day: date, last_day: date = date.max) -> DataFrame:
        """Read the partitions from `first_day` to `last_day`, inclusive."""
        return self.read(day for day in self.days() if first_day <= day <= last_day)

    def days(self) -> list[date]:
        """Return the sorted partition dates, without listing the files in each partition."""
        partition_dates = []
        for year in StorePath(self.spark, self.root).partition_values("year"):
            for month in StorePath(
                self.spark, f"{self.root}/year={year}"
            ).partition_values("month"):
                for day in StorePath(
                    self.spark, f"{self.root}/year={year}/month={month}"
                ).partition_values("day"):
                    with suppress(ValueError):
                        partition_dates.append(
                            date.fromisoformat(f"{year}-{month}-{day}")
                        )
        return partition_dates

    def file_keys(self) -> list[str]:
        """Return the relative keys of the Spark part files directly under the day partitions."""
        return StorePath(self.spark, self.root).keys_like(
            f"{DAY_PARTITION_GLOB}/part-*"
        )

    def _present(self, days: Iterable[date]) -> list[date]:
        return [
            day
            for day in sorted(set(days))
            if StorePath(self.spark, f"{self.root}/{day_partition_path(day)}").exists()
        ]

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def _write(
        self, df: DataFrame, layout: Layout, **subpartitions: str
    ) -> WriteResult:
        partition_cols = day_partition_values(col("folder_day")) | {
            name: lit(value) for name, value in subpartitions.items()
        }
        days = concat_ws(" ", collect_set("folder_day").cast("array<string>"))
        metrics = Observation()
        output_df = (
            layout(df.select(*self._columns(), "folder_day"))
            .observe(metrics, count("*").alias("rows"), days.alias("days"))
            .withColumns(partition_cols)
            .drop("folder_day")
        )
        overwrite_partitions(output_df, self.root, list(partition_cols))
        return WriteResult(
            metrics.get["rows"],
            sorted(map(date.fromisoformat, metrics.get["days"].split())),
        )
