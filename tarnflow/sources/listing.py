"""File listings that identify each file by its object key relative to a root path."""

from collections.abc import Sequence
from itertools import compress
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    instr,
    lit,
    replace,
    substr,
    timestamp_millis,
    url_decode,
    when,
)

from tarnflow.functions.keys import DAY_PARTITION_GLOB, RAW_SUFFIX, processed_file_day
from tarnflow.sources.filesystem import (
    StorePath,
    parallel_map,
    literal_glob,
    create_local_dataframe,
)
from tarnflow.sources.objects import list_objects
from tarnflow.sources.stores import store_at


def list_zone(
    spark: SparkSession, root: str, day_folders: Sequence[str] | None = None
) -> DataFrame:
    """List the `object_key`, `size_bytes` and `modified_at` of a zone's files, including hidden raw files.

    Where possible the listing runs on executors, so no single process holds all of it and empty files are included.
    """
    if store_at(spark, root).shares_spark_settings():
        return list_objects(spark, root, day_folders)
    hidden_rows = [
        (key, *StorePath(spark, f"{root}/{key}").size_and_time())
        for key in list_hidden_keys(spark, root, day_folders)
    ]
    hidden_df = create_local_dataframe(
        spark, hidden_rows, "key string, bytes bigint, time bigint"
    )
    return list_files(spark, root, day_folders).union(
        hidden_df.withColumn("time", timestamp_millis("time"))
    )


def list_hidden_keys(
    spark: SparkSession, root: str, day_folders: Sequence[str] | None = None
) -> list[str]:
    """List raw files in day partitions whose names start with `_` or `.`, which Spark's readers skip as metadata."""
    zone = StorePath(spark, root)
    partition_dirs = [DAY_PARTITION_GLOB] if day_folders is None else day_folders
    return sorted(
        set().union(
            *parallel_map(
                lambda day: zone.keys_like(f"{day}/{{[_.]*,}}{RAW_SUFFIX}"),
                partition_dirs,
            )
        )
    )


def list_files(
    spark: SparkSession, root: str, keys: Sequence[str] | None = None
) -> DataFrame:
    """List the `object_key`, `size_bytes` and `modified_at` of the non-hidden, non-empty files that Spark reads."""
    return scan_files(spark, root, "binaryFile", keys).select(
        "object_key",
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
    )


def scan_files(
    spark: SparkSession,
    root: str,
    file_format: str,
    keys: Sequence[str] | None = None,
    names: str = "*",
) -> DataFrame:
    """Read files matching the `names` glob under `root`, or only at or under `keys`, and add an `object_key` column."""
    paths = [root] if keys is None else [f"{root}/{key}" for key in keys]
    exists_mask = parallel_map(lambda path: StorePath(spark, path).exists(), paths)
    existing_paths = [literal_glob(path) for path in compress(paths, exists_mask)]
    df = spark.read.load(
        existing_paths,
        file_format,
        recursiveFileLookup=True,
        pathGlobFilter=names,
        lineSep="\n",
    )

    root_uri = urlsplit(StorePath(spark, root).uri())
    prefix = f"{root_uri.netloc}{root_uri.path}/"
    uri = col("_metadata.file_path")
    relative_path = substr(uri, instr(uri, prefix) + len(prefix))
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return df.withColumn(
        "object_key", when(uri.contains("%"), decoded_path).otherwise(relative_path)
    )


def filter_by_store(raw_objects: DataFrame, store_name: str) -> DataFrame:
    """Filter the raw zone listing to a single store."""
    return raw_objects.filter(col("store_name") == store_name)


def get_converted_days(processed_objects: DataFrame) -> DataFrame:
    """Return the `folder_day` and `converted_at` of each completed file in a processed zone listing."""
    days = processed_objects.select(
        processed_file_day(col("object_key")).alias("folder_day"),
        col("modified_at").alias("converted_at"),
    )
    return days.filter(col("folder_day").isNotNull())
