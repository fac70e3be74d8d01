"""Reports built from the zones' object listings, without reading file contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    replace,
    when,
)

from tarnflow.functions.keys import (
    RAW_PREFIX,
    RAW_SUFFIX,
    processed_key,
    raw_file_batch,
    raw_file_day,
)
from tarnflow.functions.numbers import sum_if
from tarnflow.operators.joins import lookup_join
from tarnflow.operators.ordered import with_row_number
from tarnflow.sources.listing import get_converted_days, filter_by_store

SMALL_FILE_BYTES = 4096


def build_file_manifest(raw_objects: DataFrame) -> DataFrame:
    """List local raw files with their day, Parquet target and rank within the day, or flag them as skipped."""
    key = col("object_key")
    day = col("folder_day")
    files = (
        filter_by_store(raw_objects, "local")
        .filter(key.startswith(RAW_PREFIX) & key.endswith(RAW_SUFFIX))
        .select(key, raw_file_day(key).alias("folder_day"), "size_bytes")
    )
    return with_row_number(files, ["folder_day"], ["object_key"]).select(
        key,
        when(day.isNull(), "skipped").otherwise("ok").alias("status"),
        day,
        processed_key(day).alias("target_key"),
        when(day.isNotNull(), raw_file_batch(key)).alias("batch_id"),
        when(day.isNotNull(), col("row_no")).alias("file_no"),
        "size_bytes",
    )


def compute_conversion_backlog(
    raw_objects: DataFrame, processed_objects: DataFrame
) -> DataFrame:
    """Classify each day as `pending`, `stale` (has late files), `current` or `processed_only` (has no raw files)."""
    converted_days = get_converted_days(processed_objects)
    files = filter_by_store(raw_objects, "local").withColumn(
        "folder_day", raw_file_day(col("object_key"))
    )
    files = lookup_join(
        files.dropna(subset=["folder_day"]), converted_days, ["folder_day"], "left"
    )
    needs_conversion = coalesce(
        col("modified_at") > col("converted_at"), col("object_key").isNotNull()
    )
    status = (
        when(F.max("converted_at").isNull(), "pending")
        .when(count("object_key") == 0, "processed_only")
        .when(count_if(needs_conversion) > 0, "stale")
        .otherwise("current")
    )
    return (
        files.unionByName(converted_days, allowMissingColumns=True)
        .groupBy("folder_day")
        .agg(
            status.alias("status"),
            count("object_key").alias("raw_files"),
            F.max("converted_at").alias("converted_at"),
            count_if(needs_conversion).alias("waiting_files"),
            sum_if(needs_conversion, col("size_bytes")).alias("waiting_bytes"),
        )
    )


def summarize_usage_by_month(
    raw_objects: DataFrame, processed_objects: DataFrame
) -> DataFrame:
    """Count files, bytes and small files per store and month, with a total for each store."""
    raw = raw_objects.withColumn("area", concat(lit("raw_"), "store_name"))
    objects = raw.unionByName(
        processed_objects.withColumn("area", lit("processed")), allowMissingColumns=True
    )
    month_path = regexp_extract("object_key", r"/year=(\d{4}/month=\d\d)/", 1)
    month = when(month_path == "", "unfiled").otherwise(
        replace(month_path, lit("/month="), lit("-"))
    )
    return (
        objects.withColumn("folder_month", explode(array(month, lit("all"))))
        .groupBy("area", "folder_month")
        .agg(
            count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
            count_if(col("size_bytes") < SMALL_FILE_BYTES).alias("small_files"),
            F.max("modified_at").alias("last_modified"),
        )
    )
