"""Build and parse object keys for the year=/month=/day= partition layout of the raw and processed zones."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substr,
    substring,
    substring_index,
    when,
)

# Object store prefixes and file naming conventions for each zone.
RAW_PREFIX = "data/raw/events/"
RAW_SUFFIX = ".jsonl"
BATCH_FILE_PREFIX = "events_"
PROCESSED_PREFIX = "data/processed/events/"
PROCESSED_FILE = "events.parquet"

DAY_PARTITION_COLUMNS = ("year", "month", "day")
DAY_PARTITION_GLOB = "year=*/month=*/day=*"

# Matches the part identifier within a batch and day: a part number suffix, or a part file in a batch directory.
_PART_FILE_PATTERN = (
    rf"\.part-\d{{5,}}(?=\Q{RAW_SUFFIX}\E\z)|(/batch_id=[^/]+)/part-[^/]+\z"
)


def day_partition_path(day: date) -> str:
    """Return the relative partition path for a date."""
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def parse_partition_date(key: str) -> date:
    """Parse the partition date from a relative key. The key must start with a day partition path."""
    return date(
        *(
            int(segment.partition("=")[2])
            for segment in key.split("/")[: len(DAY_PARTITION_COLUMNS)]
        )
    )


def is_in_days(days: Iterable[date]) -> Column:
    """Return whether `folder_day` is in `days`. Compares strings because PySpark mishandles years before 1000."""
    return col("folder_day").cast("string").isin([day.isoformat() for day in days])


def day_partition_values(day: Column) -> dict[str, Column]:
    """Return the zero-padded partition values for a date, keyed by partition column."""
    date_str = day.cast("string")
    return {
        "year": substring(date_str, 1, 4),
        "month": substring(date_str, 6, 2),
        "day": substring(date_str, 9, 2),
    }


def day_partition_path_column(day: Column) -> Column:
    """Return the relative partition path for each date in a column."""
    year, month, day_of_month = day_partition_values(day).values()
    return concat(lit("year="), year, lit("/month="), month, lit("/day="), day_of_month)


def extract_partition_date(key: Column, prefix: str, name_pattern: str) -> Column:
    """Extract the date from a key matching `prefix`, a day partition and `name_pattern`. Other keys return null."""
    matches_layout = key.rlike(
        rf"\A\Q{prefix}\Eyear=(?!0000)\d{{4}}/month=\d\d/day=\d\d/(?:{name_pattern})\z"
    )
    layout = f"{prefix}year=YYYY/month=MM/day=DD"
    parts = [
        substring(key, layout.rindex(part) + 1, len(part))
        for part in ("YYYY", "MM", "DD")
    ]
    return when(matches_layout, concat_ws("-", *parts).try_cast("date"))


def raw_file_day(key: Column) -> Column:
    """Return the partition date of a raw data file, or null for any other key or an invalid date."""
    return extract_partition_date(key, RAW_PREFIX, rf"[^/]*\Q{RAW_SUFFIX}\E")


def raw_file_key(day: date, batch_id: str, part: int) -> str:
    """Build the relative key of a batch file in a day partition. Files after the first get a part number suffix."""
    return f"{day_partition_path(day)}/{BATCH_FILE_PREFIX}{batch_id}{f'.part-{part:05d}' if part else ''}{RAW_SUFFIX}"


def logical_file_key(key: Column) -> Column:
    """Normalize all part files of the same batch and day to one logical key. Other keys are unchanged."""
    return when(
        key.contains("part-"), regexp_replace(key, _PART_FILE_PATTERN, "$1")
    ).otherwise(key)


def relative_raw_key(key: Column) -> Column:
    """Strip the raw zone's object store prefix from a key, if present."""
    return when(
        key.startswith(RAW_PREFIX), substr(key, lit(len(RAW_PREFIX) + 1))
    ).otherwise(key)


def raw_file_batch(key: Column) -> Column:
    """Extract the batch id from a raw file's name or its batch directory. Returns null if neither contains one."""
    name = substring_index(logical_file_key(key), "/", -1)
    id_from_file = substring(
        name,
        len(BATCH_FILE_PREFIX) + 1,
        length(name) - len(BATCH_FILE_PREFIX + RAW_SUFFIX),
    )
    id_from_directory = nullif(regexp_extract(key, "/batch_id=([^/]+)/", 1), lit(""))
    return when(name.startswith(BATCH_FILE_PREFIX), id_from_file).otherwise(
        id_from_directory
    )


def processed_file_day(key: Column) -> Column:
    """Return the partition date of a committed Parquet file, or null for marker, in-progress and unrelated files."""
    return extract_partition_date(key, PROCESSED_PREFIX, rf"\Q{PROCESSED_FILE}\E")


def processed_key(day: Column) -> Column:
    """Build the object key that represents a converted day partition in a processed zone listing."""
    return concat(
        lit(PROCESSED_PREFIX), day_partition_path_column(day), lit(f"/{PROCESSED_FILE}")
    )
