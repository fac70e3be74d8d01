"""ISO-8601 parsing and formatting, and UTC date arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    left,
    length,
    lit,
    replace,
    substr,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE_S = 60
HOUR_S = 60 * MINUTE_S
DAY_S = 24 * HOUR_S
MICROS_PER_S = 1_000_000

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_8601 = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    rf"(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d{{1,6}})?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
)
_DATE_LENGTH = len("YYYY-MM-DD")
_OFFSET_LENGTH = len("+HH:MM")


def written_day(text: Column) -> Column:
    """Extract the date part of an ISO-8601 string, ignoring its UTC offset. Return null for invalid input."""
    return when(
        text.rlike(_ISO_8601), substring(text, 1, _DATE_LENGTH).try_cast("date")
    )


def has_utc_offset(text: Column) -> Column:
    """Check whether a valid ISO-8601 string ends with a numeric UTC offset."""
    return (length(text) > _DATE_LENGTH) & substring(text, -_OFFSET_LENGTH, 1).isin(
        "+", "-"
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset. Return null for invalid input.

    A plain cast is too permissive, depends on the session time zone and rejects an offset directly after the
    minutes. Instead, the local time is padded to whole seconds, parsed as UTC and then adjusted by the offset.
    """
    has_offset = has_utc_offset(text)
    local_length = length(text) - when(has_offset, _OFFSET_LENGTH).when(
        text.endswith("Z"), 1
    ).otherwise(0)
    padding = substr(lit("YYYY-MM-DDT00:00:00"), local_length + 1)
    local_ts = concat(left(text, local_length), padding, lit("Z")).try_cast("timestamp")
    minutes = substring(text, -5, 2).try_cast("bigint") * 60 + substring(
        text, -2, 2
    ).try_cast("bigint")
    offset = (
        when(~has_offset, 0)
        .when(substring(text, -_OFFSET_LENGTH, 1) == "+", minutes)
        .otherwise(-minutes)
    )
    instant = timestamp_micros(
        unix_micros(local_ts) - offset * (MINUTE_S * MICROS_PER_S)
    )
    return when(text.rlike(_ISO_8601), instant)


def format_instant(instant: Column) -> Column:
    """Format a timestamp as ISO-8601 in UTC with no zone suffix, omitting fractional seconds when they are zero."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(instant), lit("1970-01-01").cast("timestamp_ntz")
    )
    return replace(
        date_format(utc_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), lit(".000000"), lit("")
    )


def period_index(instant: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counting from the Unix epoch."""
    return floor(unix_seconds(instant) / period_seconds)


def period_start(index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_seconds(index.cast("bigint") * period_seconds)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(instant, DAY_S).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in whole microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_S
