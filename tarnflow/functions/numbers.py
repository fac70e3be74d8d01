"""Null-safe arithmetic, conditional aggregates and hashing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    count_if,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

_DECIMAL_NUMBER = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
# Spark's JSON reader returns these when a number that overflows a double is read as a string.
_INFINITY_LITERALS = ('"Infinity"', '"-Infinity"')


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid. Stricter than a plain cast."""
    decimal = when(text.rlike(_DECIMAL_NUMBER), text)
    return decimal.when(text.isin(*_INFINITY_LITERALS), btrim(text, lit('"'))).try_cast(
        "double"
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if there are none."""
    return total(when(condition, value))


def count_by_value(label: Column, values: Iterable[str]) -> list[Column]:
    """Build one count aggregate per label value, aliased to that value."""
    return [count_if(label == value).alias(value) for value in values]


def rate_per_second(amount: Column, seconds: Column) -> Column:
    """Return the per-second rate, or null if the duration is not positive."""
    return when(seconds > 0, amount / seconds)


def salt_hash(*columns: str) -> Column:
    """Hash the columns for salting, including the partition ID so duplicates from different partitions spread out.

    Unlike a random salt, the result is deterministic across task retries.
    """
    return xxhash64(spark_partition_id(), *columns)
