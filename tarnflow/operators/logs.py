"""Filters for collected producer and consumer logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def has_log_message(*messages: str) -> Column:
    """Check whether a log row's message exactly matches any of `messages`."""
    return col("message").isin(*messages)


def select_log_rows(
    logs: DataFrame, condition: Column, *extra_fields: str
) -> DataFrame:
    """Filter logs, extract the given `extra` fields as columns, and deduplicate rows shipped more than once."""
    extra_columns = [col("extra")[name].alias(name) for name in extra_fields]
    return (
        logs.filter(condition)
        .select("log_id", "process_name", "logged_at", "message", *extra_columns)
        .distinct()
    )
