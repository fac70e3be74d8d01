"""Column expressions for load-test samples."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, when

from tarnflow.functions.numbers import finite_or_null

PRODUCER, CONSUMER = ROLES = ("producer", "consumer")


def has_role(*roles: str) -> Column:
    """Return whether the sample's worker has one of the given roles."""
    return col("worker_role").isin(*roles)


def succeeded() -> Column:
    """Return whether the send or receipt succeeded."""
    return col("error_text").isNull()


def measured_latency() -> Column:
    """Return the sample's latency, or null if the sample failed or its latency is not finite."""
    return when(succeeded(), finite_or_null(col("latency_ms")))


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count successes as `events` and failures as `errors`."""
    return [count_if(succeeded()).alias("events"), count("error_text").alias("errors")]
