"""Validate the processed zone against the documented event format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tarnflow.functions.events import is_purchase
from tarnflow.functions.numbers import count_by_value
from tarnflow.schemas import (
    AMOUNT_RANGE,
    CLEAN_COLUMNS,
    DEVICES,
    EXPECTED_EVENT_MIX,
    LOCATIONS,
)


def format_rules() -> dict[str, Column]:
    """Return the predicates a valid event must satisfy, keyed by rule name. A null result counts as a violation."""
    amount = col("amount")
    return {
        "event_id": col("event_id").rlike(
            r"\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
        ),
        "event_type": col("event_type").isin(*EXPECTED_EVENT_MIX),
        "user_id": col("user_id").rlike(r"\Auser_[0-9]+\z"),
        "event_timestamp": col("event_timestamp").isNotNull(),
        "device": col("device").isin(*DEVICES),
        "location": col("location").isin(*LOCATIONS),
        "amount_range": amount.isNull() | amount.between(*AMOUNT_RANGE),
        "amount_presence": amount.isNotNull() == is_purchase(),
    }


def count_rule_violations(events: DataFrame) -> DataFrame:
    """Count checked rows and violations per day and rule. All rules are evaluated in a single pass."""
    rules = format_rules()
    daily_counts = events.groupBy("folder_day").agg(
        count("*").alias("checked"),
        *[(count("*") - count_if(rule)).alias(name) for name, rule in rules.items()]
    )
    counts_by_rule = daily_counts.unpivot(
        ["folder_day", "checked"], list(rules), "rule_name", "violations"
    )
    return counts_by_rule.select("folder_day", "rule_name", "checked", "violations")


def compute_event_mix_drift(events: DataFrame) -> DataFrame:
    """Compare each day's event type distribution with the expected one. Drift is the total variation distance."""
    expected = EXPECTED_EVENT_MIX | {"other": 0.0}
    event_type = when(
        col("event_type").isin(*EXPECTED_EVENT_MIX), col("event_type")
    ).otherwise("other")
    daily_counts = events.groupBy("folder_day").agg(
        count("*").alias("rows"), *count_by_value(event_type, expected)
    )

    shares = {name: col(name) / col("rows") for name in expected}
    drift = sum(F.abs(shares[name] - expected[name]) for name in expected) / 2
    type_stats = [
        struct(
            lit(name).alias("event_type"),
            col(name).alias("events"),
            shares[name].alias("share"),
            lit(expected[name]).alias("expected_share"),
        )
        for name in expected
    ]
    return daily_counts.select(
        "folder_day", inline(array(*type_stats)), drift.alias("day_drift")
    )


def find_id_conflicts(events: DataFrame) -> DataFrame:
    """Find event IDs with conflicting versions, and list the columns that differ."""
    content_columns = CLEAN_COLUMNS[1:]
    events_with_id = events.filter(col("event_id") != "")
    versions = events_with_id.groupBy("event_id", *content_columns).agg(
        count("*").alias("copies"),
        F.min("folder_day").alias("first_day"),
        F.max("folder_day").alias("last_day"),
    )
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            concat_ws(
                ",",
                *[when(_has_multiple_values(name), name) for name in content_columns]
            ).alias("differing"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
        .filter(col("versions") > 1)
    )


def _has_multiple_values(column_name: str) -> Column:
    """Return an aggregate that is true if a column has multiple distinct values, counting null as a value.

    This is cheaper than a distinct count.
    """
    return (F.min(column_name) != F.max(column_name)) | count(column_name).between(
        1, count("*") - 1
    )
