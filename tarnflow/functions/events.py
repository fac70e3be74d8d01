"""Column expressions for event fields."""

from pyspark.sql import Column
from pyspark.sql.functions import col, struct, to_json, when

from tarnflow.functions.numbers import finite_or_null
from tarnflow.schemas import EVENT_FIELDS


def is_purchase() -> Column:
    """Return whether the event is a purchase, using an exact match on `event_type`."""
    return col("event_type") == "purchase"


def purchase_amount() -> Column:
    """Return the event's revenue: `amount` for a purchase with a finite amount, otherwise null."""
    return when(is_purchase(), finite_or_null(col("amount")))


def json_object(**fields: Column) -> Column:
    """Serialize the fields as a single-line JSON object, including null fields."""
    record = struct(*[value.alias(name) for name, value in fields.items()])
    return to_json(record, {"ignoreNullFields": "false"})


def serialize_event_json() -> Column:
    """Serialize the event in the producers' JSON format, with `event_time` as its timestamp.

    Non-finite amounts are written as null because JSON cannot represent them.
    """
    overrides = {
        "timestamp": col("event_time"),
        "amount": finite_or_null(col("amount")),
    }
    return json_object(
        **{name: overrides.get(name, col(name)) for name in EVENT_FIELDS}
    )
