"""Cleaning rules that transform raw lines into rows for the processed zone."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tarnflow.functions.events import is_purchase, purchase_amount
from tarnflow.functions.text import strip
from tarnflow.functions.times import parse_instant
from tarnflow.operators.decode import TEXT_FIELDS, parse_lines, with_event_fields
from tarnflow.operators.documents import with_pushdown_barrier, is_document
from tarnflow.schemas import CLEAN_COLUMNS

OUTCOMES = ("blank", "unparsed", "bad_amount", "missing_required", "kept")
REQUIRED_FIELDS = ("event_id", "event_type", "event_time")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Add a validation `outcome` to every line, and the seven cleaned columns for valid lines.

    Required fields are checked before trimming and timestamp parsing, so rows with a blank id or an unparseable
    timestamp are kept. `line_text` is retained only for quarantined lines, which halves the data a job has
    to cache.
    """
    return clean_lines_with_flags(lines).drop("was_trimmed", "amount_cleared")


def clean_lines_with_flags(lines: DataFrame) -> DataFrame:
    """Clean the lines and flag what was modified with `was_trimmed` and `amount_cleared`."""
    outcome = (
        when(
            ~is_document(),
            when(strip(col("line_text")) == "", "blank").otherwise("unparsed"),
        )
        .when(col("bad_amount"), "bad_amount")
        .when(
            reduce(or_, [col(name).isNull() for name in REQUIRED_FIELDS]),
            "missing_required",
        )
        .otherwise("kept")
    )
    stripped = {name: strip(col(name)) for name in TEXT_FIELDS}
    was_trimmed = reduce(
        or_, [~value.eqNullSafe(col(name)) for name, value in stripped.items()]
    )
    return (
        with_pushdown_barrier(with_event_fields(parse_lines(lines)), outcome=outcome)
        .withColumns(stripped | {"was_trimmed": was_trimmed})
        .withColumns(
            {
                "event_timestamp": parse_instant(col("event_time")),
                "amount": purchase_amount(),
                "amount_cleared": col("amount").isNotNull() & ~is_purchase(),
                "line_text": when(should_quarantine(), col("line_text")),
            }
        )
        .select(
            *lines.columns, *CLEAN_COLUMNS, "outcome", "was_trimmed", "amount_cleared"
        )
    )


def is_valid_line() -> Column:
    """Return whether a cleaned line belongs in the processed zone."""
    return col("outcome") == "kept"


def should_quarantine() -> Column:
    """Return whether a cleaned line belongs in quarantine. Blank lines and incomplete events are dropped instead."""
    return col("outcome").isin("unparsed", "bad_amount")
