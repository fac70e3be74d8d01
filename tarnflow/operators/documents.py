"""Strict JSON parsing with an explicit schema, run in the JVM once per row.

Spark's JSON reader stops after the first value and ignores the rest. To detect trailing text, the input is wrapped
in an array whose second element is a random sentinel that no input can predict. The sentinel is parsed at that
index only if the input was exactly one value.
"""

import secrets
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)

from tarnflow.scratch import materialize
from tarnflow.session import with_settings

# Type for fields that are read as strings only to be parsed as numbers, so their exact formatting does not matter.
NUMERIC_TEXT = "numeric text"

_WRAPPER_KEY = f"s{secrets.token_hex(6)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_FLAT_JSON_PATTERN = r'[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+"'
# Matches a JSON fragment with balanced brackets. A regex cannot track depth, so nesting is limited to eight levels.
_NESTED_JSON_PATTERN = reduce(
    lambda inner, _: rf"{_FLAT_JSON_PATTERN}|[\[{{](?:{inner})*+[\]}}]",
    range(8),
    _FLAT_JSON_PATTERN,
)


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so downstream filters do not recompute them.

    Catalyst inlines a projected expression into every filter it pushes below the projection. It cannot push those
    filters below a generator, so a single-row generator prevents the duplication.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(values)))


def parse_documents(
    df: DataFrame, text: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Add `document`, a struct of the declared fields that is null unless the text is exactly one JSON object.

    A string field accepts any value: strings are unescaped, numbers are kept verbatim, and anything else becomes
    compact JSON. Declare a field as variant if its JSON type matters, and see `materialize_nested` if it may contain
    objects. Missing fields are null, and duplicate keys keep the last value.

    Spark's parser rejects nesting of about 1,000 levels, numbers over 1,000 digits and keys over 50,000
    characters. These limits are not configurable, so such inputs are treated as malformed JSON.
    """
    field_types = {
        name: "string" if dtype == NUMERIC_TEXT else dtype
        for name, dtype in fields.items()
    }
    fields_ddl = ", ".join(
        f"{name}: {dtype}"
        for name, dtype in {**field_types, _WRAPPER_KEY: "string"}.items()
    )
    values = col(f"_parsed.{_WRAPPER_KEY}")
    is_valid = col("_parsed.fault").isNull() & get(values, 1)[_WRAPPER_KEY].isNotNull()
    if string_fields := [name for name, dtype in fields.items() if dtype == "string"]:
        text = _quote_numbers(text, string_fields)
    parsed_df = df.withColumn(
        "_parsed", _parse_wrapped_json(text, f"struct<{fields_ddl}>")
    )
    return with_pushdown_barrier(
        parsed_df, document=when(is_valid, get(values, 0))
    ).drop("_parsed")


def materialize_nested(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame whose variants contain objects, keeping the last value of nested duplicate keys.

    Spark exposes this behavior only as a session setting. Evaluating eagerly allows the setting to be restored.
    """
    with with_settings(
        df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(df)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type."""

    def is_valid(parsed: Column) -> Column:
        return parsed["fault"].isNull() & get(parsed[_WRAPPER_KEY], 1).eqNullSafe(
            f'{{"{_WRAPPER_KEY}":""}}'
        )

    return exists(array(_parse_wrapped_json(text, "string")), is_valid)


def is_document() -> Column:
    """Check whether the row's text parsed as exactly one JSON object."""
    return col("document").isNotNull()


def field(name: str) -> Column:
    """Return a declared field from the `document` struct."""
    return col(f"document.{name}")


def _quote_numbers(text: Column, field_names: list[str]) -> Column:
    """Quote numbers in the given top-level fields, since Spark's reader would round-trip them through a double.

    Few inputs contain such numbers, and only those are rewritten.
    """
    key_pattern = rf'"(?:{"|".join(field_names)})"\s*+:\s*+(?=[-\d])'
    prefix_pattern = rf"(?:\A\s*+\{{|\G(?!\A))(?:(?!{key_pattern})(?:{_NESTED_JSON_PATTERN}))*+{key_pattern}"
    return when(
        text.rlike(key_pattern),
        regexp_replace(text, f"({prefix_pattern})({_NUMBER_PATTERN})", '$1"$2"'),
    ).otherwise(text)


def _parse_wrapped_json(text: Column, element_type: str) -> Column:
    wrapped_json = concat(
        lit(f'{{"{_WRAPPER_KEY}":['), text, lit(f',{{"{_WRAPPER_KEY}":""}}]}}')
    )
    return from_json(
        wrapped_json,
        f"{_WRAPPER_KEY} array<{element_type}>, fault string",
        _STRICT_JSON_OPTIONS,
    )
