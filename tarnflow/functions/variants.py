"""Typed accessors for JSON values parsed as VARIANT. Each accessor returns null on a type mismatch."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, schema_of_variant, substring, when


def type_tag(value: Column) -> Column:
    """Return a two-character type tag for a variant, cheap enough to compute for every field of every row."""
    return substring(schema_of_variant(value), 1, 2)


def json_type(tag: Column) -> Column:
    """Map a type tag to its JSON type name: string, null, boolean, array, object or number."""
    type_names = {
        "ST": "string",
        "VO": "null",
        "BO": "boolean",
        "AR": "array",
        "OB": "object",
    }
    return coalesce(
        *[when(tag == known_tag, name) for known_tag, name in type_names.items()],
        lit("number")
    )


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object. Only objects can be cast to a struct."""
    return value.try_cast("struct<any_name: variant>").isNotNull()


def as_string(value: Column) -> Column:
    """Extract the unescaped value of a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_list(value: Column) -> Column:
    """Extract a JSON array as an array of variants."""
    return value.try_cast("array<variant>")


def as_number(value: Column) -> Column:
    """Extract a JSON number as a double."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
