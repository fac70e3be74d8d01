"""Pass input rows through an operator without name collisions between input and internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def pack_rows(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all input columns into a `row` struct and add working columns without risk of name collisions."""
    return rows.select(struct("*").alias("row"), *_alias_columns(working_columns))


def unpack_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """Expand the `row` struct and append the result columns, which replace any packed columns of the same name."""
    result_names = {name.lower() for name in results}
    passthrough = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    # Use two projections: in a single one, a name inside a lambda would resolve to an unpacked input column.
    return packed.select("row", *_alias_columns(results)).select(
        *[col("row")[name].alias(name) for name in passthrough], *results
    )


def document_join_key(id_column: str, text_column: str) -> Column:
    """Build a join key that distinguishes different texts with the same ID. Using a struct makes the join null-safe."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
