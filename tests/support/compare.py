"""Compare results as multisets of rows."""

import math
from collections import Counter

import duckdb

from tarnflow.schemas import TABLE_SCHEMAS


def run_duckdb_query(query, data_dir):
    """Run a DuckDB query against the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_same_rows(found, expected):
    """Assert that the rows match in any order, treating NaNs as equal and comparing floats with a tolerance."""
    found, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (found, expected)
    )
    if len(found) == len(expected) and all(map(_rows_equal, found, expected)):
        return
    found_counts = Counter(map(repr, found))
    expected_counts = Counter(map(repr, expected))
    raise AssertionError(
        f"Found {len(found)} rows and expected {len(expected)}.\n"
        f"Unexpected: {list(found_counts - expected_counts)[:3]}\nMissing: {list(expected_counts - found_counts)[:3]}"
    )


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (index, value) for index, value in enumerate(row) if isinstance(value, float)
    ]
    return non_floats, [
        (index, math.isnan(value), 0 if math.isnan(value) else value)
        for index, value in floats
    ]


def _rows_equal(found, expected):
    return len(found) == len(expected) and all(map(_values_equal, found, expected))


def _values_equal(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
