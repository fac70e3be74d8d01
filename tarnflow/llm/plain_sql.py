"""Reference DuckDB SQL for the corpus queries that can be expressed in plain SQL. Not designed to scale."""

from pathlib import Path


def get_sql_statement(query_name: str) -> str:
    """Return the SQL statement for a query. The tables it reads must be registered under their own names."""
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
