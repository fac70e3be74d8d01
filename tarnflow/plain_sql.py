"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Each statement is named after its query and stored in the adjacent sql directory. Tests compare their results.
Shared views, such as decoded messages and cleaned lines, are defined in operators/views.sql.
"""

from pathlib import Path

from tarnflow.catalog import QUERY_PACKAGES

_PACKAGE_DIR = Path(__file__).parent


def with_views(statement: str) -> str:
    """Prepend the shared views to a statement. The source tables must be registered under their names."""
    views = (_PACKAGE_DIR / "operators" / "views.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{statement}\n)"


def load_statements() -> dict[str, str]:
    """Load the available reference statements, including the shared views, keyed by query name."""
    paths = sorted(
        path
        for package in QUERY_PACKAGES
        for path in _PACKAGE_DIR.glob(f"{package}/sql/*.sql")
    )
    return {path.stem: with_views(path.read_text(encoding="utf-8")) for path in paths}
