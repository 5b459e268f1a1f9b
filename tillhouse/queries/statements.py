"""DuckDB SQL equivalents of the queries, used to validate the Spark jobs independently.

Each file in `sql` references the raw tables by name. An `{other}` placeholder inlines `other.sql` as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the named query."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Load the named query as a self-contained SQL statement, expanding placeholders recursively."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z][a-z0-9_]+)\}", lambda match: f"(\n{statement(match[1])})", template
    )
