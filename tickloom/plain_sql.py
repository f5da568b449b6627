"""DuckDB reference implementations of the queries, written for clarity rather than scale.

Each statement is stored in the ``sql`` directory next to its query and reads the input tables by name. Use a
``${name}`` placeholder to include another statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement called ``name`` exists."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Load the SQL statement ``name``, recursively expanding its placeholders into subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1])})", template)
