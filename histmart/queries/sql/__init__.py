"""Reference implementations of the queries in plain DuckDB SQL over the recorded tables.

``<query>.sql`` returns a query's full result. ``partial/<query>.sql`` omits columns whose values
are unspecified, such as new surrogate keys. ``{{name}}`` is a placeholder for ``shared/<name>.sql``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def expand_subqueries(statement: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with its shared statement, as a subquery."""

    def render_subquery(match: re.Match) -> str:
        return f"(\n{expand_subqueries((_SQL_DIR / 'shared' / f'{match[1]}.sql').read_text())})"

    return re.sub(r"\{\{(\w+)\}\}", render_subquery, statement)


def load_statements(subfolder: str = "") -> dict[str, str]:
    """Load and expand the SQL statements in this folder or a subfolder, keyed by query name."""
    return {
        path.stem: expand_subqueries(path.read_text())
        for path in sorted((_SQL_DIR / subfolder).glob("*.sql"))
    }
