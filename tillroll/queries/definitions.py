"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

``sql/<query>.sql`` reads the input tables as views. A ``{{name}}`` placeholder expands to the
subquery in ``sql/shared/<name>.sql``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def load_sql_definitions() -> dict[str, str]:
    """Load the expanded SQL for every query expressible in SQL, keyed by query name."""
    return {
        path.stem: _expand_sql_template(path) for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def load_shared_sql(name: str) -> str:
    """Load a shared subquery and wrap it in parentheses."""
    return f"({_expand_sql_template(_SQL_DIR / 'shared' / f'{name}.sql')})"


def _expand_sql_template(path: Path) -> str:
    template = path.read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_shared_sql(match[1]), template)
