"""Reference DuckDB queries for the plans, over views named after the dataset's tables.

`NAME.sql` computes the full result of the plan with that name; `partial/NAME.sql` computes only the
columns expressible in SQL. A `{{name}}` placeholder expands to the named query, from this directory
or from `shared/`. The queries require the session time zone to be UTC.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names(subdir: str = "") -> list[str]:
    """List the plans that have a full reference query, or the queries in `subdir` if given."""
    return sorted(path.stem for path in (_SQL_DIR / subdir).glob("*.sql"))


def load_sql(name: str) -> str:
    """Load the named query, recursively expanding its placeholders into subqueries."""
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    template = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])}\n)", template
    )
