"""Reference SQL implementations of the jobs.

Most jobs have a ``<job>.sql`` file next to their code that defines the expected output in DuckDB
SQL, written for clarity rather than scale. Tests compare each job's output with its reference
query. In these files, ``${name}`` expands to the subquery in ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load a query and inline its subqueries. Running it requires input tables registered by name."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
