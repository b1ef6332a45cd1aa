"""DuckDB reference SQL for testing the named queries.

`<area>/<name>.sql` computes the expected result of the query with that name, using views named after the app's tables.
Each `$part` placeholder is replaced with the shared CTEs in `sql_parts/<part>.sql`.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_PLANS_DIR = Path(__file__).parent
_SQL_PARTS_DIR = _PLANS_DIR / "sql_parts"


def load_sql_statements() -> dict[str, str]:
    """Load and render the SQL templates, keyed by query name."""
    fragments = {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in _SQL_PARTS_DIR.glob("*.sql")
    }
    query_paths = sorted(
        path for path in _PLANS_DIR.glob("*/*.sql") if path.parent != _SQL_PARTS_DIR
    )
    return {
        path.stem: Template(path.read_text(encoding="utf-8")).substitute(fragments)
        for path in query_paths
    }
