"""Ad hoc Spark SQL queries."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from feedscope.sources.app_data import TABLE_PROPERTIES, AppData

_QUOTED_OR_TABLE = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/|\{(\w+)\}""",
    re.DOTALL,
)


def run_sql(
    data: AppData, statement: str, values: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL statement where `{feed}`, `{messages}`, etc. are validated tables and `:name` is a named parameter.

    Values are bound rather than interpolated, so they need no quoting and cannot inject SQL.
    Braces inside quotes and comments are preserved.
    """
    tables = {name for name in _QUOTED_OR_TABLE.findall(statement) if name}
    if unknown := tables.difference(TABLE_PROPERTIES):
        raise ValueError(
            f"Unknown tables {sorted(unknown)}; there are {', '.join(TABLE_PROPERTIES)}."
        )
    # Spark only treats the statement as a format string when tables are passed as keyword arguments.
    template = _QUOTED_OR_TABLE.sub(_escape_braces, statement) if tables else statement
    return data.spark.sql(
        template,
        args=dict(values or {}),
        **{name: getattr(data, name) for name in tables},
    )


def _escape_braces(part: re.Match) -> str:
    return part[0] if part[1] else part[0].replace("{", "{{").replace("}", "}}")
