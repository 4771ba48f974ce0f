"""Reference SQL definitions of the jobs, in DuckDB's dialect.

Each is stored in a ``.sql`` file next to the job's code and favours clarity over scalability. Tests
compare job output against them. A file can declare dependencies on others in a ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _find_sql_files()


def definition(name: str) -> str:
    """Return the named definition as one query over the input tables, with dependencies as CTEs."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.search(sql)
    if uses_match is None:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{definition(dep)})" for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
