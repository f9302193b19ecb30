"""Reference SQL definitions of job outputs.

Each job that can be expressed in SQL has a DuckDB `.sql` file of the same name next to its code.
The query favours clarity over scalability, and tests compare the Spark job's output against it.
A file declares its dependencies on other definitions in a `-- uses:` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def build_definition_query(name: str) -> str:
    """Build a single query over the warehouse and landing tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    definitions: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(","):
            definitions |= _resolve_dependencies(dependency.strip())
    return definitions | {name: sql}
