"""DuckDB reference queries that define each job's expected output for testing.

Each query is a file in the `sql/` directory next to the job's code. A `-- uses: a, b` directive
makes the queries in `a.sql` and `b.sql` available to it as CTEs named `a` and `b`.
"""

import re
from importlib import resources

_PACKAGES = ("rampside.plans", "rampside.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_spec(name: str) -> str:
    """Load the named query with all of its dependencies."""
    return with_dependencies(_read(name))


def with_dependencies(query: str) -> str:
    """Prepend the query's direct and transitive `uses` dependencies as CTEs."""
    dependencies = _resolve_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _resolve_dependencies(query: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(query):
        for name in line.split(", "):
            sql = _read(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def _read(name: str) -> str:
    for package in _PACKAGES:
        file = resources.files(package) / "sql" / f"{name}.sql"
        if file.is_file():
            return file.read_text(encoding="utf-8")
    raise FileNotFoundError(f"no SQL statement is named {name!r}")
