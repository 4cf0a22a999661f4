"""Reference implementations of the jobs in plain DuckDB SQL, used by the tests to verify results.

Each file contains one SELECT over the input tables. It may depend on other files, which it declares in a
`-- uses: ...` line.
"""

import re
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the named statement and its dependencies as an executable query."""
    return with_dependencies(_read_sql(name))


def with_dependencies(query: str) -> str:
    """Prepend a query's direct and transitive dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql(name)})"
        for name in dict.fromkeys(_resolve_dependencies(query))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _read_sql(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(query: str) -> list[str]:
    direct_deps = [
        name for line in _USES_PATTERN.findall(query) for name in line.split(", ")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_read_sql(name)), name)
    ]
