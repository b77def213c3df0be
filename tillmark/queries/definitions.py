"""Reference implementations of the queries in plain single-node SQL.

Each `.sql` file next to a query defines one result in DuckDB's dialect, written for clarity rather
than scale. The tests validate the Spark results against these definitions. A definition references
input tables and other definitions by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/*.sql")
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in files}


def _resolve_dependencies(name: str) -> list[str]:
    referenced_tables = re.findall(
        r"\b(?:FROM|JOIN)\s+(\w+)", _load_definitions()[name]
    )
    direct_deps = [table for table in referenced_tables if table in _load_definitions()]
    all_deps = [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


def list_definition_names() -> list[str]:
    """Return the sorted names of all definitions."""
    return sorted(_load_definitions())


def definition_sql(name: str) -> str:
    """Build a single SQL statement for definition `name`, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_load_definitions()[cte_name]}\n)"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
