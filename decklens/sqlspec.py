"""Reference DuckDB SQL that specifies each query's result, stored in a `sql` folder beside the query's code.

The SQL is deliberately naive, with none of the Spark plans' safeguards, and the tests compare the two results.
A file whose name starts with `_` defines a shared CTE that other files can reference by that name.
"""

import re
from pathlib import Path


def load_sql_specifications() -> dict[str, str]:
    """Return the reference SQL by query name, including the shared CTEs each query depends on."""
    sql_by_name = {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
    return {
        name: _prepend_ctes(name, sql_by_name)
        for name in sql_by_name
        if not name.startswith("_")
    }


def _prepend_ctes(name: str, sql_by_name: dict[str, str]) -> str:
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in dict.fromkeys(_resolve_cte_dependencies(name, sql_by_name))
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
        if ctes
        else sql_by_name[name]
    )


def _resolve_cte_dependencies(name: str, sql_by_name: dict[str, str]) -> list[str]:
    referenced_ctes = [
        token
        for token in re.findall(r"\b_\w+", sql_by_name[name])
        if token in sql_by_name
    ]
    return [
        dependency
        for cte in referenced_ctes
        for dependency in (*_resolve_cte_dependencies(cte, sql_by_name), cte)
    ]
