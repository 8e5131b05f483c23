"""Reference SQL implementations of the queries, in DuckDB's dialect.

They are written for clarity rather than scale, and the tests validate the Spark queries against them. A
statement can read other statements' results by declaring them as dependencies on its first line: `-- uses: a, b`.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the statement `name`, with its dependencies as common table expressions.

    `-- uses: a as b` exposes `a` under the alias `b` to the statement and to all of its subsequent dependencies.
    """
    ctes: dict[str, str] = {}
    body = _resolve_dependencies(name, ctes)
    if not ctes:
        return body
    cte_sql = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})"


def _resolve_dependencies(name: str, ctes: dict[str, str]) -> str:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.*)", sql)
    for dependency in uses_match[1].split(", ") if uses_match else []:
        source, _, alias = dependency.partition(" as ")
        if (alias or source) not in ctes:
            ctes[alias or source] = _resolve_dependencies(source, ctes)
    return sql
