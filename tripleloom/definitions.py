"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each definition lives in the `sql` directory next to its query's code. They favour simplicity over
scalability, and the tests use them to verify the results of the Spark jobs.

A definition references input tables and other definitions by name. A `{name}` placeholder expands
to the expression in `name.sql`.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def definition(name: str) -> str:
    """Return the definition `name` as one SQL statement, with its dependencies as CTEs."""
    sql_by_name = _load_sql_definitions()
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        sql = re.sub(
            r"\{([a-z_]+)\}",
            lambda match: f"(\n{sql_by_name[match[1]]})",
            sql_by_name[table],
        )
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if source in sql_by_name and source not in ctes:
                add_cte(source)
        ctes[table] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
