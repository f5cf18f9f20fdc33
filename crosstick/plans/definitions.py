"""Reference SQL definitions of the queries, in DuckDB's dialect.

They are written for clarity rather than scale, and the tests compare the Spark queries against them.
A file can use other files as tables by declaring them in a ``-- uses: a, b`` line; dependencies that
are not queries themselves live in ``sql/steps``. With ``a as table``, a file overrides a captured table.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql_definition(name: str) -> bool:
    """Return whether the named query has a reference SQL definition."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the captured tables, with dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(step: str, alias: str | None = None) -> None:
        if (alias or step) not in ctes:
            directory = _SQL_DIR if has_sql_definition(step) else _SQL_DIR / "steps"
            sql = (directory / f"{step}.sql").read_text()
            for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
                for dependency in line.split(", "):
                    add_cte(*dependency.split(" as "))
            ctes[alias or step] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
        )
        + f"\nFROM {name}"
    )
