"""DuckDB reference SQL that the tests use to verify query results.

Each file is one SELECT over the input tables, written for clarity rather than scalability.
Its ``-- uses:`` line lists the other files it depends on, which are included as CTEs.
``file AS name`` includes one under an alias. The first definition of a name takes precedence, so a
statement can override the input of one of its dependencies.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a standalone statement over the input tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    sql = files(__name__).joinpath(f"{name}.sql").read_text()
    for dependency in (
        entry for line in _USES_PATTERN.findall(sql) for entry in line.split(", ")
    ):
        source, _, alias = dependency.partition(" AS ")
        if alias not in ctes:
            _collect_ctes(source, ctes)
        if alias:
            ctes.setdefault(alias, f"SELECT * FROM {source}\n")
    ctes.setdefault(name, sql)
