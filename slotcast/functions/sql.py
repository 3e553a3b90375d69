"""Helpers for building SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def literal(value: str | int | float | date | None) -> str:
    """Format a Python value as a SQL literal. Datetimes become TIMESTAMP_NTZ."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain special characters, such as one from a CSV header."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as ``expression AS name``."""
    return [f"{expr} AS {quote_identifier(name)}" for name, expr in expressions.items()]


def is_in(column: str, values: Iterable) -> str:
    """Build an IN predicate from Python ``values``, or ``false`` if there are none."""
    values_sql = ", ".join(map(literal, values))
    return f"{column} IN ({values_sql})" if values_sql else "false"


def lookup(column: str, cases: Mapping[str, object], default: str = "NULL") -> str:
    """Build a CASE expression that maps values of ``column`` to the expressions in ``cases``."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {expr}" for key, expr in cases.items()
    )
    return f"CASE {column} {branches} ELSE {default} END"


def inline_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that explodes each input row into one row per record, for unpivoting."""
    structs = (f"struct({', '.join(alias_expressions(record))})" for record in records)
    return f"inline(array({', '.join(structs)}))"


def over(partition_by: Iterable[str], order_by: str = "", frame: str = "") -> str:
    """Build the OVER clause of a window function."""
    columns = ", ".join(partition_by)
    clauses = (
        columns and f"PARTITION BY {columns}",
        order_by and f"ORDER BY {order_by}",
        frame,
    )
    return f"OVER ({' '.join(filter(None, clauses))})"
