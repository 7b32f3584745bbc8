"""Helpers for building SQL expressions with safe quoting and escaping."""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

Number = int | float | Decimal

# Escape dollar signs too, to prevent Spark's ${name} variable substitution.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def identifier(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | Number | date | tuple) -> str:
    """Format a value as a SQL literal. Numbers stay exact: 0.1 becomes a decimal, not a double."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, tuple):
        return f"array({', '.join(map(literal, value))})"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"{Decimal(str(value)):f}"


def is_in(expression: str, values: Iterable[str | Number]) -> str:
    """Build an `IN` predicate, which is null for null input. Return `false` if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def named_columns(**expressions: str) -> list[Column]:
    """Convert `name="SQL"` arguments into aliased columns for `select` or `agg`."""
    return [expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]
