"""Helpers for safely building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a user-supplied column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    return F.col(quoted(name))


def literal(value: object) -> str:
    """Format a value as a SQL literal: an integer, ``NULL`` or an escaped string."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(sql: str, values: Iterable[object]) -> Column:
    """Build an ``IN`` predicate like ``isin``, but send all values to the JVM in one call."""
    return F.expr(f"{sql} IN ({', '.join(map(literal, values)) or 'NULL'})")


def sql_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]
