"""Helpers for building long column lists from Spark SQL strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def name_at_index(names: Iterable[str], index: str) -> str:
    """Return a SQL expression that selects from ``names`` by the zero-based ``index`` expression."""
    return f"array({', '.join(map(literal, names))})[{index}]"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of output name to SQL expression."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column name to SQL type."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
