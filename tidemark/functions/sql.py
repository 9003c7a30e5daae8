"""Helpers for rendering identifiers and literals as SQL strings.

Every Column method call is a round trip to the JVM, so expressions that repeat for each feature,
category or coefficient are built as SQL strings and parsed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote_identifier(name: str) -> str:
    """Quote a column name, which may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return expr(quote_identifier(name))


def literal_sql(value: str | float | int | None) -> str:
    """Render a SQL literal. Strings are hex-encoded to prevent SQL injection and variable substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def struct_sql(*names: str, **fields: str) -> str:
    """Build SQL for a struct of the named columns followed by the aliased expressions in ``fields``."""
    return f"struct({', '.join([*names, *(f'{sql} AS {quote_identifier(name)}' for name, sql in fields.items())])})"


def array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def columns(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: expr(sql) for name, sql in expressions.items()}


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [
        expr(f"{sql} AS {quote_identifier(name)}") for name, sql in expressions.items()
    ]
