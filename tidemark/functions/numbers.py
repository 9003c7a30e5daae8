"""Numeric parsing for dirty columns, and safe arithmetic helpers."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when
from pyspark.sql.types import StringType

from tidemark.functions import sql

_DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
DECIMAL_TEXT_PATTERN = rf"\A{_DECIMAL_PATTERN}\z"
_SHORT_DECIMAL_TEXT_PATTERN = r"\A[0-9]{1,18}+\.?[0-9]{0,18}+\z"


def _finite_or_null_sql(value: str) -> str:
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def parse_number_sql(text: str) -> str:
    """Build SQL that parses a decimal string expression as a finite double, or null if it is invalid.

    A plain cast would also accept ``30d``, ``NaN`` and hexadecimal forms, and is slow on invalid input.
    Short plain decimals, by far the most common case, can't overflow and skip the finiteness check.
    """
    value = f"try_cast({text} AS double)"
    return f"""CASE
        WHEN {text} RLIKE r'{_SHORT_DECIMAL_TEXT_PATTERN}' THEN {value}
        WHEN {text} RLIKE r'{DECIMAL_TEXT_PATTERN}' THEN {_finite_or_null_sql(value)} END"""


def parse_number(text: str) -> float | None:
    """Parse a Python string with the same rules as :func:`parse_number_sql`."""
    return (
        float(text)
        if re.fullmatch(_DECIMAL_PATTERN, text) and math.isfinite(float(text))
        else None
    )


def to_number_sql(df: DataFrame, column_name: str) -> str:
    """Build the SQL expression for :func:`to_number`."""
    if isinstance(df.schema[column_name].dataType, StringType):
        return parse_number_sql(sql.quote_identifier(column_name))
    return _finite_or_null_sql(f"double({sql.quote_identifier(column_name)})")


def to_number(df: DataFrame, column_name: str) -> Column:
    """Convert a string or numeric column to double. Invalid and non-finite values become null."""
    return expr(to_number_sql(df, column_name))


def to_numbers(df: DataFrame, column_names: Iterable[str]) -> list[Column]:
    """Apply :func:`to_number` to several columns, preserving their names."""
    return sql.to_aliased_columns(
        **{name: to_number_sql(df, name) for name in column_names}
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive and null otherwise, making it safe to use as a divisor."""
    return when(value > 0, value)
