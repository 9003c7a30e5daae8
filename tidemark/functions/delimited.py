"""Parse CSV text (RFC 4180) stored in a string column.

Records end in LF or CRLF. Quoted fields may contain commas and line breaks, a quote is escaped by
doubling it, and backslashes are literal. A leading byte order mark and empty lines are dropped.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)

from tidemark.functions.documents import constant_array

# Strings that common analysis tools write for missing values.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# All quantifiers are possessive, so matching takes linear time and long fields can't overflow the stack.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_HEADER_PATTERN = rf"\A\uFEFF?+(?:\r?\n)*+({_RECORD_PATTERN})"


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        content = regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
        return when(
            field.startswith('"'), replace(content, lit('""'), lit('"'))
        ).otherwise(field)

    fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf'((?:"{_QUOTED_CONTENT_PATTERN}")?+[^,]*+),')
    )
    return when(record.contains('"'), transform(fields, unquote)).otherwise(
        split(record, ",")
    )


def parse_header(text: Column) -> Column:
    """Return the fields of a file's first record, or an empty array for a null or empty file."""
    header = regexp_extract(text, _HEADER_PATTERN, 1)
    return when(header != "", split_fields(header)).otherwise(array())


def split_data_records(text: Column) -> Column:
    """Split CSV text into an array of raw records, excluding the header."""
    body = regexp_replace(coalesce(text, lit("")), r"\A\uFEFF", "")
    records = when(
        text.contains('"'), regexp_extract_all(body, lit(_RECORD_PATTERN), 0)
    ).otherwise(split(replace(body, lit("\r\n"), lit("\n")), "\n"))
    return F.filter(array_remove(records, ""), lambda _, index: index > 0)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(
        rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def normalize_header(header: Column, expected_names: Sequence[str]) -> Column:
    """For each expected name missing from the header, rename the first matching field to that name.

    Matching ignores underscores and ASCII case.
    """
    missing_names = array_except(constant_array(expected_names, "string"), header)

    def normalize(name: Column) -> Column:
        return translate(name, string.ascii_uppercase + "_", string.ascii_lowercase)

    def rename_field(field: Column, index: Column) -> Column:
        matched_name = get(
            F.filter(missing_names, lambda name: normalize(name) == normalize(field)), 0
        )
        is_first = (
            array_position(transform(header, normalize), normalize(field)) == index + 1
        )
        return when(matched_name.isNotNull() & is_first, matched_name).otherwise(field)

    return transform(header, rename_field)


def find_header_positions(names: Sequence[str]) -> Column:
    """Return the zero-based index of each name's first occurrence in ``header_columns``, or -1 if it is missing."""
    return transform(
        constant_array(names, "string"),
        lambda name: array_position("header_columns", name).cast("int") - 1,
    )


def null_if_marker(field: Column) -> Column:
    return when(~field.isin(*NULL_MARKERS), field)
