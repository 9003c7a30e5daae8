"""Column expressions for parsing JSON documents and building literals from JSON."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit
from pyspark.sql.types import ArrayType, DataType, IntegralType, MapType, StructType

from tidemark.functions import sql

_STRICT_JSON_OPTIONS = (
    "map('columnNameOfCorruptRecord', 'damaged', 'allowSingleQuotes', 'false')"
)


def parse_json_object(column_name: str, data_type: str) -> Column:
    """Parse a JSON string column as ``data_type``, returning a single-row generator expression.

    The result is null unless the string is exactly one complete object. A field that doesn't match
    its declared type is cast if possible (e.g. ``10.0`` or ``"3"`` to an integer) and is null
    otherwise; other fields are unaffected. Using a generator ensures that the string is parsed only
    once, however many filters reference its fields.
    """
    json_sql = sql.quote_identifier(column_name)
    schema = DataType.fromDDL(data_type)
    is_object = (
        f"{_strict_from_json_sql(json_sql, 'struct<unused: string>')} IS NOT NULL"
    )
    converted = f"if({is_object}, {_convert_json_sql(json_sql, schema)}, NULL)"
    return expr(
        f"explode(array(coalesce({_strict_from_json_sql(json_sql, data_type)}, {converted})))"
    )


def parse_variant(column_name: str) -> Column:
    """Parse a JSON string column as a VARIANT, keeping all keys; null unless it is exactly one complete object.

    Spark ignores trailing content after a complete value, so the string is wrapped in an array that
    ends with its hash, which is verified after parsing.
    """
    json_sql = sql.quote_identifier(column_name)
    parsed = f"try_parse_json('[' || {json_sql} || ',' || xxhash64({json_sql}) || ']')"
    is_valid = rf"try_variant_get(read, '$[1]', 'bigint') = xxhash64({json_sql}) AND {json_sql} RLIKE r'\A\s*+[{{]'"
    return expr(
        f"transform(array({parsed}), read -> if({is_valid}, variant_get(read, '$[0]'), NULL))[0]"
    )


def _strict_from_json_sql(json_sql: str, data_type: str) -> str:
    """Build SQL that parses exactly one JSON value whose fields all match their declared types, or else yields null.

    Plain ``from_json`` returns partial results for truncated input and ignores trailing content.
    Wrapping the input in an envelope turns both into syntax errors. The envelope ends with a hash
    of the input, so the input can't close it early.
    """
    envelope = f"""'{{"documents":[' || {json_sql} || '],"seal":' || xxhash64({json_sql}) || '}}'"""
    schema = sql.literal_sql(
        f"documents array<{data_type}>, seal bigint, damaged string"
    )
    is_valid = f"read.seal = xxhash64({json_sql}) AND read.damaged IS NULL AND array_size(read.documents) = 1"
    parsed = f"from_json({envelope}, {schema}, {_STRICT_JSON_OPTIONS})"
    return f"transform(array({parsed}), read -> if({is_valid}, read.documents[0], NULL))[0]"


def _convert_json_sql(json_sql: str, target_type: DataType, depth: int = 0) -> str:
    """Build SQL that parses each level of a JSON value as strings and casts every leaf independently."""
    lambda_var = f"inner_{depth}"
    if isinstance(target_type, StructType):
        fields = {
            f.name: _convert_json_sql(
                f"{lambda_var}[{sql.literal_sql(f.name)}]", f.dataType, depth + 1
            )
            for f in target_type
        }
        converted = f"if({lambda_var} IS NULL, NULL, {sql.struct_sql(**fields)})"
        return f"transform(array(from_json({json_sql}, 'map<string,string>')), {lambda_var} -> {converted})[0]"
    if isinstance(target_type, MapType):
        converted = _convert_json_sql(lambda_var, target_type.valueType, depth + 1)
        return f"transform_values(from_json({json_sql}, 'map<string,string>'), (key_{depth}, {lambda_var}) -> {converted})"
    if isinstance(target_type, ArrayType):
        converted = _convert_json_sql(lambda_var, target_type.elementType, depth + 1)
        return f"transform(from_json({json_sql}, 'array<string>'), {lambda_var} -> {converted})"
    if isinstance(target_type, IntegralType):
        json_sql = f"try_cast({json_sql} AS decimal(38, 9))"
    return f"try_cast({json_sql} AS {target_type.simpleString()})"


def constant_array(values: Sequence[Any], element_type: str) -> Column:
    """Encode a small table or list as a single array literal that is shipped with the task code."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
