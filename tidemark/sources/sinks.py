"""Idempotent writes: reruns and restarts neither lose nor duplicate data.

Every table is a plain directory of Parquet or JSON Lines files that any tool can read. Each table
supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import ArrayType, StructType

from tidemark.functions.sql import quote_identifier
from tidemark.sources import files

Schema = StructType | str

FORMAT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
# Nulls are written as empty fields and empty strings are quoted. A sentinel nullValue keeps them distinct on read.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\uffff"}


def write_result(
    df: DataFrame,
    folder: str,
    name: str,
    file_format: str = "parquet",
    partition_by: str = "",
    **extra_options: str,
) -> None:
    """Write a job's result to ``folder/name``, overwriting any previous result."""
    if partition_by:
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = df.write
    options = {**FORMAT_OPTIONS, **(_CSV_OPTIONS if file_format == "csv" else {})}
    writer.options(**options, **extra_options).save(
        f"{folder}/{name}", file_format, "overwrite"
    )


def read_result(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: Schema,
    file_format: str = "parquet",
    part: str = "",
) -> DataFrame:
    """Read a result table with the given schema, or return an empty DataFrame if it doesn't exist.

    ``part`` is a glob pattern selecting the partitions to read; other partitions are not listed.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    path = f"{folder}/{name}"
    if not files.exists(spark, f"{path}/{part}"):
        return create_empty_df(spark, schema)
    options = {
        **FORMAT_OPTIONS,
        **(_CSV_READ_OPTIONS if file_format == "csv" else {}),
        "basePath": path,
    }
    return spark.read.load(f"{path}/{part}", file_format, schema, **options).select(
        *map(quote_identifier, schema.names)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0).select(inline(lit(None).cast(ArrayType(schema)))).filter("false")
    )


def write_document(
    spark: SparkSession,
    content: Mapping[str, Any] | Sequence[Any],
    folder: str,
    name: str,
) -> None:
    """Write one small JSON document, such as a job's counters or a model's metadata."""
    json_df = spark.range(1, numPartitions=1).select(lit(json.dumps(content)))
    write_result(json_df, folder, name, "text")


def read_document(spark: SparkSession, folder: str, name: str) -> dict[str, Any]:
    return json.loads(spark.read.text(f"{folder}/{name}").first().value)


def insert_if_absent(
    df: DataFrame,
    folder: str,
    name: str,
    keys: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Append only the rows whose keys are not already in ``folder/name``."""
    existing_keys_df = read_result(
        df.sparkSession, folder, name, df.select(*keys).schema, file_format
    )
    new_rows_df = df.join(existing_keys_df, list(keys), "left_anti").select(*df.columns)
    new_rows_df.write.options(**FORMAT_OPTIONS).save(
        f"{folder}/{name}", file_format, "append"
    )
