"""Readers for customer data (batches, training files and uploads) stored as Parquet or CSV with a header.

With ``map_columns``, a missing customer column is mapped from a source column whose name differs
only in case or underscores, such as ``MonthlyCharges``.
"""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    shiftrightunsigned,
    size,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField, StructType

from tidemark.customers import CUSTOMER_COLUMNS
from tidemark.errors import InputError
from tidemark.functions import sql
from tidemark.functions.delimited import normalize_header
from tidemark.functions.documents import constant_array
from tidemark.functions.numbers import parse_number_sql
from tidemark.operators.preparation import require_features
from tidemark.operators.uploads import Uploads, select_record_fields, with_header
from tidemark.runtime import collect_bounded, materialize
from tidemark.sources import files
from tidemark.sources.csv_files import with_content_based_ids, read_csv_files
from tidemark.sources.sinks import insert_if_absent
from tidemark.sources.tables import SCHEMAS, read_parquet

MAX_CSV_COLUMNS = 10_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batches:
    """Batch data: ``rows`` tagged with ``batch_id``, and one metadata row per batch in the ``batch_files`` schema."""

    rows: DataFrame
    files: DataFrame


def _require_input_exists(spark: SparkSession, location: str) -> None:
    if not files.exists(spark, location):
        raise InputError(f"There is no input at {location}")


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast columns to match a table's schema. Missing columns and uncastable values become null."""

    def build_cast_expr(field: StructField) -> str:
        value_sql = (
            sql.quote_identifier(field.name) if field.name in df.columns else "NULL"
        )
        if dict(df.dtypes).get(field.name) == "string" and isinstance(
            field.dataType, NumericType
        ):
            value_sql = parse_number_sql(value_sql)
        return (
            f"try_cast({value_sql} AS {field.dataType.simpleString()}) AS {field.name}"
        )

    return df.selectExpr(*map(build_cast_expr, StructType.fromDDL(SCHEMAS[table_name])))


def _read_csv_rows(
    spark: SparkSession, location: str, map_columns: bool, quarantine_dir: str | None
) -> Batches:
    """Read each CSV file as one batch of string columns. Headers may differ between files.

    Fields are mapped to columns using each file's own header, with no type inference. An empty file
    yields a batch with every column missing. A ``row_id`` or ``batch_id`` column in the files
    overrides the generated one.
    """
    uploads = read_csv_files(spark, location).mapped(map_columns)
    columns_df = (
        uploads.files.select(posexplode("header_columns"))
        .groupBy("col")
        .agg(F.min("pos").alias("pos"))
    )
    positions = collect_bounded(
        columns_df.select("pos", "col"),
        MAX_CSV_COLUMNS,
        f"The list of columns at {location}",
    )
    names = [name for _, name in sorted(positions) if name]
    records_df = select_record_fields(
        uploads, names, col("file_name"), col("uploaded_at").alias("_written_at")
    )
    _quarantine_overlong_records(
        records_df.dropna(subset="reason"), location, quarantine_dir
    )

    columns = {
        "row_id": col("row_id"),
        "batch_id": col("upload_id"),
        "_written_at": col("_written_at"),
    }
    for index, name in enumerate(names):
        raw_value = col("picked")[index]
        columns[name] = (
            coalesce(raw_value.try_cast("bigint"), columns[name])
            if name in columns
            else raw_value
        )
    df = (
        records_df.filter("reason IS NULL")
        .select(*columns.values())
        .toDF(*_disambiguate_column_names(list(columns)))
    )
    metadata_df = uploads.files.selectExpr(
        "upload_id AS batch_id",
        "substring_index(file_name, '.', 1) AS batch_name",
        "uploaded_at AS arrived_at",
        "header_columns",
    )
    metadata_df = conform_to_schema(metadata_df, "batch_files")
    if "batch_id" in names:
        metadata_df = _infer_batch_metadata(df).files.union(
            metadata_df.filter(size("header_columns") == 0)
        )
    return Batches(df.drop("_written_at"), metadata_df)


def _disambiguate_column_names(names: list[str]) -> list[str]:
    """Append the column index to non-lowercase names that collide in Spark, such as ``Tenure`` next to ``tenure``."""
    counts = Counter(map(str.lower, names))
    return [
        name if name.islower() or counts[name.lower()] == 1 else f"{name}_{i}"
        for i, name in enumerate(names)
    ]


def _quarantine_overlong_records(
    overlong_df: DataFrame, location: str, quarantine_dir: str | None
) -> None:
    """Quarantine records with more fields than their header, or raise if no quarantine directory is set."""
    overlong_df = materialize(
        overlong_df.select("upload_id", "file_name", "record_no", "fields", "reason")
    )
    if count := overlong_df.count():
        if quarantine_dir is None:
            raise InputError(
                f"{count:,} records at {location} have more fields than their header"
            )
        insert_if_absent(
            overlong_df,
            quarantine_dir,
            "quarantined_records",
            ["upload_id", "record_no", "fields"],
        )
        log.warning(
            "%d overlong records at %s are left out; see %s/quarantined_records",
            count,
            location,
            quarantine_dir,
        )


def _infer_batch_metadata(timestamped_df: DataFrame) -> Batches:
    """Derive ``batch_files`` metadata from the rows. A batch's arrival time is its latest file write time."""
    df = timestamped_df.drop("_written_at")
    metadata_df = timestamped_df.groupBy("batch_id").agg(
        F.max("_written_at").alias("arrived_at"),
        constant_array(df.columns, "string").alias("header_columns"),
    )
    return Batches(df, conform_to_schema(metadata_df, "batch_files"))


def _read_parquet_rows(
    spark: SparkSession, location: str, map_columns: bool
) -> Batches:
    """Read Parquet data with any schema, treating it as a single batch if it has no ``batch_id`` column."""
    df = spark.read.parquet(location).selectExpr(
        "*", "_metadata.file_modification_time AS _written_at"
    )
    if map_columns:
        df = df.toDF(
            *spark.range(1)
            .select(normalize_header(lit(df.columns), CUSTOMER_COLUMNS))
            .first()[0]
        )
    if "batch_id" not in df.columns:
        df = df.withColumn("batch_id", shiftrightunsigned(xxhash64(lit(location)), 1))
    return _infer_batch_metadata(df)


def read_batches(
    spark: SparkSession,
    location: str,
    metadata_location: str | None = None,
    map_columns: bool = False,
    quarantine_dir: str | None = None,
) -> Batches:
    """Read batches from CSV or Parquet, taking their metadata from a ``batch_files`` table if one is given.

    CSV records with more fields than their header go to ``quarantined_records`` under ``quarantine_dir``.
    """
    _require_input_exists(spark, location)
    if files.has_files_with_extension(spark, location, "csv"):
        batches = _read_csv_rows(spark, location, map_columns, quarantine_dir)
    else:
        batches = _read_parquet_rows(spark, location, map_columns)
    if not metadata_location:
        return batches
    metadata_df = read_parquet(spark, metadata_location, "batch_files")
    if map_columns:
        metadata_df = metadata_df.withColumn(
            "header_columns", normalize_header(col("header_columns"), CUSTOMER_COLUMNS)
        )
    return Batches(batches.rows, metadata_df)


def read_training_rows(
    spark: SparkSession,
    location: str,
    map_columns: bool = False,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Read labelled training data from Parquet or CSV using the ``subscribers`` schema."""
    _require_input_exists(spark, location)
    if not map_columns and not files.has_files_with_extension(spark, location, "csv"):
        return read_parquet(spark, location, "subscribers")
    df = read_batches(spark, location, None, map_columns, quarantine_dir).rows
    require_features(df)
    return conform_to_schema(df, "subscribers")


def read_uploads(
    spark: SparkSession, location: str, map_columns: bool = False
) -> Uploads:
    """Read a ``csv_uploads`` table, or CSV files recursively. A file whose content changes counts as a new upload."""
    _require_input_exists(spark, location)
    file_format = files.detect_format(spark, location, "csv", "parquet")
    if file_format is None:
        raise InputError(f"There is no CSV or Parquet file at {location}")
    if file_format == "csv":
        return with_content_based_ids(
            read_csv_files(spark, location, in_subfolders=True)
        ).mapped(map_columns)
    return Uploads(with_header(read_parquet(spark, location, "csv_uploads"))).mapped(
        map_columns
    )
