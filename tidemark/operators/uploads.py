"""Parse CSV files with per-file headers, from a folder or from a table of ``upload_id, file_text``.

Spark's CSV reader applies one schema to all files and can't number records or count their fields,
so the files are split with native string functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    format_string,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    transform,
    when,
)

from tidemark.customers import CUSTOMER_COLUMNS, FEATURE_COLUMNS, NUMERIC
from tidemark.functions import sql
from tidemark.functions.delimited import (
    split_data_records,
    parse_header,
    null_if_marker,
    find_header_positions,
    normalize_header,
    split_fields,
)
from tidemark.functions.documents import constant_array
from tidemark.functions.numbers import parse_number_sql
from tidemark.operators.joins import join_lookup


@dataclass(frozen=True)
class Uploads:
    """Uploaded CSV files. ``files`` has ``upload_id, file_name, uploaded_at, header_columns``.

    The content is either in an extra ``file_text`` column, or in ``records`` with ``upload_id, record_no, record``.
    """

    files: DataFrame
    records: DataFrame | None = None

    def mapped(self, map_columns: bool) -> Uploads:
        """Keep each original header as ``given_header``, and optionally normalize its customer column names."""
        # The explode generator stops Spark from re-evaluating the header expression at every reference.
        files = self.files.withColumn("given_header", explode(array("header_columns")))
        raw_header = col("given_header")
        header = (
            explode(array(normalize_header(raw_header, CUSTOMER_COLUMNS)))
            if map_columns
            else raw_header
        )
        return replace(self, files=files.withColumn("header_columns", header))

    def without(self, processed: DataFrame) -> Uploads:
        return replace(
            self,
            files=self.files.join(
                processed.select("upload_id"), "upload_id", "left_anti"
            ),
        )


def with_header(uploads: DataFrame) -> DataFrame:
    """Add ``header_columns``, which is empty for a null or empty file."""
    return uploads.withColumn("header_columns", parse_header(col("file_text")))


def header_diagnostics() -> dict[str, Column]:
    """Return diagnostics for mapped files: each renamed column's original name, and the missing features."""
    renames = "filter(arrays_zip(header_columns, given_header), pair -> pair.header_columns != pair.given_header)"
    return {
        "renamed_columns": expr(f"map_from_entries({renames})"),
        "missing_features": array_except(
            constant_array(FEATURE_COLUMNS, "string"), "header_columns"
        ),
    }


def _parse_records(uploads: Uploads, *file_columns: Column) -> DataFrame:
    """Parse records into ``upload_id, record_no, fields, n_columns``, plus columns computed once per file."""
    file_columns = (array_size("header_columns").alias("n_columns"), *file_columns)
    if uploads.records is None:
        files = uploads.files.select("upload_id", "file_text", *file_columns)
        records = files.select(
            "*",
            posexplode(split_data_records(col("file_text"))).alias("place", "record"),
        )
        records = records.withColumn("record_no", col("place").cast("bigint") + 1).drop(
            "file_text", "place"
        )
    else:
        records = join_lookup(
            uploads.records,
            uploads.files.select("upload_id", *file_columns),
            ["upload_id"],
        )
    return records.withColumn("fields", split_fields(col("record"))).drop("record")


def _has_extra_fields() -> Column:
    return array_size("fields") > col("n_columns")


def select_record_fields(
    uploads: Uploads, names: Sequence[str], *file_columns: Column
) -> DataFrame:
    """Return one row per record with the named columns' raw values in ``picked``, located by each file's header.

    A record with more fields than its header instead keeps its ``fields`` and gets a ``reason``.
    """
    reason = format_string(
        "%d fields under a header of %d", array_size("fields"), "n_columns"
    )
    selected = transform(
        "places", lambda position: null_if_marker(get("fields", position))
    )
    return (
        _parse_records(
            uploads, find_header_positions(names).alias("places"), *file_columns
        )
        .withColumns(
            {
                "picked": when(~_has_extra_fields(), selected),
                "reason": when(_has_extra_fields(), reason),
            }
        )
        .withColumn("fields", when(_has_extra_fields(), col("fields")))
        .drop("places", "n_columns")
    )


def records_to_columns(
    uploads: Uploads, names: Sequence[str] = CUSTOMER_COLUMNS, *file_columns: Column
) -> DataFrame:
    """Expand :func:`select_record_fields` into one column per name, with a ``status`` of LOADED or QUARANTINED."""
    records = select_record_fields(uploads, names, *file_columns)
    return records.select(
        "upload_id",
        "record_no",
        expr("if(reason IS NULL, 'LOADED', 'QUARANTINED') AS status"),
        *sql.to_aliased_columns(
            **{name: f"picked[{index}]" for index, name in enumerate(names)}
        ),
        *records.drop("upload_id", "record_no", "picked").columns,
    )


def parse_customer_records(uploads: Uploads) -> DataFrame:
    """Extract the customer columns with :func:`records_to_columns` and parse the numeric features as numbers."""
    return records_to_columns(uploads).withColumns(
        sql.columns(**{name: parse_number_sql(name) for name in NUMERIC})
    )


def validate(uploads: DataFrame) -> DataFrame:
    """Return each file's column and record counts, missing features, extra columns and validation verdict."""
    field_counts = transform(
        split_data_records(col("file_text")),
        lambda text: array_size(split_fields(text)),
    )
    n_columns = array_size("header_columns")

    def count_items(items: Column | str) -> Column:
        return array_size(items).cast("bigint")

    def sorted_difference(left: Column | str, right: Column | str) -> Column:
        return sort_array(array_except(left, right))

    file_stats = (
        with_header(uploads)
        .withColumn("widths", field_counts)
        .select(
            "upload_id",
            count_items("header_columns").alias("n_columns"),
            count_items("widths").alias("n_records"),
            count_items(
                F.filter("widths", lambda n_fields: n_fields < n_columns)
            ).alias("short_records"),
            count_items(
                F.filter("widths", lambda n_fields: n_fields > n_columns)
            ).alias("long_records"),
            sorted_difference(
                constant_array(FEATURE_COLUMNS, "string"), "header_columns"
            ).alias("missing_features"),
            sorted_difference(
                "header_columns", constant_array(CUSTOMER_COLUMNS, "string")
            ).alias("extra_columns"),
        )
    )
    verdict = (
        when(col("n_records") == 0, "EMPTY")
        .when(col("long_records") > 0, "MALFORMED")
        .when(count_items("missing_features") > 0, "INCOMPLETE")
        .otherwise("OK")
    )
    return file_stats.withColumn("verdict", verdict)


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Infer each file's column types (integer, float or text), and flag numeric features inferred as text.

    As in pandas, an integer column with missing values is inferred as float.
    """
    padded = concat(
        "fields", array_repeat(lit(""), col("n_columns") - array_size("fields"))
    )
    value = null_if_marker(col("field"))
    column_stats = (
        _parse_records(Uploads(with_header(uploads)))
        .withColumn("fields", when(~_has_extra_fields(), padded))
        .select("upload_id", posexplode_outer("fields").alias("place", "field"))
        .groupBy("upload_id", "place")
        .agg(
            count("*").alias("n_fields"),
            count(value).alias("n_values"),
            count(expr(parse_number_sql("field"))).alias("n_numbers"),
            count_if(col("field").rlike(r"\A *+[+-]?[0-9]++ *+\z")).alias("n_whole"),
        )
    )
    inferred_type = (
        when(~col("n_numbers").eqNullSafe(coalesce("n_values", lit(0))), "text")
        .when(col("n_whole") == col("n_fields"), "integer")
        .otherwise("float")
    )
    columns = with_header(uploads).select(
        "upload_id", posexplode("header_columns").alias("place", "column_name")
    )
    return columns.join(column_stats, ["upload_id", "place"], "left").select(
        "upload_id",
        (col("place").cast("bigint") + 1).alias("column_no"),
        "column_name",
        coalesce(col("n_fields") - col("n_values"), lit(0)).alias("n_null"),
        inferred_type.alias("inferred_type"),
        ((inferred_type == "text") & col("column_name").isin(*NUMERIC)).alias(
            "type_conflict"
        ),
    )
