"""Declared schemas and Parquet readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.customers import CUSTOMER_COLUMNS
from tidemark.sources import files

_TRAINING_TYPES = {
    "senior_citizen": "int",
    "tenure": "int",
    "monthly_charges": "double",
}

SCHEMAS = {
    "subscribers": "row_id bigint, "
    + ", ".join(
        f"{name} {_TRAINING_TYPES.get(name, 'string')}" for name in CUSTOMER_COLUMNS
    ),
    "batch_rows": "row_id bigint, batch_id bigint, recorded_at timestamp, "
    + ", ".join(f"{name} string" for name in CUSTOMER_COLUMNS),
    "batch_files": """
        batch_id bigint, batch_name string, feed string, arrived_at timestamp,
        header_columns array<string>, reference_batch_id bigint, alert_on string,
        alerts_enabled boolean, cooldown_minutes int, webhook_url string""",
    "csv_uploads": "upload_id bigint, file_name string, uploaded_at timestamp, file_text string",
    "score_requests": "request_id bigint, requested_at timestamp, body_json string",
    "score_log": """
        score_id bigint, model_name string, split_name string, scored_at timestamp,
        customer_id string, tenure int, probability double, churn string""",
    "report_files": """
        file_id bigint, folder string, file_name string, modified_at timestamp,
        file_text string""",
    "alert_lines": "line_id bigint, line_text string",
    "alert_state": "fingerprint string, last_sent string",
    "profile_numeric": """
        feature string, mean_value double, std_value double, min_value double, max_value double,
        q25 double, q50 double, q75 double""",
    "profile_categories": "feature string, category string, n_rows bigint, proportion double",
    "model_nodes": "tree_no bigint, node_no bigint, input_name string, node_value double",
    "webhook_replies": """
        reply_id bigint, batch_id bigint, attempt_no int, status_code int, reason string, latency_ms int""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path under ``data_dir``. The path may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read Parquet data with the named table's declared schema, inferring it if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(location)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), name)


def stream_parquet(
    spark: SparkSession,
    location: str,
    name: str,
    files_per_trigger: int | None = None,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving at ``location`` using the named table's schema."""
    reader = files.stream_reader(spark, files_per_trigger, bytes_per_trigger)
    return reader.schema(SCHEMAS[name]).parquet(files.to_glob_pattern(location))


def read_streamed_files(
    spark: SparkSession, location: str, uris: list[str], name: str
) -> DataFrame:
    """Batch-read specific files that :func:`stream_parquet` has ingested from ``location``."""
    options = {"basePath": location} if files.is_directory(spark, location) else {}
    return (
        spark.read.schema(SCHEMAS[name])
        .options(**options)
        .parquet(*map(files.escape_glob, uris))
    )
