"""Queries on uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs import uploads as jobs
from tidemark.operators import uploads
from tidemark.runtime import new_work_dir
from tidemark.sources.tables import read_table, table_path


def validate_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's structure and header against the customer schema."""
    return uploads.validate(read_table(spark, data_dir, "csv_uploads"))


def infer_upload_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded column's type, flagging numeric features that arrive as text."""
    return uploads.infer_column_types(read_table(spark, data_dir, "csv_uploads"))


def ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files into one typed customer table, quarantining malformed records."""
    return jobs.ingest_uploads(
        spark, table_path(data_dir, "csv_uploads"), new_work_dir(spark, "uploads")
    )


def monitor_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift monitor on each file; one bad file doesn't stop the others."""
    uploads_path = table_path(data_dir, "csv_uploads")
    return jobs.monitor_uploads(
        spark, uploads_path, data_dir, new_work_dir(spark, "history")
    ).drop("file_name", "error")


def score_mapped_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uploaded records, mapping headers to customer columns regardless of case and underscores."""
    uploads_path = table_path(data_dir, "csv_uploads")
    scored_df = jobs.score_uploads(
        spark, uploads_path, data_dir, new_work_dir(spark, "scores"), map_columns=True
    )
    prediction_cols = ("predicted_churn", "churn_probability", "risk_level")
    return scored_df.select(
        "upload_id",
        "record_no",
        "customer_id",
        *prediction_cols,
        "n_renamed",
        "n_missing",
    )
