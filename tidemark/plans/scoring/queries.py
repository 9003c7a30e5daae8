"""Queries that apply the deployed model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs import scoring as jobs
from tidemark.operators import model_checks, requests
from tidemark.operators.detector import BATCH_KEYS
from tidemark.operators.grading import summarize_batches
from tidemark.operators.joins import join_lookup
from tidemark.operators.metrics import evaluate
from tidemark.operators.preparation import clean_rows, with_label
from tidemark.plans.drift.queries import compute_batch_feature_drift
from tidemark.runtime import materialize, repartition_if_few_files, new_work_dir
from tidemark.sources.models import load_tree_model
from tidemark.sources.tables import read_table, table_path

_PREDICTION_COLUMNS = ("predicted_churn", "churn_probability", "risk_level")


def _get_scoring_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {
        "data": table_path(data_dir, "batch_rows"),
        "model": data_dir,
        "output": new_work_dir(spark, "scores"),
    }


def _get_monitoring_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {
        **_get_scoring_paths(spark, data_dir),
        "profile": data_dir,
        "batch_files": table_path(data_dir, "batch_files"),
    }


def score_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer row and save the predictions with risk band and recommendation."""
    scored_df = jobs.score_batches(spark, **_get_scoring_paths(spark, data_dir))
    return scored_df.select(
        "row_id", "batch_id", "customer_id", *_PREDICTION_COLUMNS, "recommendation"
    )


def score_keeping_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row without imputation: absent columns default to 0, but numeric nulls are preserved."""
    batch_files_path = table_path(data_dir, "batch_files")
    scored_df = jobs.score_batches(
        spark,
        batch_files=batch_files_path,
        keep_nulls=True,
        **_get_scoring_paths(spark, data_dir),
    )
    return scored_df.select(
        "row_id",
        "batch_id",
        "n_missing",
        "churn_probability",
        "churn_prediction",
        "risk_level",
    )


def score_batches_with_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row and add its batch's drift status."""
    scored_df = jobs.score_batches_with_drift(
        spark, **_get_monitoring_paths(spark, data_dir)
    )
    return scored_df.select(
        "row_id", "batch_id", *_PREDICTION_COLUMNS, "drift_status", "drift_warning"
    )


def score_and_monitor_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each batch, raise its alert, score it and write its prediction report."""
    return jobs.score_and_monitor(spark, **_get_monitoring_paths(spark, data_dir))


def score_single_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the backlog of single-customer requests, returning the label, risk band and confidence."""
    return jobs.score_requests(
        spark,
        table_path(data_dir, "score_requests"),
        data_dir,
        new_work_dir(spark, "scores"),
    )


def align_request_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align pre-encoded requests with the model's inputs and report the changes."""
    input_names = load_tree_model(spark, data_dir).input_names
    return requests.align_inputs(
        read_table(spark, data_dir, "score_requests").distinct(), input_names
    )


def decode_encoded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode pre-encoded requests into raw records that the drift monitor can read."""
    return requests.decode_requests(
        read_table(spark, data_dir, "score_requests")
    ).distinct()


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's type, size and first ten inputs."""
    return jobs.describe_model(spark, data_dir).drop("max_depth", "metadata")
