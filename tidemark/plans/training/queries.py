"""Queries that prepare the training file and fit models on it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from tidemark.jobs.scoring import score_margins, shadow_requests
from tidemark.operators.pipelines import PIPELINE_KINDS
from tidemark.operators.preparation import clean_rows
from tidemark.operators.reshape import stack_datasets
from tidemark.runtime import materialize, run_concurrently, new_work_dir
from tidemark.sources.tables import read_table, table_path

RETRAINING_CUTOFF = "2025-06-01T00:00:00+00:00"


def _get_training_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "subscribers"), new_work_dir(spark, "training")


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        clean_rows(read_table(spark, data_dir, "subscribers")).select("row_id", "label")
    )
