"""Queries that profile training and incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from tidemark.customers import NUMERIC
from tidemark.functions.numbers import to_number
from tidemark.jobs import profiling as jobs
from tidemark.operators import exploration, preparation
from tidemark.operators.detector import BATCH_KEYS
from tidemark.operators.reshape import stack_datasets
from tidemark.runtime import new_work_dir
from tidemark.sources.tables import read_table, table_path


def build_training_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw training file and save the result for drift checks."""
    return jobs.build_training_profile(
        spark, table_path(data_dir, "subscribers"), new_work_dir(spark, "profile")
    )


def profile_with_incoming_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training profile, then merge all complete, labelled incoming rows into it, quartiles included."""
    work_dir = new_work_dir(spark, "profile")
    jobs.build_training_profile(
        spark, table_path(data_dir, "subscribers"), f"{work_dir}/training"
    )
    return jobs.extend_profile(
        spark,
        f"{work_dir}/training",
        table_path(data_dir, "batch_rows"),
        f"{work_dir}/merged",
    )


def rolling_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four-week numeric profiles with quartiles, per feed and overall, from small stored batch summaries."""
    batch_rows_path, batch_files_path = (
        table_path(data_dir, name) for name in ("batch_rows", "batch_files")
    )
    summaries_dir = new_work_dir(spark, "summaries")
    jobs.summarize_new_batches(spark, batch_rows_path, summaries_dir, batch_files_path)
    return jobs.profile_weeks(spark, summaries_dir, weeks=4)


def explore_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each training column's type, missing values, distinct values and numeric statistics."""
    return exploration.summarize_columns(
        read_table(spark, data_dir, "subscribers").drop("row_id")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn label counts and the class weight that offsets their imbalance."""
    return preparation.class_balance(read_table(spark, data_dir, "subscribers"))


def batch_numeric_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values in each batch that fail numeric parsing, and summarize the valid ones."""
    return exploration.numeric_quality(
        read_table(spark, data_dir, "batch_rows"), NUMERIC, BATCH_KEYS
    )


def key_drift_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business indicators per batch: senior and fiber percentages, average tenure and label counts."""
    batch_df = read_table(spark, data_dir, "batch_rows")
    fiber_count = count_if(col("internet_service") == "Fiber optic")
    return batch_df.groupBy("batch_id").agg(
        count("*").alias("n_rows"),
        (100 * avg(to_number(batch_df, "senior_citizen"))).alias("senior_percent"),
        avg(to_number(batch_df, "tenure")).alias("avg_tenure"),
        (100 * fiber_count / count("*")).alias("fiber_percent"),
        count_if(col("churn") == "Yes").alias("churn_yes"),
        count_if(col("churn") == "No").alias("churn_no"),
    )


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric features of training and incoming data in one scan each, with approximate quartiles."""
    profiles = {
        dataset: exploration.approx_numeric_profile(
            read_table(spark, data_dir, table), NUMERIC
        )
        for dataset, table in (("training", "subscribers"), ("incoming", "batch_rows"))
    }
    return stack_datasets(profiles).select("dataset", *profiles["training"].columns)
