"""Queries that compare the distributions of training and incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.customers import CATEGORICAL, CUSTOMER_FEATURES, NUMERIC
from tidemark.operators import distances, exploration, histograms
from tidemark.operators.detector import BATCH_KEYS
from tidemark.operators.reshape import sorted_value_counts, stack_reference_and_current
from tidemark.sources.profiles import load_profile
from tidemark.sources.tables import read_table

OVERLAY_BINS = 24


def _read_training_and_batch_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "subscribers"), read_table(
        spark, data_dir, "batch_rows"
    )


def distribution_drift_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Wasserstein distance, mean shift, spread ratio and drift verdict per batch and feature."""
    numeric_profile = load_profile(spark, data_dir).numeric
    return exploration.summarize_distribution_drift(
        read_table(spark, data_dir, "batch_rows"), numeric_profile, BATCH_KEYS
    )


def wasserstein_to_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Wasserstein distance between each batch and the training values."""
    distances_df = distances.wasserstein_to_reference(
        *_read_training_and_batch_rows(spark, data_dir), NUMERIC, BATCH_KEYS
    )
    return distances_df.withColumn("grade", exploration.grade_distance("wasserstein"))


def approx_distribution_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distances between all incoming data and training data, with bounded error and no sort."""
    stacked_df = stack_reference_and_current(
        *_read_training_and_batch_rows(spark, data_dir), NUMERIC
    )
    return distances.approx_distances(stacked_df, load_profile(spark, data_dir).numeric)


def histogram_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of training and incoming values on shared bins."""
    stacked_df = stack_reference_and_current(
        *_read_training_and_batch_rows(spark, data_dir), NUMERIC
    )
    bins_df = histograms.histogram(
        stacked_df, ["feature"], OVERLAY_BINS, weights=["reference", "current"]
    )
    return bins_df.withColumnsRenamed(
        {"reference": "reference_count", "current": "current_count"}
    )


def density_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bin density histograms of each batch's numeric features."""
    return histograms.density_histograms(
        read_table(spark, data_dir, "batch_rows"), NUMERIC, BATCH_KEYS
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smooth density curves of all incoming values on a grid that spans the training range."""
    numeric_profile = load_profile(spark, data_dir).numeric
    return histograms.density_curves(
        read_table(spark, data_dir, "batch_rows"), numeric_profile
    )


def category_share_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and batch proportions for the first eight categories of each feature."""
    return exploration.compare_category_shares(
        *_read_training_and_batch_rows(spark, data_dir), CATEGORICAL, BATCH_KEYS
    )


def feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's mean and spread, or top category, between each batch and its reference data."""
    training_df, batch_df = _read_training_and_batch_rows(spark, data_dir)
    batch_files_df = read_table(spark, data_dir, "batch_files")
    return exploration.compare_snapshots(
        batch_df, batch_files_df, training_df, CUSTOMER_FEATURES
    )


def batch_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first eight rows of each batch alongside the first eight training rows."""
    return exploration.build_previews(
        *_read_training_and_batch_rows(spark, data_dir), NUMERIC, BATCH_KEYS
    )
