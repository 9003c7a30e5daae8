"""Queries on logged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidemark.operators import metrics, model_checks, score_log
from tidemark.operators.histograms import histogram
from tidemark.sources.tables import read_table

BASELINE_MODEL = "boosted"
PROBABILITY_BINS = 15

_MODEL_SPLIT_KEYS = ("model_name", "split_name")


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def _read_labeled_scores(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    return score_log.scores_with_outcomes(
        _read_score_log(spark, data_dir), *_MODEL_SPLIT_KEYS, split=split
    )


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map probabilities to labels, risk bands, retention actions and confidence."""
    return score_log.risk_bands(_read_score_log(spark, data_dir))


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retention call list of customers whose latest live score is high risk."""
    return score_log.build_call_list(_read_score_log(spark, data_dir))


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of each model's probabilities on training, test and live data."""
    scores_df = score_log.valid_scores(
        _read_score_log(spark, data_dir), *_MODEL_SPLIT_KEYS
    )
    values_df = scores_df.withColumns({"value": col("probability"), "n_scores": lit(1)})
    return histogram(
        values_df, _MODEL_SPLIT_KEYS, PROBABILITY_BINS, weights=["n_scores"]
    )


def risk_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize churn probability by tenure and risk band for plotting."""
    return score_log.risk_by_tenure(_read_score_log(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, with macro and weighted averages."""
    return metrics.classification_report(
        _read_labeled_scores(spark, data_dir), _MODEL_SPLIT_KEYS
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of each model on its test scores."""
    return metrics.roc_curves(
        _read_labeled_scores(spark, data_dir, "test"), ["model_name"]
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all models on test data, including their improvement over the untuned boosted baseline."""
    return score_log.compare_models(_read_score_log(spark, data_dir), BASELINE_MODEL)


def paired_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of models for a significant AUC difference on their shared test customers."""
    return model_checks.paired_auc_test(
        score_log.latest_test_scores(_read_score_log(spark, data_dir))
    )


def generalisation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's training and test metrics to detect overfitting."""
    return metrics.generalisation_gap(
        _read_labeled_scores(spark, data_dir), ["model_name"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC-AUC per model and split using a sketch, for logs too large to rank."""
    return metrics.approx_roc_auc(
        _read_labeled_scores(spark, data_dir), _MODEL_SPLIT_KEYS
    )


def live_accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each live model's scores and accuracy by week, as outcomes become available."""
    return score_log.weekly_accuracy(_read_score_log(spark, data_dir))
