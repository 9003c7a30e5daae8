"""Convert drift metrics into a severity per feature and a status per batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, when

from tidemark.functions import sql
from tidemark.functions.distributions import chi_square_tail
from tidemark.functions.severity import (
    HIGH,
    LOW,
    MEDIUM,
    SEVERITIES,
    STATUSES,
    DriftThresholds,
    get_level_name,
)
from tidemark.operators.joins import join_lookup
from tidemark.runtime import materialize

_MEASURE_TYPES = {
    "z_score": "double",
    "ks_statistic": "double",
    "is_binary": "boolean",
    "ks_included": "boolean",
    "psi": "double",
    "has_new": "boolean",
    "max_shift": "double",
    "chi2_statistic": "double",
    "degrees_of_freedom": "int",
}


def grade_features(metrics_df: DataFrame, thresholds: DriftThresholds) -> DataFrame:
    """Assign a severity to each drift test, and the highest of those severities to the feature.

    Requires ``kind`` and ``status`` columns; a missing or null metric is graded LOW. A feature
    that couldn't be measured is graded HIGH but doesn't count as drifted. ``level`` encodes the
    severity as 0, 1 or 2.
    """
    missing_cols = {
        name: f"{data_type}(NULL)"
        for name, data_type in _MEASURE_TYPES.items()
        if name not in metrics_df.columns
    }
    df = metrics_df.withColumns(sql.columns(**missing_cols)).withColumn(
        "chi2_p_value", chi_square_tail("chi2_statistic", "degrees_of_freedom")
    )
    # Ignore KS for binary features, where the distance from a normal distribution is meaningless.
    ks_level = thresholds.ks_statistic.reached_by("if(is_binary, NULL, ks_statistic)")
    z_level = thresholds.z_score.reached_by("z_score")
    psi_level = thresholds.psi.reached_by("psi")
    proportion_level = greatest(
        expr(f"if(has_new, {HIGH}, {LOW})"),
        thresholds.share_shift.reached_by("max_shift"),
    )
    chi2_level = thresholds.p_value.undercut_by(
        f"if(max_shift >= {sql.literal_sql(thresholds.least_share_shift)}, chi2_p_value, NULL)"
    )
    max_level = greatest(
        z_level,
        psi_level,
        proportion_level,
        chi2_level,
        when(expr("ks_included"), ks_level),
    )

    is_measurable = expr("status = 'OK'")
    is_numeric, is_categorical = (
        expr(f"status = 'OK' AND kind = '{kind}'")
        for kind in ("numeric", "categorical")
    )
    return df.withColumns(
        {
            "z_severity": when(is_numeric, get_level_name(z_level)),
            "ks_severity": when(is_numeric, get_level_name(ks_level)),
            "psi_severity": when(is_measurable, get_level_name(psi_level)),
            "proportion_severity": when(
                is_categorical, get_level_name(proportion_level)
            ),
            "chi2_severity": when(is_categorical, get_level_name(chi2_level)),
            "level": when(is_measurable, max_level).otherwise(HIGH),
        }
    ).withColumns(
        {
            "severity": get_level_name("level"),
            "drift_detected": expr(f"if(status = 'OK', level > {LOW}, NULL)"),
        }
    )


def summarize_batches(
    features_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per batch with its status, counts by severity and kind, and drifted features.

    ``medium_severity_features`` lists the features at MEDIUM or higher. ``extra_aggs`` are
    additional aggregations over the batch's feature rows.
    """

    def feature_names_sql(min_level: int) -> str:
        return f"sort_array(collect_list(if(level >= {min_level}, struct(feature_no, feature), NULL))).feature"

    summary_aggs = sql.to_aliased_columns(
        samples_analyzed="max(n_rows)",
        total_features="count(*)",
        numeric_drifted="count_if(drift_detected AND kind = 'numeric')",
        categorical_drifted="count_if(drift_detected AND kind = 'categorical')",
        high_severity=f"count_if(level = {HIGH})",
        medium_severity=f"count_if(level = {MEDIUM})",
        low_severity=f"count_if(level = {LOW})",
        high_severity_features=feature_names_sql(HIGH),
        medium_severity_features=feature_names_sql(MEDIUM),
    )
    return features_df.groupBy(*keys).agg(
        get_level_name(F.max("level"), STATUSES).alias("overall_status"),
        *summary_aggs,
        *extra_aggs,
    )


def filter_drifted_features(
    features_df: DataFrame, min_severity: str = "MEDIUM"
) -> DataFrame:
    """Return the feature rows at or above ``min_severity``."""
    return features_df.filter(col("level") >= SEVERITIES.index(min_severity))


def compare_with_baseline(features_df: DataFrame) -> DataFrame:
    """Compare each measured feature's severity with its severity in the ``reference_batch_id`` batch."""
    measured_df = materialize(features_df).filter(col("status") == "OK")
    baselines_df = measured_df.select(
        col("batch_id").alias("reference_batch_id"),
        "feature",
        col("level").alias("_baseline"),
    )
    joined_df = join_lookup(
        measured_df.filter(col("reference_batch_id").isNotNull()),
        baselines_df,
        ["reference_batch_id", "feature"],
    )
    return joined_df.withColumns(
        {
            "baseline_severity": get_level_name("_baseline"),
            "batch_severity": get_level_name("level"),
            "severity_change": col("level") - col("_baseline"),
        }
    ).drop("_baseline")
