"""Queries that measure batch drift."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    when,
)

from tidemark.customers import NUMERIC, Features
from tidemark.functions.kolmogorov import ks_p_value
from tidemark.functions.severity import (
    DEFAULT_THRESHOLDS,
    HIGH,
    PSI_PER_Z,
    SEVERITIES,
    get_level_name,
)
from tidemark.functions.times import calendar_date
from tidemark.operators import detector, grading, multivariate
from tidemark.operators.comparison import (
    NumericComparison,
    compare_categories,
    compare_tables,
)
from tidemark.operators.detector import BATCH_KEYS, check_batches
from tidemark.operators.distances import ks_to_normal
from tidemark.operators.encoding import Encoding
from tidemark.operators.preparation import filter_complete_rows
from tidemark.operators.profile import Profile
from tidemark.operators.reshape import sorted_value_counts
from tidemark.runtime import (
    materialize,
    run_concurrently,
    create_single_partition_df,
    new_work_dir,
)
from tidemark.sources.profiles import load_profile
from tidemark.sources.tables import read_table, table_path

ORDER_LINE_FEATURES = Features(
    ("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
    ("l_returnflag", "l_linestatus"),
)
ORDER_LINE_CUTOFF = "1998-01-01"
EVENT_REFERENCE_DAYS = 7


def compute_batch_feature_drift(
    spark: SparkSession,
    data_dir: str,
    profile: Profile | None = None,
    ks_test: bool = False,
) -> DataFrame:
    """Compute per-feature drift for every delivered batch, by default against the full profile in ``data_dir``."""
    batch_df = read_table(spark, data_dir, "batch_rows")
    profile = (profile or load_profile(spark, data_dir)).in_order_of(batch_df.columns)
    return check_batches(
        batch_df, profile, read_table(spark, data_dir, "batch_files"), ks_test=ks_test
    )


def drift_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per batch with its verdict, counts by severity and kind, and drifted features."""
    return grading.summarize_batches(
        compute_batch_feature_drift(spark, data_dir), BATCH_KEYS
    )


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean shift, KS statistic against the fitted training normal and estimated PSI per batch."""
    profile = load_profile(spark, data_dir).numeric_only()
    metric_cols = (
        "new_mean",
        "new_std",
        "mean_shift",
        "z_score",
        "ks_statistic",
        "psi",
    )
    severity_cols = ("z_severity", "ks_severity", "psi_severity", "severity")
    drift_df = compute_batch_feature_drift(spark, data_dir, profile, ks_test=True)
    return drift_df.select(
        "batch_id", "feature", "status", *metric_cols, *severity_cols
    )


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum proportion shift, PSI and guarded chi-square severity per batch and feature."""
    profile = load_profile(spark, data_dir).categorical_only()
    metric_cols = ("n_new", "n_missing", "max_shift", "psi")
    severity_cols = ("proportion_severity", "psi_severity", "chi2_severity", "severity")
    drift_df = compute_batch_feature_drift(spark, data_dir, profile)
    return drift_df.select(
        "batch_id", "feature", "status", *metric_cols, *severity_cols
    )


def ks_normal_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test of each batch against the normal distribution fitted to the training data."""
    numeric_profile = load_profile(spark, data_dir).numeric
    value_counts = sorted_value_counts(
        read_table(spark, data_dir, "batch_rows"), NUMERIC, BATCH_KEYS
    )
    ks_df = ks_to_normal(value_counts, numeric_profile).dropna(subset="ks_statistic")
    return ks_df.withColumn("ks_p_value", ks_p_value("ks_statistic", "n_values"))


def chi_square_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test on each batch, flagging significant results with a negligible effect size as muted."""
    profile = load_profile(spark, data_dir).categorical_only()
    p_value = col("chi2_p_value")
    thresholds = DEFAULT_THRESHOLDS
    is_tested = p_value.isNotNull()
    is_muted = (p_value < thresholds.p_value.medium) & (
        col("max_shift") < thresholds.least_share_shift
    )
    return check_batches(read_table(spark, data_dir, "batch_rows"), profile).select(
        "batch_id",
        "feature",
        "n_rows",
        is_tested.alias("tested"),
        *(
            when(is_tested, col(name)).alias(name)
            for name in ("chi2_statistic", "degrees_of_freedom")
        ),
        F.round(p_value, 4).alias("chi2_p_value"),
        when(is_tested, is_muted).alias("muted"),
    )


def category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's new, missing and shared categories."""
    batch_df = read_table(spark, data_dir, "batch_rows")
    profile = load_profile(spark, data_dir)
    return detector.category_changes(
        detector.count_categories(batch_df, profile), profile
    )


def _build_numeric_comparison(spark: SparkSession, data_dir: str) -> NumericComparison:
    training_df, batch_df = (
        read_table(spark, data_dir, name) for name in ("subscribers", "batch_rows")
    )
    return NumericComparison(training_df, batch_df, NUMERIC, BATCH_KEYS)


def numeric_drift_with_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure numeric drift against the raw training values, using binned PSI and including KS in the severity."""
    drift_df = _build_numeric_comparison(spark, data_dir).graded()
    return drift_df.select(
        "batch_id",
        "feature",
        "z_score",
        "ks_statistic",
        "psi",
        "ks_included",
        "severity",
    )


def binned_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each batch's population stability index (PSI) by bin to show where the distribution shifted."""
    return _build_numeric_comparison(spark, data_dir).psi_bins()


def baseline_batch_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's drift results with those of its baseline batch."""
    comparison_df = grading.compare_with_baseline(
        compute_batch_feature_drift(spark, data_dir)
    )
    severity_cols = ("baseline_severity", "batch_severity", "severity_change")
    metric_cols = ("z_score", "mean_shift", "max_shift", "n_new")
    return comparison_df.select(
        "batch_id",
        "feature",
        "reference_batch_id",
        "kind",
        *severity_cols,
        *metric_cols,
    )


def drifted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's features with MEDIUM or HIGH severity and the tests that determined it."""
    tests = ("z", "psi", "proportion", "chi2")
    deciding_tests = (
        when(col(f"{test}_severity") == col("severity"), test) for test in tests
    )
    decided_by = array_compact(array(*deciding_tests)).alias("decided_by")
    drift_df = compute_batch_feature_drift(spark, data_dir).select(
        "batch_id", "feature", "kind", "status", "severity", "level", decided_by
    )
    return grading.filter_drifted_features(materialize(drift_df)).drop("level")


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batch counts by severity and the mean severity level (0 to 2) per feed and feature."""
    counts = (
        count_if(col("level") == level).alias(f"n_{name.lower()}")
        for level, name in enumerate(SEVERITIES)
    )
    drift_df = compute_batch_feature_drift(spark, data_dir)
    return drift_df.groupBy("feed", "feature", "kind").agg(
        *counts, avg("level").alias("mean_level")
    )


def multivariate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure multivariate drift along the principal components of the training data."""
    training_df = materialize(
        filter_complete_rows(read_table(spark, data_dir, "subscribers"))
    )
    batch_df = read_table(spark, data_dir, "batch_rows")
    return multivariate.multivariate_drift(
        training_df, batch_df, Encoding.learn(training_df), BATCH_KEYS
    )


def leading_component_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift along the top five principal components, which scales to several high-cardinality features."""
    training_df = materialize(
        filter_complete_rows(read_table(spark, data_dir, "subscribers"))
    )
    batch_df = read_table(spark, data_dir, "batch_rows")
    return multivariate.multivariate_drift(
        training_df, batch_df, Encoding.learn(training_df), BATCH_KEYS, leading=5
    )


def lineitem_period_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in ``lineitem`` by comparing order lines shipped from 1998 onward with earlier ones."""
    lineitem_df = read_table(spark, data_dir, "lineitem")
    features = ORDER_LINE_FEATURES
    is_reference = calendar_date(lineitem_df, "l_shipdate") < ORDER_LINE_CUTOFF
    drift_df = compare_tables(
        lineitem_df.filter(is_reference),
        lineitem_df.filter(~is_reference),
        features,
        ks_test=False,
    )
    metrics_df = drift_df.filter("status = 'OK'").select(
        "feature",
        coalesce("z_score", "max_shift").alias("shift"),
        "psi",
        "psi_severity",
    )
    feature_kinds = [
        (name, "numeric" if name in features.numeric else "categorical")
        for name in features.names
    ]
    features_df = create_single_partition_df(
        spark, feature_kinds, "feature string, kind string"
    )
    return features_df.join(metrics_df, "feature", "left").fillna(
        {"psi_severity": SEVERITIES[HIGH]}
    )


def events_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in an event log by comparing the first week with each subsequent day."""
    events_df = read_table(spark, data_dir, "events")
    day_keys = ["event_day"]
    events_df = events_df.withColumn("event_day", calendar_date(events_df, "ts"))
    (first_day,) = events_df.agg(F.min("event_day")).first()
    is_reference = col("event_day") < lit(
        first_day and first_day + timedelta(EVENT_REFERENCE_DAYS)
    )
    reference_df = events_df.filter(is_reference)
    current_df = events_df.filter(~is_reference)
    value_drift_df, type_drift_df = run_concurrently(
        spark,
        lambda: NumericComparison(
            reference_df, current_df, ["value"], day_keys
        ).mean_shifts(),
        lambda: compare_categories(reference_df, current_df, ["event_type"], day_keys),
    )
    z_score = col("z_score")
    thresholds = DEFAULT_THRESHOLDS
    value_level = greatest(
        thresholds.z_score.reached_by("z_score"),
        thresholds.psi.reached_by(f"{PSI_PER_Z} * z_score"),
    )
    return (
        type_drift_df.drop("z_score")
        .join(value_drift_df, day_keys)
        .select(
            "event_day",
            "n_rows",
            z_score,
            "n_new",
            "max_shift",
            "psi",
            get_level_name(when(z_score.isNull(), HIGH).otherwise(value_level)).alias(
                "value_severity"
            ),
            get_level_name(thresholds.psi.reached_by("psi")).alias("psi_severity"),
        )
    )
