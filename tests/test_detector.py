"""Tests for the drift detector: two ten-row batches with known results, plus general properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import expr, lit

from tests.support import assert_tables_equal, get_physical_plan
from tidemark.customers import CATEGORICAL, NUMERIC, Features
from tidemark.functions.severity import SeverityLimits, DriftThresholds
from tidemark.jobs.profiling import publish_profile
from tidemark.operators.comparison import NumericComparison, compare_categories
from tidemark.operators.detector import BATCH_KEYS, check_batches
from tidemark.operators.distances import wasserstein_to_reference
from tidemark.operators.grading import filter_drifted_features, summarize_batches
from tidemark.operators.profile import CategoryStats, NumericStats, Profile
from tidemark.runtime import create_single_partition_df
from tidemark.sources.profiles import load_profile
from tidemark.sources.tables import read_table

# Profile of 5,625 training rows from the public telco churn dataset: mean, standard deviation,
# min and max of the numeric features, then the levels and counts of the categorical features.
TRAINING_MOMENTS = {
    "senior_citizen": (0.16177777777777777, 0.3682795682177908, 0.0, 1.0),
    "tenure": (32.562311111111114, 24.54242128921827, 1.0, 72.0),
    "monthly_charges": (64.99931555555555, 30.108641816452838, 18.4, 118.65),
    "total_charges": (2301.83952, 2275.5860843486544, 18.8, 8684.8),
}
YES_NO = ("No", "Yes")
ADD_ON = ("No", "No internet service", "Yes")
TRAINING_COUNTS = {
    "gender": (("Female", "Male"), (2802, 2823)),
    "partner": (YES_NO, (2891, 2734)),
    "dependents": (YES_NO, (3940, 1685)),
    "phone_service": (YES_NO, (545, 5080)),
    "multiple_lines": (("No", "No phone service", "Yes"), (2695, 545, 2385)),
    "internet_service": (("DSL", "Fiber optic", "No"), (1934, 2483, 1208)),
    "online_security": (ADD_ON, (2803, 1208, 1614)),
    "online_backup": (ADD_ON, (2446, 1208, 1971)),
    "device_protection": (ADD_ON, (2473, 1208, 1944)),
    "tech_support": (ADD_ON, (2759, 1208, 1658)),
    "streaming_tv": (ADD_ON, (2229, 1208, 2188)),
    "streaming_movies": (ADD_ON, (2222, 1208, 2195)),
    "contract": (("Month-to-month", "One year", "Two year"), (3085, 1182, 1358)),
    "paperless_billing": (YES_NO, (2276, 3349)),
    "payment_method": (
        (
            "Bank transfer (automatic)",
            "Credit card (automatic)",
            "Electronic check",
            "Mailed check",
        ),
        (1235, 1215, 1907, 1268),
    ),
}
PROFILE = Profile(
    {name: NumericStats(*moments) for name, moments in TRAINING_MOMENTS.items()},
    {
        name: {level: CategoryStats(n, n / 5625) for level, n in zip(*level_counts)}
        for name, level_counts in TRAINING_COUNTS.items()
    },
)

# Two batches and their expected results, computed with SciPy.
# Numeric features: (values, z-score, KS statistic, KS p-value, PSI, severity).
# Categorical features: (counts by level, max shift, chi-square, chi-square p-value, PSI, severity).
DRIFTED_CASES = {
    "senior_citizen": (
        [0, 0, 1, 1, 1, 1, 1, 1, 1, 1],
        1.733,
        0.789,
        0.0,
        0.1733,
        "MEDIUM",
    ),
    "tenure": ([1, 1, 1, 1, 1, 1, 2, 2, 2, 3], 1.266, 0.886, 0.0, 0.1266, "MEDIUM"),
    "monthly_charges": (
        [89.9, 95.1, 95.5, 98.75, 99.8, 102.35, 103.5, 105, 107, 110.25],
        1.186,
        0.796,
        0.0,
        0.1186,
        "MEDIUM",
    ),
    "total_charges": (
        [95.1, 95.5, 98.75, 102.35, 105, 110.25, 179.8, 199.6, 214, 310.5],
        0.945,
        0.809,
        0.0,
        0.0945,
        "LOW",
    ),
    "gender": ([7, 3], 0.202, 1.63, 0.2017, 0.0838, "MEDIUM"),
    "partner": ([8, 2], 0.286, 3.28, 0.0703, 0.1764, "MEDIUM"),
    "dependents": ([9, 1], 0.2, 1.9, 0.1683, 0.1159, "MEDIUM"),
    "phone_service": ([0, 10], 0.097, 1.07, 0.3003, 0.1019, "MEDIUM"),
    "multiple_lines": ([1, 0, 9], 0.476, 9.31, 0.0095, 0.5207, "HIGH"),
    "internet_service": ([1, 9, 0], 0.459, 8.64, 0.0133, 0.5177, "HIGH"),
    "online_security": ([9, 0, 1], 0.402, 6.6, 0.0368, 0.4266, "HIGH"),
    "online_backup": ([9, 0, 1], 0.465, 8.91, 0.0116, 0.5293, "HIGH"),
    "device_protection": ([9, 0, 1], 0.46, 8.71, 0.0128, 0.5208, "HIGH"),
    "tech_support": ([9, 0, 1], 0.41, 6.85, 0.0325, 0.4382, "HIGH"),
    "streaming_tv": ([1, 0, 9], 0.511, 11.08, 0.0039, 0.6173, "HIGH"),
    "streaming_movies": ([1, 0, 9], 0.51, 11.01, 0.0041, 0.6147, "HIGH"),
    "contract": ([9, 1, 0], 0.352, 5.24, 0.0726, 0.3715, "HIGH"),
    "paperless_billing": ([1, 9], 0.305, 3.85, 0.0497, 0.2321, "MEDIUM"),
    "payment_method": ([0, 0, 9, 1], 0.561, 14.34, 0.0025, 0.7974, "HIGH"),
}
BASELINE_CASES = {
    "senior_citizen": (
        [0, 0, 0, 0, 0, 0, 0, 1, 1, 1],
        0.375,
        0.37,
        0.0982,
        0.0375,
        "LOW",
    ),
    "tenure": (
        [2, 5, 8, 12, 18, 24, 36, 45, 60, 72],
        0.178,
        0.236,
        0.5544,
        0.0178,
        "LOW",
    ),
    "monthly_charges": (
        [25.75, 35.4, 45.2, 50.5, 55.1, 79.85, 85.25, 89.5, 95, 105.5],
        0.057,
        0.189,
        0.804,
        0.0057,
        "LOW",
    ),
    "total_charges": (
        [90.4, 177, 606, 619, 638.8, 1611, 1983.6, 3836.25, 5700, 7596],
        0.007,
        0.268,
        0.4,
        0.0007,
        "LOW",
    ),
    "gender": ([5, 5], 0.002, 0.0, 0.9906, 0.0, "LOW"),
    "partner": ([4, 6], 0.114, 0.52, 0.4709, 0.0261, "LOW"),
    "dependents": ([6, 4], 0.1, 0.48, 0.488, 0.0228, "LOW"),
    "phone_service": ([1, 9], 0.003, 0.0, 0.9735, 0.0001, "LOW"),
    "multiple_lines": ([5, 1, 4], 0.024, 0.02, 0.9882, 0.0012, "LOW"),
    "internet_service": ([5, 5, 0], 0.156, 2.93, 0.2305, 0.2495, "MEDIUM"),
    "online_security": ([4, 0, 6], 0.313, 5.76, 0.0562, 0.3547, "HIGH"),
    "online_backup": ([5, 0, 5], 0.15, 2.88, 0.2365, 0.2476, "MEDIUM"),
    "device_protection": ([5, 0, 5], 0.154, 2.92, 0.2322, 0.249, "MEDIUM"),
    "tech_support": ([5, 0, 5], 0.205, 3.58, 0.1671, 0.2738, "HIGH"),
    "streaming_tv": ([4, 0, 6], 0.211, 3.29, 0.1928, 0.2638, "HIGH"),
    "streaming_movies": ([5, 0, 5], 0.11, 2.74, 0.2547, 0.2418, "MEDIUM"),
    "contract": ([4, 3, 3], 0.148, 0.93, 0.6287, 0.0457, "LOW"),
    "paperless_billing": ([5, 5], 0.095, 0.38, 0.5389, 0.0185, "LOW"),
    "payment_method": ([3, 2, 3, 2], 0.08, 0.38, 0.9443, 0.0176, "LOW"),
}
DECIMALS = {
    "numeric": {"z_score": 3, "ks_statistic": 3, "ks_p_value": 4, "psi": 4},
    "categorical": {"max_shift": 3, "chi2_statistic": 2, "chi2_p_value": 4, "psi": 4},
}


def create_batch_df(spark, cases):
    def build_column_values(name, values_or_counts):
        if name in NUMERIC:
            return map(str, values_or_counts)
        return [
            level
            for level, n in zip(TRAINING_COUNTS[name][0], values_or_counts)
            for _ in range(n)
        ]

    rows = list(
        zip(
            *(build_column_values(name, case[0]) for name, case in cases.items()),
            strict=True,
        )
    )
    return create_single_partition_df(
        spark, rows, ", ".join(f"{name} string" for name in cases)
    )


@pytest.mark.parametrize(
    ("known", "counts"),
    [(DRIFTED_CASES, (3, 15, 10, 8)), (BASELINE_CASES, (0, 7, 3, 4))],
)
def test_known_batches_match_scipy_results(spark, known, counts):
    metrics_df = check_batches(
        create_batch_df(spark, known), PROFILE, keys=(), ks_test=True
    )
    rows = metrics_df.collect()
    assert len(rows) == len(known)
    for row in rows:
        _, *expected_metrics, severity = known[row.feature]
        assert row.severity == severity, row.feature
        for (name, decimals), expected in zip(
            DECIMALS[row.kind].items(), expected_metrics
        ):
            assert row[name] == pytest.approx(expected, abs=0.501 * 10**-decimals), (
                row.feature,
                name,
            )
    summary = summarize_batches(metrics_df, ()).first()
    assert (
        summary.overall_status,
        summary.samples_analyzed,
        summary.total_features,
    ) == ("CRITICAL", 10, 19)
    count_columns = (
        "numeric_drifted",
        "categorical_drifted",
        "high_severity",
        "medium_severity",
    )
    assert tuple(summary[name] for name in count_columns) == counts


def test_thresholds_are_configurable(spark):
    lenient_thresholds = DriftThresholds(
        psi=SeverityLimits(0.3, 0.9), share_shift=SeverityLimits(0.5, 0.9)
    )
    metrics_df = check_batches(
        create_batch_df(spark, BASELINE_CASES),
        PROFILE,
        keys=(),
        thresholds=lenient_thresholds,
    )
    assert filter_drifted_features(metrics_df).select(
        "feature", "severity"
    ).collect() == [("online_security", "MEDIUM")]


def test_missing_and_unparseable_columns_are_high_severity_but_not_drifted(spark):
    df = (
        create_batch_df(spark, BASELINE_CASES)
        .drop("gender", "tenure")
        .withColumn("total_charges", lit("unknown"))
    )
    unmeasured_df = check_batches(df, PROFILE, keys=()).filter("status != 'OK'")
    assert sorted(
        unmeasured_df.select(
            "feature", "status", "severity", "drift_detected"
        ).collect()
    ) == [
        ("gender", "MISSING", "HIGH", None),
        ("tenure", "MISSING", "HIGH", None),
        ("total_charges", "NO_DATA", "HIGH", None),
    ]


def test_supports_arbitrary_column_names_and_types(spark):
    df = spark.range(100).selectExpr(
        "id AS `a.b`", "id % 2 = 0 AS `it's ``odd```", "id % 2 AS code"
    )
    assert Features.of(df.schema, exclude=["code"]) == Features(
        ("a.b",), ("it's `odd`",)
    )
    half_share = CategoryStats(50, 0.5)
    categories = {
        "it's `odd`": {"false": half_share, "true": half_share},
        "code": {"0": half_share, "1": half_share},
    }
    profile = Profile({"a.b": NumericStats(49.5, 29.0, 0, 99)}, categories)
    for partial_profile in (profile.numeric_only(), profile.categorical_only()):
        metrics = check_batches(df, partial_profile, keys=(), ks_test=True).collect()
        assert metrics and {(row.severity, round(row.psi, 9)) for row in metrics} == {
            ("LOW", 0)
        }


def test_profiles_and_checks_arbitrary_table_with_custom_group_keys(spark, out):
    orders_df = spark.range(600).selectExpr(
        "'shop ' || id % 2 AS shop", "id % 7 AS items", "id % 3 = 0 AS is_gift"
    )
    publish_profile(orders_df, out, Features.of(orders_df.schema, exclude=["shop"]))
    drifted_df = orders_df.withColumn(
        "items", expr("if(shop = 'shop 1', items + 6, items)")
    )
    metrics_df = check_batches(drifted_df, load_profile(spark, out), keys=["shop"])
    statuses_df = summarize_batches(metrics_df, ["shop"]).select(
        "shop", "overall_status"
    )
    assert dict(statuses_df.collect()) == {"shop 0": "OK", "shop 1": "CRITICAL"}


def test_batch_summary_scans_input_once(spark, odd_dir):
    rows_df, files_df = (
        read_table(spark, odd_dir, name) for name in ("batch_rows", "batch_files")
    )
    plan = get_physical_plan(
        summarize_batches(
            check_batches(rows_df, load_profile(spark, odd_dir), files_df), BATCH_KEYS
        )
    )
    assert plan.count("batch_rows.parquet") == 1
    assert "customer_id" not in plan and "Python" not in plan and "Window" not in plan


def test_supports_high_cardinality_features(spark):
    levels = {f"zip {n}": CategoryStats(1, 1 / 3000) for n in range(3000)}
    profile = Profile(
        {"id": NumericStats(0.0, 1e9, 0, 1e9)},
        {"zip": levels, "kind": {"a": CategoryStats(1, 1.0)}},
    )
    df = spark.range(12_000).selectExpr(
        "id",
        "id div 6000 AS batch_id",
        "'zip ' || id % if(id < 6000, 3000, 1500) AS zip",
        "'a' AS kind",
    )
    metrics = check_batches(df, profile).orderBy("batch_id", "feature_no").collect()
    assert [row.severity for row in metrics] == [
        "LOW",
        "LOW",
        "LOW",
        "LOW",
        "HIGH",
        "LOW",
    ]
    assert (
        metrics[4].n_missing,
        metrics[4].psi,
        metrics[4].chi2_statistic,
    ) == pytest.approx((1500, math.log(2), 6000), 1e-4)


def test_high_cardinality_feature_does_not_affect_other_features(spark, odd_dir):
    df = read_table(spark, odd_dir, "batch_rows")
    levels = {f"C{n:03}": CategoryStats(1, 1 / 300) for n in range(300)}
    extended_profile = Profile(
        PROFILE.numeric, {**PROFILE.categories, "customer_id": levels}
    )
    expected = check_batches(df, PROFILE).toArrow()
    assert_tables_equal(
        check_batches(df, extended_profile).filter("feature != 'customer_id'"), expected
    )
    new_category_rows = [row for row in expected.to_pylist() if row["has_new"]]
    assert new_category_rows and all(
        row["psi"] is not None for row in new_category_rows
    )


def test_reference_rows_and_profile_give_same_categorical_results(spark, odd_dir):
    df = read_table(spark, odd_dir, "batch_rows")
    features = ["gender", "contract"]
    reference_df = create_single_partition_df(
        spark,
        list(
            zip(
                *(
                    [
                        level
                        for level, n in zip(*TRAINING_COUNTS[name])
                        for _ in range(n)
                    ]
                    for name in features
                )
            )
        ),
        "gender string, contract string",
    )
    profile = Profile({}, {name: PROFILE.categories[name] for name in features})
    metric_columns = (
        "n_new",
        "n_missing",
        "max_shift",
        "psi",
        "chi2_statistic",
        "chi2_p_value",
    )
    result_columns = ("batch_id", "feature", *metric_columns, "severity")
    assert_tables_equal(
        compare_categories(reference_df, df, features, BATCH_KEYS).select(
            *result_columns
        ),
        check_batches(df, profile).select(*result_columns),
    )


def test_table_compared_with_itself_shows_no_drift(spark, odd_dir):
    df = read_table(spark, odd_dir, "subscribers")
    doubled_df = df.union(df).withColumn("batch_id", lit(1))
    distances_df = wasserstein_to_reference(df, doubled_df, NUMERIC, BATCH_KEYS)
    assert [row.wasserstein for row in distances_df.collect()] == [0.0] * 4
    assert {
        row.psi
        for row in NumericComparison(df, doubled_df, NUMERIC, BATCH_KEYS)
        .psi_bins()
        .collect()
    } == {0.0}
    assert {
        row.severity
        for row in compare_categories(df, doubled_df, CATEGORICAL[1:]).collect()
    } == {"LOW"}
