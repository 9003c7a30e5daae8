"""Tests for multivariate drift on high-cardinality features, using dense PCA as the reference."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import get_data_dir, get_physical_plan, new_session_with_conf
from tidemark.customers import Features
from tidemark.errors import InputError, TooLargeError
from tidemark.operators.encoding import Encoding
from tidemark.operators.multivariate import multivariate_drift
from tidemark.operators.subspace import MATRIX_BYTES
from tidemark.plans.drift.queries import leading_component_drift
from tidemark.sources.tables import read_table


def compute_drift(
    spark, training: list[tuple], batch: list[tuple], leading: int | None = None
):
    training_df, batch_df = (
        spark.createDataFrame(rows, "tenure double, zip string, plan string")
        for rows in (training, batch)
    )
    encoding = Encoding.learn(training_df, Features(("tenure",), ("zip", "plan")))
    batch_df = batch_df.selectExpr("*", "1 AS batch_id")
    (result,) = multivariate_drift(
        training_df, batch_df, encoding, ["batch_id"], leading
    ).collect()
    return encoding, result


def test_detects_shift_between_distant_category_levels(spark):
    levels = [i % 65 for i in range(1950)]
    shifted_levels = [level + 32 * (1 <= level <= 32) for level in levels]
    datasets = (
        [(float(i % 7), f"z{level:02}", "a") for i, level in enumerate(zip_levels)]
        for zip_levels in (levels, shifted_levels)
    )
    _, result = compute_drift(spark, *datasets)
    # Each of the 64 indicators shifts by 1/65, which adds about 1/65 to the squared distance.
    assert (
        result.centre_distance**2 == pytest.approx(64 / 65, abs=0.02)
        and result.shift_severity != "LOW"
    )


@pytest.mark.parametrize(
    "counts", [range(1, 60), [*[1] * 5, *range(2, 90)], [*range(1, 40), *[45] * 20]]
)
def test_metrics_match_dense_pca(spark, counts):
    rng = np.random.default_rng(0)
    levels = np.repeat(np.arange(len(counts)), list(counts)).tolist()
    training = [
        (rng.normal(level / 9), f"z{level:02}", "ab"[rng.integers(2)])
        for level in levels
    ]
    batch = [
        (rng.normal(3), f"z{rng.integers(95):02}", "abc"[rng.integers(3)])
        for _ in range(300)
    ]
    encoding, result = compute_drift(spark, training, batch)

    def to_dense_matrix(rows: list[tuple]) -> np.ndarray:
        return np.array(
            [
                [row[0], *(level in row for _, level in encoding.indicators)]
                for row in rows
            ]
        )

    training_matrix = to_dense_matrix(training)
    variances, components = (
        array[..., ::-1] for array in np.linalg.eigh(np.corrcoef(training_matrix.T))
    )
    n_components = np.searchsorted(np.cumsum(variances) / variances.sum(), 0.9) + 1
    scores = (
        (to_dense_matrix(batch) - training_matrix.mean(0))
        / training_matrix.std(0, ddof=1)
        @ components
    )
    assert (result.n_rows, result.n_components) == (300, n_components)
    assert result.explained_variance == pytest.approx(
        variances[:n_components].sum() / variances.sum()
    )
    assert result.centre_distance**2 == pytest.approx(
        (scores.mean(0)[:n_components] ** 2 / variances[:n_components]).sum()
    )
    unseen_per_row = np.mean(
        [(int(level[1:]) >= len(counts)) + (plan == "c") for _, level, plan in batch]
    )
    assert result.reconstruction_error == pytest.approx(
        (scores[:, n_components:] ** 2).sum(1).mean() + 4 * unseen_per_row
    )


@pytest.mark.parametrize(
    ("level", "severity"),
    [("Month-to-month", "LOW"), ("Three year", "HIGH"), (None, "HIGH")],
)
def test_unseen_category_is_not_treated_as_reference_level(spark, level, severity):
    training = [
        (float(i % 7), f"z{i % 5}", ("Month-to-month", "One year")[i % 2])
        for i in range(700)
    ]
    batch = [
        (tenure, zip_code, level if plan == "Month-to-month" else plan)
        for tenure, zip_code, plan in training
    ]
    assert compute_drift(spark, training, batch)[1].severity == severity


def test_leading_components_of_high_cardinality_features_match_dense_pca(spark):
    rng = np.random.default_rng(1)
    feature_names = tuple("abcdefghijkl")
    # Every feature takes one of the ten levels of the row's cluster, so three components dominate.
    training, batch = (
        (
            10 * rng.choice(4, (n, 1), p=cluster_weights)
            + rng.integers(10, size=(n, 12))
        ).astype(str)
        for n, cluster_weights in (
            (3000, [0.4, 0.3, 0.2, 0.1]),
            (300, [0.05, 0.15, 0.3, 0.5]),
        )
    )
    training_df, batch_df = (
        spark.createDataFrame(rows.tolist(), list(feature_names))
        for rows in (training, batch)
    )
    encoding = Encoding.learn(training_df, Features((), feature_names))
    (result,) = multivariate_drift(
        training_df,
        batch_df.selectExpr("*", "1 AS batch_id"),
        encoding,
        ["batch_id"],
        3,
    ).collect()

    training_matrix, batch_matrix = (
        np.array(
            [
                rows[:, feature_names.index(name)] == level
                for name, level in encoding.indicators
            ],
            float,
        ).T
        for rows in (training, batch)
    )
    variances, components = (
        array[..., ::-1] for array in np.linalg.eigh(np.corrcoef(training_matrix.T))
    )
    scores = (
        (batch_matrix - training_matrix.mean(0))
        / training_matrix.std(0, ddof=1)
        @ components
    )
    assert (result.n_components, result.shift_severity) == (3, "HIGH")
    assert result.explained_variance == pytest.approx(
        variances[:3].sum() / variances.sum(), rel=1e-6
    )
    assert result.centre_distance**2 == pytest.approx(
        (scores.mean(0)[:3] ** 2 / variances[:3]).sum(), rel=1e-4
    )
    assert result.reconstruction_error == pytest.approx(
        (scores[:, 3:] ** 2).sum(1).mean(), rel=1e-4
    )


def test_drops_zero_variance_leading_components(spark):
    _, result = compute_drift(
        spark,
        [(1.0, "z", "a"), (3.0, "z", "a"), (5.0, "z", "a")],
        [(7.0, "z", "b")],
        leading=4,
    )
    # Only tenure varies (mean 3, standard deviation 2), and the batch's plan is an unseen category.
    metrics = (
        result.n_components,
        result.explained_variance,
        result.centre_distance,
        result.reconstruction_error,
    )
    assert metrics == pytest.approx((1, 1, 2, 4))


def test_leading_components_fit_memory_limit_when_full_matrix_does_not(spark):
    low_memory_session = new_session_with_conf(spark, {MATRIX_BYTES.key: 200_000})
    training = [(float(i % 7), f"z{i % 199}", f"p{i % 211}") for i in range(1000)]
    for leading, error_type in (
        (None, TooLargeError),
        (100, TooLargeError),
        (0, InputError),
    ):
        with pytest.raises(error_type, match="components"):
            compute_drift(low_memory_session, training, training, leading)
    _, result = compute_drift(low_memory_session, training, training, leading=4)
    assert (
        result.n_components,
        result.centre_distance,
        result.error_ratio,
    ) == pytest.approx((4, 0, 1), abs=1e-6)


def test_leading_component_drift_query_covers_every_row(spark):
    data_dir = get_data_dir("sf0.001")
    results = leading_component_drift(spark, data_dir).collect()
    batch_sizes = (
        read_table(spark, data_dir, "batch_rows").groupBy("batch_id").count().collect()
    )
    assert {row.batch_id: row.n_rows for row in results} == dict(batch_sizes)
    assert {row.n_components for row in results} == {5} and {"LOW", "HIGH"} <= {
        row.severity for row in results
    }


def test_aggregates_groups_without_exploding_feature_vectors(spark):
    session = new_session_with_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    )
    feature_exprs = ("double(id % 11) AS tenure", "'z' || id % 7 AS zip")
    df = session.range(400).selectExpr(
        *feature_exprs,
        "nullif(id % 3, 0) AS batch_id",
        "if(id < 90, 'a', NULL) AS feed",
    )
    encoding = Encoding.learn(df, Features(("tenure",), ("zip",)))
    drift_df = multivariate_drift(df, df, encoding, ["batch_id", "feed"], leading=2)
    assert "inline(" not in get_physical_plan(drift_df)
    actual = {row[:2]: row[2:10] for row in drift_df.collect()}
    struct_key_df = df.selectExpr("*", "struct(batch_id, feed) AS source")
    expected = multivariate_drift(
        df, struct_key_df, encoding, ["source"], leading=2
    ).collect()
    assert len(actual) == len(expected) == 6 and actual[None, "a"][0] == 30
    assert all(actual[tuple(row.source)] == pytest.approx(row[1:9]) for row in expected)
