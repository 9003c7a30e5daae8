"""Tests that approximate queries stay within their stated error bounds of brute-force results."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tests import odd_data
from tests.support import (
    assert_tables_equal,
    get_data_dir,
    pairwise_auc,
    run_reference_sql,
)
from tidemark.customers import CATEGORICAL
from tidemark.operators import distances
from tidemark.operators.metrics import approx_roc_auc
from tidemark.plans.distributions import queries as distributions
from tidemark.plans.drift import queries as drift
from tidemark.plans.evaluation import queries as evaluation
from tidemark.runtime import create_single_partition_df
from tidemark.sources.profiles import load_profile


@pytest.fixture(params=["supplied", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else get_data_dir("sf0.01")


def load_sorted_feature_values(data_dir, table):
    values_pdf = run_reference_sql(data_dir, table).to_pandas()
    return {
        feature: np.sort(values.to_numpy())
        for feature, values in values_pdf.groupby("feature").x
    }


def test_density_curves_approximate_exact_kde(spark, folder):
    curves_pdf = (
        distributions.density_curves(spark, folder).toPandas().sort_values("point_no")
    )
    numeric_stats = load_profile(spark, folder).numeric
    for feature, x in load_sorted_feature_values(folder, "batch_numbers").items():
        curve, (mean, std, *_) = (
            curves_pdf[curves_pdf.feature == feature],
            numeric_stats[feature],
        )
        grid = np.linspace(min(x[0], mean - 3 * std), max(x[-1], mean + 3 * std), 200)
        bandwidth = x.std(ddof=1) * len(x) ** -0.2
        exact = np.exp(-0.5 * ((grid[:, None] - x) / bandwidth) ** 2).mean(1) / (
            bandwidth * math.sqrt(2 * math.pi)
        )
        assert curve.grid_value.to_numpy() == pytest.approx(grid)
        assert curve.bandwidth.to_numpy() == pytest.approx(bandwidth)
        assert curve.density.to_numpy() == pytest.approx(exact, abs=0.001 * exact.max())


def test_ks_statistics_are_exact(spark, folder):
    actual = {
        (row.batch_id, row.feature): row
        for row in drift.ks_normal_test(spark, folder).collect()
    }
    expected = run_reference_sql(folder, "batch_ks_distances").to_pylist()
    assert len(actual) == len(expected)
    for exact in expected:
        row = actual[exact["batch_id"], exact["feature"]]
        assert (row.n_values, row.ks_statistic) == pytest.approx(
            (exact["n_values"], exact["ks_statistic"]), abs=1e-12
        )
        assert (
            0
            <= row.ks_p_value
            <= min(1, 2 * math.exp(-2 * row.n_values * row.ks_statistic**2) + 1e-4)
        )


def test_chunking_long_runs_of_ties_matches_reference(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(distances, "RANKS_PER_CHUNK", 7)
    actual_df = distributions.distribution_drift_analysis(spark, odd_dir)
    assert_tables_equal(
        actual_df, run_reference_sql(odd_dir, "distribution_drift_analysis")
    )


def test_approx_roc_auc_is_within_tolerance(spark, folder):
    actual = {
        (row.model_name, row.split_name): row
        for row in evaluation.approx_roc_auc(spark, folder).collect()
    }
    expected = run_reference_sql(folder, "split_metrics").to_pylist()
    assert len(actual) == len(expected)
    for exact in expected:
        row = actual[exact["model_name"], exact["split_name"]]
        assert (row.positives, row.negatives) == (
            exact["tp"] + exact["fn"],
            exact["fp"] + exact["tn"],
        )
        assert row.roc_auc == pytest.approx(exact["roc_auc"], abs=0.001)


def test_approx_roc_auc_handles_scores_concentrated_near_zero(spark):
    rng = random.Random(1)
    labels = [int(rng.random() < 0.2) for _ in range(12_000)]
    scores = [
        rng.choice([0.0, 10 ** -rng.uniform(5, 30 - 10 * label)]) for label in labels
    ]
    scored_df = create_single_partition_df(
        spark, list(zip(labels, scores)), "label int, probability double"
    ).repartition(5)
    assert approx_roc_auc(scored_df, []).first().roc_auc == pytest.approx(
        pairwise_auc(labels, scores), abs=0.001
    )


def test_detects_multivariate_drift_without_univariate_drift(spark, tmp_path):
    rng = random.Random(3)

    def make_customer(**overrides):
        """Generate a customer whose charges depend on tenure and whose TV and movie streaming flags match."""
        row = odd_data.generate_customer(rng)
        return row | {"streaming_movies": row["streaming_tv"]} | overrides

    def make_shifted_customer():
        flags = [
            name
            for name in CATEGORICAL
            if "No" in odd_data.CATEGORY_SHARES[name] and "streaming" not in name
        ]
        return make_customer(**{name: "No" for name in flags if rng.random() < 0.25})

    def make_decorrelated_customer():
        other = make_customer()
        return make_customer(
            total_charges=other["total_charges"], streaming_movies=other["streaming_tv"]
        )

    factories = {
        1: make_customer,
        2: make_shifted_customer,
        3: make_decorrelated_customer,
        4: lambda: make_customer(senior_citizen=None),
    }
    batch_rows = [
        odd_data.stringify_values(factory()) | {"batch_id": batch_id}
        for batch_id, factory in factories.items()
        for _ in range(500)
    ]
    data_dir = odd_data.write_data_dir(
        tmp_path,
        {
            "subscribers": [make_customer() for _ in range(3000)],
            "batch_rows": batch_rows,
        },
    )
    results = {
        row.batch_id: row for row in drift.multivariate_drift(spark, data_dir).collect()
    }
    assert (results[1].severity, results[4].severity) == ("LOW", "LOW")
    assert (
        results[1].error_ratio == pytest.approx(1, abs=0.1)
        and results[1].explained_variance >= 0.9
    )
    assert results[2].shift_severity != "LOW"
    assert (results[3].shift_severity, results[3].structure_severity) == ("LOW", "HIGH")
