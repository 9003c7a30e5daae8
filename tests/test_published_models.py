"""Test fitting, importing, saving, loading and scoring for non-tree models and imported tree models."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from tests import odd_data
from tests.support import track_spark_jobs, get_physical_plan
from tidemark.customers import Features
from tidemark.errors import InputError, ModelNotFoundError
from tidemark.jobs import scoring
from tidemark.operators.encoding import Encoding
from tidemark.operators.kernel import (
    KernelSettings,
    gaussian_kernel,
    nystrom_projection,
)
from tidemark.operators.pipelines import fit_kernel_pipeline
from tidemark.operators.tree_dumps import ImportedTrees
from tidemark.runtime import create_single_partition_df
from tidemark.sources.models import load_tree_model, save_model
from tidemark.sources.tables import table_path

FAST_KERNEL_SETTINGS = KernelSettings(landmarks=40, max_iterations=20)
MODEL_INPUTS = ["tenure", "monthly_charges", "contract_Two year"]


def split(
    nodeid: int, feature: str, threshold: float, yes: dict, no: dict, missing: str
) -> dict:
    child_ids = {"yes": yes["nodeid"], "no": no["nodeid"]}
    node = {
        "nodeid": nodeid,
        "split": feature,
        "split_condition": threshold,
        **child_ids,
    }
    return node | {"missing": child_ids[missing], "children": [no, yes]}


def leaf(nodeid: int, odds: float) -> dict:
    return {"nodeid": nodeid, "leaf": math.log(odds)}


# The base odds of churn are 1:4, and each tree multiplies them by the odds of the selected leaf.
TREE_DUMP = [
    split(
        9,
        "tenure",
        10,
        leaf(4, 8),
        split(0, "contract_Two year", 0.5, leaf(7, 2), leaf(1, 0.5), "no"),
        "yes",
    ),
    split(0, "f1", 70.35, leaf(1, 1), leaf(2, 3), "no"),
    leaf(0, 1),
]


def test_nystrom_features_reproduce_landmark_kernel_values():
    points = np.random.default_rng(0).normal(1e6, 1, (50, 3))
    landmarks = points[[0, 0, *range(20)]]
    features = (
        gaussian_kernel(points, landmarks, 0.3) @ nystrom_projection(landmarks, 0.3).T
    )
    expected = np.exp(-0.3 * ((points[:, None] - points[:20]) ** 2).sum(axis=2))
    assert features.shape == (50, 20) and features @ features[:20].T == pytest.approx(
        expected, abs=1e-8
    )


def test_kernel_svm_converges_in_few_jobs_and_matches_pipeline_scores(spark):
    rng = np.random.default_rng(0)
    points = rng.uniform(-1, 1, (300, 2))
    signs = np.sign(0.6 - (points**2).sum(axis=1) + rng.normal(0, 0.3, 300))
    rows = [(n, x, y, int(signs[n] > 0)) for n, (x, y) in enumerate(points.tolist())]
    df = create_single_partition_df(
        spark, rows, "row_id long, x double, y double, label int"
    )
    with track_spark_jobs(spark) as jobs:
        model = fit_kernel_pipeline(
            df, Encoding(("x", "y"), ()), 300, KernelSettings(landmarks=20)
        )
    margins = np.array([row.margin for row in model.score(df).collect()])
    pipeline_margins = (
        model.pipeline.transform(df)
        .select(vector_to_array("rawPrediction")[0])
        .collect()
    )
    assert margins == pytest.approx(
        np.ravel(pipeline_margins)
    ) and "UDF(" not in get_physical_plan(model.score(df))

    scaler, svm = model.pipeline.stages[-2:]
    landmarks, gamma, (weights,) = (
        np.array(svm.getOrDefault(name)) for name in ("landmarks", "gamma", "weights")
    )
    penalty = weights @ gaussian_kernel(landmarks, landmarks, gamma) @ weights / 2
    primal_objective = np.maximum(1 - signs * margins, 0).sum() + penalty
    # Any feasible dual solution is a lower bound on the optimum. Pairwise (SMO) updates find a tight one.
    features = (
        gaussian_kernel(points / scaler.std.toArray(), landmarks, gamma)
        @ nystrom_projection(landmarks, gamma).T
    )
    duals = np.zeros(300)
    lower = np.minimum(signs, 0)
    upper = np.maximum(signs, 0)
    for _ in range(5000):
        gradient = signs - features @ (duals @ features)
        i = np.where(duals < upper, gradient, -np.inf).argmax()
        j = np.where(duals > lower, gradient, np.inf).argmin()
        step = (gradient[i] - gradient[j]) / max(
            ((features[i] - features[j]) ** 2).sum(), 1e-12
        )
        duals[[i, j]] += np.clip(
            step, 0, min(upper[i] - duals[i], duals[j] - lower[j])
        ) * np.array([1, -1])
    dual_objective = duals @ signs - ((duals @ features) ** 2).sum() / 2
    assert (
        dual_objective <= primal_objective <= 1.0005 * dual_objective and len(jobs) < 70
    )


def test_encoding_builds_vectors_from_only_categorical_or_only_numeric_features(spark):
    df = create_single_partition_df(
        spark, [("a", 1.5), ("b", None)], "plan string, fee double"
    )
    for features, expected in (
        (Features((), ("plan",)), [[0], [1]]),
        (Features(("fee",), ()), [[1.5], [0]]),
    ):
        encoded_df = Encoding.learn(df, features).with_vector(df)
        assert encoded_df.columns == ["plan", "fee", "features"]
        assert [
            row.features.toArray().tolist() for row in encoded_df.collect()
        ] == expected


def test_imported_trees_follow_default_branches_for_missing_values(
    spark, tmp_path, out
):
    (tmp_path / "dump.json").write_text(json.dumps(TREE_DUMP, indent=1))
    model_path = str(tmp_path / "model")
    model_info_df = scoring.import_model(
        spark, str(tmp_path / "dump.json"), model_path, MODEL_INPUTS, base_score=0.2
    )
    assert model_info_df.first()[:4] == ("imported_trees", 3, 2, 3)
    cases = {
        ("9", "20", "Two year"): 8 * 1,
        ("10", "20", "Two year"): 0.5 * 1,
        ("10", "80", None): 2 * 3,
        (None, "20", "One year"): 8 * 1,
        ("30d", " ", "Two year"): 8 * 3,
        # As a 32-bit float this charge equals the threshold, so the less-than comparison is false.
        ("1e300", "70.349999", "One year"): 2 * 3,
    }
    columns = ("row_id", "batch_id", "tenure", "monthly_charges", "contract")
    rows = [dict(zip(columns, (n, 1, *values))) for n, values in enumerate(cases)]
    input_path = table_path(
        odd_data.write_data_dir(tmp_path / "data", {"batch_rows": rows}), "batch_rows"
    )
    scored = (
        scoring.score_batches(spark, input_path, model_path, out, keep_nulls=True)
        .orderBy("row_id")
        .collect()
    )
    assert [row.churn_probability for row in scored] == pytest.approx(
        [odds / (odds + 4) for odds in cases.values()]
    )
    assert (
        scoring.score_customer(spark, '{"tenure": 3}', model_path)
        .first()
        .churn_probability
        == 0.6667
    )


def test_supports_trees_deeper_than_64_levels(spark, out):
    tree = leaf(0, 9)
    for level in range(1, 201):
        tree = split(2 * level, "tenure", 201 - level, leaf(1, 1), tree, "no")
    save_model(spark, ImportedTrees.of_dump(json.dumps([tree]), MODEL_INPUTS), out)
    model = load_tree_model(spark, out)
    assert model.depth == 200 and model.input_names == MODEL_INPUTS
    assert [
        model.probability_of({"tenure": months}) for months in (199, 200)
    ] == pytest.approx([0.5, 0.9])


@pytest.mark.parametrize(
    ("dump", "complaint"),
    [
        # All of these dumps are intentionally malformed.
        ('[{"nodeid": 0, "le', "no JSON"),
        ("[]", "no list of trees"),
        ('[{"nodeid": 0}]', "neither a leaf nor a split"),
        (json.dumps([TREE_DUMP[1] | {"split": "f3"}]), "unknown input f3"),
        (json.dumps([TREE_DUMP[1] | {"missing": 5}]), "unknown child 5"),
    ],
)
def test_rejects_malformed_dump(dump, complaint):
    with pytest.raises(InputError, match=complaint):
        ImportedTrees.of_dump(dump, MODEL_INPUTS)


def test_missing_dump_or_model_raises_model_not_found(spark, odd_dir, out):
    with pytest.raises(ModelNotFoundError, match="no model dump"):
        scoring.import_model(spark, f"{out}/dump.json", out, MODEL_INPUTS)
    with pytest.raises(ModelNotFoundError, match="no model at"):
        scoring.score_margins(spark, table_path(odd_dir, "batch_rows"), out, out)
