"""Test that any model type can score requests and pre-encoded rows. All customer data is synthetic."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler

from tests import odd_data
from tidemark.jobs import scoring
from tidemark.operators.encoding import Encoding
from tidemark.operators.kernel import KernelMap
from tidemark.operators.pipelines import MarginModel
from tidemark.operators.requests import score_single_request
from tidemark.runtime import create_single_partition_df
from tidemark.sources.models import load_any_model, save_model
from tidemark.sources.tables import table_path
from tidemark.streaming import requests as request_stream

# Request bodies mapped to their squared distance from the landmark of the `one_landmark` model.
DISTANCES = {
    '{"tenure": 10, "contract": "Two year"}': 0,
    '{"tenure": "20", "contract_Two year": 1}': 1,
    '{"tenure": 20, "contract": "Two year", "contract_Two year": 0}': 1,
    '{"tenure": "30d", "contract": "Three year"}': 2,
    '{"tenure": 1e308}': math.inf,
}
# The corresponding churn odds are 16, 2, 2, sqrt(1/2) and 1/4.
PROBABILITIES = [16 / 17, 2 / 3, 2 / 3, 1 / (1 + math.sqrt(2)), 1 / 5]


@pytest.fixture(scope="module")
def one_landmark(spark, tmp_path_factory) -> str:
    """Save a kernel SVM with margin 6 / 2^d - 2 at squared distance d and odds 2^margin, and return its path."""
    encoding = Encoding(("tenure",), (("contract", "Two year"),))
    stages = encoding.stages()
    model_dir = str(tmp_path_factory.mktemp("kernel"))
    scaler_train_df = create_single_partition_df(
        spark,
        [(0.0, 0.0), (10.0, 1.0), (20.0, 2.0)],
        "_number_0 double, _indicators double",
    )
    scaler = StandardScaler(inputCol="features", outputCol="scaled").fit(
        stages[-1].transform(scaler_train_df)
    )
    kernel_params = {
        "landmarks": [[1.0, 1.0]],
        "gamma": math.log(2),
        "weights": [[6.0]],
        "offset": -2.0,
    }
    pipeline = PipelineModel(
        [
            *stages,
            scaler,
            KernelMap(inputCol="scaled", outputCol="rawPrediction", **kernel_params),
        ]
    )
    metadata = {
        "model_type": "kernel_svm",
        "columns": encoding.columns,
        "odds_slope": math.log(2),
        "odds_offset": 0.0,
    }
    save_model(spark, MarginModel(pipeline, encoding.names, metadata), model_dir)
    return model_dir


@pytest.fixture(scope="module")
def backlog(tmp_path_factory) -> str:
    """Write a data directory with scoring requests and a single-tree model, and return its path.

    The requests are the bodies in `DISTANCES`, one truncated body and one retry.
    The tree predicts odds of 4 when tenure is below 15 months and 1/4 otherwise.
    """
    requests = [
        (n, odd_data.START_TIME, body)
        for n, body in enumerate([*DISTANCES, '{"tenure": 1'])
    ]
    nodes = [
        (0, 1, "tenure", 15.0),
        (0, 2, None, math.log(4)),
        (0, 3, None, -math.log(4)),
    ]
    tables = {"score_requests": requests + requests[1:2], "model_nodes": nodes}
    return odd_data.write_data_dir(tmp_path_factory.mktemp("backlog"), tables)


def test_kernel_svm_scores_batch_streaming_and_single_requests(
    spark, one_landmark, backlog, tmp_path
):
    requests_path = table_path(backlog, "score_requests")
    expected = [*(round(p, 4) for p in PROBABILITIES), None]
    batch_predictions = sorted(
        scoring.score_requests(
            spark, requests_path, one_landmark, f"{tmp_path}/backlog"
        ).collect()
    )
    assert [row.churn_probability for row in batch_predictions] == expected
    assert [row.risk_level for row in batch_predictions] == [
        "HIGH",
        "MEDIUM",
        "MEDIUM",
        "LOW",
        "LOW",
        None,
    ]

    spark.read.parquet(requests_path).write.parquet(f"{tmp_path}/inbox")
    request_stream.start_scoring_stream(
        spark, f"{tmp_path}/inbox", one_landmark, f"{tmp_path}/stream"
    ).awaitTermination()
    stream_predictions = sorted(
        spark.read.parquet(f"{tmp_path}/stream/predictions").collect()
    )
    assert [row.churn_probability for row in stream_predictions] == expected[:-1]
    assert [
        row.request_id
        for row in spark.read.parquet(f"{tmp_path}/stream/rejected_requests").collect()
    ] == [5]

    model = load_any_model(spark, one_landmark)
    assert [
        score_single_request(body, model)["churn_probability"] for body in DISTANCES
    ] == expected[:-1]


def test_pre_encoded_rows_skip_encoding_stages(spark, one_landmark):
    schema = "row_id long, tenure string, `contract_Two year` int, features string"
    df = create_single_partition_df(
        spark, [(0, "10", 1, "kept"), (1, "20", 1, None), (2, "30d", None, "")], schema
    )
    scored_rows = sorted(load_any_model(spark, one_landmark).score(df).collect())
    assert [row.margin for row in scored_rows] == pytest.approx([4, 1, -0.5])
    assert [row.features for row in scored_rows] == ["kept", None, ""]


def test_shadow_scoring_compares_challenger_once_per_valid_request(
    spark, one_landmark, backlog, out
):
    requests_path = table_path(backlog, "score_requests")
    comparisons = sorted(
        scoring.shadow_requests(
            spark, requests_path, backlog, one_landmark, out
        ).collect()
    )
    assert [row.deployed_probability for row in comparisons] == pytest.approx(
        [0.8, 0.2, 0.2, 0.8, 0.2]
    )
    assert [row.challenger_probability for row in comparisons] == pytest.approx(
        PROBABILITIES
    )
    assert [row.label_flips for row in comparisons] == [False, True, True, True, False]
    assert sorted(spark.read.parquet(f"{out}/band_moves").collect()) == [
        ("HIGH", "HIGH", 1, 0, pytest.approx(16 / 17 - 0.8)),
        ("HIGH", "LOW", 1, 1, pytest.approx(PROBABILITIES[3] - 0.8)),
        ("LOW", "LOW", 1, 0, pytest.approx(0)),
        ("LOW", "MEDIUM", 2, 2, pytest.approx(2 / 3 - 0.2)),
    ]
