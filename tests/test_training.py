"""Test data splits for exact sizes, and models for holdout accuracy and agreement with brute-force fits."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import strategies as st
from tests.support import get_data_dir, read_json_lines, pairwise_auc
from tidemark import cli
from tidemark.errors import InputError
from tidemark.operators.encoding import Encoding, require_numeric
from tidemark.operators.multivariate import multivariate_drift
from tidemark.operators.preparation import TrainingSet
from tidemark.sources.models import load_tree_model
from tidemark.sources.tables import read_table, table_path

LABEL_COUNTS_STRATEGY = st.dictionaries(
    st.integers(0, 3), st.integers(1, 10**13), min_size=1
)


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def training(folder) -> str:
    return table_path(folder, "subscribers")


@pytest.fixture(scope="module")
def small_set(spark, odd_dir) -> TrainingSet:
    return TrainingSet.of(read_table(spark, odd_dir, "subscribers"))


def compute_holdout_auc(scored_pdf) -> float:
    test_pdf = scored_pdf[scored_pdf.split_name == "test"]
    assert (
        len(test_pdf) == math.ceil(len(scored_pdf) / 5) and scored_pdf.row_id.is_unique
    )
    assert scored_pdf.probability.between(0, 1).all()
    return pairwise_auc(test_pdf.label, test_pdf.probability)


def test_invalid_training_data_raises_descriptive_error(spark, odd_dir):
    subscribers_df = read_table(spark, odd_dir, "subscribers")
    with pytest.raises(InputError, match="both labels"):
        TrainingSet.of(subscribers_df.filter("churn = 'No'"))
    with pytest.raises(InputError, match="tenure"):
        TrainingSet.of(subscribers_df.drop("tenure"))
    with pytest.raises(InputError, match="total_charges"):
        require_numeric(subscribers_df, ["tenure", "total_charges"])


def test_cli_tune_searches_custom_parameter_grid(spark, training, out, capsys):
    grid_args = "--max-depth 1 3 --learning-rate 0.3 --row-fraction 0.9 --input-fraction 0.9 --n-trees 2 6".split()
    assert cli.main(["tune", "--training", training, "--output", out, *grid_args]) == 0
    stdout = capsys.readouterr().out
    assert (stdout.count("true"), stdout.count("false")) == (1, 3)
    model, (metrics,) = load_tree_model(spark, out), read_json_lines(f"{out}/metrics")
    assert (
        tuple(model.metadata["settings"].values()) == (3, 0.3, 0.9, 0.9, 6)
        and len(model.trees) == 6
    )
    assert (
        min(model.metadata["cv_auc"], metrics["tuned"]["roc_auc"]) >= 0.8
        and "accuracy" in metrics["untuned"]
    )
