"""Test rank-one updates and whitening against a dense eigendecomposition."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import get_data_dir, get_physical_plan
from tidemark.errors import InputError, ModelNotFoundError
from tidemark.llm import queries, whitening
from tidemark.llm.secular import rank_one_update
from tidemark.llm.whitening import (
    Spectrum,
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    whiten,
)
from tidemark.sources.tables import read_table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
POLES = {
    "distinct": np.arange(12.0),
    "all equal": np.zeros(12),
    "in equal groups": np.repeat([0.0, 1.0, 5.0], 4),
    "barely apart": 1 + np.arange(12) * 1e-13,
    "of all magnitudes": np.logspace(-14, 8, 12),
    "single": np.ones(1),
}


def create_vectors_df(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), VECTORS_SCHEMA)


@pytest.mark.parametrize("poles", POLES.values(), ids=POLES)
@pytest.mark.parametrize("scale", [0, 1e-9, 1, 1e9])
def test_rank_one_update_matches_full_eigendecomposition(poles, scale):
    rng, dim = np.random.default_rng(0), len(poles)
    for weights in (
        np.ones(dim),
        rng.integers(0, 2, dim),
        np.logspace(0, -18, dim),
        np.logspace(-12, 0, dim),
    ):
        basis = np.linalg.qr(rng.normal(size=(dim, dim))).Q
        update = basis @ (scale * weights * rng.normal(size=dim))
        matrix = (basis * poles) @ basis.T + np.outer(update, update)
        eigenvalues, eigenvectors = rank_one_update(poles, basis, update)
        tolerance = 1e-13 * np.abs(matrix).max()
        assert np.abs(eigenvalues - np.linalg.eigvalsh(matrix)).max() <= tolerance
        assert (
            np.abs((eigenvectors * eigenvalues) @ eigenvectors.T - matrix).max()
            <= tolerance
        )
        assert np.abs(eigenvectors.T @ eigenvectors - np.eye(dim)).max() < 1e-13


def test_incremental_batch_and_merged_spectra_yield_same_scatter_matrix():
    vectors = 1e6 + np.random.default_rng(1).normal(size=(200, 6)) * [9, 5, 3, 1, 1, 0]
    centered = vectors - vectors.mean(axis=0)

    def build_spectrum(*blocks: np.ndarray) -> Spectrum:
        return reduce(Spectrum.with_vectors, blocks, Spectrum.empty(6))

    merged = build_spectrum(vectors[:3]).combined(build_spectrum(vectors[3:]))
    for actual in (build_spectrum(*vectors[:, None]), build_spectrum(vectors), merged):
        assert actual.n == 200 and actual.mean == pytest.approx(
            vectors.mean(axis=0), abs=1e-8
        )
        assert (actual.vectors * actual.values) @ actual.vectors.T == pytest.approx(
            centered.T @ centered, abs=1e-5
        )


def test_tree_aggregation_finds_top_components_and_skips_invalid_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "FAN_IN", 3)
    rng = np.random.default_rng(2)
    valid_vectors = 1e8 + rng.normal(size=(400, 30)) @ rng.normal(size=(30, 30))
    valid_vectors[:130] = valid_vectors[0]
    invalid_vectors = [
        None,
        [],
        [1.0] * 29,
        [None] + [1.0] * 29,
        [math.nan] * 30,
        [-math.inf] + [1.0] * 29,
    ]
    df = with_conflicting_columns(
        create_vectors_df(spark, valid_vectors.tolist() + invalid_vectors),
        "whitened",
        "length",
        "count",
    )
    model = fit_whitening(df.repartition(11), components=4)

    variances, eigenvectors = np.linalg.eigh(np.cov((valid_vectors - 1e8).T, bias=True))
    assert model.n == 400 and model.explained == pytest.approx(
        variances[:-5:-1] / variances.sum(), rel=1e-9
    )
    assert np.abs(eigenvectors[:, :-5:-1].T @ model.components) == pytest.approx(
        np.eye(4), abs=1e-7
    )
    assert (
        identity_error(df, model)
        < 1e-9
        < 0.01
        < identity_error(df.filter("vec_id < 200"), model)
    )
    result_df = whiten(df, model)
    assert "Exchange" not in get_physical_plan(result_df)
    whitened = [row.whitened for row in result_df.collect()]
    assert whitened[400:] == [None] * len(invalid_vectors)
    assert np.cov(np.array(whitened[:400]).T, bias=True) == pytest.approx(
        np.eye(4), abs=1e-9
    )


@pytest.mark.parametrize(
    ("vectors", "variances"),
    [
        ([], []),
        ([None], []),
        ([[0.1, 0.7]] * 9, []),
        ([[0.0, 0.0], [6.0, 8.0]], [25]),
        ([[2.0, 0.0], [-2.0, 0.0], [0.0, 2.0], [0.0, -2.0]], [2, 2]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, variances):
    df = create_vectors_df(spark, vectors)
    model = fit_whitening(df)
    assert (
        model.variances.tolist() == pytest.approx(variances)
        and identity_error(df, model) < 1e-12
    )
    output_dims = [
        row.whitened and len(row.whitened) or 0 for row in whiten(df, model).collect()
    ]
    assert output_dims == [len(variances)] * len(vectors)
    with pytest.raises(InputError):
        fit_whitening(df, components=0)


def test_query_matches_dense_eigendecomposition(spark):
    data_dir = get_data_dir("sf0.01")
    rows = sorted(
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    quantized = (
        np.floor(64 * np.array([vector for _, vector in rows])).astype(np.int64)
        + 1_000_000
    )
    n = len(quantized)
    centered = quantized - quantized.mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centered.T @ centered / n)
    expected = (centered @ eigenvectors / np.sqrt(variances))[:, :-33:-1]

    actual = (
        queries.whitened_embeddings(spark, data_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    columns = {
        name: actual[name].to_numpy().reshape(n, 32) for name in actual.column_names
    }
    assert (columns["component"] == np.arange(1, 33)).all() and (
        columns["n"] == n
    ).all()
    assert (
        columns["deviation"].T
        == ((n * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert columns["whitened"] * np.sign(
        columns["whitened"][0] * expected[0]
    ) == pytest.approx(expected, abs=1e-7)
    assert columns["explained"][0] == pytest.approx(
        variances[:-33:-1] / variances.sum(), rel=1e-10
    )
    assert columns["identity_error"].max() < 1e-10


def test_query_returns_no_rows_for_empty_table(spark, tmp_path):
    create_vectors_df(spark, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_saved_model_whitens_new_vectors(spark, out):
    with pytest.raises(ModelNotFoundError):
        load_whitening(spark, out)
    save_whitening(spark, fit_whitening(create_vectors_df(spark, [])), out)
    assert load_whitening(spark, out).components.shape == (0, 0)

    # The mean is (10, 20, 7), and the standard deviations are 1, 3 and 0.
    train_vectors = [[x, y, 7.0] for x in (9.0, 11.0) for y in (17.0, 23.0)]
    save_whitening(spark, fit_whitening(create_vectors_df(spark, train_vectors)), out)
    model = load_whitening(spark, out)
    assert (model.n, model.explained.tolist()) == (4, pytest.approx([0.9, 0.1]))
    whitened_rows = sorted(
        whiten(create_vectors_df(spark, [[15.0, 14.0, 0.0], None]), model).collect()
    )
    assert [row.whitened for row in whitened_rows] == [pytest.approx([-2, 5]), None]
