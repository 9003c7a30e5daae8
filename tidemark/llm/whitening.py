"""PCA whitening of embeddings using an incremental eigendecomposition.

1. Each partition maintains the eigendecomposition of its scatter matrix, adding its centred vectors
   as rank-one updates.
2. The partition spectra are merged by tree reduction. Each merge applies one update per
   eigenvector, plus one for the difference between the means.
3. A final pass projects the covariance onto the leading eigenvectors. The eigenpairs of that small
   matrix (Rayleigh-Ritz) remove the rounding error accumulated by the updates.

The covariance matrix is never formed, and vectors are centred before any multiplication, so a large
mean causes no loss of precision. The driver and each task hold d^2 values for d dimensions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    desc,
    forall,
    lit,
    size,
    when,
)

from tidemark.errors import InputError, ModelNotFoundError
from tidemark.llm.arrays import (
    VECTOR_SUMS_SCHEMA,
    collect_sums,
    sizes_to_offsets,
    sum_vectors_by_key,
)
from tidemark.llm.secular import rank_one_update
from tidemark.runtime import materialize, create_single_partition_df
from tidemark.sources.sinks import read_result, write_result

# Number of spectra merged per task.
FAN_IN = 16
# Number of extra eigenvectors used during refinement, beyond the requested components.
_OVERSAMPLING_VECTORS = 8
# Components below this fraction of the largest variance are treated as rounding noise.
_MIN_VARIANCE = 1e-13

_SPECTRUM_SCHEMA = (
    "n long, mean array<double>, values array<double>, vectors array<double>"
)
_MODEL_SCHEMA = "n long, mean array<double>, components array<double>, variances array<double>, total_variance double"


@dataclass(frozen=True)
class Spectrum:
    """The count and mean of a set of vectors, with the eigenpairs of their centred scatter matrix in ascending order."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def with_vectors(self, block: np.ndarray) -> Spectrum:
        """Return the spectrum updated with a block's rows, first reduced by QR to at most d rows with the same scatter."""
        shifted = block - block[0]
        shifted_mean = shifted.mean(axis=0)
        return self._absorb(
            len(block),
            block[0] + shifted_mean,
            np.linalg.qr(shifted - shifted_mean, mode="r"),
        )

    def combined(self, other: Spectrum) -> Spectrum:
        return self._absorb(
            other.n, other.mean, (other.vectors * np.sqrt(other.values)).T
        )

    def _absorb(
        self, n: int, mean: np.ndarray, updates: Iterable[np.ndarray]
    ) -> Spectrum:
        total_count = self.n + n
        mean_delta = mean - self.mean
        eigenpairs = self.values, self.vectors
        for update in (*updates, mean_delta * np.sqrt(self.n * n / total_count)):
            eigenpairs = rank_one_update(*eigenpairs, update)
        return Spectrum(
            total_count, self.mean + mean_delta * (n / total_count), *eigenpairs
        )


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``n`` vectors. ``components`` are columns, ordered by descending population variance."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, block: np.ndarray) -> np.ndarray:
        return (block - self.mean) @ (self.components / np.sqrt(self.variances))


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and contains only finite values. The result is never null."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite & (array_size(vector) > 0), lit(False))


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening:
    """Fit a whitening model with up to ``components`` principal components on the ``embedding`` column.

    Null or empty vectors and those with null or non-finite elements are skipped. Only vectors of the
    most common length are used, with ties going to the greatest length. Duplicate rows all count,
    and other columns are ignored. Zero-variance directions are dropped, so an empty DataFrame or
    identical vectors yield no components. Each component's largest-magnitude element is positive;
    the choice of directions is unspecified when variances are equal.
    """
    if components < 1:
        raise InputError("Whitening needs at least one component")
    length_counts = (
        vectors.filter(is_finite_vector(col("embedding")))
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(desc("count"), desc("length")).first()
    if most_common is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    embeddings = _select_embeddings(vectors, most_common.length)
    return _refine_components(
        embeddings,
        _merge_spectra(_compute_partition_spectra(embeddings, most_common.length)),
        components,
    )


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add a ``whitened`` column: ``embedding`` centred, projected onto the components and scaled to unit variance.

    Replaces any existing column of that name. The value is null for vectors that fitting would skip.
    All rows are preserved, empty input gives empty output, and no shuffle is needed.
    """
    dimensions, num_components = model.components.shape
    broadcast_model = vectors.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        is_valid = embeddings.is_valid().to_numpy(False)
        whitened = broadcast_model.value.apply(
            embeddings.flatten().to_numpy().reshape(is_valid.sum(), dimensions)
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_valid * num_components),
            whitened.ravel(),
            mask=embeddings.is_null(),
        )

    return vectors.withColumn("whitened", project(_embedding_or_null(dimensions)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Return the whitened covariance's maximum absolute deviation from the identity, or 0 with no vectors or components."""
    num_components = len(model.variances)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        augmented_blocks = (
            np.insert(model.apply(block), 0, 1.0, axis=1) for block in _blocks(batches)
        )
        return sum_vectors_by_key(
            ("moments", block.T @ block) for block in augmented_blocks
        )

    partial_sums = _select_embeddings(vectors, len(model.mean)).mapInArrow(
        sum_moments, VECTOR_SUMS_SCHEMA
    )
    if not num_components or not (
        sums := collect_sums(
            partial_sums,
            1,
            (num_components + 1) ** 2,
            "The covariance of whitened vectors",
        )
    ):
        return 0.0
    moments = sums["moments"].reshape(num_components + 1, -1) / sums["moments"][0]
    return float(
        np.abs(
            moments[1:, 1:]
            - np.outer(moments[0, 1:], moments[0, 1:])
            - np.eye(num_components)
        ).max()
    )


def save_whitening(spark: SparkSession, model: Whitening, folder: str) -> None:
    """Save a model to ``folder/whitening`` so that new vectors can be projected into the same space."""
    arrays = (
        array.ravel().tolist()
        for array in (model.mean, model.components, model.variances)
    )
    write_result(
        create_single_partition_df(
            spark, [(model.n, *arrays, model.total_variance)], _MODEL_SCHEMA
        ),
        folder,
        "whitening",
    )


def load_whitening(spark: SparkSession, folder: str) -> Whitening:
    """Load a model written by :func:`save_whitening`, at full precision."""
    if (
        saved := read_result(spark, folder, "whitening", _MODEL_SCHEMA).first()
    ) is None:
        raise ModelNotFoundError(f"There is no whitening at {folder}")
    components = np.reshape(saved.components, (len(saved.mean), len(saved.variances)))
    return Whitening(
        saved.n,
        np.array(saved.mean),
        components,
        np.array(saved.variances),
        saved.total_variance,
    )


def _embedding_or_null(dimensions: int) -> Column:
    vector = col("embedding")
    return when(
        is_finite_vector(vector) & (size(vector) == dimensions),
        vector.cast("array<double>"),
    )


def _select_embeddings(vectors: DataFrame, dimensions: int) -> DataFrame:
    return vectors.select(_embedding_or_null(dimensions).alias("embedding"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if valid_count := len(batch) - batch["embedding"].null_count:
            yield batch["embedding"].flatten().to_numpy().reshape(valid_count, -1)


def _spectrum_to_batch(spectrum: Spectrum) -> pa.RecordBatch:
    arrays = {
        "mean": spectrum.mean,
        "values": spectrum.values,
        "vectors": spectrum.vectors.ravel(),
    }
    return pa.record_batch(
        {"n": [spectrum.n]} | {name: [array] for name, array in arrays.items()}
    )


def _merge_spectrum_batches(batches: Iterable[pa.RecordBatch]) -> Spectrum | None:
    def iter_spectra() -> Iterator[Spectrum]:
        for batch in batches:
            for n, mean, eigenvalues, eigenvectors in zip(
                *(column.to_numpy(False) for column in batch.columns)
            ):
                yield Spectrum(
                    int(n), mean, eigenvalues, eigenvectors.reshape(len(mean), -1)
                )

    spectra = iter_spectra()
    return reduce(Spectrum.combined, spectra, next(spectra, None))


def _compute_partition_spectra(embeddings: DataFrame, dimensions: int) -> DataFrame:
    def decompose_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spectrum = reduce(
            Spectrum.with_vectors, _blocks(batches), Spectrum.empty(dimensions)
        )
        if spectrum.n:
            yield _spectrum_to_batch(spectrum)

    return materialize(embeddings.mapInArrow(decompose_partition, _SPECTRUM_SCHEMA))


def _merge_spectra(spectra: DataFrame) -> Spectrum:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if spectrum := _merge_spectrum_batches(batches):
            yield _spectrum_to_batch(spectrum)

    num_remaining = spectra.count()
    while num_remaining > 1:
        num_remaining = -(-num_remaining // FAN_IN)
        spectra = spectra.repartition(num_remaining).mapInArrow(
            merge_partition, _SPECTRUM_SCHEMA
        )
    return _merge_spectrum_batches(spectra.toArrow().to_batches())


def _refine_components(
    embeddings: DataFrame, spectrum: Spectrum, components: int
) -> Whitening:
    """Refine the leading eigenvectors with Rayleigh-Ritz. The same pass corrects the mean and computes the total variance."""
    basis = spectrum.vectors[:, ::-1][:, : components + _OVERSAMPLING_VECTORS]
    n = spectrum.n
    (dimensions, basis_size), mean = basis.shape, spectrum.mean

    def project_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def iter_block_sums() -> Iterator[tuple[str, np.ndarray]]:
            for block in _blocks(batches):
                centred = block - mean
                projected = centred @ basis
                yield "offset", centred.sum(axis=0)
                yield "squares", (centred * centred).sum(axis=0)
                yield "projected", projected.T @ projected

        return sum_vectors_by_key(iter_block_sums())

    sums = collect_sums(
        embeddings.mapInArrow(project_partition, VECTOR_SUMS_SCHEMA),
        3,
        max(dimensions, basis_size**2),
        "The projected covariance",
    )
    offset = sums["offset"] / n
    projected_cov = sums["projected"].reshape(basis_size, basis_size) / n - np.outer(
        offset @ basis, offset @ basis
    )
    variances, rotation = np.linalg.eigh(projected_cov)
    top_indices = np.flatnonzero(variances > max(variances[-1], 0.0) * _MIN_VARIANCE)[
        ::-1
    ][:components]
    axes = basis @ rotation[:, top_indices]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
    return Whitening(
        n,
        mean + offset,
        axes,
        variances[top_indices],
        float(sums["squares"].sum() / n - offset @ offset),
    )
