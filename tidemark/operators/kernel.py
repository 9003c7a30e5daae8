"""A support-vector machine with a Gaussian kernel, by the Nyström method (Williams and Seeger, 2001).

An exact kernel machine compares every row with every other. Here a row is compared with a fixed
number of landmark rows, and those likenesses are turned into features whose dot products
approximate the kernel. A linear machine is fitted on the features of all rows, which tasks compute as
they go. Its weights are then folded back onto the landmarks, so a score costs one kernel value per landmark.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, lit, unwrap_udt, xxhash64

from tidemark.errors import InputError
from tidemark.operators.hinge import minimise_hinge_loss
from tidemark.operators.sampling import SEED
from tidemark.runtime import repartition_if_few_files

# The numbers that a task holds densely at a time.
_MAX_CELLS_PER_CHUNK = 1 << 20
# Scaled inputs are held within this bound, where every kernel value is 0 but no square overflows.
_MAX_MAGNITUDE = 1e100


@dataclass(frozen=True)
class KernelSettings:
    """``cost`` weighs the summed hinge loss against half the squared weights. More ``landmarks`` are more exact."""

    cost: float = 1.0
    landmarks: int = 128
    tolerance: float = 1e-4
    max_iterations: int = 1000

    def __post_init__(self) -> None:
        if self.cost <= 0 or self.landmarks < 1:
            raise InputError(
                "A kernel machine needs a positive cost and at least one landmark"
            )


DEFAULT_KERNEL_SETTINGS = KernelSettings()


def gaussian_kernel(
    points: np.ndarray, landmarks: np.ndarray, gamma: float
) -> np.ndarray:
    """``exp(-gamma |x - y|²)``. Unlike a matrix product, ``einsum`` rounds a row alike wherever it stands."""
    centre = landmarks.mean(axis=0)
    points = np.clip(points, -_MAX_MAGNITUDE, _MAX_MAGNITUDE) - centre
    landmarks = landmarks - centre
    lengths = (points**2).sum(axis=1)[:, None] + (landmarks**2).sum(axis=1)
    return np.exp(
        -gamma * np.maximum(lengths - 2 * np.einsum("ij,kj->ik", points, landmarks), 0)
    )


class KernelMap(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """A pipeline stage that maps a vector to weighted sums of its kernel values with the landmarks."""

    landmarks = Param(Params._dummy(), "landmarks", "the landmark vectors, as lists")
    gamma = Param(
        Params._dummy(), "gamma", "how fast the kernel falls with the squared distance"
    )
    weights = Param(
        Params._dummy(), "weights", "for each output, the weight of every landmark"
    )
    offset = Param(Params._dummy(), "offset", "what is added to every output")

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)

    def as_function(self) -> Callable[[np.ndarray], np.ndarray]:
        """The map for the rows of a matrix, which needs no session."""
        landmarks, weights = (
            np.array(self.getOrDefault(name)) for name in ("landmarks", "weights")
        )
        gamma = self.getOrDefault("gamma")
        offset = self.getOrDefault("offset")
        return (
            lambda points: np.einsum(
                "ij,kj->ik", gaussian_kernel(points, landmarks, gamma), weights
            )
            + offset
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        apply, (n_landmarks, width) = self.as_function(), np.shape(
            self.getOrDefault("landmarks")
        )

        def mapped(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            step = max(1, _MAX_CELLS_PER_CHUNK // max(n_landmarks, width))
            for vectors in batches:
                for first in range(0, len(vectors), step):
                    sums = apply(_to_dense_matrix(vectors.slice(first, step), width))
                    yield pa.ListArray.from_arrays(
                        np.arange(len(sums) + 1) * sums.shape[1], sums.ravel()
                    )

        outputs = arrow_udf(mapped, "array<double>")(unwrap_udt(self.getInputCol()))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(outputs))


def fit_kernel_svm(
    examples: DataFrame, n_rows: int, settings: KernelSettings = DEFAULT_KERNEL_SETTINGS
) -> tuple[StandardScalerModel, KernelMap]:
    """The two stages that lead from ``features`` to the decision value, the one entry of ``rawPrediction``.

    The stored examples have ``row_id, features, label``. Inputs are scaled to unit variance, and gamma
    is one over their number times the variance of all scaled values. The landmarks are drawn by a
    hash of the id, so they don't depend on how the rows are partitioned.
    """
    scaler = StandardScaler(inputCol="features", outputCol="scaled").fit(examples)
    drawn = scaler.transform(
        examples.orderBy(xxhash64(lit(SEED), "row_id")).limit(settings.landmarks)
    )
    landmarks = np.array([row.scaled.toArray() for row in drawn.collect()])
    gamma = _compute_gamma(scaler, n_rows)

    width = landmarks.shape[1]
    centre = landmarks.mean(axis=0)
    step = max(1, _MAX_CELLS_PER_CHUNK // 8 // max(landmarks.shape))
    # With its squared length and a 1 appended, a centred point's product with these is the kernel's exponent.
    around = landmarks - centre
    factors = (
        gamma
        * np.column_stack(
            [2 * around, -np.ones(len(around)), -(around**2).sum(axis=1)]
        ).T
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (
            batch.slice(first, step)
            for batch in batches
            for first in range(0, len(batch), step)
        ):
            points = (
                np.clip(
                    _to_dense_matrix(part["scaled"], width),
                    -_MAX_MAGNITUDE,
                    _MAX_MAGNITUDE,
                )
                - centre
            )
            cells = np.vstack(
                [
                    part["label"].to_numpy(),
                    points.T,
                    (points**2).sum(axis=1),
                    np.ones(len(part)),
                ]
            )
            yield pa.record_batch(
                {
                    "n_rows": [len(part)],
                    "cells": [pa.compress(cells.tobytes(), "lz4", asbytes=True)],
                }
            )

    def expand(block: Row) -> tuple[np.ndarray, np.ndarray]:
        cells = np.frombuffer(
            pa.decompress(block.cells, 8 * (width + 3) * block.n_rows, "lz4")
        ).reshape(width + 3, -1)
        return cells[0], np.exp(cells[1:].T @ factors)

    scaled = scaler.transform(repartition_if_few_files(examples, "row_id"))
    vectors = scaled.select("label", unwrap_udt("scaled").alias("scaled"))
    blocks = vectors.mapInArrow(pack, "n_rows long, cells binary")
    stored = blocks.rdd.persist(StorageLevel.MEMORY_AND_DISK)
    projection = nystrom_projection(landmarks, gamma)
    try:
        limits = settings.tolerance, settings.max_iterations
        weights, offset = minimise_hinge_loss(
            stored, expand, projection, settings.cost, *limits
        )
    finally:
        stored.unpersist()
    arrays = {
        "landmarks": landmarks.tolist(),
        "weights": (weights[None] @ projection).tolist(),
    }
    return scaler, KernelMap(
        inputCol="scaled",
        outputCol="rawPrediction",
        gamma=gamma,
        offset=offset,
        **arrays
    )


def nystrom_projection(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """The weights that make features of kernel values, a row per feature. Repeated landmarks add none."""
    variances, axes = np.linalg.eigh(gaussian_kernel(landmarks, landmarks, gamma))
    kept = variances > 1e-10 * variances[-1]
    return (axes[:, kept] / np.sqrt(variances[kept])).T


def _compute_gamma(scaler: StandardScalerModel, n_rows: int) -> float:
    """The scaler divides by the sample deviation without centring, and makes a constant input 0."""
    deviations = scaler.std.toArray()
    means = np.divide(
        scaler.mean.toArray(),
        deviations,
        out=np.zeros_like(deviations),
        where=deviations > 0,
    )
    variance = np.mean(deviations > 0) * (n_rows - 1) / n_rows + means.var()
    return float(1 / (len(means) * variance)) if variance else 1.0


def _to_dense_matrix(vectors: pa.StructArray, width: int) -> np.ndarray:
    """MLlib's vectors, of which only the sparse ones have ``indices``, as the rows of a matrix."""
    values = vectors.field("values")
    indices = vectors.field("indices")
    sizes = values.value_lengths().to_numpy()
    owners = np.repeat(np.arange(len(vectors)), sizes)
    places = np.arange(len(owners)) - (np.cumsum(sizes) - sizes)[owners]
    places[indices.is_valid().to_numpy(zero_copy_only=False)[owners]] = (
        indices.flatten().to_numpy()
    )
    matrix = np.zeros((len(vectors), width))
    matrix[owners, places] = values.flatten().to_numpy()
    return matrix
