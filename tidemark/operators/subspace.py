"""Leading principal components by randomised subspace iteration (Halko, Martinsson and Tropp, 2011).

The correlation matrix is never materialized. Each pass over the sparse rows multiplies it by a thin
basis, so time and memory scale linearly rather than quadratically with the number of inputs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import TooLargeError
from tidemark.runtime import IntSetting

# Size limit for any matrix over the inputs, since the driver and every task hold a copy.
MATRIX_BYTES = IntSetting("spark.tidemark.matrixBytes", 512 * 2**20)
# Extra basis vectors beyond the requested components, and the number of passes that refine the basis.
OVERSAMPLING_VECTORS = 24
POWER_ITERATIONS = 6
BLOCK_SCHEMA = "n_rows long, n_entries long, places binary, values binary"

# Inputs per shuffled row of partial sums, and the number of products a task holds in memory at once.
_CHUNK_SIZE = 256
_MAX_PRODUCTS_PER_CHUNK = 1 << 20
# Dense multiplication is faster up to this many inputs per sparse entry in a row.
_DENSE_INPUTS = 16


def extract_sparse_entries(inputs: pa.Array) -> list[np.ndarray]:
    """Return the flattened indices and values of all sparse input rows."""
    return [field.to_numpy() for field in inputs.flatten().flatten()]


def pack_block(indices: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Compress sparse input rows into one ``BLOCK_SCHEMA`` row, which Spark stores and transfers as opaque binary."""
    arrays = {"places": indices.T.astype(np.int32), "values": values.T}
    compressed = {
        name: [pa.compress(array.tobytes(), "lz4", asbytes=True)]
        for name, array in arrays.items()
    }
    return pa.record_batch(
        {"n_rows": [indices.shape[0]], "n_entries": [indices.shape[1]], **compressed}
    )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield each block's decompressed indices and values as arrays of shape ``(n_entries, n_rows)``."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        shape, dtypes = (block["n_entries"], block["n_rows"]), {
            "places": np.dtype(np.int32),
            "values": np.dtype(float),
        }
        yield [
            np.frombuffer(
                pa.decompress(block[name], math.prod(shape) * dtype.itemsize, "lz4"),
                dtype,
            ).reshape(shape)
            for name, dtype in dtypes.items()
        ]


def require_matrix_fits(
    spark: SparkSession, n_inputs: int, n_columns: int, hint: str
) -> None:
    """Raise ``TooLargeError`` if a matrix of this shape would exceed ``matrixBytes``."""
    if 8 * n_inputs * n_columns > MATRIX_BYTES.get(spark):
        raise TooLargeError(
            f"A matrix of {n_inputs:,} inputs by {n_columns:,} exceeds {MATRIX_BYTES.key}; {hint}"
        )


def leading_components(
    blocks: DataFrame,
    n_rows: int,
    means: np.ndarray,
    scales: np.ndarray,
    n_components: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top principal components of ``(x - means) * scales``: descending variances, and axes as columns.

    ``blocks`` holds ``n_rows`` rows with the same number of entries each, packed by :func:`pack_block`.
    It is read once per pass, so it should be persisted. ``means`` must be the mean of its rows. The result
    is exact for up to ``n_components + OVERSAMPLING_VECTORS`` inputs; beyond that, a component's accuracy
    improves with its spectral gap.
    """
    basis_size = min(len(scales), n_components + OVERSAMPLING_VECTORS)
    require_matrix_fits(
        blocks.sparkSession, len(scales), basis_size, "ask for fewer components"
    )
    sketch = np.random.default_rng(0).normal(size=(len(scales), basis_size))
    for _ in range(1 if basis_size == len(scales) else POWER_ITERATIONS):
        basis = np.linalg.qr(sketch).Q
        sketch = (
            _multiply_scatter_matrix(blocks, means, basis * scales[:, None])
            * scales[:, None]
            / (n_rows - 1)
        )
    variances, rotation = np.linalg.eigh(basis.T @ sketch)
    return (
        np.maximum(variances[::-1][:n_components], 0),
        basis @ rotation[:, ::-1][:, :n_components],
    )


def sum_inputs(blocks: DataFrame, n_inputs: int) -> np.ndarray:
    """Return the element-wise sum of all rows in blocks built by :func:`pack_block`."""
    return _weighted_sums(
        blocks, lambda indices, _: np.ones((indices.shape[1], 1)), n_inputs, 1
    )[:, 0]


def _multiply_scatter_matrix(
    blocks: DataFrame, means: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Sum ``x (x - means)^T matrix`` over all rows ``x``."""
    broadcast_matrix = blocks.sparkSession.sparkContext.broadcast(matrix)
    offset = means @ matrix

    def project_rows(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return (
            np.einsum(
                "fr,frc->rc", values, broadcast_matrix.value.take(indices, axis=0)
            )
            - offset
        )

    sums = _weighted_sums(blocks, project_rows, *matrix.shape)
    broadcast_matrix.destroy()
    return sums


def _weighted_sums(
    blocks: DataFrame,
    weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    n_inputs: int,
    n_weights: int,
) -> np.ndarray:
    """Sum ``x w^T`` over all rows ``x`` of length ``n_inputs``; ``weight_fn`` returns ``n_weights`` weights per row."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_inputs, n_weights))
        for block in _unpack_blocks(batches):
            rows_per_chunk = max(
                1,
                _MAX_PRODUCTS_PER_CHUNK
                // (len(block[0]) * max(n_weights, _DENSE_INPUTS)),
            )
            for first_row in range(0, block[0].shape[1], rows_per_chunk):
                indices, values = (
                    array[:, first_row : first_row + rows_per_chunk] for array in block
                )
                weights = weight_fn(indices, values)
                if n_inputs <= _DENSE_INPUTS * len(indices):
                    dense = np.zeros((n_inputs, len(weights)))
                    np.put_along_axis(dense, indices, values, axis=0)
                    sums += dense @ weights
                else:
                    for sum_column, weight_column in zip(sums.T, weights.T):
                        np.add.at(
                            sum_column,
                            indices.ravel(),
                            (values * weight_column).ravel(),
                        )
        for start in range(0, len(sums), _CHUNK_SIZE):
            yield pa.record_batch(
                {"start": [start], "sums": [sums[start : start + _CHUNK_SIZE].ravel()]}
            )

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch["sums"].flatten().to_numpy().reshape(len(batch), -1).sum(0)
            for batch in batches
        )
        yield pa.record_batch({"start": [key[0].as_py()], "sums": [total]})

    schema = "start long, sums array<double>"
    totals = (
        blocks.mapInArrow(compute_partial_sums, schema)
        .groupBy("start")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    return (
        totals.sort_by("start")["sums"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_weights)
    )
