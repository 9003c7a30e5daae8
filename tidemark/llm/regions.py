"""Partition a vector space into regions so that a search scans only the shards near its query.

Each region is the Voronoi cell of a centroid. Centroids are fitted by k-means on a bounded sample of
the vectors with the most common dimensionality; all other vectors are assigned to ``OTHER_REGION``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, desc, lit, xxhash64

from tidemark.errors import TooLargeError
from tidemark.llm.arrays import sizes_to_offsets

OTHER_REGION = -1
# Number of vectors sampled per centroid, and the memory limit for the whole sample.
SAMPLES_PER_REGION = 64
MAX_SAMPLE_BYTES = 1 << 30

_KMEANS_ITERATIONS = 10
# Maximum number of distances held in memory at once.
_MAX_DISTANCES_PER_CHUNK = 1 << 22
# Entries are clipped to this magnitude so that their squares don't overflow.
_MAX_MAGNITUDE = 1e150


def fit_centroids(vectors: DataFrame, n_regions: int) -> dict[int, np.ndarray]:
    """Fit up to ``n_regions`` centroids, keyed by zero-based region ID.

    ``vectors`` must have the columns ``vec_id``, ``embedding`` (finite values only) and ``dimensions``.
    """
    most_common = (
        vectors.groupBy("dimensions")
        .count()
        .orderBy(desc("count"), "dimensions")
        .first()
    )
    if most_common is None:
        return {}
    dimensions = most_common.dimensions
    sample_size = n_regions * SAMPLES_PER_REGION
    if 8 * sample_size * dimensions > MAX_SAMPLE_BYTES:
        raise TooLargeError(
            f"{n_regions:,} regions of {dimensions:,} dimensions need too large a sample"
        )
    row_hash = xxhash64("vec_id", "embedding")
    sample_df = vectors.filter(
        (col("dimensions") == dimensions)
        & (row_hash % -(-most_common["count"] // sample_size) == 0)
    )
    flat = (
        sample_df.select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    sample = np.unique(
        flat.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE).reshape(-1, dimensions), axis=0
    )
    centroids = np.random.default_rng(0).permutation(sample)[:n_regions]
    for _ in range(_KMEANS_ITERATIONS if len(sample) > n_regions else 0):
        assignments = _find_nearest_centroids(sample, centroids, 1).ravel()
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, sample)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))
        centroids = sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
    return dict(enumerate(centroids))


def nearest_regions(
    spark: SparkSession, centroids: dict[int, np.ndarray], k: int
) -> Column:
    """Return the IDs of the ``k`` regions nearest to each row's ``embedding``, or all regions if there are fewer."""
    if not centroids:
        return array(lit(OTHER_REGION))
    region_ids, k = np.array(list(centroids), np.int32), min(k, len(centroids))
    broadcast_centroids = spark.sparkContext.broadcast(
        np.array(list(centroids.values()))
    )

    @arrow_udf("array<int>")
    def assign_regions(embeddings: pa.Array) -> pa.Array:
        dimensions = broadcast_centroids.value.shape[1]
        dims_match = embeddings.value_lengths().to_numpy() == dimensions
        points = (
            embeddings.filter(dims_match)
            .flatten()
            .to_numpy()
            .clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE)
            .reshape(-1, dimensions)
        )
        sizes = np.where(dims_match, k, 1)
        assignments = np.full(sizes.sum(), OTHER_REGION, np.int32)
        assignments[np.repeat(dims_match, sizes)] = region_ids[
            _find_nearest_centroids(points, broadcast_centroids.value, k)
        ].ravel()
        return pa.ListArray.from_arrays(sizes_to_offsets(sizes), assignments)

    return assign_regions("embedding")


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices of each point's ``k`` nearest centroids, in arbitrary order."""
    origin = np.median(centroids, 0)
    centroids, chunk_size = centroids - origin, max(
        1, _MAX_DISTANCES_PER_CHUNK // len(centroids)
    )
    squared_norms = np.einsum("ij,ij->i", centroids, centroids)
    chunks = np.split(points, range(chunk_size, len(points), chunk_size))
    chunk_indices = (
        (squared_norms - 2 * (chunk - origin) @ centroids.T).argpartition(k - 1, 1)
        for chunk in chunks
    )
    return np.concatenate([indices[:, :k].copy() for indices in chunk_indices])
