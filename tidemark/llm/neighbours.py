"""Approximate nearest neighbour search by Euclidean distance, using one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and duplicate vectors do
not cause skew. Each shard is one row of flat arrays, and the index is a table that can be stored as
Parquet. During a search, each task loads its shards once and streams all queries against them in
blocks. The per-shard results are then merged.

Search cost scales with queries times shards. To reduce it, the index can be partitioned into regions
of the vector space, each with as many shards as it needs. A query then probes only the regions with
the nearest centroids.

Input rows have an integer ``vec_id`` and an ``embedding``. Rows with a null id are dropped, as are
vectors that are null, empty, all zero, or contain a null or non-finite value. Only vectors with the
same number of dimensions are compared. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    exists,
    explode,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tidemark.errors import InputError
from tidemark.functions.documents import constant_array
from tidemark.llm.arrays import iter_sorted_groups, expand_spans, sizes_to_offsets
from tidemark.llm.frames import salted_join, estimate_num_tasks
from tidemark.llm.hnsw import HnswGraph
from tidemark.llm.regions import OTHER_REGION, fit_centroids, nearest_regions
from tidemark.runtime import parallelism

# Identical vectors share a node; `node_starts` holds the offset of each node's sorted ids in `vec_ids`.
INDEX_SCHEMA = """
    dimensions int, shard int, degree int, region int, centre array<double>, vec_ids array<long>,
    node_starts array<long>, vectors array<double>, neighbours array<int>"""
# Target size of the vector data loaded by each search task. Queries are replicated once per task.
TASK_BYTES = 256 << 20


def build_index(
    vectors: DataFrame,
    shard_size: int = 10_000,
    degree: int = 16,
    beam: int = 80,
    regions: int = 1,
) -> DataFrame:
    """Build an HNSW index with one row per shard of roughly ``shard_size`` vectors.

    Each new node is linked to ``degree`` of the ``beam`` nearest nodes found. Input rows are
    deduplicated, and empty input produces an empty index. With multiple ``regions``, each shard holds
    vectors from a single region and stores that region's centroid in ``centre``.
    """
    if not 2 <= degree <= beam:
        raise InputError("The degree must be at least 2 and at most the beam")
    spark = vectors.sparkSession
    valid_df = _select_valid_vectors(vectors)
    centroids = fit_centroids(valid_df, regions) if regions > 1 else {}
    valid_df = valid_df.withColumn("region", nearest_regions(spark, centroids, 1)[0])
    region_sizes = (
        dict(valid_df.groupBy("region").count().collect())
        if centroids
        else {OTHER_REGION: vectors.count()}
    )
    shard_counts = [
        max(1, -(-region_sizes.get(region, 0) // shard_size))
        for region in (OTHER_REGION, *centroids)
    ]
    region_idx = col("region") - OTHER_REGION
    centroids_bc = spark.sparkContext.broadcast(centroids)
    first_shard, num_shards = (
        get(constant_array(values, "int"), region_idx)
        for values in (sizes_to_offsets(shard_counts).tolist(), shard_counts)
    )
    valid_df = valid_df.withColumn(
        "shard", (first_shard + pmod(xxhash64("vec_id"), num_shards)).cast("int")
    )

    def build_shard(key: tuple, shard: pa.Table) -> pa.Table:
        ids, matrix = _to_numpy_arrays(shard)
        unique_vectors, nodes = np.unique(matrix, axis=0, return_inverse=True)
        permutation = np.random.default_rng(key[1].as_py()).permutation(
            len(unique_vectors)
        )
        unique_vectors = unique_vectors[permutation]
        nodes = np.argsort(permutation)[nodes.ravel()]
        graph = HnswGraph.build(
            _fit_scaler(unique_vectors)(unique_vectors), degree, beam
        )
        region = shard["region"][0].as_py()
        metadata = {
            "dimensions": key[0].as_py(),
            "shard": key[1].as_py(),
            "degree": degree,
            "region": region,
        }
        return pa.table(
            {name: pa.array([value], pa.int32()) for name, value in metadata.items()}
            | {
                "centre": pa.array(
                    [centroids_bc.value.get(region)], pa.list_(pa.float64())
                ),
                "vec_ids": [ids[np.lexsort((ids, nodes))]],
                "node_starts": [sizes_to_offsets(np.bincount(nodes))],
                "vectors": [unique_vectors.ravel()],
                "neighbours": [graph.flat()],
            }
        )

    by_shard = valid_df.repartition(
        _compute_num_tasks(valid_df, sum(shard_counts)), "dimensions", "shard"
    ).groupBy("dimensions", "shard")
    return by_shard.applyInArrow(build_shard, INDEX_SCHEMA)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 160,
    block_size: int = 10_000,
    exclude_self: bool = True,
    probes: int | None = None,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``query_id, rank, vec_id, distance``.

    The index is read twice, so it should be materialized. A wider ``beam`` improves recall. Distances
    are computed in double precision from the original vectors, and ties are broken by ascending id.
    With ``exclude_self``, the row whose id matches the query's is excluded.

    By default each query searches every shard. If ``probes`` is set, it searches only the shards of that
    many nearest regions and misses neighbours elsewhere, so measure recall on your data before lowering it.
    """
    if probes is not None and probes < 1:
        raise InputError("A query must probe at least one region")
    num_shards, num_values = index.agg(
        F.max("shard") + 1, F.sum(size("vectors"))
    ).first()
    num_tasks = min(
        num_shards or 1,
        estimate_num_tasks(index.sparkSession, 8 * (num_values or 0), TASK_BYTES),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group_batches in iter_sorted_groups(batches, "dimensions"):
            loaded_shards = []
            for batch in group_batches:
                num_index_rows = len(batch) - batch["shard"].null_count
                loaded_shards += [
                    _LoadedShard(batch.slice(row_idx, 1))
                    for row_idx in range(num_index_rows)
                ]
                for block_start in range(num_index_rows, len(batch), block_size):
                    block = pa.table(batch.slice(block_start, block_size)).select(
                        ["vec_id", "embedding", "region"]
                    )
                    for shard in loaded_shards:
                        shard_queries = (
                            block.filter(pc.equal(block["region"], shard.region))
                            if probes
                            else block
                        )
                        if len(shard_queries):
                            yield shard.search(
                                *_to_numpy_arrays(shard_queries), k, beam, exclude_self
                            )

    assigned_shards = index.withColumn("task", col("shard") % num_tasks)
    if probes:
        routed_queries = _route_queries(
            _select_valid_vectors(queries), assigned_shards, probes
        )
    else:
        routed_queries = _select_valid_vectors(queries).withColumn(
            "task", explode(sequence(lit(0), lit(num_tasks - 1)))
        )
    combined_df = assigned_shards.unionByName(
        routed_queries, allowMissingColumns=True
    ).repartitionById(num_tasks, "task")
    sorted_df = combined_df.sortWithinPartitions(
        "dimensions", asc_nulls_last("shard"), "region"
    )
    candidates_df = sorted_df.mapInArrow(
        search_partition, "query_id long, vec_id long, distance double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(col("rank") <= k)


def _route_queries(
    queries: DataFrame, assigned_shards: DataFrame, probes: int
) -> DataFrame:
    """Replicate each query to every ``task`` that holds shards of a ``region`` it probes."""
    regions = (
        assigned_shards.select("region", "centre")
        .dropna()
        .dropDuplicates(["region"])
        .toArrow()
        .sort_by("region")
    )
    centroids = dict(zip(regions["region"].to_pylist(), regions["centre"].to_numpy()))
    region_queries = queries.withColumn(
        "region", explode(nearest_regions(queries.sparkSession, centroids, probes))
    )
    return salted_join(
        region_queries,
        assigned_shards.select("region", "task").distinct(),
        "region",
        "vec_id",
    )


class _LoadedShard:
    """An index row deserialized once and reused across searches."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.ids, self.starts, flat_vectors, neighbours = (
            row[name][0].values.to_numpy()
            for name in ("vec_ids", "node_starts", "vectors", "neighbours")
        )
        self.region = row["region"][0]
        self.vectors = flat_vectors.reshape(-1, row["dimensions"][0].as_py())
        self.navigable = _fit_scaler(self.vectors)
        self.graph = HnswGraph.from_flat(
            self.navigable(self.vectors), neighbours, row["degree"][0].as_py()
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        beam: int,
        exclude_self: bool,
    ) -> pa.RecordBatch:
        results = []
        candidate_nodes = self.graph.search(self.navigable(queries), max(beam, k + 1))
        for query_id, query, nodes in zip(query_ids, queries, candidate_nodes):
            nodes = nodes[nodes >= 0]
            # The top k needs at most k + 1 ids per node, even if the query's own id is excluded.
            id_counts = np.minimum(self.starts[nodes + 1] - self.starts[nodes], k + 1)
            candidate_ids = self.ids[expand_spans(self.starts[nodes], id_counts)]
            distances = np.repeat(
                np.linalg.norm(self.vectors[nodes] - query, axis=1), id_counts
            )
            order = np.lexsort((candidate_ids, distances))
            top_k = (
                order[candidate_ids[order] != query_id] if exclude_self else order
            )[:k]
            results.append(
                (np.full(len(top_k), query_id), candidate_ids[top_k], distances[top_k])
            )
        return pa.record_batch(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "distance"]
        )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid and duplicate rows, and add a ``dimensions`` column."""
    df = vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast("array<double>"),
    )
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    df = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return df.distinct().withColumn("dimensions", size("embedding"))


def _compute_num_tasks(df: DataFrame, num_groups: int) -> int:
    """Return an explicit task count, since AQE would size these tasks by their small input rather than CPU cost."""
    return min(4 * num_groups, 16 * parallelism(df.sparkSession))


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), table[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _fit_scaler(vectors: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that centres, scales and clips vectors for the graph so they can be squared safely in float32."""
    centre = np.median(vectors, 0)
    scale = np.median(np.abs(vectors - centre).max(1)) or 1.0
    return lambda matrix: np.clip((matrix - centre) / scale, -1e15, 1e15).astype(
        np.float32
    )
