"""Test HNSW nearest-neighbour search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import get_data_dir
from tidemark.errors import InputError, TooLargeError
from tidemark.llm import queries
from tidemark.llm.hnsw import HnswGraph
from tidemark.llm.neighbours import build_index, search_index
from tidemark.runtime import materialize
from tidemark.sources.tables import read_table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_id: int
) -> list[tuple[float, int]]:
    query = np.array(vectors[query_id])
    candidates = (
        (vec_id, vector)
        for vec_id, vector in vectors.items()
        if vec_id != query_id and len(vector) == len(query)
    )
    return sorted(
        (float(np.sqrt(((query - vector) ** 2).sum())), vec_id)
        for vec_id, vector in candidates
    )[:10]


def recall(results, vectors: dict[int, list[float]], query_ids) -> float:
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for _, vec_id in brute_force_neighbours(vectors, query_id)
    }
    return len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
        expected
    )


@pytest.mark.parametrize("spread", [1.0, 0.001])
def test_hnsw_recall_on_scattered_and_tightly_clustered_points(spread):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(20, 24))[rng.integers(20, size=2600)]
        + spread * rng.normal(size=(2600, 24))
    ).astype("f4")
    graph = HnswGraph.build(points[100:], degree=8, beam=40)
    assert [layer.shape for layer in graph.layers] == [
        (2500, 16),
        (312, 8),
        (39, 8),
        (4, 8),
    ]
    actual = HnswGraph.from_flat(points[100:], graph.flat(), 8).search(
        points[:100], beam=40
    )[:, :10]
    expected = np.linalg.norm(points[:100, None] - points[100:], axis=2).argsort(1)[
        :, :10
    ]
    assert (
        np.mean(
            [
                len(set(actual_ids) & set(expected_ids))
                for actual_ids, expected_ids in zip(actual, expected)
            ]
        )
        > 9.5
    )


def test_persisted_sharded_index_handles_heavily_duplicated_vector(spark, out):
    rng = np.random.default_rng(1)
    vectors = {
        vec_id: [1.0] * 16 if vec_id % 3 == 0 else rng.normal(size=16).tolist()
        for vec_id in range(1500)
    }
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    build_index(vectors_df, shard_size=400).write.parquet(out)
    index_df = spark.read.parquet(out)
    results = search_index(
        index_df, vectors_df.filter("vec_id % 50 = 0"), block_size=8
    ).collect()
    assert index_df.count() == 4 and recall(results, vectors, range(0, 1500, 50)) > 0.98
    assert [row.vec_id for row in sorted(results) if row.query_id == 0] == list(
        range(3, 33, 3)
    )


def test_routed_search_probes_only_nearest_regions(spark, out):
    rng = np.random.default_rng(2)
    points = 4 * rng.normal(size=(12, 16))[rng.integers(12, size=1500)] + rng.normal(
        size=(1500, 16)
    )
    vectors = {
        vec_id: points[vec_id if vec_id % 3 else 0].tolist() for vec_id in range(1500)
    }
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    build_index(vectors_df, shard_size=200, regions=12).write.parquet(out)
    index_df = spark.read.parquet(out)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    shards = index_df.collect()
    assert sorted(vec_id for shard in shards for vec_id in shard.vec_ids) == list(
        vectors
    )
    assert max(len(shard.vec_ids) for shard in shards) < 250

    results = search_index(index_df, queries_df, block_size=8, probes=3).collect()
    assert recall(results, vectors, range(0, 1500, 50)) > 0.95
    assert [row.vec_id for row in sorted(results) if row.query_id == 0] == list(
        range(3, 33, 3)
    )

    region_by_id = {
        vec_id: shard.region for shard in shards for vec_id in shard.vec_ids
    }
    single_probe_results = search_index(
        index_df, queries_df, k=1500, probes=1
    ).collect()
    same_region_pairs = {
        (query_id, vec_id)
        for query_id in range(0, 1500, 50)
        for vec_id in vectors
        if region_by_id[query_id] == region_by_id[vec_id]
    }
    assert sorted((row.query_id, row.vec_id) for row in single_probe_results) == sorted(
        (a, b) for a, b in same_region_pairs if a != b
    )


def test_rejects_invalid_routing_parameters(spark):
    vectors_df = spark.createDataFrame([(1, [1.0] * 64)], VECTORS_SCHEMA)
    with pytest.raises(TooLargeError, match="too large a sample"):
        build_index(vectors_df, regions=10**6)
    with pytest.raises(InputError, match="at least one region"):
        search_index(build_index(vectors_df), vectors_df, probes=0)


@pytest.mark.parametrize(("regions", "probes"), [(1, None), (3, 3)])
def test_search_handles_invalid_vectors_ties_and_few_candidates(spark, regions, probes):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [0.0, 1.0],
        2: [0.0, -1.0],
        3: [1.0, 0.0],
        4: [1e30, 2.0],
        5: [1.0],
        6: [3.0],
        7: [1.0] * 3,
    }
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0.0, -0.0]),
        (13, [1.0, None]),
        (14, [float("nan"), 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (15, [float("-inf"), 1.0]),
        *invalid_rows,
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA),
        "shard",
        "block",
        "dimensions",
        "rank",
    )
    index_df = materialize(build_index(vectors_df, shard_size=6, regions=regions))
    expected = [
        (query_id, rank, vec_id, distance)
        for query_id in valid_vectors
        for rank, (distance, vec_id) in enumerate(
            brute_force_neighbours(valid_vectors, query_id), 1
        )
    ]
    assert (
        sorted(search_index(index_df, vectors_df, probes=probes).collect()) == expected
    )
    assert search_index(index_df, vectors_df.limit(0), probes=probes).collect() == []
    assert (
        search_index(
            build_index(vectors_df.limit(0), regions=regions), vectors_df, probes=probes
        ).collect()
        == []
    )


def test_nearest_neighbours_query_meets_recall_target(spark):
    data_dir = get_data_dir("sf0.1")
    vectors = dict(
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    results = queries.nearest_neighbours(spark, data_dir).collect()
    assert (
        len(results) == len(vectors) // 10
        and recall(results, vectors, range(0, len(vectors), 100)) >= 0.95
    )
    for row in results:
        assert row.score == pytest.approx(
            np.linalg.norm(np.subtract(vectors[row.query_id], vectors[row.vec_id])),
            rel=1e-14,
        )
