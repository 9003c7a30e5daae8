"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tidemark.llm.frames import salted_join
from tidemark.runtime import materialize

_FOREST_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, edges_per_task: int = 2_000_000
) -> DataFrame:
    """Compute connected components from a materialized table of undirected ``node, root`` edges.

    Returns ``node, root``, where ``root`` is the smallest node in the component. Roots have no row of their own.

    Each task contracts its edges into stars. Then, until convergence, each node is pointed at its
    root's root (pointer jumping) and the rows are repartitioned by node to merge that node's roots.
    Rows are never partitioned by root alone, so a giant component does not cause skew.
    """
    num_edges = edges.count()
    if not num_edges:
        return edges.select("node", "root")
    num_tasks = max(2, -(-num_edges // edges_per_task))
    forest = materialize(
        edges.select("node", "root")
        .repartition(num_tasks)
        .mapInArrow(_contract_edges, _FOREST_SCHEMA)
    )
    while not _has_converged(forest):
        parents = forest.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        joined = salted_join(forest, parents, "root", "node", "left")
        reparented = joined.select("node", coalesce("above", "root").alias("root"))
        forest = materialize(
            reparented.repartition(num_tasks, "node").mapInArrow(
                _contract_edges, _FOREST_SCHEMA
            )
        )
    return forest


def _has_converged(forest: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    endpoints = forest.selectExpr(
        "inline(array(struct(node AS id, 1 AS below), struct(root AS id, 0 AS below)))"
    )
    counts = endpoints.groupBy("id").agg(
        F.max("below").alias("below"), count("*").alias("mentions")
    )
    return counts.filter("below = 1 AND mentions > 1").count() == 0


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    nodes, indices = np.unique(
        np.hstack(endpoints or [np.empty((2, 0), np.int64)]), return_inverse=True
    )
    src, dst = indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    is_child = roots != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})
