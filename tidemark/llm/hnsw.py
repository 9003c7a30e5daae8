"""Hierarchical navigable small world (HNSW) graph for a single shard (Malkov and Yashunin, 2018).

Nodes are numbered from the highest level down, so each layer holds the nodes from 0 up to its size
and node 0 is the entry point. A layer is an array with one row of neighbours per node, padded
with -1. Inserts and queries are batched, so each search step handles hundreds of them in a few
vectorized operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_GROUP_SIZE = 256
# Number of nearest unexpanded beam entries to expand in each search step.
_STRIDE = 4
# A beam entry packs a distance, a node id and an expanded flag, and sorts in that order.
_EMPTY_ENTRY = np.uint64(2**64 - 1)


def compute_layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return each layer's node count and neighbours per node. One in ``degree`` nodes is promoted to the next layer."""
    shapes = [(num_nodes, 2 * degree)]
    while shapes[-1][0] >= 2 * degree:
        shapes.append((shapes[-1][0] // degree, degree))
    return shapes


@dataclass
class HnswGraph:
    """An HNSW index with ``layers`` stored bottom-up.

    ``points`` must be distinct and in random order, since a vector's position determines its level.
    """

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int) -> HnswGraph:
        graph = cls(
            points,
            [
                np.full(shape, -1, np.int32)
                for shape in compute_layer_shapes(len(points), degree)
            ],
        )
        start = 1
        while start < len(points):
            level = max(
                level for level, layer in enumerate(graph.layers) if len(layer) > start
            )
            # Nodes in the same batch can't link to each other, so keep batches small relative to the graph.
            end = min(
                start + min(_GROUP_SIZE, -(-start // 16)), len(graph.layers[level])
            )
            graph._insert(np.arange(start, end), level, degree, beam)
            start = end
        return graph

    @classmethod
    def from_flat(
        cls, points: np.ndarray, neighbours: np.ndarray, degree: int
    ) -> HnswGraph:
        shapes = compute_layer_shapes(len(points), degree)
        flat_layers = np.split(
            neighbours,
            np.cumsum([num_nodes * width for num_nodes, width in shapes])[:-1],
        )
        return cls(
            points, [layer.reshape(shape) for layer, shape in zip(flat_layers, shapes)]
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` approximate nearest neighbours of each query, nearest first and padded with -1."""
        results = []
        for batch in np.split(queries, range(_GROUP_SIZE, len(queries), _GROUP_SIZE)):
            results.append(
                self._walk(self.layers[0], batch, self._descend(batch, 0), beam)
            )
        return np.concatenate(results)

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), np.int64)
        for layer in self.layers[:level:-1]:
            entry_points = self._walk(layer, queries, entry_points, _STRIDE)
        return entry_points

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a best-first search on one layer until all of the ``beam`` nearest nodes have been expanded."""
        # The padding value -1 indexes the extra last column, so it always counts as seen.
        seen = np.zeros((len(queries), len(layer) + 1), bool)
        seen[:, -1] = True
        beams = np.full((len(queries), beam), _EMPTY_ENTRY)
        active = np.arange(len(queries))
        frontier = entry_points
        while len(active):
            frontier = np.sort(frontier, 1)
            is_new = ~seen[active[:, None], frontier]
            is_new[:, 1:] &= frontier[:, 1:] != frontier[:, :-1]
            query_indices = np.repeat(active, is_new.sum(1))
            nodes = frontier[is_new]
            seen[query_indices, nodes] = True
            diffs = self.points.take(nodes, 0)
            diffs -= queries.take(query_indices, 0)
            distances = (
                np.einsum("ij,ij->i", diffs, diffs).view(np.uint32).astype(np.uint64)
            )
            new_entries = np.full(frontier.shape, _EMPTY_ENTRY)
            new_entries[is_new] = (distances << np.uint64(32)) | (
                nodes.astype(np.uint64) << np.uint64(1)
            )
            top_entries = np.sort(np.hstack([beams[active], new_entries]), 1)[:, :beam]

            unexpanded = (top_entries & np.uint64(1)) == 0
            rank = np.cumsum(unexpanded, 1, np.int16)
            rows, cols = np.nonzero(unexpanded & (rank <= _STRIDE))
            frontier = np.full((len(active), _STRIDE, layer.shape[1]), -1, np.int32)
            frontier[rows, rank[rows, cols] - 1] = layer[
                _decode_node_ids(top_entries[rows, cols])
            ]
            top_entries[rows, cols] |= np.uint64(1)
            beams[active] = top_entries
            still_active = rank[:, -1] > 0
            active = active[still_active]
            frontier = frontier.reshape(len(still_active), -1)[still_active]
        return _decode_node_ids(beams)

    def _insert(self, nodes: np.ndarray, level: int, degree: int, beam: int) -> None:
        candidates = self._descend(self.points[nodes], level)
        for layer in self.layers[level::-1]:
            candidates = self._walk(layer, self.points[nodes], candidates, beam)
            layer[nodes, :degree] = self._select(nodes, candidates, degree)
            self._link_back(layer, nodes)

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Add reverse edges for the new nodes and prune any neighbour lists that overflow."""
        rows, cols = np.nonzero(layer[nodes] >= 0)
        targets = layer[nodes[rows], cols]
        order = np.argsort(targets, kind="stable")
        affected, starts, counts = np.unique(
            targets[order], return_index=True, return_counts=True
        )
        reverse_edges = np.full((len(affected), counts.max()), -1, np.int32)
        target_indices = np.repeat(np.arange(len(affected)), counts)
        reverse_edges[
            target_indices, np.arange(len(order)) - starts[target_indices]
        ] = nodes[rows[order]]
        merged = np.sort(np.hstack([layer[affected], reverse_edges]), 1)[:, ::-1]
        width = layer.shape[1]
        layer[affected] = merged[:, :width]
        overflowing = np.flatnonzero(merged[:, width] >= 0)
        for batch in filter(
            len,
            np.split(overflowing, range(_GROUP_SIZE, len(overflowing), _GROUP_SIZE)),
        ):
            candidates = merged[batch]
            layer[affected[batch]] = self._select(
                affected[batch], candidates[:, (candidates >= 0).any(0)], width
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours with the HNSW diversity heuristic, which keeps clusters connected.

        Candidates are considered nearest first, and are preferred if they are closer to the node than to
        any neighbour already selected. Remaining slots are filled with the nearest pruned candidates.
        """
        diffs = self.points[candidates] - self.points[nodes, None]
        distances = np.where(
            candidates < 0, np.inf, np.einsum("ijk,ijk->ij", diffs, diffs)
        )
        rows = np.arange(len(nodes))[:, None]
        order = np.argsort(distances, 1, kind="stable")
        candidates = candidates[rows, order]
        distances = distances[rows, order]
        diffs = diffs[rows, order]
        # With the node as the origin, b is closer to a than to the node if 2 * dot(a, b) > dot(a, a).
        dominates = 2 * (diffs @ diffs.transpose(0, 2, 1)) > distances[:, :, None]
        selected = candidates >= 0
        for i in range(candidates.shape[1] - 1):
            selected[:, i + 1 :] &= ~(dominates[:, i, i + 1 :] & selected[:, i, None])
        return candidates[
            rows, np.argsort(~selected, 1, kind="stable")[:, :max_neighbours]
        ]


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(
        entries == _EMPTY_ENTRY, -1, (entries.view(np.int64) & 0xFFFFFFFF) >> 1
    )
