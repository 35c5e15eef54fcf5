"""A hierarchical navigable small-world (HNSW) index over the unit vectors of one shard (Malkov and Yashunin, 2018).

Layer l holds the first ``layer_sizes[l]`` nodes, so the caller must supply the vectors in random order. Insertions and
searches process a batch of vectors at a time, which keeps the work vectorised in NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from clinlake.llm.arrays import ranges

_NO_NODE = -1
_BATCH_SIZE = 256
_UPPER_WIDTH = 4


@dataclass(frozen=True)
class SmallWorldGraph:
    """An HNSW graph. ``neighbours`` holds flat adjacency lists by layer, then node: ``degree`` slots each, -1 if unused."""

    vectors: np.ndarray
    layer_sizes: list[int]
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, width: int) -> SmallWorldGraph:
        """Insert the vectors in order, linking each to up to ``degree // 2`` of its ``width`` nearest candidates."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // (degree // 2))
        graph = cls(
            vectors, layer_sizes, np.full(sum(layer_sizes) * degree, _NO_NODE, np.int32)
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            nodes = np.arange(
                n_inserted, min(2 * n_inserted, n_inserted + _BATCH_SIZE, len(vectors))
            )
            graph._insert(nodes, width)
            n_inserted += len(nodes)
        return graph

    def links(self, layer: int) -> np.ndarray:
        offset = sum(self.layer_sizes[:layer])
        return self.neighbours.reshape(sum(self.layer_sizes), -1)[
            offset : offset + self.layer_sizes[layer]
        ]

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Return ``width`` approximate nearest neighbours for each unit query vector, unordered and padded with -1."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(range(len(self.layer_sizes))):
            nodes, _ = self._explore(
                layer, queries, nodes, min(_UPPER_WIDTH, width) if layer else width
            )
        return nodes

    def _explore(
        self, layer: int, queries: np.ndarray, entry_points: np.ndarray, width: int
    ) -> tuple[np.ndarray, ...]:
        """Search one layer best-first, until each query has expanded all of its top ``width`` visited nodes."""
        links = self.links(layer)
        active = np.arange(len(queries))
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, width - entry_points.shape[1])),
            constant_values=_NO_NODE,
        )
        scores = self._similarities(queries, nodes)
        unexpanded = scores.copy()
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[active[:, None], nodes] = visited[:, _NO_NODE] = True
        while True:
            best = unexpanded[active].argmax(axis=1)
            unfinished = unexpanded[active, best] > -np.inf
            active = active[unfinished]
            best = best[unfinished]
            if not len(active):
                return nodes, scores
            unexpanded[active, best] = -np.inf
            candidates = links[nodes[active, best]]
            candidates = np.where(
                visited[active[:, None], candidates], _NO_NODE, candidates
            )
            visited[active[:, None], candidates] = True
            candidate_scores = self._similarities(queries[active], candidates)
            top_indices = np.argpartition(
                np.hstack([scores[active], candidate_scores]), -width, axis=1
            )[:, -width:]
            top_indices = top_indices + np.arange(len(active))[:, None] * (
                width + candidate_scores.shape[1]
            )
            for beam, new_values in (
                (nodes, candidates),
                (scores, candidate_scores),
                (unexpanded, candidate_scores),
            ):
                beam[active] = np.hstack([beam[active], new_values]).take(top_indices)

    def _insert(self, new_nodes: np.ndarray, width: int) -> None:
        nearest = np.zeros((len(new_nodes), 1), np.int32)
        for layer in reversed(range(len(self.layer_sizes))):
            links = self.links(layer)
            nodes = new_nodes[new_nodes < self.layer_sizes[layer]]
            nearest, scores = self._explore(
                layer,
                self.vectors[new_nodes],
                nearest,
                width if len(nodes) else _UPPER_WIDTH,
            )
            if not len(nodes):
                continue
            # Nodes in the same batch are not yet reachable in the graph, so add each node's predecessors as candidates.
            is_earlier = np.tri(len(nodes), k=-1, dtype=bool)
            batch_scores = np.where(
                is_earlier, self.vectors[nodes] @ self.vectors[nodes].T, -np.inf
            )
            top_indices = np.argpartition(
                np.hstack([scores[: len(nodes)], batch_scores]), -width, axis=1
            )[:, -width:]
            candidates = np.hstack(
                [nearest[: len(nodes)], np.where(is_earlier, nodes, _NO_NODE)]
            )
            selected = self._diverse(
                nodes,
                np.take_along_axis(candidates, top_indices, axis=1),
                links.shape[1] // 2,
            )
            links[nodes, : selected.shape[1]] = selected
            self._link_back(
                links,
                selected[selected != _NO_NODE],
                np.repeat(nodes, (selected != _NO_NODE).sum(axis=1)),
            )

    def _link_back(
        self, links: np.ndarray, targets: np.ndarray, sources: np.ndarray
    ) -> None:
        """Add reverse edges from targets to sources, reselecting the neighbours of any target over the maximum degree."""
        order = np.argsort(targets, kind="stable")
        nodes, row_indices, counts = np.unique(
            targets[order], return_inverse=True, return_counts=True
        )
        degree = links.shape[1]
        used_slots = (links[nodes] != _NO_NODE).sum(axis=1)
        candidates = np.pad(
            links[nodes], ((0, 0), (0, counts.max())), constant_values=_NO_NODE
        )
        candidates[row_indices, ranges(used_slots, counts)] = sources[order]
        links[nodes] = candidates[:, :degree]
        overflow_rows = np.flatnonzero(used_slots + counts > degree)
        overflow_rows = overflow_rows[
            np.argsort((used_slots + counts)[overflow_rows], kind="stable")
        ]
        for batch in (
            overflow_rows[i : i + _BATCH_SIZE]
            for i in range(0, len(overflow_rows), _BATCH_SIZE)
        ):
            links[nodes[batch]] = self._diverse(
                nodes[batch],
                candidates[batch, : (used_slots + counts)[batch[-1]]],
                degree,
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours nearest first, ranking last any candidate closer to a selected neighbour than to the node."""
        scores = self._similarities(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1, kind="stable")
        candidates = np.take_along_axis(candidates, order, axis=1)
        scores = np.take_along_axis(scores, order, axis=1)
        vectors = self.vectors.take(candidates, axis=0)
        occludes = vectors @ vectors.transpose(0, 2, 1).copy() > scores[:, None, :]
        is_pruned = candidates == _NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                occludes[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :count], axis=1
        )

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NODE, -np.inf, dot_products)
