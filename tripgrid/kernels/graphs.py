"""Graph algorithms for a single task's partition of a graph, with nodes numbered from 0."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tripgrid.kernels import ragged

_LABELS_PER_BATCH = 2**23


class DistanceLabels(NamedTuple):
    """Parallel arrays of (search, node, distance) labels. Searches are numbered from 0."""

    search: np.ndarray
    node: np.ndarray
    distance: np.ndarray


def least_connected(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component."""
    label = np.arange(n_nodes)
    while len(src):
        np.minimum.at(label, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(label, compressed := label[label]):
            label = compressed
        unmerged = label[src] != label[dst]
        src = label[src[unmerged]]
        dst = label[dst[unmerged]]
    return label


class Graph:
    """An undirected graph built from two rows of edge endpoints. Node IDs must be contiguous."""

    def __init__(self, endpoints: np.ndarray, lengths: np.ndarray):
        self.ends, self.lengths = endpoints, lengths
        side, self._exit_edges = np.divmod(
            np.argsort(endpoints.ravel(), stable=True), len(lengths) or 1
        )
        self._exit_nodes = endpoints[1 - side, self._exit_edges]
        self._first_exit = ragged.sizes_to_offsets(np.bincount(endpoints.ravel()))
        self.n_nodes = len(self._first_exit) - 1

    def leaving(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (index into ``nodes``, edge, neighbour) for every edge incident to ``nodes``."""
        src_idx, position = ragged.explode_indices(
            self._first_exit[nodes + 1] - self._first_exit[nodes]
        )
        adjacency_idx = self._first_exit[nodes[src_idx]] + position
        return src_idx, self._exit_edges[adjacency_idx], self._exit_nodes[adjacency_idx]

    def explore(
        self,
        seeds: DistanceLabels,
        max_distance: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[DistanceLabels]:
        """Yield shortest-path distances for many searches. ``seeds`` must be sorted by search.

        A search visits a node only within ``max_distance(search, node)``. Searches run in batches
        that fit one distance table, and each step expands all nodes whose distance just improved.
        """
        batch_size = min(
            max(_LABELS_PER_BATCH // self.n_nodes, 1), seeds.search.max() + 1
        )
        best = np.full(batch_size * self.n_nodes, np.inf)
        batch_splits = ragged.run_starts(seeds.search // batch_size)[1:]
        for search, node, distance in zip(
            *(np.split(field, batch_splits) for field in seeds)
        ):
            batch_start = search[0] // batch_size * batch_size
            frontiers = [node[:0]]
            while len(node):
                slot = (search - batch_start) * self.n_nodes + node
                improved = np.flatnonzero(distance < best[slot])
                improved = improved[
                    distance[improved] <= max_distance(search[improved], node[improved])
                ]
                np.minimum.at(best, slot[improved], distance[improved])
                frontiers.append(_distinct(slot[improved]))
                src_idx, edge, node = self.leaving(frontiers[-1] % self.n_nodes)
                search = batch_start + frontiers[-1][src_idx] // self.n_nodes
                distance = best[frontiers[-1][src_idx]] + self.lengths[edge]
            slot = _distinct(np.concatenate(frontiers))
            yield DistanceLabels(
                batch_start + slot // self.n_nodes, slot % self.n_nodes, best[slot]
            )
            best[slot] = np.inf


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = ragged.sort_non_negative_ints(values)
    return sorted_values[ragged.run_starts(sorted_values)]
