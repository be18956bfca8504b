"""Spherical k-means cells, and pairwise cosine similarity for one tile within a cell."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripgrid.kernels import ragged

# Minimum and maximum number of sampled vectors per centroid.
_LEAST_PER_CENTRE, _MOST_PER_CENTRE = 16, 64
_FIT_ITERATIONS = 8
_CALIBRATION_PAIRS = 2000
_PRODUCTS_PER_SLICE = 2**19


class Cells(NamedTuple):
    """Unit-length centroids. Each vector is assigned to its ``n_homes`` nearest cells."""

    centres: np.ndarray
    n_homes: int

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, n_cells: int, threshold: float, recall: float
    ) -> "Cells":
        """Cluster a sample (Dhillon and Modha, 2001) and calibrate the number of cells per vector.

        ``n_homes`` is the smallest value at which pairs with a cosine of exactly ``threshold``
        share a cell with probability ``recall``. The pairs are generated by rotating sampled
        vectors in random directions. These vectors are held out of the clustering, because
        training vectors lie closer to their centroids than unseen vectors do.
        """
        if n_cells < 2 or unit_vectors.shape[1] < 2:
            return cls(np.zeros((1, unit_vectors.shape[1])), 1)
        unit_vectors, held_out = np.split(
            unit_vectors, [-min(len(unit_vectors) // 5, _CALIBRATION_PAIRS)]
        )
        centroids = unit_vectors[:n_cells].copy()
        for _ in range(_FIT_ITERATIONS):
            sums = np.zeros_like(centroids)
            np.add.at(sums, cls(centroids, 1).homes(unit_vectors)[:, 0], unit_vectors)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            np.divide(sums, norms, out=centroids, where=norms > 0)
        centroids = _deduplicate_centroids(centroids, threshold)

        anchors = held_out[np.arange(_CALIBRATION_PAIRS) % len(held_out)]
        orthogonal = np.random.default_rng(0).standard_normal(anchors.shape)
        orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        rotated = threshold * anchors + np.sqrt(1 - threshold**2) * orthogonal
        ranks = [
            (-(side @ centroids.T)).argsort().argsort() for side in (anchors, rotated)
        ]
        min_assignments = np.maximum(*ranks).min(axis=1) + 1
        return cls(
            centroids, int(np.quantile(min_assignments, recall, method="higher"))
        )

    def homes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell ids assigned to each vector, nearest first."""
        cell_ids = np.empty((len(unit_vectors), self.n_homes), np.int32)
        batch_size = max(_PRODUCTS_PER_SLICE // len(self.centres), 1)
        for start in range(0, len(unit_vectors), batch_size):
            cosines = unit_vectors[start : start + batch_size] @ self.centres.T
            for nearest in cell_ids[start : start + batch_size].T:
                nearest[:] = cosines.argmax(axis=1)
                cosines[np.arange(len(cosines)), nearest] = -np.inf
        return cell_ids


class Division(NamedTuple):
    """A hierarchical clustering plan: ``n_levels`` levels with a fan-out of at most ``n_cells``."""

    n_levels: int
    n_cells: int
    sample_size: int

    @classmethod
    def plan(
        cls, n_vectors: int, n_cells: int | None, sample_size: int, block_size: int
    ) -> "Division":
        """Plan one level of ``n_cells`` if given, else the fewest levels for block-sized cells.

        In the latter case the fan-out is about the number of vectors per leaf cell, which balances
        the cost of cell assignment against the cost of comparisons within cells.
        """
        n_levels = 1
        max_cells = max(sample_size // _LEAST_PER_CENTRE, 2)
        if not n_cells:
            while n_vectors > block_size * max_cells**n_levels:
                n_levels += 1
            n_cells = max(2 * int(n_vectors ** (1 / (n_levels + 1))), 1)
        return cls(
            n_levels,
            min(n_cells, max_cells),
            min(sample_size, _MOST_PER_CENTRE * n_cells),
        )

    def fit(self, unit_vectors: np.ndarray, threshold: float, recall: float) -> Cells:
        """Fit one level's cells on a sample, so that all levels combined achieve ``recall``."""
        n_cells = min(self.n_cells, len(unit_vectors) // _LEAST_PER_CENTRE)
        return Cells.fit(
            unit_vectors, n_cells, threshold, recall ** (1 / self.n_levels)
        )


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near duplicates of earlier centroids, which would only fragment a dense cluster."""
    keep_mask = np.ones(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= centroids[i + 1 :] @ centroid < threshold
    return centroids[keep_mask]


def close_pairs(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (left row, right row, cosine) with left < right and cosine >= threshold."""
    right_vectors = unit_vectors[right].T
    batch_size = max(_PRODUCTS_PER_SLICE // max(len(right), 1), 1)
    for start in range(0, len(left), batch_size):
        left_batch = left[start : start + batch_size]
        cosines = unit_vectors[left_batch] @ right_vectors
        i, j = np.divmod(np.flatnonzero(cosines >= threshold), max(len(right), 1))
        is_ordered = left_batch[i] < right[j]
        i, j = i[is_ordered], j[is_ordered]
        yield left_batch[i], right[j], cosines[i, j]


def to_bitsets(cell_lists: pa.ChunkedArray) -> np.ndarray:
    """Encode each row's list of cells as a bitset for fast intersection tests."""
    row_indices, _ = ragged.explode_indices(ragged.list_lengths(cell_lists))
    cell_ids, bit_indices = np.unique(
        ragged.flatten_lists(cell_lists), return_inverse=True
    )
    is_member = np.zeros((len(cell_lists), (len(cell_ids) // 64 + 1) * 64), bool)
    is_member[row_indices, bit_indices] = True
    return np.packbits(is_member, axis=1).view(np.uint64)
