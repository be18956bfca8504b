"""Multi-index hashing of learned binary codes (Norouzi, Punjani and Fleet, 2012)."""

from typing import NamedTuple

import numpy as np

SUBSTRING_BITS = 16
_N_BUCKETS = 2**SUBSTRING_BITS
_FIT_ITERATIONS = 12
_CALIBRATION_QUERIES = 200


class Codebook(NamedTuple):
    """A rotation for encoding vectors as sign bits, and a margin for the Hamming search radius.

    The fraction of bits in which two codes differ is about the angle between their vectors divided
    by pi. ``slack`` is the number of standard deviations allowed above that expected distance.
    """

    rotation: np.ndarray
    slack: float

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, n_bits: int, k: int, recall: float
    ) -> "Codebook":
        """Learn the rotation by iterative quantisation (Gong and Lazebnik, 2011).

        The slack is then calibrated so that the ``k`` nearest neighbours within the sample, found
        by brute force, fall inside the search radius with probability ``recall``.
        """
        cross_covariance = np.random.default_rng(0).standard_normal(
            (unit_vectors.shape[1], n_bits)
        )
        for _ in range(_FIT_ITERATIONS):
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vt
            # The regularisation term preserves directions that the sample does not span.
            cross_covariance = (
                unit_vectors.T @ np.sign(unit_vectors @ rotation) + 1e-6 * rotation
            )
        if len(unit_vectors) <= 10 * k:
            return cls(rotation, np.inf)

        queries = unit_vectors[:_CALIBRATION_QUERIES]
        codes = cls(rotation, 0).encode(unit_vectors)
        cosines = queries @ unit_vectors.T
        np.fill_diagonal(cosines, -np.inf)
        nearest = np.argpartition(-cosines, k, axis=1)[:, :k]
        distances = np.bitwise_count(codes[nearest] ^ codes[: len(queries), None]).sum(
            axis=2
        )
        kth_cosines = np.take_along_axis(cosines, nearest, axis=1).min(
            axis=1, keepdims=True
        )
        mean, std = _hamming_distance_stats(kth_cosines, n_bits)
        return cls(rotation, max(np.quantile((distances - mean) / std, recall), 0.5))

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 16-bit substrings."""
        return np.packbits(vectors @ self.rotation > 0, axis=1).view(np.uint16)

    def radius(self, cosine: float) -> float:
        """Return the Hamming search radius for vectors with at least this cosine similarity."""
        mean, std = _hamming_distance_stats(cosine, self.rotation.shape[1])
        return mean + self.slack * std


class MultiIndex:
    """An index over one block of vectors, with a hash table for each substring of their codes.

    If two codes of ``m`` substrings differ in at most ``r = m * q + a`` bits, then by the
    pigeonhole principle one of their first ``a + 1`` substrings differs in at most ``q``, or one of
    the others in at most ``q - 1``. Increasing the radius by one therefore requires probing one
    more Hamming shell (the buckets at a fixed distance) in one table.
    """

    def __init__(self, vectors: np.ndarray, codebook: Codebook):
        self._vectors, self._codebook = vectors, codebook
        norms = np.linalg.norm(vectors, axis=1)
        self._least_norm = norms.min()
        self._most_norm = norms.max()
        self._substrings = np.ascontiguousarray(codebook.encode(vectors).T)
        self._members = np.argsort(self._substrings, axis=1, kind="stable").astype(
            np.int32
        )
        self._sizes = np.array(
            [np.bincount(s, minlength=_N_BUCKETS) for s in self._substrings]
        )
        self._is_used, self._ends = self._sizes > 0, np.cumsum(self._sizes, axis=1)
        n_flips = np.bitwise_count(np.arange(_N_BUCKETS))
        self._shells = [np.flatnonzero(n_flips == n) for n in range(SUBSTRING_BITS + 1)]

    def search(
        self, query: np.ndarray, k: int, barred: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the approximate top ``k`` rows by inner product, and their scores.

        Rows in ``barred`` are excluded, and ties go to the lower row index. The radius grows until
        it covers the angle at which a row could still outscore the k-th best.
        """
        code = self._codebook.encode(query[None])[0]
        n_bits = self._codebook.rotation.shape[1]
        is_candidate = np.zeros(len(self._vectors), bool)
        is_pending = np.ones(len(self._vectors), bool)
        is_pending[barred] = False
        rows, scores = np.empty(0, np.int64), np.empty(0)
        searched_radius, target_radius = -1, n_bits
        while searched_radius < target_radius:
            radius = min(target_radius, searched_radius + len(code))
            for probe_radius in range(searched_radius + 1, radius + 1):
                is_candidate[self.probe(code, probe_radius)] = True
            candidates = np.flatnonzero(is_candidate & is_pending)
            distances = np.bitwise_count(
                self._substrings.take(candidates, axis=1) ^ code[:, None]
            )
            within_radius = candidates[distances.sum(axis=0, dtype=np.uint16) <= radius]
            is_pending[within_radius] = False

            # Sum row by row so that equal vectors get bit-identical scores.
            rows = np.append(rows, within_radius)
            scores = np.append(
                scores, (self._vectors[within_radius] * query).sum(axis=1)
            )
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            searched_radius = radius
            if len(rows) == k:
                norm = self._most_norm if scores[-1] > 0 else self._least_norm
                cosine = scores[-1] / norm / np.linalg.norm(query)
                target_radius = int(
                    np.ceil(np.fmin(self._codebook.radius(cosine), n_bits))
                )
        return rows, scores

    def probe(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the candidate rows for one probe step.

        Together with the candidates for all smaller radii, they cover every code within ``radius``.
        """
        n_flips, table = divmod(radius, len(code))
        buckets = self._shells[n_flips] ^ int(code[table])
        buckets = buckets[self._is_used[table].take(buckets)]
        sizes = self._sizes[table].take(buckets)
        offsets = np.repeat(self._ends[table].take(buckets) - np.cumsum(sizes), sizes)
        return self._members[table].take(offsets + np.arange(len(offsets)))


def _hamming_distance_stats(
    cosine: np.ndarray | float, n_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation (at least one bit) of the distance between codes."""
    flip_probability = np.arccos(np.clip(cosine, -1, 1)) / np.pi
    return n_bits * flip_probability, np.sqrt(
        1 + n_bits * flip_probability * (1 - flip_probability)
    )
