"""Initial k-means centroids, computed from a bounded-size summary. Points are complex numbers."""

import numpy as np

_LLOYD_ITERATIONS = 30


def init_centroids(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return up to ``k`` centroids for distinct, weighted points.

    Seeds with k-means++ (Arthur and Vassilvitskii), then refines with Lloyd's algorithm.
    """
    if len(points) <= k:
        return points
    rng = np.random.default_rng(0)
    centroids = np.empty(k, complex)
    scores = weights.astype(float)
    for i in range(k):
        centroids[i] = points[rng.choice(len(points), p=scores / scores.sum())]
        weighted_sq_dist = weights * np.abs(points - centroids[i]) ** 2
        scores = np.minimum(scores, weighted_sq_dist) if i else weighted_sq_dist
    for _ in range(_LLOYD_ITERATIONS):
        offsets = points[:, None] - centroids
        nearest = (offsets.real**2 + offsets.imag**2).argmin(axis=1)
        residual_sums = np.zeros(k, complex)
        np.add.at(residual_sums, nearest, weights * (points - centroids[nearest]))
        centroids += residual_sums / np.maximum(np.bincount(nearest, weights, k), 1)
    return centroids
