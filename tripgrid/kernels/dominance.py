"""2D dominance sums: totals over the points below and to the left of each point."""

import numpy as np


def dominance_sums(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each point, sum each column of ``weights`` over the points with smaller x and smaller y.

    Coordinates must be ranks. At the highest differing bit, a smaller y has 0 and the point has 1,
    so one prefix sum per bit covers all such points in O(n log n).
    """
    sums = np.zeros_like(weights)
    positions = np.arange(len(y))
    order = np.lexsort((-y, x))
    for bit in reversed(range(int(y.max(initial=0)).bit_length())):
        # Points with the same higher bits are contiguous in ``order`` and sorted by x.
        higher_bits, is_set = np.divmod(y[order] >> bit, 2)
        group_start = np.maximum.accumulate(
            np.where(np.diff(higher_bits, prepend=-1), positions, 0)
        )
        zero_bit_weights = weights[order] * (1 - is_set)[:, None]
        prefix_sums = np.cumsum(zero_bit_weights, axis=0) - zero_bit_weights
        sums[order] += (prefix_sums - prefix_sums[group_start]) * is_set[:, None]
        order = np.concatenate((order[is_set == 0], order[is_set == 1]))
    return sums
