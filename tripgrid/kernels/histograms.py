"""A batch of sparse histograms of integers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripgrid.kernels import packing, ragged


class Histograms(NamedTuple):
    """The number of bins per histogram, and each bin's value and count, in ascending value order."""

    sizes: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def count(
        cls,
        n: int,
        histogram_idx: np.ndarray,
        bin_values: np.ndarray,
        bin_idx: np.ndarray,
    ) -> "Histograms":
        """Build ``n`` histograms from (histogram, bin) index pairs, given sorted ``bin_values``."""
        keys = ragged.sort_non_negative_ints(histogram_idx * len(bin_values) + bin_idx)
        starts = ragged.run_starts(keys)
        histogram_idx, bin_idx = np.divmod(keys[starts], max(len(bin_values), 1))
        counts = ragged.run_lengths(starts, len(keys))
        return cls(np.bincount(histogram_idx, minlength=n), bin_values[bin_idx], counts)

    @classmethod
    def from_arrow(cls, values: pa.Array, counts: pa.Array) -> "Histograms":
        return cls(*packing.unpack_integers(values), packing.unpack_integers(counts)[1])

    def to_arrow(self) -> list[pa.Array]:
        """Return the values and the counts as packed binary arrays."""
        return [
            packing.pack_integers(self.sizes, field)
            for field in (self.values, self.counts)
        ]

    def add_up(self, n: int, target_idx: np.ndarray) -> "Histograms":
        """Sum into ``n`` histograms grouped by ``target_idx``, dropping bins with a zero count."""
        bin_target = np.repeat(target_idx, self.sizes)
        # Complex keys sort by target, then value, and a stable sort only merges the sorted runs.
        order = np.argsort(bin_target + 1j * self.values, kind="stable")
        starts = ragged.run_starts(bin_target[order], self.values[order])
        counts = np.add.reduceat(self.counts[order], starts)
        nonzero_idx = order[starts[counts != 0]]
        counts = counts[counts != 0]
        return Histograms(
            np.bincount(bin_target[nonzero_idx], minlength=n),
            self.values[nonzero_idx],
            counts,
        )

    def totals(self) -> np.ndarray:
        return np.diff(
            ragged.sizes_to_offsets(self.counts)[ragged.sizes_to_offsets(self.sizes)]
        )

    def percentile(self, quantile: float) -> np.ndarray:
        """Return each histogram's linearly interpolated ``quantile`` (0 to 1), or NaN if empty."""
        totals = self.totals()
        cum_counts = np.cumsum(self.counts)
        rank = quantile * (totals - 1)
        offsets = ragged.sizes_to_offsets(totals)[:-1]
        values = np.append(self.values, 0)
        low, high = (
            values[
                np.searchsorted(
                    cum_counts, offsets + round_fn(rank).astype(np.int64), side="right"
                )
            ]
            for round_fn in (np.floor, np.ceil)
        )
        return np.where(totals > 0, low + (high - low) * (rank % 1), np.nan)
