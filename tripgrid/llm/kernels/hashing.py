"""64-bit hashing of byte spans and sliding windows of symbols, and a sorted index for lookups."""

from functools import cached_property

import numpy as np

from tripgrid.kernels import ragged

# The increment and the two multipliers of SplitMix64.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.view(np.uint64) + _GOLDEN
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span in 8-byte chunks."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])

    long_spans = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_spans] - 1) >> 3
    parent_indices, chunk_indices = ragged.explode_indices(n_extra_chunks)
    spans = long_spans[parent_indices]
    offsets = 8 * (chunk_indices + 1)
    extra_chunks = (
        chunks[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[spans] - offsets, 8)]
    )
    chunk_hashes = mix64(mix64(extra_chunks) + offsets.view(np.uint64))
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, ragged.sizes_to_offsets(n_extra_chunks)[:-1]
    )
    return mix64(hashes + sizes.view(np.uint64))


def windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a view with one column per sliding window of ``width`` symbols."""
    if len(symbols) < width:
        return np.empty((width, 0), symbols.dtype)
    return np.lib.stride_tricks.sliding_window_view(symbols, width).T


def hash_columns(symbols: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each column. Leading zeros do not affect the hash."""
    hashes = np.zeros(symbols.shape[1], np.uint64)
    for row in symbols:
        hashes += row
        hashes *= _GOLDEN
    return hashes


class SortedHashIndex:
    """Distinct hashes in ascending order, with an offset table keyed by their leading bits."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = len(hashes).bit_length() + 1
        self._shift = np.uint64(64 - prefix_bits)
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))

    @cached_property
    def _firsts(self) -> np.ndarray:
        """The offset table, built lazily on first lookup because it is larger than the hashes."""
        offsets = np.zeros(2 ** (64 - int(self._shift)) + 1, np.int32)
        np.add.at(offsets[1:], self._slots(self.hashes), np.int32(1))
        return np.cumsum(offsets, dtype=np.int32, out=offsets)

    def __len__(self) -> int:
        return len(self._hashes) - 1

    @property
    def hashes(self) -> np.ndarray:
        return self._hashes[:-1]

    def find(self, probes: np.ndarray) -> np.ndarray:
        """Return the position of each probe, or -1 if it is absent."""
        positions = self._firsts.take(self._slots(probes)).astype(np.int64)
        pending = np.flatnonzero(self._hashes.take(positions) < probes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes.take(positions[pending]) < probes[pending]]
        positions[
            (self._hashes.take(positions) != probes) | (positions == len(self))
        ] = -1
        return positions

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)
