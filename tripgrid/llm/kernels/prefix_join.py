"""Shingling, and a per-tile set similarity join using PPJoin+ (Xiao, Wang, Lin and Yu, 2008)."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripgrid.kernels import ragged
from tripgrid.llm.kernels import hashing
from tripgrid.llm.kernels.words import Words, window_starts

_SUFFIX_PARTS = 4
_BIT_WORDS_PER_SLICE = 2**18


def shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text as (text indices, hashes).

    A non-blank text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = Words.between_spaces(pc.ascii_lower(texts))
    pad_lengths = np.where(
        words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0
    )
    padded = np.insert(
        words.hashes(), np.repeat(np.cumsum(words.counts), pad_lengths), 0
    )
    text_indices = np.repeat(np.arange(len(pad_lengths)), words.counts + pad_lengths)
    starts = window_starts(text_indices, shingle_words)
    text_indices = text_indices[starts]
    hashes = hashing.hash_columns(hashing.windows(padded, shingle_words))[starts]

    dedup_keys = hashes + hashing.mix64(text_indices)
    order = np.argsort(dedup_keys)
    keep_mask = np.zeros(len(order), bool)
    keep_mask[order[ragged.run_starts(dedup_keys[order])]] = True
    return text_indices[keep_mask], hashes[keep_mask]


class PrefixJoinTile:
    """A tile of sets to compare, each given by its size and its shared n-grams in ascending order.

    N-grams unique to one set are the rarest and would sort first, so omitting them changes neither
    the overlaps nor the number of n-grams that follow a given one.
    """

    def __init__(self, grams: pa.ChunkedArray, sizes: np.ndarray, threshold: Fraction):
        counts = ragged.list_lengths(grams)
        self._sizes, self._ends = sizes, np.cumsum(counts)
        self._above, self._below = threshold.as_integer_ratio()
        self._owners, positions = ragged.explode_indices(counts)
        self._rests = counts[self._owners] - positions
        vocabulary, self._ranks = np.unique(
            ragged.flatten_lists(grams), return_inverse=True
        )
        self._width = -(-len(vocabulary) // 64) * 64
        self._cells = self._owners * self._width + self._ranks

        bitsets = np.zeros(len(sizes) * self._width // 64, np.uint64)
        np.add.at(
            bitsets,
            self._cells >> 6,
            np.uint64(1) << (self._cells & 63).view(np.uint64),
        )
        self._bits = bitsets.reshape(len(sizes), -1)

    def links(self, is_left: np.ndarray, is_right: np.ndarray) -> np.ndarray:
        """Return the similar (left, right) pairs with left < right, as two rows of set indices."""
        matches = [np.empty((2, 0), np.int64)]
        for candidates in self._first_meetings(is_left, is_right):
            for filter_fn in (
                self._length_filter,
                self._positional_filter,
                self._suffix_filter,
            ):
                candidates = candidates[:, filter_fn(candidates)]
            batch_size = max(_BIT_WORDS_PER_SLICE // self._bits.shape[1], 1)
            for start in range(0, candidates.shape[1], batch_size):
                pairs = self._owners[candidates[:, start : start + batch_size]]
                popcounts = np.bitwise_count(
                    self._bits[pairs[0]] & self._bits[pairs[1]]
                )
                matches.append(
                    pairs[
                        :, self._is_enough(popcounts.sum(axis=1, dtype=np.int64), pairs)
                    ]
                )
        return np.hstack(matches)

    def _first_meetings(
        self, is_left: np.ndarray, is_right: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Join the prefixes. Yield each pair once, as the positions of its rarest common n-gram."""
        set_indices = self._owners
        n_sets = len(self._sizes)
        in_prefix = self._rests * self._below >= self._sizes[set_indices] * self._above
        probes, index = (
            np.flatnonzero(in_prefix & side[set_indices])
            for side in (is_left, is_right)
        )
        index = index[np.argsort(self._ranks[index])]
        is_unseen = np.triu(np.ones((n_sets, n_sets), bool), 1).ravel()
        for probe, entry in ragged.join_sorted_keys(
            self._ranks[probes], self._ranks[index]
        ):
            left, right = probes[probe], index[entry]
            pair_ids = set_indices[left] * n_sets + set_indices[right]
            unseen = np.flatnonzero(is_unseen[pair_ids])
            new_pair_ids, first_indices = np.unique(pair_ids[unseen], return_index=True)
            is_unseen[new_pair_ids] = False
            yield np.stack((left[unseen[first_indices]], right[unseen[first_indices]]))

    def _length_filter(self, candidates: np.ndarray) -> np.ndarray:
        sizes = self._sizes[self._owners[candidates]]
        return sizes.min(axis=0) * self._below >= sizes.max(axis=0) * self._above

    def _positional_filter(self, candidates: np.ndarray) -> np.ndarray:
        return self._is_enough(
            self._rests[candidates].min(axis=0), self._owners[candidates]
        )

    def _suffix_filter(self, candidates: np.ndarray) -> np.ndarray:
        """Split both suffixes at the same pivots and bound each overlap by the shorter part."""
        (left, _), pairs = candidates, self._owners[candidates]
        left_splits = (
            left
            + self._rests[left] * np.arange(_SUFFIX_PARTS + 1)[:, None] // _SUFFIX_PARTS
        )
        pivots = pairs[1] * self._width + self._ranks[left_splits[:-1]]
        right_splits = np.vstack(
            (np.searchsorted(self._cells, pivots), self._ends[pairs[1]])
        )
        max_overlaps = np.minimum(
            np.diff(left_splits, axis=0), np.diff(right_splits, axis=0)
        ).sum(axis=0)
        return self._is_enough(max_overlaps, pairs)

    def _is_enough(self, overlaps: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        union_sizes = self._sizes[pairs].sum(axis=0) - overlaps
        return overlaps * self._below >= union_sizes * self._above
