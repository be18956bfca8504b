"""Split Arrow string arrays into words, represented as byte spans."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripgrid.kernels.ragged import utf8_bytes
from tripgrid.llm.kernels import hashing


def with_trailing_space(
    texts: pa.Array | pa.ChunkedArray,
) -> pa.Array | pa.ChunkedArray:
    """Append a space to each text so that no word spans two texts."""
    return pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")


class Words(NamedTuple):
    """The words of a batch of texts, as byte spans of ``data``. Each text ends with a space."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split texts on ASCII whitespace."""
        data, offsets = utf8_bytes(with_trailing_space(texts))
        return cls._runs(
            data, offsets, (data != ord(" ")) & ~is_between(data, "\t", "\r")
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Extract lowercased runs of Unicode letters, marks and digits."""
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]+", " ")
        data, offsets = utf8_bytes(with_trailing_space(pc.utf8_lower(cleaned)))
        is_word = (
            is_between(data, "a", "z") | is_between(data, "0", "9") | (data > 0x7F)
        )
        return cls._runs(data, offsets, is_word)

    @classmethod
    def _runs(
        cls, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray
    ) -> "Words":
        starts, ends = (
            np.flatnonzero(np.diff(is_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets))
        )

    def hashes(self) -> np.ndarray:
        return hashing.hash_spans(self.data, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def is_between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range from ``low`` to ``high``."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def window_starts(group_ids: np.ndarray, width: int) -> np.ndarray:
    """Return the start indices of the windows of ``width`` items that lie within one group."""
    windows = hashing.windows(group_ids, width)
    return np.flatnonzero(windows[0] == windows[-1])
