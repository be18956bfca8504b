"""Encode texts as symbol sequences (characters or word hashes) for n-gram models."""

import sys
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripgrid.kernels import ragged
from tripgrid.llm.kernels import hashing
from tripgrid.llm.kernels.words import Words, with_trailing_space

# Start-of-text marker. Symbol 0 is reserved for the unused positions of lower-order n-grams.
START_SYMBOL = 1
_SPACE = ord(" ")


class Sequences(NamedTuple):
    """The flattened symbols of a batch of texts, and the symbol count of each text."""

    symbols: np.ndarray
    counts: np.ndarray

    def ngrams(
        self, order: int, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of at most ``batch_size`` n-grams, with each text's column bounds.

        Each column is one n-gram: a symbol in the last row and its context in the rows above.
        Columns that end in ``START_SYMBOL`` are padding between texts and belong to no text.
        """
        text_starts = ragged.sizes_to_offsets(self.counts)[:-1]
        padded = np.insert(
            self.symbols, np.repeat(text_starts, order - 1), START_SYMBOL
        )
        text_starts = text_starts + (order - 1) * np.arange(len(text_starts))
        bounds = np.column_stack((text_starts, text_starts + self.counts))
        for start in range(0, len(padded) - order + 1, batch_size):
            batch = padded[start : start + batch_size + order - 1].astype(np.uint64)
            columns = hashing.windows(batch, order)
            yield columns, np.clip(bounds - start, 0, columns.shape[1])


def word_symbols(texts: pa.Array) -> Sequences:
    """Encode each text as the hashes of its lowercased words, ignoring punctuation."""
    words = Words.alphanumeric(texts)
    return Sequences(words.hashes(), words.counts)


class LetterEncoder:
    """Encodes each text as lowercased Unicode letters and marks, with one space after each word."""

    def __init__(self):
        self._folded = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
        for code_point in range(sys.maxunicode + 1):
            if unicodedata.category(chr(code_point))[0] in "LM":
                self._folded[code_point] = ord(chr(code_point).lower()[0])

    def __call__(self, texts: pa.Array) -> Sequences:
        texts = with_trailing_space(texts)
        data, _ = ragged.utf8_bytes(texts)
        code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
        symbols = self._folded.take(code_points)
        keep_mask = symbols != _SPACE
        keep_mask[1:] |= symbols[:-1] != _SPACE
        text_starts = ragged.sizes_to_offsets(ragged.to_numpy(pc.utf8_length(texts)))[
            :-1
        ]
        return Sequences(
            symbols[keep_mask], np.add.reduceat(keep_mask, text_starts, dtype=np.int64)
        )
