"""Cached tokenisation: split texts into pre-tokens and encode each distinct pre-token once."""

import numpy as np
import pyarrow as pa

from tripgrid.kernels import ragged
from tripgrid.llm.kernels.hashing import SortedHashIndex, hash_spans
from tripgrid.llm.kernels.vocabularies import (
    JsonVocabulary,
    Parts,
    SentencePieceVocabulary,
)

# The JSON contents of a ``tokenizers`` file, or a serialised SentencePiece model.
TokenizerDefinition = str | bytes


class CachingEncoder:
    """Encoder that checks a static lookup table, then a cache, and encodes only the misses.

    Only token counts are stored unless ``keeps_ids`` is set. The cache is cleared once it exceeds
    ``cache_tokens`` tokens.
    """

    def __init__(
        self,
        definition: TokenizerDefinition,
        keeps_ids: bool = False,
        cache_tokens: int = 2**22,
    ):
        vocabulary_cls = (
            JsonVocabulary if isinstance(definition, str) else SentencePieceVocabulary
        )
        self.vocabulary = vocabulary_cls(definition)
        self._keeps_ids = keeps_ids
        self._cache_tokens = cache_tokens
        self._table = SortedHashIndex(np.empty(0, np.uint64))
        # Consecutive offsets delimit each entry's tokens. Table entries precede cache entries.
        self._offsets = np.zeros(1, np.int32)
        self._ids = np.empty(0, np.uint32)
        self._clear_cache()

    def set_table(self, pretokens: pa.Array) -> None:
        """Eagerly encode ``pretokens`` and store them as the static lookup table."""
        data, offsets = ragged.utf8_bytes(pretokens)
        hashes, first_indices = np.unique(
            hash_spans(data, offsets[:-1], offsets[1:]), return_index=True
        )
        self._offsets, self._ids = self._offsets[:1], self._ids[:0]
        self._add_entries(pretokens.take(first_indices))
        self._table = SortedHashIndex(hashes)
        self._clear_cache()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        parts = self.vocabulary.split(texts)
        entries = self._look_up(parts)
        token_counts = self._offsets[entries + 1] - self._offsets[entries]
        return np.diff(ragged.sizes_to_offsets(token_counts)[parts.text_offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        parts = self.vocabulary.split(texts)
        entries = self._look_up(parts)
        encoded = pa.ListArray.from_arrays(self._offsets, self._ids).take(entries)
        return (
            ragged.flatten_lists(encoded),
            ragged.to_numpy(encoded.offsets)[parts.text_offsets],
        )

    def _look_up(self, parts: Parts) -> np.ndarray:
        if self._offsets[-1] - self._offsets[len(self._table)] > self._cache_tokens:
            self._clear_cache()
        hashes = parts.hashes()
        entries = self._table.find(hashes)
        table_misses = np.flatnonzero(entries < 0)
        cache_keys, inverse = np.unique(hashes[table_misses], return_inverse=True)
        pretoken_indices = np.empty(len(cache_keys), np.int64)
        pretoken_indices[inverse] = table_misses

        positions = np.searchsorted(self._cached[:-1], cache_keys)
        cache_entries = self._cached_entries[positions]
        cache_misses = np.flatnonzero(self._cached[positions] != cache_keys)
        cache_entries[cache_misses] = (
            len(self._offsets) - 1 + np.arange(len(cache_misses))
        )
        self._add_entries(parts.texts().take(pretoken_indices[cache_misses]))
        self._cached = np.insert(
            self._cached, positions[cache_misses], cache_keys[cache_misses]
        )
        self._cached_entries = np.insert(
            self._cached_entries, positions[cache_misses], cache_entries[cache_misses]
        )
        entries[table_misses] = cache_entries[inverse]
        return entries

    def _add_entries(self, pretokens: pa.Array) -> None:
        encoded = self.vocabulary.encode(pretokens)
        end_offsets = self._offsets[-1] + np.cumsum(
            ragged.list_lengths(encoded), dtype=np.int32
        )
        self._offsets = np.append(self._offsets, end_offsets)
        if self._keeps_ids:
            self._ids = np.append(self._ids, ragged.flatten_lists(encoded))

    def _clear_cache(self) -> None:
        """Reset the cache, a sorted array of hashes terminated by a sentinel."""
        self._cached, self._cached_entries = np.full(
            1, 2**64 - 1, np.uint64
        ), np.zeros(1, np.int32)
        self._offsets = self._offsets[: len(self._table) + 1]
        self._ids = self._ids[: self._offsets[-1]]
