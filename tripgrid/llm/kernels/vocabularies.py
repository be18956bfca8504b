"""Pre-token splitting and encoding for each supported tokenizer format.

A text is split only where the tokenizer would split it regardless of context, so encoding the parts
gives the same tokens as encoding the whole text. Ambiguous boundaries are skipped, so a part may
span several pre-tokens.
"""

import json
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tripgrid.kernels import ragged
from tripgrid.llm.kernels.hashing import hash_spans

# The two preprocessing configurations known to be compatible with the split rules below: byte-level
# BPE with its built-in regex, and lowercase BPE with an end-of-word suffix.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]
_SUPPORTED_PREPROCESSORS = [
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _WORD_NORMALISERS},
        {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS},
    ),
]

# Matches a single word of Latin or Cyrillic letters, which normalisation at most lowercases.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"
_WORDS_PER_TEXT = 100
_TEXTS_PER_CALL = 200

# The marker that SentencePiece substitutes for a space.
_WORD_START = "▁"


def _build_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build byte-pair lookup tables for candidate split points and pairs that end in whitespace."""
    is_split_point, ends_in_space = np.zeros((2, 256, 256), bool)
    is_split_point[:, list(b" \t\n\r")] = True
    is_split_point[
        np.ix_([n for n in range(128) if chr(n).isalnum()], list(b".,;:!?"))
    ] = True
    is_split_point[ord("\n"), ord("!") : ord("~") + 1] = True
    for space in (chr(n).encode() for n in range(0x3001) if chr(n).isspace()):
        ends_in_space[space[-2] if len(space) > 1 else slice(None), space[-1]] = True
    return is_split_point.ravel(), ends_in_space.ravel()


class Parts(NamedTuple):
    """A batch's pre-tokens: their byte offsets in ``data``, and each text's first pre-token index."""

    data: np.ndarray
    bounds: np.ndarray
    text_offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.bounds[:-1], self.bounds[1:])

    def texts(self) -> pa.Array:
        return ragged.to_texts(self.data, self.bounds)


class SentencePieceVocabulary:
    """A SentencePiece model that prepends a space and applies no other normalisation."""

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)
        self._require_known_cuts()

    def split(self, texts: pa.Array) -> Parts:
        """Prepend a space to each non-empty text and split before each run of spaces."""
        data, offsets = ragged.utf8_bytes(texts)
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + ragged.sizes_to_offsets(has_text)
        ends_in_space = (data == ord(" ")) | (data == _WORD_START.encode()[-1])
        is_boundary = np.append(data == ord(" "), True)
        is_boundary[1:] &= ~ends_in_space
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return Parts(data, bounds, np.searchsorted(bounds, offsets))

    def encode(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token.

        The leading space is stripped because the model adds it back. It does not do so for empty
        input, so a lone space is mapped to its id explicitly.
        """
        space_ids = [self._model.piece_to_id(_WORD_START)]
        words = pc.utf8_slice_codeunits(pretokens, 1).to_pylist()
        encoded = self._model.encode(words, num_threads=1)
        return pa.array([ids or space_ids for ids in encoded], pa.list_(pa.uint32()))

    def _require_known_cuts(self) -> None:
        probe = "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0xFFFE)])) + "  "
        if self._model.normalize(probe) != f" {probe}".replace(" ", _WORD_START):
            raise ValueError("the tokenizer normalises text in an unsupported way")
        for piece in map(self._model.id_to_piece, range(len(self._model))):
            if _WORD_START in piece.lstrip(_WORD_START):
                raise ValueError(f"the piece {piece!r} reaches across pre-tokens")


class JsonVocabulary:
    """A ``tokenizers`` definition of byte-level BPE, or lowercase BPE with an end-of-word suffix."""

    def __init__(self, definition: str):
        self._definition = definition
        self._is_cut, self._ends_space = _build_boundary_tables()
        self._require_known_cuts(json.loads(definition))
        self._library: _TokenizersBackend | None = None

    def __getstate__(self) -> dict:
        return vars(self) | {"_library": None}

    def split(self, texts: pa.Array) -> Parts:
        """Split before whitespace, before a word's trailing punctuation, and after a lone newline."""
        data, offsets = ragged.utf8_bytes(texts)
        byte_pairs = np.concatenate((np.zeros(2, np.uint16), data))
        byte_pairs = byte_pairs[:-1] << 8 | byte_pairs[1:]
        candidates = np.flatnonzero(self._is_cut.take(byte_pairs[1:]))
        lookbehind = candidates - (
            (data[candidates - 1] == ord("\n")) & (data[candidates] > ord(" "))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates[~self._ends_space.take(byte_pairs[lookbehind])]] = (
            is_boundary[offsets]
        ) = True
        bounds = np.flatnonzero(is_boundary)
        return Parts(data, bounds, np.searchsorted(bounds, offsets))

    def encode(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        self._library = self._library or _TokenizersBackend(self._definition)
        return self._library.encode(pretokens)

    def _require_known_cuts(self, config: dict) -> None:
        if (
            config["normalizer"],
            config["pre_tokenizer"],
        ) not in _SUPPORTED_PREPROCESSORS:
            raise ValueError(
                "the tokenizer normalises or splits text in an unsupported way"
            )
        for token in config["added_tokens"]:
            content = token["content"]
            is_context_sensitive = any(
                token[flag] for flag in ("lstrip", "rstrip", "single_word")
            )
            crosses_boundary = (
                len(self.split(pa.array([content])).bounds) > 2
                or content != content.strip()
            )
            if is_context_sensitive or crosses_boundary:
                raise ValueError(
                    f"the added token {content!r} reaches across pre-tokens"
                )


class _TokenizersBackend:
    """Encodes pre-tokens with ``tokenizers``.

    Normalisation and pre-tokenisation cost several times more than the BPE merges. Plain words need
    neither, so they are concatenated in batches of ``_WORDS_PER_TEXT`` and passed straight to the
    same model. Word boundaries are then recovered from the tokens' byte lengths.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._whole = Tokenizer.from_str(definition)
        self._whole.no_truncation()
        self._whole.no_padding()
        self._bare = Tokenizer(self._whole.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        steps = [pre_tokenizers.CharDelimiterSplit("\n"), byte_level]
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(steps)

        vocabulary = self._bare.get_vocab()
        word_suffix = self._bare.model.end_of_word_suffix or ""
        self._n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._n_bytes[token_id] = len(token.removesuffix(word_suffix))

    def encode(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        is_plain = ragged.to_numpy(
            pc.match_substring_regex(pretokens, _PLAIN_WORD_PATTERN)
        )
        words = pretokens.filter(is_plain).cast(pa.string())
        if self._whole.normalizer is not None:
            words = pc.utf8_lower(pc.ascii_ltrim(words, " "))
        word_batches = ragged.to_lists(
            np.bincount(np.arange(len(words)) // _WORDS_PER_TEXT), words
        )
        plain_ids = ragged.flatten_lists(
            _encode_texts(self._bare, pc.binary_join(word_batches, "\n"))
        )
        bounds = np.searchsorted(
            ragged.sizes_to_offsets(self._n_bytes[plain_ids]),
            ragged.utf8_bytes(words)[1],
        )

        fallback_ids = _encode_texts(self._whole, pretokens.filter(~is_plain))
        encoded = pa.concat_arrays(
            [fallback_ids, ragged.to_lists(np.diff(bounds), plain_ids)]
        )
        return encoded.take(np.argsort(np.argsort(is_plain, kind="stable")))


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encoded_batches = [pa.array([], pa.list_(pa.uint32()))]
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        encoded_batches.append(
            pa.array([encoding.ids for encoding in encodings], encoded_batches[0].type)
        )
    return pa.concat_arrays(encoded_batches)
