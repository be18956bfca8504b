"""A vectorised structural index over a batch of JSON documents.

Only the quotes, brackets, commas and colons are indexed, as in the first stage of simdjson
(Langdale and Lemire, 2019). Values keep their original text and are extracted on demand.
"""

import json
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripgrid.kernels.ragged import to_numpy, to_texts, utf8_bytes

_SPACE = r"[ \t\n\r]*"
_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_SCALAR = rf"{_STRING}|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|true|false|null"
_QUOTED_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _list_pattern(item: str) -> str:
    return f"{_SPACE}(?:(?:{item}){_SPACE}(?:,{_SPACE}(?:{item}){_SPACE})*)?"


def _object_pattern(value: str) -> str:
    return r"\{" + _list_pattern(f"{_STRING}{_SPACE}:{_SPACE}(?:{value})") + r"\}"


# An object whose members are scalars, objects of scalars, or arrays of either.
_FLAT_VALUE = f"{_SCALAR}|{_object_pattern(_SCALAR)}"
_SHALLOW_OBJECT = (
    f"^{_SPACE}"
    + _object_pattern(rf"{_FLAT_VALUE}|\[{_list_pattern(_FLAT_VALUE)}\]")
    + f"{_SPACE}$"
)


def is_object(texts: pa.Array) -> np.ndarray:
    """Return a mask of texts that are one valid JSON object, parsing those the regex misses."""
    is_shallow = pc.match_substring_regex(
        texts.cast(pa.large_binary()), _SHALLOW_OBJECT
    )
    is_valid = to_numpy(is_shallow.fill_null(False))
    unmatched = np.flatnonzero(~is_valid)
    is_valid[unmatched] = [
        _parses_as_object(text) for text in texts.take(unmatched).to_pylist()
    ]
    return is_valid


class JsonIndex:
    """The structural tokens of valid JSON documents, in order.

    ``kinds`` holds each token's byte, ``places`` its byte offset and ``depths`` the nesting depth
    after it. Characters inside strings are skipped, so a string is two consecutive quote tokens.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = utf8_bytes(texts)
        scan_bytes = self.data
        self._has_escapes = (scan_bytes == ord("\\")).any()
        if self._has_escapes:
            masked = scan_bytes.tobytes().replace(b"\\\\", b"__").replace(b'\\"', b"__")
            scan_bytes = np.frombuffer(masked, np.uint8)
        offsets = np.flatnonzero(_matches_any_byte(scan_bytes, b'"{}[],:'))
        kinds = scan_bytes.take(offsets)
        is_quote = kinds == ord('"')
        is_structural = is_quote | ~np.bitwise_xor.accumulate(is_quote)
        self.places = offsets[is_structural]
        self.kinds = kinds[is_structural]
        depth_deltas = _matches_any_byte(self.kinds, b"{[").view(
            np.int8
        ) - _matches_any_byte(self.kinds, b"}]")
        self.depths = np.cumsum(depth_deltas, dtype=np.int16)

    def find(self, kind: str, depth: int) -> np.ndarray:
        """Return the indices of the tokens with the given kind and depth."""
        return np.flatnonzero((self.kinds == ord(kind)) & (self.depths == depth))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the text between token pairs, which must be ordered and must not overlap."""
        bounds = np.column_stack((self.places[starts] + 1, self.places[ends])).ravel()
        return to_texts(self.data, np.append(bounds, len(self.data))).take(
            np.arange(len(ends)) * 2
        )

    def is_named(self, colons: np.ndarray, name: str) -> np.ndarray:
        """Return a mask of the colon tokens whose key equals ``name``."""
        if self._has_escapes:
            return to_numpy(
                pc.equal(_unescape(self.between(colons - 2, colons - 1)), name)
            )
        open_quotes = self.places.take(colons - 2)
        matches = np.ones(len(colons), bool)
        for offset, byte in enumerate(f'{name}"'.encode(), 1):
            matches &= self.data.take(open_quotes + offset, mode="clip") == byte
        return matches

    def numbers(self, colons: np.ndarray) -> np.ndarray:
        """Parse the quoted or unquoted number after each colon. Non-numeric values become NaN."""
        numbers = np.empty(len(colons))
        is_quoted = self.kinds[colons + 1] == ord('"')
        unquoted = pc.ascii_trim_whitespace(
            self.between(colons[~is_quoted], colons[~is_quoted] + 1)
        )
        # In valid JSON, any value that starts with a minus sign or a digit is a number.
        is_number = pc.and_(pc.greater_equal(unquoted, "-"), pc.less(unquoted, ":"))
        numbers[~is_quoted] = to_numpy(
            pc.if_else(is_number, unquoted, None).cast(pa.float64())
        )
        quoted = _unescape(self.between(colons[is_quoted] + 1, colons[is_quoted] + 2))
        is_number = pc.match_substring_regex(quoted, _QUOTED_NUMBER)
        numbers[is_quoted] = to_numpy(
            pc.if_else(is_number, quoted, None).cast(pa.float64())
        )
        return numbers


def _matches_any_byte(data: np.ndarray, targets: bytes) -> np.ndarray:
    return reduce(np.logical_or, (data == byte for byte in targets))


def _parses_as_object(text: str | None) -> bool:
    try:
        # int() rejects NaN and Infinity, which Python would otherwise accept as JSON.
        document = json.loads(
            text or "", parse_float=len, parse_int=len, parse_constant=int
        )
    except (ValueError, RecursionError):
        return False
    return isinstance(document, dict)


def _unescape(strings: pa.Array) -> pa.Array:
    if not (utf8_bytes(strings)[0] == ord("\\")).any():
        return strings
    dict_encoded = pc.dictionary_encode(strings)
    decoded = (json.loads(f'"{text}"') for text in dict_encoded.dictionary.to_pylist())
    valid_utf8 = [text.encode(errors="replace") for text in decoded]
    return pa.array(valid_utf8, strings.type).take(dict_encoded.indices)
