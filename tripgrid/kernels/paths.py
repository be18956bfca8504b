"""The GPS fixes in trips' JSON paths, ``{"coordinates": [{"lat": .., "lng": ..}, ..]}``.

Trackers report "no signal" by writing ``0.0`` into some field of a fix. The test is on the text,
since ``0`` and ``0.000000`` are real values. That rules out ``from_json`` and ``parse_json``, which
do not keep the spelling of numbers.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripgrid.kernels.json_index import JsonIndex, is_object
from tripgrid.kernels.ragged import (
    Lines,
    explode_indices,
    list_lengths,
    text_slices,
    to_numpy,
)

# Matches 0.0 with no adjacent letter, digit or underscore.
ZERO_TOKEN = r"(^|[^\pL\pN_])0\.0($|[^\pL\pN_])"

_IS_DIGIT = np.array([chr(byte) in "0123456789" for byte in range(256)])
_BYTES_PER_BATCH = 2**20


class Fixes(NamedTuple):
    """GPS fixes from ``coordinates`` arrays, in order within each path. Missing values are NaN."""

    path_no: np.ndarray
    position: np.ndarray
    lng: np.ndarray
    lat: np.ndarray
    is_zero: np.ndarray

    def is_ok(self) -> np.ndarray:
        return ~self.is_zero & (np.abs(self.lng) <= 180) & (np.abs(self.lat) <= 90)

    def take(self, selection: np.ndarray) -> "Fixes":
        return Fixes(*(field[selection] for field in self))


def read_fixes(paths: pa.Array) -> Fixes:
    """Parse all fixes from a batch of paths, in order. Null or invalid JSON paths are skipped."""
    path_numbers = np.flatnonzero(is_object(paths))
    batches = []
    for texts in text_slices(paths.take(path_numbers), _BYTES_PER_BATCH):
        batches.append(_parse_fix_objects(JsonIndex(texts), path_numbers))
        path_numbers = path_numbers[len(texts) :]
    return Fixes(*map(np.concatenate, zip(*batches)))


def merge_trip_fixes(paths_by_trip: pa.Array) -> Lines:
    """Merge the valid fixes of each trip's paths, ordered by position, longitude and latitude."""
    n_paths = list_lengths(paths_by_trip)
    fixes = read_fixes(paths_by_trip.flatten())
    trip = explode_indices(n_paths)[0][fixes.path_no]
    order = np.flatnonzero(fixes.is_ok())
    is_multi_path = n_paths[trip[order]] > 1
    to_sort = order[is_multi_path]
    sort_keys = (
        fixes.lat[to_sort],
        fixes.lng[to_sort],
        fixes.position[to_sort],
        trip[to_sort],
    )
    order[is_multi_path] = to_sort[np.lexsort(sort_keys)]
    sizes = np.bincount(trip[order], minlength=len(n_paths))
    return Lines(sizes, fixes.lng[order], fixes.lat[order])


def _parse_fix_objects(index: JsonIndex, path_numbers: np.ndarray) -> Fixes:
    path, starts, ends = _find_coordinate_elements(index)
    # Map each token to the element it is inside or directly precedes; -1 if there is none.
    bounds = np.concatenate(
        ([0], np.column_stack((starts, ends)).ravel(), [len(index.kinds)])
    )
    spans = np.arange(len(bounds) - 1, dtype=np.int32)
    token_to_element = np.where(spans & 1, spans >> 1, -1).repeat(np.diff(bounds))

    colons = index.find(":", depth=3)
    colons, (lng, lat) = colons[token_to_element[colons] >= 0], np.full(
        (2, len(path)), np.nan
    )
    for name, coordinates in (("lng", lng), ("lat", lat)):
        field_colons = colons[index.is_named(colons, name)]
        coordinates[token_to_element[field_colons]] = index.numbers(field_colons)

    # Prefilter: only the few elements containing 0.0 with no adjacent digit need the regex.
    data = index.data
    dots = np.flatnonzero((data[1:-1] == ord(".")) & (data[:-2] == ord("0"))) + 1
    dots = dots[data[dots + 1] == ord("0")]
    dots = dots[~_IS_DIGIT[data[dots - 2]] & ~_IS_DIGIT[data[dots + 2]]]
    candidates = np.unique(token_to_element[np.searchsorted(index.places, dots) - 1])
    candidates = candidates[candidates >= 0]
    is_zero = np.zeros(len(path), bool)
    if len(candidates):
        texts = index.between(starts[candidates], ends[candidates])
        is_zero[candidates] = to_numpy(pc.match_substring_regex(texts, ZERO_TOKEN))
    return Fixes(
        path_numbers[path], explode_indices(np.bincount(path))[1], lng, lat, is_zero
    )


def _find_coordinate_elements(
    index: JsonIndex,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each ``coordinates`` element's path index and the tokens before and after it."""
    colons = index.find(":", depth=1)
    colons = colons[index.is_named(colons, "coordinates")]
    path = np.searchsorted(index.text_offsets, index.places[colons], side="right") - 1
    # If the key is duplicated, use its last occurrence.
    is_array = (np.diff(path, append=-1) != 0) & (index.kinds[colons + 1] == ord("["))
    path = path[is_array]
    array_starts = colons[is_array] + 1

    array_ends = index.find("]", depth=1)
    delimiters = np.sort(
        np.concatenate((array_starts, index.find(",", depth=2), array_ends))
    )
    first = np.searchsorted(delimiters, array_starts)
    sizes = (
        np.searchsorted(
            delimiters, array_ends[np.searchsorted(array_ends, array_starts)]
        )
        - first
    )
    maybe_empty = np.flatnonzero(sizes == 1)
    content = pc.ascii_trim_whitespace(
        index.between(array_starts[maybe_empty], delimiters[first[maybe_empty] + 1])
    )
    sizes[maybe_empty] = to_numpy(pc.not_equal(content, ""))
    array, position = explode_indices(sizes)
    return (
        path[array],
        delimiters[first[array] + position],
        delimiters[first[array] + position + 1],
    )
