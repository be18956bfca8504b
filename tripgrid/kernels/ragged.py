"""Ragged array utilities. Lists are stored as a flat values array plus offsets, as in Arrow."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PAIRS_PER_SLICE = 2**16


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each Arrow list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def explode_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and position in that list, given the list sizes."""
    parent_idx = np.repeat(np.arange(len(sizes)), sizes)
    return parent_idx, np.arange(len(parent_idx)) - sizes_to_offsets(sizes)[parent_idx]


def enumerate_box_cells(
    min_xy: np.ndarray, max_xy: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (box index, x, y) for every cell. Bounds are inclusive, with one column per box."""
    widths, heights = np.maximum(max_xy - min_xy + 1, 0)
    box_idx, cell_idx = explode_indices(widths * heights)
    dx, dy = np.divmod(cell_idx, heights[box_idx])
    return box_idx, min_xy[0][box_idx] + dx, min_xy[1][box_idx] + dy


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array to NumPy. Numeric nulls become NaN."""
    return values.to_numpy(zero_copy_only=False)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten Arrow lists into a single NumPy array."""
    return to_numpy(pc.list_flatten(lists))


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_lists(sizes: np.ndarray, items: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``items`` into Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), items
    )


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and offsets of a string array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 data and offsets. Inverse of ``utf8_bytes``."""
    buffers = map(pa.py_buffer, (offsets, data))
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return one or more consecutive slices whose item sizes sum to about ``target_size`` each."""
    boundaries = run_starts(sizes_to_offsets(sizes)[:-1] // target_size)[1:]
    return map(slice, [0, *boundaries], [*boundaries, len(sizes)])


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return to_numpy(pc.binary_length(texts).fill_null(0))


def text_slices(texts: pa.Array, n_bytes: int) -> Iterator[pa.Array]:
    """Slice a string array into chunks of about ``n_bytes`` to keep intermediate arrays small."""
    return (texts[chunk] for chunk in slice_by_size(byte_sizes(texts), n_bytes))


class Lines(NamedTuple):
    """A batch of polylines, stored as per-line vertex counts and flat coordinate arrays."""

    sizes: np.ndarray
    lng: np.ndarray
    lat: np.ndarray

    @classmethod
    def from_arrow(cls, lines: pa.Array | pa.ChunkedArray) -> "Lines":
        vertices = pc.list_flatten(lines)
        lng, lat = (
            to_numpy(pc.struct_field(vertices, axis)) for axis in ("lng", "lat")
        )
        return cls(list_lengths(lines), lng, lat)

    def to_arrow(self) -> pa.ListArray:
        return to_lists(self.sizes, to_structs(lng=self.lng, lat=self.lat))

    def owners(self) -> np.ndarray:
        """Return the line index of each vertex."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def edge_counts(self) -> np.ndarray:
        return np.maximum(self.sizes - 1, 0)

    def edges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the endpoints (lng1, lat1, lng2, lat2) of all edges, in line order."""
        line_idx = self.owners()
        starts = np.flatnonzero(line_idx[:-1] == line_idx[1:])
        return (
            self.lng[starts],
            self.lat[starts],
            self.lng[starts + 1],
            self.lat[starts + 1],
        )

    def keep_vertices(self, mask: np.ndarray) -> "Lines":
        sizes = np.bincount(self.owners()[mask], minlength=len(self.sizes))
        return Lines(sizes, self.lng[mask], self.lat[mask])

    def keep_lines(self, mask: np.ndarray) -> "Lines":
        vertex_mask = np.repeat(mask, self.sizes)
        return Lines(self.sizes[mask], self.lng[vertex_mask], self.lat[vertex_mask])


def dense_ranks(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's zero-based dense rank by key, and one representative row index per rank."""
    order = np.lexsort(keys[::-1])
    starts = run_starts(*(key[order] for key in keys))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.repeat(np.arange(len(starts)), run_lengths(starts, len(order)))
    return ranks, order[starts]


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_start = np.arange(len(keys[0])) == 0
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def run_lengths(starts: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the lengths of the runs that begin at ``starts``."""
    return np.diff(starts, append=n_rows)


def sort_non_negative_ints(values: np.ndarray) -> np.ndarray:
    """Sort non-negative integers, using uint32 when they fit because it is twice as fast."""
    fits_uint32 = values.max(initial=0) < 2**32
    return np.sort(values.astype(np.uint32) if fits_uint32 else values).astype(np.int64)


def factorize(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Encode values as integer codes, one per distinct value, with -1 for nulls."""
    return to_numpy(
        pc.index_in(values, pc.unique(values), skip_nulls=True).fill_null(-1)
    )


def group_ids(table: pa.Table, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Like ``dense_ranks`` for Arrow columns of any type, but unordered. Nulls compare equal."""
    return dense_ranks([factorize(table[name]) for name in columns])


def join_sorted_keys(
    probes: np.ndarray, sorted_keys: np.ndarray, upper_bounds: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Equi-join probes to sorted keys, yielding (probe, key) indices in cache-sized chunks.

    With ``upper_bounds``, this is a range join: each probe matches all keys between its own value
    and its upper bound, inclusive.
    """
    starts = np.searchsorted(sorted_keys, probes, side="left")
    counts = (
        np.searchsorted(
            sorted_keys, probes if upper_bounds is None else upper_bounds, side="right"
        )
        - starts
    )
    boundaries = run_starts(sizes_to_offsets(counts)[:-1] // _PAIRS_PER_SLICE)[1:]
    for low, high in zip([0, *boundaries], [*boundaries, len(probes)]):
        probe_idx, offset = explode_indices(counts[low:high])
        yield probe_idx + low, starts[low:high][probe_idx] + offset
