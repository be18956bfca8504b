"""Compact, lossless encoding of numeric lists, for columns that are shuffled or stored in bulk.

As in an encoded polyline, values are delta encoded, then written as zigzag varints (7 bits a byte).
"""

import numpy as np
import pyarrow as pa

from tripgrid.kernels import ragged

_VARINT_LIMITS = 128 ** np.arange(1, 10, dtype=np.uint64)
# Header value that replaces the number of decimals when a list holds raw float bits.
_RAW_BITS_MARKER = -1


def pack_integers(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    """Encode lists of the given sizes as one binary value each. An empty list takes zero bytes."""
    list_offsets = ragged.sizes_to_offsets(sizes)
    deltas = np.diff(values.astype(np.int64), prepend=0)
    list_starts = list_offsets[:-1][sizes > 0]
    deltas[list_starts] = values[list_starts]
    zigzag = ((deltas << 1) ^ (deltas >> 63)).view(np.uint64)
    byte_offsets = ragged.sizes_to_offsets(
        np.searchsorted(_VARINT_LIMITS, zigzag, side="right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    write_pos = byte_offsets[:-1]
    while len(zigzag):
        has_more = zigzag > 127
        data[write_pos] = zigzag.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        zigzag = zigzag[has_more] >> 7
        write_pos = write_pos[has_more] + 1
    return _to_binary(data, byte_offsets[list_offsets])


def unpack_integers(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_integers`` into list sizes and flattened values."""
    data, byte_offsets = _from_binary(packed)
    varint_ends = np.flatnonzero(data < 128)
    zigzag = data[varint_ends].astype(np.uint64)
    n_bytes = np.diff(varint_ends, prepend=-1)
    pending, n_read = np.flatnonzero(n_bytes > 1), 1
    while len(pending):
        zigzag[pending] = (
            zigzag[pending] << 7 | data[varint_ends[pending] - n_read] & 127
        )
        n_read += 1
        pending = pending[n_bytes[pending] > n_read]
    prefix_sums = ragged.sizes_to_offsets(
        (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
    )
    list_offsets = np.searchsorted(varint_ends, byte_offsets)
    sizes = np.diff(list_offsets)
    return sizes, prefix_sums[1:] - prefix_sums[list_offsets[:-1]].repeat(sizes)


def concat_packed_lists(
    packed: pa.Array, starts: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Concatenate the runs of packed lists that begin at ``starts``.

    Returns the original list sizes and one binary value per run.
    """
    data, byte_offsets = _from_binary(packed)
    sizes = np.diff(np.searchsorted(np.flatnonzero(data < 128), byte_offsets))
    return sizes, _to_binary(data, np.append(byte_offsets[starts], byte_offsets[-1]))


def split_packed_lists(sizes: np.ndarray, concatenated: pa.Array) -> pa.Array:
    """Split the output of ``concat_packed_lists`` back into the original packed lists."""
    data, _ = _from_binary(concatenated)
    byte_offsets = np.append(0, np.flatnonzero(data < 128) + 1)
    return _to_binary(data, byte_offsets[ragged.sizes_to_offsets(sizes)])


def pack_floats(lists: pa.Array, decimals: int) -> pa.Array:
    """Encode lists of floats, converting null values to NaN.

    Lists with at most ``decimals`` decimal places use compact fixed point; the rest use raw bits.
    """
    sizes = ragged.list_lengths(lists)
    values = ragged.flatten_lists(lists)
    list_offsets = ragged.sizes_to_offsets(sizes)
    bits = values.view(np.int64)
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.rint(values * 10**decimals).astype(np.int64)
    is_lossy = (scaled / 10**decimals).view(np.int64) != bits
    use_raw_bits = np.diff(ragged.sizes_to_offsets(is_lossy)[list_offsets]) > 0
    encoded = np.where(use_raw_bits.repeat(sizes), bits, scaled)
    headers = np.where(use_raw_bits, _RAW_BITS_MARKER, decimals)
    return pack_integers(sizes + 1, np.insert(encoded, list_offsets[:-1], headers))


def unpack_floats(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return list sizes and flattened values from Arrow lists or the output of ``pack_floats``."""
    if pa.types.is_nested(lists.type):
        return ragged.list_lengths(lists), ragged.flatten_lists(lists)
    sizes, encoded = unpack_integers(lists)
    header_idx = ragged.sizes_to_offsets(sizes)[:-1]
    sizes = sizes - 1
    headers = encoded[header_idx]
    encoded = np.delete(encoded, header_idx)
    rescaled = encoded / (10 ** np.maximum(headers, 0)).repeat(sizes)
    return sizes, np.where(
        (headers == _RAW_BITS_MARKER).repeat(sizes), encoded.view(float), rescaled
    )


def _from_binary(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    packed = packed.cast(pa.large_binary())
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    return ragged.utf8_bytes(packed.view(pa.large_string()))


def _to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return ragged.to_texts(data, offsets).view(pa.large_binary()).cast(pa.binary())
