"""Splitting, merging and simplifying a batch of lines."""

import numpy as np

from tripgrid.kernels.geodesy import geodesic_m
from tripgrid.kernels.proximity import point_to_edge_distance
from tripgrid.kernels.ragged import Lines, explode_indices, sizes_to_offsets


def lengths_m(lines: Lines) -> np.ndarray:
    """Return the geodesic length of each line in metres."""
    line_idx, _ = explode_indices(lines.edge_counts())
    return np.bincount(line_idx, geodesic_m(*lines.edges()), len(lines.sizes)).astype(
        float
    )


def cut(roads: Lines, piece_m: float) -> tuple[np.ndarray, np.ndarray, Lines]:
    """Split lines every ``piece_m`` metres. Returns pieces per line, piece numbers and the pieces.

    Split points are fractions of the length in metres, interpolated along the line in degrees.
    Pieces are numbered from 0, but a line no longer than ``piece_m`` is left unsplit as piece 1.
    """
    road_m = lengths_m(roads)
    cum_dist = _cumulative_distances(roads)
    road_end = sizes_to_offsets(roads.sizes)[1:] - 1
    counts = np.where(road_m > piece_m, np.floor(road_m / piece_m) + 1, 1).astype(
        np.int64
    )
    road, piece_no = explode_indices(counts)
    is_unsplit = road_m[road] <= piece_m
    # NumPy orders complex numbers by real, then imaginary part: here by road, then distance.
    vertex_keys = roads.owners() + 1j * cum_dist

    def locate_split(split_no: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a split's sort key, the vertex at or before it, and its fraction of that edge."""
        offset = np.minimum(piece_m * split_no / np.maximum(road_m[road], piece_m), 1)
        offset *= cum_dist[road_end[road]]
        prev_vertex = np.searchsorted(vertex_keys, road + 1j * offset, side="right") - 1
        edge_len = (
            cum_dist[np.minimum(prev_vertex + 1, road_end[road])]
            - cum_dist[prev_vertex]
        )
        return (
            road + 1j * offset,
            prev_vertex,
            (offset - cum_dist[prev_vertex]) / np.where(edge_len > 0, edge_len, 1),
        )

    _, start_vertex, start_fraction = locate_split(piece_no)
    end_key, end_vertex, end_fraction = locate_split(piece_no + 1)
    first = np.where(is_unsplit, (road_end - roads.sizes + 1)[road], start_vertex)
    last = np.where(
        is_unsplit, road_end[road], np.searchsorted(vertex_keys, end_key, side="left")
    )
    sizes = np.maximum(last - first + 1, 2)
    piece, position = explode_indices(sizes)
    offsets = sizes_to_offsets(sizes)
    vertex = first[piece] + position
    fraction = np.zeros(len(piece))
    fraction[offsets[:-1]] = start_fraction
    vertex[offsets[1:] - 1], fraction[offsets[1:] - 1] = end_vertex, end_fraction
    next_vertex = np.minimum(vertex + 1, road_end[road][piece])
    lng, lat = (
        c[vertex] + (c[next_vertex] - c[vertex]) * fraction
        for c in (roads.lng, roads.lat)
    )
    return counts, np.where(is_unsplit, 1, piece_no), Lines(sizes, lng, lat)


def sew(
    trip: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    can_merge: np.ndarray | None = None,
) -> tuple[np.ndarray, Lines]:
    """Merge each trip's segments into parts at nodes of degree 2, where ``can_merge`` allows.

    Segments must be in travel order and have non-zero length, with points as complex numbers.
    Returns each part's earliest segment, ascending, and the parts, oriented like that segment.
    """
    n = len(trip)
    # Endpoint 2i is the start of segment i and 2i + 1 its end, so endpoint ^ 1 is the opposite one.
    points = np.column_stack((starts, ends)).ravel()
    point_trip = np.repeat(trip, 2)
    order = np.lexsort((points, point_trip))
    is_new_node = np.ones(2 * n + 1, bool)
    is_new_node[1:-1] = (np.diff(points[order]) != 0) | (
        np.diff(point_trip[order]) != 0
    )
    node_starts = np.flatnonzero(is_new_node)
    pairs = node_starts[:-1][np.diff(node_starts) == 2]
    if can_merge is not None:
        pairs = pairs[can_merge[order[pairs]]]
    partner = np.full(2 * n, -1)
    partner[order[pairs]], partner[order[pairs + 1]] = order[pairs + 1], order[pairs]

    # Nearly all merges are between consecutive segments, so traverse whole runs at a time.
    run_starts = np.flatnonzero(
        (partner[::2] != 2 * np.arange(n) - 1) | (np.arange(n) == 0)
    )
    heads = 2 * run_starts
    tails = 2 * np.append(run_starts, n)[1:] - 1
    run_endpoints = np.concatenate((heads, tails))
    opposite_end = dict(
        zip(run_endpoints.tolist(), np.concatenate((tails, heads)).tolist())
    )
    joined_to = dict(zip(run_endpoints.tolist(), partner[run_endpoints].tolist()))
    earliest_segments = []
    traversals = []
    visited = set()
    for head in heads.tolist():
        if head not in visited:
            earliest_segments.append(head // 2)
            for position, entry in enumerate(
                _traverse_runs(head, opposite_end, joined_to)
            ):
                visited.update((entry, opposite_end[entry]))
                traversals.append(
                    (
                        len(earliest_segments) - 1,
                        entry,
                        opposite_end[entry],
                        position == 0,
                    )
                )

    # A run emits the exit vertex of each segment; a part's first run also emits its entry vertex.
    part, entry, exit_end, is_first_run = (
        np.array(traversals, np.int64).reshape(-1, 4).T
    )
    run, position = explode_indices((np.abs(exit_end - entry) + 1) // 2 + is_first_run)
    offset = np.maximum(2 * (position - is_first_run[run]) + 1, 0)
    vertices = points[entry[run] + np.sign(exit_end - entry)[run] * offset]
    return np.array(earliest_segments, np.int64), Lines(
        np.bincount(part[run]), vertices.real, vertices.imag
    )


def vertex_significance(lines: Lines, min_tolerance: float) -> np.ndarray:
    """Return the tolerance at or above which Douglas-Peucker drops each vertex.

    One pass covers all tolerances from ``min_tolerance`` up. Each iteration processes the
    remaining spans of all lines at once.
    """
    offsets = sizes_to_offsets(lines.sizes)
    low = offsets[:-1]
    high = offsets[1:] - 1
    cap = np.full(len(lines.sizes), np.inf)
    significance = np.zeros(len(lines.lng))
    significance[low] = significance[high] = np.inf
    while (has_interior := high - low > 1).any():
        low = low[has_interior]
        high = high[has_interior]
        cap = cap[has_interior]
        span, position = explode_indices(high - low - 1)
        span_starts = sizes_to_offsets(high - low - 1)[:-1]
        interior = low[span] + 1 + position
        chords = np.array(
            [lines.lng[low], lines.lat[low], lines.lng[high], lines.lat[high]]
        )
        dist = point_to_edge_distance(
            lines.lng[interior], lines.lat[interior], chords.take(span, axis=1)
        )
        max_dist = np.maximum.reduceat(dist, span_starts)
        pivot = np.minimum.reduceat(
            np.where(dist == max_dist[span], interior, high[span]), span_starts
        )
        should_split = max_dist > min_tolerance
        pivot = pivot[should_split]
        cap = np.minimum(cap, max_dist)[should_split]
        significance[pivot] = cap
        low = np.r_[low[should_split], pivot]
        high = np.r_[pivot, high[should_split]]
        cap = np.r_[cap, cap]
    return significance


def filter_vertices(lines: Lines, vertex_mask: np.ndarray) -> tuple[np.ndarray, Lines]:
    """Filter vertices, then drop lines that collapse to two identical points.

    Returns a mask of the retained lines, and the filtered lines.
    """
    filtered = lines.keep_vertices(vertex_mask)
    first = sizes_to_offsets(filtered.sizes)[:-1]
    is_valid = filtered.sizes > 2
    for coordinates in (filtered.lng, filtered.lat):
        is_valid |= coordinates[first] != coordinates[first + 1]
    return is_valid, filtered.keep_lines(is_valid)


def _cumulative_distances(lines: Lines) -> np.ndarray:
    """Return each vertex's distance along its line, in degrees.

    Lines of equal size are summed as the rows of one matrix. A cumulative sum over the whole batch
    would make rounding depend on the other lines, and identical lines must split identically.
    """
    edge_lengths = np.hypot(np.diff(lines.lng), np.diff(lines.lat))
    cum_dist = np.zeros(len(lines.lng))
    starts = sizes_to_offsets(lines.sizes)[:-1]
    for size in np.unique(lines.sizes):
        edges = starts[lines.sizes == size, None] + np.arange(size - 1)
        cum_dist[edges + 1] = np.cumsum(edge_lengths[edges], axis=1)
    return cum_dist


def _traverse_runs(
    head: int, opposite_end: dict[int, int], joined_to: dict[int, int]
) -> list[int]:
    """Return the entry endpoints of a part's runs in order, given the head of its earliest run."""
    forward = [head]
    while (entry := joined_to[opposite_end[forward[-1]]]) not in (-1, head):
        forward.append(entry)
    backward = [head]
    while entry != head and (exit_end := joined_to[backward[-1]]) != -1:
        backward.append(opposite_end[exit_end])
    return backward[:0:-1] + forward
