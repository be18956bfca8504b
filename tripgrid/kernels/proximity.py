"""Distance joins between track segments and lines within one district.

Edges are arrays of four rows: x1, y1, x2 and y2. Distances are planar, in degrees.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripgrid.kernels import graphs, packing, ragged
from tripgrid.kernels.ragged import Lines

_CELL_DEG = 0.0005
_MAX_CELLS_PER_SIDE = 256
_TOLERANCE_DEG = 1e-10
_PAIRS_PER_BLOCK = 2**19


class Segments(NamedTuple):
    """The segments of a table of legs: each one's leg, sequence number in its trip, and edge."""

    leg: np.ndarray
    sid: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, legs: pa.Table) -> "Segments":
        tracks = Lines(
            *packing.unpack_floats(legs["lngs"]), packing.unpack_floats(legs["lats"])[1]
        )
        leg, position = ragged.explode_indices(tracks.edge_counts())
        sid = ragged.to_numpy(legs["first_sid"])[leg] + position
        return cls(leg, sid.astype(np.int32), np.array(tracks.edges()))


class RankFilter(NamedTuple):
    """Restricts each query to edges whose ``own`` rank is between ``least`` and ``greatest``."""

    least: np.ndarray
    greatest: np.ndarray
    own: np.ndarray


def within(
    edges: np.ndarray, lines: pa.Table, key_cols: Sequence[str], radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (line, edge) pairs within ``radius``, ordered by line and then edge.

    The ``geom`` values of rows with equal ``key_cols`` form one line, identified by the index of
    a representative row.
    """
    return next(
        within_in_blocks(edges, np.zeros(edges.shape[1], int), lines, key_cols, radius)
    )


def within_in_blocks(
    edges: np.ndarray,
    edge_group: np.ndarray,
    lines: pa.Table,
    key_cols: Sequence[str],
    radius: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``within`` results in bounded blocks, never splitting a run of equal ``edge_group``."""
    geoms, (line_ids, representatives) = Lines.from_arrow(
        lines["geom"]
    ), ragged.group_ids(lines, key_cols)
    edge_to_line = np.repeat(line_ids, geoms.edge_counts())
    line_edges = np.array(geoms.edges())
    n_edges = max(edges.shape[1], 1)
    run_offsets = np.append(ragged.run_starts(edge_group), n_edges)

    def deduplicate_pairs(batches: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        pairs = ragged.sort_non_negative_ints(np.concatenate(batches))
        line, edge = np.divmod(pairs[ragged.run_starts(pairs)], n_edges)
        return representatives[line], edge

    buffered, next_run = [], 0
    for i, j in _find_nearby_edge_pairs(edges, line_edges, radius):
        pairs, split = edge_to_line[j] * n_edges + i, np.searchsorted(i, next_run)
        if split < len(i) and sum(map(len, buffered)) >= _PAIRS_PER_BLOCK:
            block, buffered, pairs = (
                deduplicate_pairs([*buffered, pairs[:split]]),
                [],
                pairs[split:],
            )
            yield block
        buffered.append(pairs)
        if len(i):
            next_run = run_offsets[np.searchsorted(run_offsets, i[-1], side="right")]
    yield deduplicate_pairs(buffered)


def is_near_any(edges: np.ndarray, lines: Lines, radius: float) -> np.ndarray:
    """Return a mask of edges within ``radius`` of any line, holding one batch of pairs at a time."""
    is_near = np.zeros(edges.shape[1], bool)
    for i, _ in _find_nearby_edge_pairs(edges, np.array(lines.edges()), radius):
        is_near[i] = True
    return is_near


def find_edges_near_points(
    x: np.ndarray,
    y: np.ndarray,
    edges: np.ndarray,
    radius: float,
    rank_filter: RankFilter | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (point, edge, distance) within ``radius``. A point never spans batches."""
    for i, j in _find_candidate_pairs(
        np.array([x, y, x, y]), edges, radius, rank_filter
    ):
        distance = point_to_edge_distance(x[i], y[i], edges.take(j, axis=1))
        is_near = distance <= radius
        yield i[is_near], j[is_near], distance[is_near]


def ties_for_nearest(
    point: np.ndarray, distance: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the pairs within ``tolerance`` of their point's minimum distance.

    Expects one batch from ``find_edges_near_points``.
    """
    starts = ragged.run_starts(point)
    min_distance = np.minimum.reduceat(distance, starts).repeat(
        ragged.run_lengths(starts, len(point))
    )
    return distance <= min_distance + tolerance


def find_nearest_lines(
    x: np.ndarray, y: np.ndarray, lines: Lines, radius: float, tolerance: float
) -> np.ndarray:
    """Return the index of each point's nearest line, or -1 if none is within ``radius``.

    Ties within ``tolerance`` resolve to the lowest line index.
    """
    edge_to_line = ragged.explode_indices(lines.edge_counts())[0]
    n_lines = len(lines.sizes)
    nearest_line = np.full(len(x), n_lines)
    for point, edge, distance in find_edges_near_points(
        x, y, np.array(lines.edges()), radius
    ):
        is_tied = ties_for_nearest(point, distance, tolerance)
        np.minimum.at(nearest_line, point[is_tied], edge_to_line[edge[is_tied]])
    return np.where(nearest_line < n_lines, nearest_line, -1)


def connected(lines: Lines, level: np.ndarray, radius: float) -> np.ndarray:
    """Label each line with the lowest line index in its connected component.

    Lines are connected if they have the same ``level`` and are within ``radius``. Shared vertices
    are merged by sorting, and only lines still in different components are then compared, so the
    cost of a junction is linear in its number of lines rather than quadratic.
    """
    line_idx = lines.owners()
    junction, representatives = ragged.dense_ranks(
        [level[line_idx], lines.lng, lines.lat]
    )
    label = graphs.least_connected(
        len(level), line_idx, line_idx[representatives[junction]]
    )

    line_idx = ragged.explode_indices(lines.edge_counts())[0]
    edges = np.array(lines.edges())
    rank, representatives = ragged.dense_ranks([level[line_idx], label[line_idx]])
    level_max_rank = (
        np.searchsorted(level[line_idx[representatives]], level[line_idx], side="right")
        - 1
    )

    def label_components(links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return graphs.least_connected(len(level), *map(np.concatenate, zip(*links)))

    links = []
    for i, j in _find_candidate_pairs(
        edges, edges, radius, RankFilter(rank + 1, level_max_rank, rank)
    ):
        is_near = (
            _edge_to_edge_distance(edges.take(i, axis=1), edges.take(j, axis=1))
            <= radius
        )
        links.append((label[line_idx[i[is_near]]], label[line_idx[j[is_near]]]))
        # Links grow quadratically when all lines cross. Compact to an equivalent one link per line.
        if sum(len(src) for src, _ in links) > len(level) + _PAIRS_PER_BLOCK:
            links = [(np.arange(len(level)), label_components(links))]
    return label_components(links)[label]


def point_to_edge_distance(
    x: np.ndarray, y: np.ndarray, edges: np.ndarray
) -> np.ndarray:
    """Return the shortest distance from each point to its corresponding edge."""
    x1, y1, x2, y2 = edges
    x, y, dx, dy = x - x1, y - y1, x2 - x1, y2 - y1
    fraction = np.clip((x * dx + y * dy) / np.maximum(dx * dx + dy * dy, 1e-300), 0, 1)
    return np.sqrt((x - fraction * dx) ** 2 + (y - fraction * dy) ** 2)


def _find_nearby_edge_pairs(
    a: np.ndarray, b: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of edge pairs within ``radius``, ordered by ``a``. May contain duplicates."""
    for i, j in _find_candidate_pairs(a, b, radius):
        # Checking one endpoint resolves most pairs; only the rest need the edge-to-edge distance.
        is_near = point_to_edge_distance(a[0][i], a[1][i], b.take(j, axis=1)) <= radius
        unresolved = np.flatnonzero(~is_near)
        is_near[unresolved] = (
            _edge_to_edge_distance(
                a.take(i[unresolved], axis=1), b.take(j[unresolved], axis=1)
            )
            <= radius
        )
        yield i[is_near], j[is_near]


def _edge_to_edge_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return 0 for edges that cross, otherwise the minimum endpoint-to-edge distance."""

    def separates_endpoints(edge: np.ndarray, other: np.ndarray) -> np.ndarray:
        x1, y1, x2, y2 = edge
        sides = (other[::2] - x1) * (y2 - y1) - (other[1::2] - y1) * (x2 - x1)
        return sides[0] * sides[1] < 0

    distances = [
        point_to_edge_distance(*edge[k : k + 2], other)
        for edge, other in ((a, b), (b, a))
        for k in (0, 2)
    ]
    return np.where(
        separates_endpoints(a, b) & separates_endpoints(b, a),
        0,
        np.minimum.reduce(distances),
    )


def _find_candidate_pairs(
    a: np.ndarray, b: np.ndarray, radius: float, rank_filter: RankFilter | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate edge pairs from a grid join on bounding boxes.

    The candidates are a superset of the pairs within ``radius`` and may contain duplicates.
    """
    margin = radius + _TOLERANCE_DEG
    a_low = np.minimum(a[:2], a[2:])
    a_high = np.maximum(a[:2], a[2:])
    b_low = np.minimum(b[:2], b[2:]) - margin
    b_high = np.maximum(b[:2], b[2:]) + margin
    grid_min = np.maximum(
        *(low.min(1, keepdims=True, initial=360) for low in (a_low, b_low))
    )
    grid_max = np.minimum(
        *(high.max(1, keepdims=True, initial=-360) for high in (a_high, b_high))
    )
    cell_size = np.maximum((grid_max - grid_min) / (_MAX_CELLS_PER_SIDE - 1), _CELL_DEG)

    def explode_to_cells(
        low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        in_grid = np.flatnonzero(((low <= grid_max) & (high >= grid_min)).all(axis=0))
        first_cell, last_cell = (
            (
                (np.clip(corner[:, in_grid], grid_min, grid_max) - grid_min) / cell_size
            ).astype(int)
            for corner in (low, high)
        )
        box, x, y = ragged.enumerate_box_cells(first_cell, last_cell)
        return in_grid[box], x * _MAX_CELLS_PER_SIDE + y

    (a_edge, a_cell), (b_edge, b_cell) = explode_to_cells(
        a_low, a_high
    ), explode_to_cells(b_low, b_high)
    upper_keys = None
    if rank_filter:
        stride = rank_filter.own.max(initial=0) + 2
        a_cell, upper_keys = (
            a_cell * stride + bound.clip(-1, stride - 1)[a_edge]
            for bound in rank_filter[:2]
        )
        b_cell = b_cell * stride + rank_filter.own[b_edge]
    cell_order = np.argsort(b_cell)
    b_edge = b_edge[cell_order]
    for i, j in ragged.join_sorted_keys(a_cell, b_cell[cell_order], upper_keys):
        i, j = a_edge[i], b_edge[j]
        for axis in (0, 1):
            starts_before_end = a_low[axis][i] <= b_high[axis][j]
            overlapping = np.flatnonzero(
                starts_before_end & (a_high[axis][i] >= b_low[axis][j])
            )
            i, j = i[overlapping], j[overlapping]
        yield i, j
