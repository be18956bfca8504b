"""Grid-based DBSCAN for one block, with cells small enough that all points in one are neighbours.

Every point in a dense cell is a core point, and all core points in a cell share a cluster, so clusters
are connected components of cells (Gan and Tao, 2015). Points are encoded as complex numbers, which
NumPy orders by longitude and then latitude.
"""

from typing import NamedTuple

import numpy as np

from tripgrid.kernels import graphs, ragged

# Neighbours are at most this many cells apart.
NEIGHBOUR_RADIUS_CELLS = 2

_LARGE_CELL_THRESHOLD = 24
_BRUTE_FORCE_PAIRS = 4096


class ClusterLabels(NamedTuple):
    """Cluster assignments by point index. A border point appears once per neighbouring cluster.

    A dense cell is represented by its minimum point. ``leads_cell`` flags each cell's minimum core
    point, and ``anchor`` is the cluster's minimum core point visible to this block.
    """

    point: np.ndarray
    is_core: np.ndarray
    is_dense: np.ndarray
    leads_cell: np.ndarray
    anchor: np.ndarray


def cell_keys(cell_x: np.ndarray, cell_y: np.ndarray) -> np.ndarray:
    """Pack cell coordinates into integer keys, with key(cell + offset) = key(cell) + key(offset)."""
    return cell_x.astype(np.int64) * 2**32 + cell_y


def cluster_points(
    points: np.ndarray, keys: np.ndarray, radius: float, min_points: int
) -> ClusterLabels:
    """Run DBSCAN on points that are sorted by cell key and then by coordinates."""
    starts = ragged.run_starts(keys)
    sizes = ragged.run_lengths(starts, len(keys))
    cell = np.repeat(np.arange(len(starts)), sizes)
    a, b = _neighbouring_cells(keys[starts])

    # Small cells add few points to any neighbourhood, so each of those can run a range query.
    # Only the count of neighbours in a dense cell matters, so its first point represents them.
    is_large = sizes >= max(_LARGE_CELL_THRESHOLD, min_points)
    is_dense = sizes[cell] >= min_points
    representative = np.where(is_dense, starts[cell], np.arange(len(points)))
    pair, offset = ragged.explode_indices(np.where(is_large[a], 0, sizes[a]))
    query_indices = starts[a[pair]] + offset
    chunks = []
    for i, j in ragged.join_sorted_keys(b[pair], cell):
        in_radius = _distance(points[query_indices[i]] - points[j]) <= radius
        i = query_indices[i[in_radius]]
        j = representative[j[in_radius]]
        runs = ragged.run_starts(i, j)
        chunks.append((i[runs], j[runs], ragged.run_lengths(runs, len(i))))
    source, neighbour, n_neighbours = map(np.concatenate, zip(*chunks))
    is_core = is_dense | (np.bincount(source, n_neighbours, len(points)) >= min_points)

    is_core_pair = is_core[source] & is_core[neighbour]
    component = graphs.least_connected(
        len(starts), cell[source[is_core_pair]], cell[neighbour[is_core_pair]]
    )
    large_pairs = np.flatnonzero(is_large[a] & is_large[b] & (a < b))
    for cell_a, cell_b in zip(a[large_pairs], b[large_pairs]):
        cell_points = (
            points[starts[c] : starts[c] + sizes[c]] for c in (cell_a, cell_b)
        )
        if component[cell_a] != component[cell_b] and _has_pair_within_radius(
            *cell_points, radius
        ):
            component[component == component[cell_b]] = component[cell_a]

    core_indices = np.flatnonzero(is_core)
    first_cores = core_indices[ragged.run_starts(cell[core_indices])]
    anchors = np.full(len(starts), np.inf, complex)
    np.minimum.at(anchors, component[cell[first_cores]], points[first_cores])
    is_first_core = np.isin(np.arange(len(points)), first_cores)

    output_cores = np.flatnonzero(is_first_core | is_core & ~is_dense)
    is_border_pair = ~is_core[source] & is_core[neighbour]
    point = np.r_[output_cores, source[is_border_pair]]
    point_component = component[cell[np.r_[output_cores, neighbour[is_border_pair]]]]
    unique_indices = ragged.dense_ranks([point, point_component])[1]
    point = point[unique_indices]
    anchor = anchors[point_component[unique_indices]]
    return ClusterLabels(
        point, is_core[point], is_dense[point], is_first_core[point], anchor
    )


def find_boundary_points(points: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices of a cell's points that determine its connectivity to outside points.

    If a point has ``depth`` others from its cell in each of the eight 45-degree sectors around it,
    any outside point within its radius is also within the radius of those in that sector. The
    remaining boundary points, about sqrt(n) for a cell of size n, are found by peeling Pareto fronts.
    """
    x = (points - points[0]).real
    y = (points - points[0]).imag
    is_boundary = np.zeros(len(points), bool)
    for u, v in (
        (sx * p, sy * q)
        for p, q in ((x, y), (y, x))
        for sx in (1, -1)
        for sy in (1, -1)
    ):
        remaining = np.lexsort((-v, v - u))
        for _ in range(depth):
            on_front = (
                v[remaining] > np.maximum.accumulate(np.r_[-np.inf, v[remaining]])[:-1]
            )
            is_boundary[remaining[on_front]] = True
            remaining = remaining[~on_front]
    is_boundary[np.argmin(points)] = True
    return np.flatnonzero(is_boundary)


def _neighbouring_cells(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps = np.arange(-NEIGHBOUR_RADIUS_CELLS, NEIGHBOUR_RADIUS_CELLS + 1)
    offsets = cell_keys(steps[:, None], steps).ravel()
    neighbour_keys = (keys[:, None] + offsets).ravel()
    a, b = map(np.concatenate, zip(*ragged.join_sorted_keys(neighbour_keys, keys)))
    return a // len(offsets), b


def _has_pair_within_radius(a: np.ndarray, b: np.ndarray, radius: float) -> bool:
    """Check two point sets for a pair within ``radius``, by bisection with bounding-box pruning."""
    if len(a) * len(b) <= _BRUTE_FORCE_PAIRS:
        return bool((_distance(a[:, None] - b) <= radius).any())
    axes = ((a.real, b.real), (a.imag, b.imag))
    box_gap = complex(*(max(p.min() - q.max(), q.min() - p.max(), 0) for p, q in axes))
    if _distance(box_gap) > radius:
        return False
    a, b = sorted((a, b), key=len)
    split_coords = b.real if np.ptp(b.real) > np.ptp(b.imag) else b.imag
    return any(
        _has_pair_within_radius(a, half, radius)
        for half in np.array_split(b[np.argsort(split_coords)], 2)
    )


def _distance(offsets: np.ndarray) -> np.ndarray:
    return np.sqrt(offsets.real**2 + offsets.imag**2)
