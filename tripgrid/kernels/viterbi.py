"""Map matching of tracks to nearby road edges with a hidden Markov model and Viterbi decoding.

Emission cost grows with the distance from a GPS fix to an edge, and transition cost with route
length (Eisner et al., 2011). Transition cost is additive over edges, so one multi-source search
from all states of a fix finds the best predecessor of every state of the next, without enumerating
state pairs. Each step is vectorised across all tracks in a batch. Points are complex numbers.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripgrid.kernels import proximity, ragged
from tripgrid.kernels.graphs import Graph

# Standard deviation of GPS error, and the detour length that makes a path e times less likely.
GPS_NOISE_M = 5.0
DETOUR_M = 4.0
METRES_PER_DEGREE = 111_195.0
# A transition's route length is capped at this ratio * (distance between fixes + match radius).
MAX_DETOUR_RATIO = 2

STATUSES = ("matched", "jump", "off_road", "unconnected")
_MATCHED, _JUMP, _OFF_ROAD, _UNCONNECTED = range(len(STATUSES))
_STATES_PER_BATCH = 400_000


class _States(NamedTuple):
    """Fixes projected onto edges at fractional position ``share``. Costs are in metres of detour."""

    fix: np.ndarray
    edge: np.ndarray
    share: np.ndarray
    cost: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_States":
        return _States(*(field[indexer] for field in self))


class _Waypoints(NamedTuple):
    """Path points with backpointers, each reached via an ``edge`` on the route to a ``fix``."""

    fix: np.ndarray
    edge: np.ndarray
    place: np.ndarray
    previous: np.ndarray


class _Corridors:
    """Road subgraphs around each track. They share no nodes, so all can be searched at once."""

    def __init__(self, corridors: pa.Array):
        self.way, *coords = map(ragged.to_numpy, corridors.flatten().flatten())
        self.edges = np.array(coords)
        self.track = ragged.explode_indices(ragged.list_lengths(corridors))[0]
        self.ends = self.edges[::2] + 1j * self.edges[1::2]
        self.vectors = _offsets_to_metres(
            self.ends[1] - self.ends[0], self.ends[0].imag
        )
        nodes, unique_idx = ragged.dense_ranks(
            [np.tile(self.track, 2), self.ends.ravel()]
        )
        self.graph = Graph(nodes.reshape(2, -1), np.abs(self.vectors))
        self.places = self.ends.ravel()[unique_idx]

    def place_of(self, states: _States) -> np.ndarray:
        start, end = self.ends[:, states.edge]
        return np.where(states.share == 1, end, start + states.share * (end - start))


def build_corridors(
    track_ids: pa.ChunkedArray, spans: pa.Table, edges: pa.Table
) -> pa.ListArray:
    """Return the sorted, deduplicated edges in each track's cells. ``track_ids`` must be ascending.

    ``spans`` rows are (track id, first cell, last cell); ``edges`` rows are (cell, way_id, endpoints).
    """
    span_track_ids, *corners = map(ragged.to_numpy, spans.columns)
    span, x, y = ragged.enumerate_box_cells(
        *np.array(corners, np.int64).reshape(2, 2, -1)
    )
    cell_keys, cell = np.unique(x * 2**32 + y, return_inverse=True)
    track = np.searchsorted(ragged.to_numpy(track_ids), span_track_ids)[span]
    track, cell = _distinct_pairs(track, cell, len(cell_keys))

    x, y, way, *coords = map(ragged.to_numpy, edges.columns)
    edge_ranks, unique_idx = ragged.dense_ranks(
        [np.nan_to_num(way, nan=-np.inf), *coords]
    )
    edge_cell_keys = x.astype(np.int64) * 2**32 + y
    order = np.argsort(edge_cell_keys)
    probe_idx, match_idx = map(
        np.concatenate,
        zip(*ragged.join_sorted_keys(cell_keys[cell], edge_cell_keys[order])),
    )
    track, edge = _distinct_pairs(
        track[probe_idx], edge_ranks[order[match_idx]], len(unique_idx)
    )
    corridor_edges = edges.take(unique_idx[edge])
    fields = {
        name: corridor_edges[name].combine_chunks()
        for name in corridor_edges.column_names[2:]
    }
    return ragged.to_lists(
        np.bincount(track, minlength=len(track_ids)), ragged.to_structs(**fields)
    )


def match_tracks(
    tracks: pa.StructArray,
    corridors: pa.Array,
    radius_deg: float,
    jump_m: float,
    bridge_m: float,
) -> pa.ListArray:
    """Match each track to its corridor of (way_id, endpoints) edges and return its legs' steps.

    A leg is a run of segments with the same status. A matched leg has one step per edge traversed.
    An unmatched leg has a single step from its first fix to its last.
    """
    lines = ragged.Lines.from_arrow(tracks.field("geom"))
    roads = _Corridors(corridors)
    (track, position), points = (
        ragged.explode_indices(lines.sizes),
        lines.lng + 1j * lines.lat,
    )
    # Per-segment values below are indexed by the segment's end fix.
    gaps = np.full(len(track), np.inf)
    gaps[position > 0] = ragged.flatten_lists(tracks.field("lengths"))
    max_route_m = np.where(
        gaps < bridge_m, MAX_DETOUR_RATIO * (gaps + radius_deg * METRES_PER_DEGREE), -1
    )

    has_candidate, is_reached = np.zeros((2, len(track)), bool)
    paths = [_Waypoints(track[:0], track[:0], points[:0], track[:0])]
    for states in _find_candidate_states(points, track, roads, radius_deg):
        has_candidate[states.fix] = True
        sorted_states = states.take(np.argsort(position[states.fix], kind="stable"))
        paths.append(
            _ViterbiSearch(roads, sorted_states, max_route_m).best_paths(
                position, is_reached
            )
        )
    is_off_road = ~(has_candidate & np.roll(has_candidate, 1))
    conditions = {_MATCHED: is_reached, _JUMP: gaps >= jump_m, _OFF_ROAD: is_off_road}
    status = np.select(list(conditions.values()), list(conditions), _UNCONNECTED)

    fix_no = ragged.to_numpy(tracks.field("first_sid"))[track] + position.astype(
        np.int32
    )
    waypoints = _Waypoints(*map(np.concatenate, zip(*paths)))
    first_fix, steps = _build_leg_steps(
        waypoints, status, np.flatnonzero(position > 0), points, fix_no, roads.way
    )
    return ragged.to_lists(np.bincount(track[first_fix], minlength=len(tracks)), steps)


def _find_candidate_states(
    points: np.ndarray, track: np.ndarray, roads: _Corridors, radius: float
) -> Iterator[_States]:
    """Yield a state for each fix and corridor edge within ``radius``, in batches of whole tracks."""
    track_filter = proximity.RankFilter(track, track, roads.track)
    pending = []
    n_buffered = 0
    for fix, edge, _ in proximity.find_edges_near_points(
        points.real, points.imag, roads.edges, radius, track_filter
    ):
        fix, edge = np.divmod(
            np.unique(fix * len(roads.way) + edge), max(len(roads.way), 1)
        )
        start = roads.ends[0, edge]
        vector = roads.vectors[edge]
        offset = _offsets_to_metres(points[fix] - start, start.imag)
        fraction = np.clip((offset / vector).real, 0, 1)
        emission_cost = (
            DETOUR_M * (np.abs(offset - fraction * vector) / GPS_NOISE_M) ** 2 / 2
        )
        pending.append(_States(fix, edge, fraction, emission_cost))
        n_buffered += len(fix)
        if n_buffered > _STATES_PER_BATCH:
            states = _States(*map(np.concatenate, zip(*pending)))
            is_last_track = track[states.fix] == track[states.fix[-1]]
            pending = [states.take(is_last_track)]
            n_buffered = 0
            yield states.take(~is_last_track)
    yield _States(*map(np.concatenate, zip(*pending)))


class _ViterbiSearch:
    """Viterbi decoder over states sorted by position within the track, then by fix index.

    Each state shares its index with its waypoint. Waypoints for visited nodes are appended after.
    """

    def __init__(self, roads: _Corridors, states: _States, max_route_m: np.ndarray):
        self._roads = roads
        self._states = states
        self._ranges = max_route_m
        self._totals = states.cost.copy()
        self._previous = np.full(len(states.fix), -1)
        self._marks = [
            _Waypoints(states.fix, states.edge, roads.place_of(states), self._previous)
        ]
        self._n_marks = len(states.fix)
        # Scratch arrays for the current step: the best path to each node and the state on each edge.
        self._node_cost, self._node_metres = np.full((2, len(roads.places)), np.inf)
        self._node_mark = np.zeros(len(roads.places), np.int64)
        self._state_on = np.full(len(roads.way), -1)

    def best_paths(self, position: np.ndarray, is_reached: np.ndarray) -> _Waypoints:
        """Return the waypoints of each leg's most likely path, in order.

        Sets ``is_reached`` in place for each fix that is reachable from the previous one.
        """
        fix = self._states.fix
        prev_idx = np.empty(0, np.int64)
        for next_idx in np.split(
            np.arange(len(fix)), ragged.run_starts(position[fix])[1:]
        ):
            prev_idx = prev_idx[np.isin(fix[prev_idx] + 1, fix[next_idx])]
            cost, backpointer = self._arrivals(prev_idx, self._states.take(next_idx))
            is_reached[fix[next_idx[cost < np.inf]]] = True
            extends_path = is_reached[fix[next_idx]]
            self._totals[next_idx[extends_path]] += cost[extends_path]
            self._previous[next_idx[extends_path]] = backpointer[extends_path]
            prev_idx = next_idx

        final_idx = np.flatnonzero(
            is_reached[fix] & ~np.append(is_reached, False)[fix + 1]
        )
        current = final_idx[_argmin_by_group(fix[final_idx], self._totals[final_idx])]
        backtrace = [final_idx[:0]]
        waypoints = _Waypoints(*map(np.concatenate, zip(*self._marks)))
        while len(current):
            backtrace.append(current)
            current = waypoints.previous[current]
            current = current[current >= 0]
        path_idx = np.concatenate(backtrace[::-1])
        path_idx = path_idx[np.argsort(waypoints.fix[path_idx], kind="stable")]
        return _Waypoints(*(field[path_idx] for field in waypoints))

    def _arrivals(
        self, prev_idx: np.ndarray, targets: _States
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost and backpointer of the best path from ``prev_idx`` to each target state."""
        roads, states = self._roads, self._states
        visited = self._spread(prev_idx)
        self._state_on[states.edge[prev_idx]] = prev_idx
        same_edge_state = self._state_on[targets.edge]
        nodes = roads.graph.ends[:, targets.edge]
        self._state_on[states.edge[prev_idx]] = -1

        # A state is reached either directly along the same edge or through one of its two endpoints.
        fractions = np.array(
            [
                np.abs(targets.share - states.share[same_edge_state]),
                targets.share,
                1 - targets.share,
            ]
        )
        edge_m = fractions * roads.graph.lengths[targets.edge]
        costs = edge_m + np.vstack(
            (self._totals[same_edge_state], self._node_cost[nodes])
        )
        route_m = edge_m + np.vstack(
            (np.where(same_edge_state < 0, np.inf, 0), self._node_metres[nodes])
        )
        costs[route_m > self._ranges[targets.fix]] = np.inf
        self._node_cost[visited] = np.inf
        best = costs.argmin(axis=0), np.arange(len(same_edge_state))
        return costs[best], np.vstack((same_edge_state, self._node_mark[nodes]))[best]

    def _spread(self, prev_idx: np.ndarray) -> np.ndarray:
        """Relax edges from the given states up to the route limit and return the visited nodes."""
        roads = self._roads
        sources = self._states.take(prev_idx)
        backpointer, edge, fix = (
            np.tile(column, 2) for column in (prev_idx, sources.edge, sources.fix + 1)
        )
        route_m = (
            np.concatenate((sources.share, 1 - sources.share))
            * roads.graph.lengths[edge]
        )
        node = roads.graph.ends[:, sources.edge].ravel()
        cost = self._totals[backpointer] + route_m
        visited = [node[:0]]
        while (
            is_better := (route_m <= self._ranges[fix]) & (cost < self._node_cost[node])
        ).any():
            best = np.flatnonzero(is_better)[
                _argmin_by_group(node[is_better], cost[is_better])
            ]
            frontier = node[best]
            self._node_cost[frontier], self._node_metres[frontier] = (
                cost[best],
                route_m[best],
            )
            self._node_mark[frontier] = self._n_marks + np.arange(len(best))
            self._marks.append(
                _Waypoints(
                    fix[best], edge[best], roads.places[frontier], backpointer[best]
                )
            )
            self._n_marks += len(best)
            visited.append(frontier)

            origin, edge, node = roads.graph.leaving(frontier)
            backpointer = self._node_mark[frontier[origin]]
            fix = fix[best[origin]]
            edge_m = roads.graph.lengths[edge]
            cost = cost[best[origin]] + edge_m
            route_m = route_m[best[origin]] + edge_m
        return np.concatenate(visited)


def _build_leg_steps(
    waypoints: _Waypoints,
    status: np.ndarray,
    segment_ends: np.ndarray,
    points: np.ndarray,
    fix_no: np.ndarray,
    way_ids: np.ndarray,
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the first fix of each step's leg, and the steps of all legs in order."""
    runs = ragged.run_starts(
        segment_ends - np.arange(len(segment_ends)), status[segment_ends]
    )
    first_fix = segment_ends[runs] - 1
    last_fix = first_fix + ragged.run_lengths(runs, len(segment_ends))

    # Consecutive waypoints on an edge form one step. A stationary leg keeps one zero-length step.
    hops = np.flatnonzero(waypoints.previous >= 0)
    runs = ragged.run_starts(hops - np.arange(len(hops)), waypoints.edge[hops])
    entry = hops[runs]
    start = waypoints.place[entry - 1]
    end = waypoints.place[entry + ragged.run_lengths(runs, len(hops)) - 1]
    leg = np.searchsorted(first_fix, waypoints.fix[entry]) - 1
    is_stationary = np.bincount(leg, start != end, len(first_fix))[leg] == 0
    mask = (start != end) | (is_stationary & (waypoints.previous[entry - 1] < 0))

    unmatched = np.flatnonzero(status[last_fix] != _MATCHED)
    matched_steps = (
        leg[mask],
        waypoints.fix[entry[mask]],
        waypoints.edge[entry[mask]],
        start[mask],
        end[mask],
    )
    unmatched_steps = (
        unmatched,
        last_fix[unmatched],
        -1 - unmatched,
        points[first_fix[unmatched]],
        points[last_fix[unmatched]],
    )
    columns = list(map(np.concatenate, zip(matched_steps, unmatched_steps)))
    leg, fix, edge, start, end = (
        c[np.argsort(columns[0], kind="stable")] for c in columns
    )
    return first_fix[leg], ragged.to_structs(
        first_fix=fix_no[first_fix[leg]],
        last_fix=fix_no[last_fix[leg]],
        status=pa.array(STATUSES).take(status[last_fix[leg]]),
        step_no=ragged.explode_indices(np.bincount(leg))[1].astype(np.int32) + 1,
        fix_no=fix_no[fix],
        way_id=pa.array(way_ids).take(pa.array(edge, mask=edge < 0)),
        lng1=start.real,
        lat1=start.imag,
        lng2=end.real,
        lat2=end.imag,
    )


def _distinct_pairs(
    a: np.ndarray, b: np.ndarray, n_b: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs = ragged.sort_non_negative_ints(a * n_b + b)
    return np.divmod(pairs[ragged.run_starts(pairs)], max(n_b, 1))


def _argmin_by_group(groups: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost in each group, taking the first on ties."""
    order = np.lexsort((costs, groups))
    return order[ragged.run_starts(groups[order])]


def _offsets_to_metres(offsets: np.ndarray, latitude: np.ndarray) -> np.ndarray:
    return (
        offsets.real * np.cos(np.radians(latitude)) + 1j * offsets.imag
    ) * METRES_PER_DEGREE
