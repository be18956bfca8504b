"""Nearest-route search for a district's map clicks, over one shard of its trips."""

from typing import NamedTuple

import numpy as np

from tripgrid.kernels import proximity, ragged


class NearestTrips(NamedTuple):
    """Candidates for each click: the lowest-numbered trip at each distance tied for nearest.

    Another shard may contain a slightly nearer trip, so ties are resolved downstream. ``n_trips``
    holds the click's trip count in its first row and 0 in the rest.
    """

    click: np.ndarray
    edge: np.ndarray
    distance: np.ndarray
    n_trips: np.ndarray


def search(
    clicks: tuple[np.ndarray, np.ndarray],
    edges: np.ndarray,
    trip_ids: np.ndarray,
    hour_filter: proximity.RankFilter,
    radius: float,
    tie_tolerance: float,
) -> NearestTrips:
    """Find the nearest trips to clicks given as x and y arrays. Edges must be sorted by trip."""
    key_stride = trip_ids.max(initial=0) + 1
    chunks = []
    for click, edge, distance in proximity.find_edges_near_points(
        *clicks, edges, radius, hour_filter
    ):
        click_trip_keys = ragged.sort_non_negative_ints(
            click * key_stride + trip_ids[edge]
        )
        n_trips = np.bincount(
            click_trip_keys[ragged.run_starts(click_trip_keys)] // key_stride
        )
        tied = np.flatnonzero(
            proximity.ties_for_nearest(click, distance, tie_tolerance)
        )
        tied = tied[np.lexsort((edge[tied], distance[tied], click[tied]))]
        best = tied[ragged.run_starts(click[tied], distance[tied])]
        is_first = np.diff(click[best], prepend=-1) > 0
        chunks.append(
            (click[best], edge[best], distance[best], n_trips[click[best]] * is_first)
        )
    return NearestTrips(*map(np.concatenate, zip(*chunks)))
