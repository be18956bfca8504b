"""Build tracks (trip polylines with segment lengths and speeds) and derive their legs and parts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripgrid.kernels import lines, packing, paths, ragged
from tripgrid.kernels.geodesy import geodesic_m
from tripgrid.kernels.ragged import Lines, explode_indices, to_lists, to_structs

_EDGES_PER_BATCH = 2**14
_PATH_BYTES_PER_BATCH = 2**20


class Parts(NamedTuple):
    """Merged polylines: the part count per trip and each part's number, lowest sid and vertices."""

    counts: np.ndarray
    part_no: np.ndarray
    first_sid: np.ndarray
    geom: Lines

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Parts":
        *id_fields, geom = lists.flatten().flatten()
        return cls(
            ragged.list_lengths(lists),
            *map(ragged.to_numpy, id_fields),
            Lines.from_arrow(geom),
        )

    def to_arrow(self) -> pa.ListArray:
        geom = self.geom.to_arrow()
        parts = to_structs(part_no=self.part_no, first_sid=self.first_sid, geom=geom)
        return to_lists(self.counts, parts)


def read(paths_by_trip: pa.Array, micros: np.ndarray) -> pa.StructArray:
    """Build tracks from trip paths and durations, unpacking the paths in small batches."""
    path_offsets = ragged.sizes_to_offsets(ragged.byte_sizes(paths_by_trip.flatten()))
    n_bytes = np.diff(
        path_offsets[ragged.sizes_to_offsets(ragged.list_lengths(paths_by_trip))]
    )
    tracks = []
    for chunk in ragged.slice_by_size(n_bytes, _PATH_BYTES_PER_BATCH):
        routes = paths.merge_trip_fixes(paths_by_trip[chunk])
        tracks.append(
            measure(routes, micros[chunk], np.ones_like(routes.sizes), routes.sizes)
        )
    return pa.concat_arrays(tracks)


def measure(
    routes: Lines, micros: np.ndarray, first_sid: np.ndarray, n_points: np.ndarray
) -> pa.StructArray:
    """Build tracks from polylines, given each trip's total duration (0 if unknown) and fix count.

    GPS fixes have no timestamps, so the duration is split evenly across segments. Speeds are
    rounded with integer arithmetic so that ties are exact. This falls back to floating point on
    overflow, which only happens for a jump across the globe in a very long track.
    """
    n_segments = routes.edge_counts()
    decimetres = np.floor(_edge_lengths(routes) * 10 + 0.5)
    scale = np.repeat(3_600_000 * (n_points.astype(np.int64) - 1), n_segments)
    duration = np.repeat(micros, n_segments)
    divisor = np.maximum(np.abs(duration), 1)
    exact_tenths = (2 * decimetres.astype(np.int64) * scale + divisor) // (2 * divisor)
    speed_tenths = np.where(
        decimetres * scale < 4e18, exact_tenths, np.rint(decimetres * scale / divisor)
    )
    # Adding zero normalises -0.0, produced by a stationary segment with a negative duration.
    speeds = pa.array(np.sign(duration) * speed_tenths / 10 + 0.0, mask=duration == 0)
    return to_structs(
        n_points=n_points.astype(np.int32),
        first_sid=first_sid.astype(np.int32),
        geom=routes.to_arrow(),
        lengths=to_lists(n_segments, decimetres / 10),
        speeds=to_lists(n_segments, speeds),
    )


def split_legs(
    tracks: pa.StructArray, jump_m: float, max_segments: int
) -> pa.ListArray:
    """Split each track into legs of consecutive valid segments, each with its bounding box."""
    trip_idx, sid, valid_idx, (lng1, lat1, lng2, lat2) = _valid_segments(tracks, jump_m)
    starts = ragged.run_starts(trip_idx, sid - np.arange(len(sid)), sid // max_segments)
    sizes = ragged.run_lengths(starts, len(sid))
    lngs = np.insert(lng2, starts, lng1[starts])
    lats = np.insert(lat2, starts, lat1[starts])
    first_vertex = ragged.sizes_to_offsets(sizes + 1)[:-1]
    legs = to_structs(
        first_sid=sid[starts],
        lngs=to_lists(sizes + 1, lngs),
        lats=to_lists(sizes + 1, lats),
        lengths=to_lists(sizes, tracks.field("lengths").flatten().take(valid_idx)),
        speeds=to_lists(sizes, tracks.field("speeds").flatten().take(valid_idx)),
        west=np.minimum.reduceat(lngs, first_vertex),
        south=np.minimum.reduceat(lats, first_vertex),
        east=np.maximum.reduceat(lngs, first_vertex),
        north=np.maximum.reduceat(lats, first_vertex),
    )
    return to_lists(np.bincount(trip_idx[starts], minlength=len(tracks)), legs)


def pack_legs(legs_by_track: pa.ListArray) -> pa.ListArray:
    """Pack the coordinates and speeds of ``split_legs`` output and append an ``n_fixes`` field."""
    legs = legs_by_track.flatten()
    fields = {field.name: legs.field(field.name) for field in legs.type}
    n_fixes = ragged.list_lengths(fields["lngs"]).astype(np.int32)
    for name, decimals in (("lngs", 7), ("lats", 7), ("speeds", 1)):
        fields[name] = packing.pack_floats(fields[name], decimals)
    return to_lists(
        ragged.list_lengths(legs_by_track), to_structs(**fields, n_fixes=n_fixes)
    )


def merge_track_segments(
    tracks: pa.StructArray, jump_m: float
) -> tuple[Parts, np.ndarray]:
    """Merge valid, non-zero-length segments into parts, and flag tracks with any valid segment."""
    trip_idx, sid, _, (lng1, lat1, lng2, lat2) = _valid_segments(tracks, jump_m)
    starts, ends = lng1 + 1j * lat1, lng2 + 1j * lat2
    nonzero_idx = np.flatnonzero(starts != ends)
    first_segment, geom = lines.sew(
        trip_idx[nonzero_idx], starts[nonzero_idx], ends[nonzero_idx]
    )
    counts = np.bincount(trip_idx[nonzero_idx[first_segment]], minlength=len(tracks))
    parts = Parts(
        counts,
        explode_indices(counts)[1].astype(np.int32) + 1,
        sid[nonzero_idx[first_segment]],
        geom,
    )
    return parts, np.bincount(trip_idx, minlength=len(tracks)) > 0


def sew_chains(chains: pa.Array) -> pa.Array:
    """Merge each list of segments (sid, four coordinates, joined-endpoint bitmask) into a line."""
    _, lng1, lat1, lng2, lat2, join_flags = map(
        ragged.to_numpy, chains.flatten().flatten()
    )
    is_joinable = np.column_stack((join_flags & 1, join_flags & 2)).ravel() > 0
    chain_idx = explode_indices(ragged.list_lengths(chains))[0]
    return lines.sew(chain_idx, lng1 + 1j * lat1, lng2 + 1j * lat2, is_joinable)[
        1
    ].to_arrow()


def simplify(
    parts: Parts, is_clean: np.ndarray, tolerances: list[float]
) -> pa.ListArray:
    """Return the simplified parts of each clean trip at every tolerance."""
    trip_idx = explode_indices(parts.counts)[0]
    significance = lines.vertex_significance(parts.geom, min(tolerances))
    versions = []
    for tolerance in tolerances:
        retained, geom = lines.filter_vertices(parts.geom, significance > tolerance)
        counts = np.bincount(trip_idx[retained], minlength=len(is_clean))
        versions.append(
            Parts(counts, parts.part_no[retained], parts.first_sid[retained], geom)
        )
    stacked = pa.concat_arrays([version.to_arrow() for version in versions])
    trip_idx, version = explode_indices(is_clean * len(versions))
    return to_lists(
        is_clean * len(versions), stacked.take(version * len(is_clean) + trip_idx)
    )


def _edge_lengths(routes: Lines) -> np.ndarray:
    """Compute geodesic edge lengths in metres, in batches to limit memory use.

    The calculation allocates many intermediate arrays, and one trip may combine thousands of paths.
    """
    coords = routes.edges()
    n_slices = len(coords[0]) // _EDGES_PER_BATCH + 1
    return np.concatenate(
        list(map(geodesic_m, *(np.array_split(coord, n_slices) for coord in coords)))
    )


def _valid_segments(tracks: pa.StructArray, jump_m: float) -> tuple[np.ndarray, ...]:
    """Return the track index, sid, flat index and endpoints of segments shorter than ``jump_m``."""
    geom = Lines.from_arrow(tracks.field("geom"))
    trip_idx, position = explode_indices(geom.edge_counts())
    valid_idx = np.flatnonzero(ragged.flatten_lists(tracks.field("lengths")) < jump_m)
    sid = (
        position[valid_idx].astype(np.int32)
        + ragged.to_numpy(tracks.field("first_sid"))[trip_idx[valid_idx]]
    )
    return (
        trip_idx[valid_idx],
        sid,
        valid_idx,
        np.array(geom.edges()).take(valid_idx, axis=1),
    )
