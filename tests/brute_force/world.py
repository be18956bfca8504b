"""Brute-force reference versions of the tables derived from an input folder, as Python collections."""

import datetime
import json
import math
import re
import statistics
from collections import defaultdict, namedtuple
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq

from tests.brute_force import geometry

Segment = namedtuple("Segment", "trip sid a b tenths speed")
Road = namedtuple("Road", "city way_id highway name line")
Piece = namedtuple("Piece", "way_id segment_id city highway name line")
Endpoint = namedtuple("Endpoint", "trip point_type point")
Hotspot = namedtuple("Hotspot", "anchor point_type trip_count centre")

ZOOMS = range(5, 15)


def group_by_key(items, key, value=lambda item: item):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(value(item))
    return dict(groups)


def trip_of(record):
    return record["trip_id"], record["started_at"], record["finished_at"]


def duration_seconds(trip):
    if None in trip[1:]:
        return None
    return Fraction((trip[2] - trip[1]) // datetime.timedelta(microseconds=1), 10**6)


def hour(time):
    return time.hour if time else None


def to_date(time):
    return time.date() if time else None


def to_week_start(time):
    return time.date() - datetime.timedelta(time.weekday())


def count_distinct_trips(items):
    return len({item.trip[0] for item in items} - {None})


def non_null_speeds(segments):
    return [segment.speed for segment in segments if segment.speed is not None]


def trip_count_and_median_speed(segments):
    speed_tenths = non_null_speeds(segments)
    return count_distinct_trips(segments), (
        round(Fraction(statistics.median(speed_tenths)) / 10) if speed_tenths else 0
    )


def bucket(count):
    return (
        0
        if count == 0
        else next((bound for bound in (10, 25, 50, 200) if count < bound), 250)
    )


def parse_json(text, **hooks):
    """Return the parsed document in a single-element list, or an empty list for invalid JSON."""

    def reject_constant(name):
        raise ValueError(name)

    try:
        return [json.loads(text, parse_constant=reject_constant, **hooks)]
    except (ValueError, TypeError):
        return []


def get_array_field(text, name, **hooks):
    for document in parse_json(text, **hooks):
        if isinstance(document, dict) and isinstance(document.get(name), list):
            return document[name]
    return []


def parse_fixes(path):
    """Return (idx, lng, lat, status) for each GPS fix in a JSON-encoded path."""

    def parse_number(element, name):
        value = element.get(name) if isinstance(element, dict) else None
        decimal_pattern = r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?"
        return (
            float(value)
            if isinstance(value, str) and re.fullmatch(decimal_pattern, value)
            else None
        )

    def preserve_duplicate_keys(pairs):
        return {**dict(pairs), None: pairs}

    fixes = []
    hooks = dict(
        parse_float=str, parse_int=str, object_pairs_hook=preserve_duplicate_keys
    )
    for element in get_array_field(path, "coordinates", **hooks):
        lng = parse_number(element, "lng")
        lat = parse_number(element, "lat")
        if re.search(r"(?<!\w)0\.0(?!\w)", str(element)):
            status = "zero"
        else:
            status = (
                "unusable"
                if None in (lng, lat) or abs(lng) > 180 or abs(lat) > 90
                else "ok"
            )
        fixes.append((len(fixes) + 1, lng, lat, status))
    return fixes


def get_valid_line(way):
    vertices = way.get("geometry")
    if not isinstance(vertices, list) or not all(isinstance(v, dict) for v in vertices):
        return None
    line = [(vertex.get("lon"), vertex.get("lat")) for vertex in vertices]
    if len(line) < 2 or not all(
        isinstance(c, (int, float)) for point in line for c in point
    ):
        return None
    return line if all(abs(x) <= 180 and abs(y) <= 90 for x, y in line) else None


def get_tags(way):
    return {
        key: value
        for key, value in dict(way.get("tags") or ()).items()
        if value is not None
    }


def classify_way(way):
    tags = get_tags(way)
    exclusion_rules = {
        "no_highway": "highway" not in tags,
        "highway": tags.get("highway") in ("motorway", "motorway_link", "steps"),
        "indoor": tags.get("indoor") == "yes",
        "level": tags.get("level"),
        "subway": tags.get("subway"),
        "layer": re.search("-[2345]", tags.get("layer", "")),
    }
    return next(
        (name for name, applies in exclusion_rules.items() if applies), "rideable"
    )


def way_to_road(city, way):
    line = tuple(
        tuple(round(c * 1e6) / 1e6 for c in point) for point in get_valid_line(way)
    )
    tags = get_tags(way)
    return Road(city, way["id"], tags.get("highway", "unknown"), tags.get("name"), line)


def box_of(row):
    return row["west"], row["south"], row["east"], row["north"]


def dbscan(points, radius=0.00025, min_points=5):
    """Return the DBSCAN (role, anchor) label of each point, using all pairwise distances."""
    xy = np.array(points).reshape(-1, 2)
    neighbourhoods = [
        np.flatnonzero(np.sqrt(((xy - p) ** 2).sum(axis=1)) <= radius) for p in xy
    ]
    is_core = [len(neighbours) >= min_points for neighbours in neighbourhoods]
    core_neighbours = [
        {points[j] for j in neighbours if is_core[j]} for neighbours in neighbourhoods
    ]
    edges = [
        (p, q)
        for p, core, neighbours in zip(points, is_core, core_neighbours)
        if core
        for q in neighbours
    ]
    anchors = geometry.components({p for p, _ in edges}, edges)
    return [
        (
            ("core" if core else "border", min(anchors[q] for q in neighbours))
            if neighbours
            else ("noise", None)
        )
        for core, neighbours in zip(is_core, core_neighbours)
    ]


def hotspots(endpoints, labels):
    clustered = [
        (anchor, endpoint) for endpoint, (_, anchor) in zip(endpoints, labels) if anchor
    ]
    groups = group_by_key(
        clustered, lambda pair: (pair[0], pair[1].point_type), lambda pair: pair[1]
    )
    return [
        Hotspot(
            *key,
            count_distinct_trips(members),
            tuple(map(statistics.fmean, zip(*(e.point for e in members)))),
        )
        for key, members in groups.items()
        if count_distinct_trips(members) >= 5
    ]


class BoundingBoxIndex:
    """Spatial lookup that prefilters items by bounding box, then checks exact line distances."""

    def __init__(self, items, get_line):
        self._items, self._line_of = items, get_line
        self._sides = (
            np.array([geometry.bounds(get_line(i)) for i in items])
            .reshape(-1, 4)
            .T.copy()
        )

    def within(self, line, radius):
        """Return (distance, item) for each item at most ``radius`` from the line."""
        margin = np.array([-1, -1, 1, 1]) * (radius + 1e-9)
        west, south, east, north = geometry.bounds(line) + margin
        indices = np.flatnonzero((self._sides[0] <= east) & (self._sides[2] >= west))
        indices = indices[
            (self._sides[1, indices] <= north) & (self._sides[3, indices] >= south)
        ]
        candidates = (self._items[i] for i in indices)
        distances = (
            (geometry.line_to_line_distance(line, self._line_of(item)), item)
            for item in candidates
        )
        return [(distance, item) for distance, item in distances if distance <= radius]


def select_nearest(candidates, key):
    """Return the nearest item from (distance, item) pairs, breaking ties by smallest ``key``."""
    min_distance = min((distance for distance, _ in candidates), default=0)
    return min(
        (item for d, item in candidates if d <= min_distance + 1e-12),
        key=key,
        default=None,
    )


class ReferenceDataset:
    """Lazily computed reference tables. Keyword arguments override input tables with lists of rows."""

    def __init__(self, folder, **tables):
        self.folder, self._tables = folder, tables

    def table(self, name):
        if name not in self._tables:
            self._tables[name] = pq.read_table(
                f"{self.folder}/{name}.parquet"
            ).to_pylist()
        return self._tables[name]

    def distinct(self, name):
        return list({repr(row): row for row in self.table(name)}.values())

    @cached_property
    def routes(self):
        routes = {}
        for trip, paths in group_by_key(
            self.table("routes_raw"), trip_of, lambda r: r["path"]
        ).items():
            if valid_fixes := sorted(
                f for path in set(paths) for f in parse_fixes(path) if f[3] == "ok"
            ):
                routes[trip] = [fix[1:3] for fix in valid_fixes]
        return routes

    @cached_property
    def segments(self):
        """Route segments, with lengths in tenths of a metre and speeds in tenths of a km/h."""
        segments = []
        for trip, line in self.routes.items():
            duration = duration_seconds(trip)
            for sid, (a, b) in enumerate(pairwise(line), 1):
                length_tenths = math.floor(geometry.vincenty_distance(a, b) * 10 + 0.5)
                speed = None
                if duration:
                    exact_speed = (
                        Fraction(length_tenths * 36 * (len(line) - 1), 10) / duration
                    )
                    speed = math.floor(abs(exact_speed) + Fraction(1, 2)) * (
                        1 if exact_speed >= 0 else -1
                    )
                segments.append(Segment(trip, sid, a, b, length_tenths, speed))
        return segments

    @cached_property
    def kept(self):
        return [segment for segment in self.segments if segment.tenths < 300]

    @cached_property
    def clean(self):
        return group_by_key(self.kept, lambda segment: segment.trip)

    @cached_property
    def lengths(self):
        return {
            trip: sum(s.tenths for s in segments) / 10
            for trip, segments in self.clean.items()
        }

    @cached_property
    def parts(self):
        return {
            trip: geometry.merge_segments([s[1:4] for s in segments])
            for trip, segments in self.clean.items()
        }

    def simplify(self, tolerance):
        """Return each clean trip's simplified lines by part number, dropping degenerate lines."""
        return {
            trip: {
                part_number: simplified
                for part_number, (_, line) in enumerate(parts, 1)
                if len(set(simplified := geometry.douglas_peucker(line, tolerance))) > 1
            }
            for trip, parts in self.parts.items()
        }

    @cached_property
    def simplified(self):
        return self.simplify(0.00002)

    @cached_property
    def route_vertices(self):
        return {
            trip: sum(parts.values(), [])
            for trip, parts in self.simplified.items()
            if parts
        }

    @cached_property
    def route_tiles(self):
        """Visible edge counts, keyed by tile and then by trip."""
        tiles = defaultdict(lambda: defaultdict(int))
        for trip, vertices in self.route_vertices.items():
            edges = [
                edge
                for line in self.simplified[trip].values()
                for edge in pairwise(line)
            ]
            for z in ZOOMS:
                min_x, min_y, max_x, max_y = geometry.tile_range(vertices, z)
                for edge in edges:
                    x0, y0, x1, y1 = geometry.tile_range(edge, z)
                    for x in range(max(x0 - 1, min_x), min(x1 + 1, max_x) + 1):
                        for y in range(max(y0 - 1, min_y), min(y1 + 1, max_y) + 1):
                            if geometry.is_valid_tile(
                                z, x, y
                            ) and geometry.visible_edges(edge, z, x, y):
                                tiles[z, x, y][trip] += 1
        return tiles

    @cached_property
    def endpoints(self):
        return [
            Endpoint(trip, *endpoint)
            for trip, segments in self.clean.items()
            for endpoint in (("start", segments[0].a), ("end", segments[-1].b))
        ]

    @cached_property
    def labels(self):
        return dbscan([endpoint.point for endpoint in self.endpoints])

    @cached_property
    def hotspots(self):
        return hotspots(self.endpoints, self.labels)

    @cached_property
    def ways(self):
        return list(
            {
                e["id"]: e for e in self.table("osm_elements") if e["type"] == "way"
            }.values()
        )

    @cached_property
    def city_ways(self):
        return [
            (city, way)
            for way in self.ways
            if (line := get_valid_line(way))
            for city in self.table("city_boxes")
            if geometry.intersects_viewport(geometry.bounds(line), box_of(city))
            and any(geometry.clip(a, b, box_of(city)) for a, b in pairwise(line))
        ]

    @cached_property
    def roads(self):
        return [
            way_to_road(c["city"], way)
            for c, way in self.city_ways
            if classify_way(way) == "rideable"
        ]

    @cached_property
    def road_segments(self):
        segments = []
        for city, way_id, highway, name, line in self.roads:
            length, lines = geometry.metres(line), {1: line}
            if length > 20:
                lines = {
                    n: geometry.line_substring(
                        line, 20 * n / length, min(20 * (n + 1) / length, 1)
                    )
                    for n in range(int(length // 20) + 1)
                }
            segments += [
                Piece(way_id, n, city, highway, name, part) for n, part in lines.items()
            ]
        return segments

    @cached_property
    def pieces(self):
        groups = group_by_key(
            self.road_segments, lambda segment: (segment.segment_id, segment.line)
        )
        return [
            min(duplicates, key=lambda segment: segment[:3])
            for duplicates in groups.values()
        ]

    @cached_property
    def near_pieces(self):
        return BoundingBoxIndex(self.pieces, lambda segment: segment.line)

    @cached_property
    def near_segments(self):
        return BoundingBoxIndex(self.kept, lambda segment: (segment.a, segment.b))

    def piece_at(self, point):
        return select_nearest(
            self.near_pieces.within((point, point), 0.0002), lambda segment: segment[:2]
        )

    @cached_property
    def assigned(self):
        """Each valid trip segment paired with the road segment nearest its midpoint, or None."""
        midpoints = (((s.a[0] + s.b[0]) / 2, (s.a[1] + s.b[1]) / 2) for s in self.kept)
        return list(zip(self.kept, map(self.piece_at, midpoints)))

    @cached_property
    def matches(self):
        return {
            road: [s for _, s in self.near_segments.within(road.line, 0.0002)]
            for road in self.pieces
        }

    @cached_property
    def stats(self):
        return {
            segment: trip_count_and_median_speed(matched)
            for segment, matched in self.matches.items()
        }

    @cached_property
    def piece_groups(self):
        """Rows of (basis, road segment, level, smallest segment key in its connected component)."""
        adjacent_pairs = [
            (a, b)
            for a in self.pieces
            for _, b in self.near_pieces.within(a.line, 1e-12)
        ]
        rows = []
        for basis, to_level in (("count", int), ("bucket", bucket)):
            levels = {
                segment: to_level(count) for segment, (count, _) in self.stats.items()
            }
            edges = [
                (a[:2], b[:2]) for a, b in adjacent_pairs if levels[a] == levels[b]
            ]
            component_ids = geometry.components(
                [segment[:2] for segment in self.pieces], edges
            )
            rows += [
                (basis, segment, levels[segment], component_ids[segment[:2]])
                for segment in self.pieces
            ]
        return rows

    @cached_property
    def road_tiles(self):
        """Visible edges, keyed by tile and then by road segment."""
        tiles = defaultdict(dict)
        for segment in self.pieces:
            for z in ZOOMS:
                for x, y in geometry.covering_tiles(segment.line, z):
                    if edges := geometry.visible_edges(segment.line, z, x, y):
                        tiles[z, x, y][segment] = edges
        return tiles

    @cached_property
    def after_deliveries(self):
        updates = group_by_key(
            self.distinct("route_updates"), lambda row: row["trip_id"]
        )
        updates.pop(None, None)
        rows = [
            row for row in self.distinct("routes_raw") if row["trip_id"] not in updates
        ]
        for trip_updates in updates.values():
            latest = max(row["delivered_at"] for row in trip_updates)
            rows += [row for row in trip_updates if row["delivered_at"] == latest]
        return ReferenceDataset(self.folder, routes_raw=rows)

    @cached_property
    def edited_ways(self):
        ways = {way["id"]: way for way in self.ways}
        for change in sorted(
            self.table("osm_changes"), key=lambda change: change["way_version"]
        ):
            ways[change["way_id"]] = {**change, "id": change["way_id"], "type": "way"}
        return [way for way in ways.values() if way.get("change_kind") != "delete"]

    @cached_property
    def after_all_changes(self):
        trips = self.after_deliveries.table("routes_raw")
        return ReferenceDataset(
            self.folder, routes_raw=trips, osm_elements=self.edited_ways
        )
