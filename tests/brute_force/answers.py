"""Expected rows for each query with a single correct result, registered by query name."""

import csv
import datetime
import heapq
import math
import re
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise

import numpy as np

from tests.brute_force import geometry
from tests.brute_force import world as model
from tests.brute_force.geometry import bounds, intersects_viewport
from tests.brute_force.world import (
    ZOOMS,
    ReferenceDataset,
    box_of,
    count_distinct_trips,
    to_date,
    group_by_key,
    hour,
    trip_of,
)

EXPECTED_RESULTS = {}

WEEK = datetime.timedelta(7)


def answer(function):
    EXPECTED_RESULTS[function.__name__] = function
    return function


def control_totals(w):
    return [
        ("roads", len(w.roads), sum(len(road.line) for road in w.roads)),
        ("routes", len(w.routes), sum(map(len, w.routes.values()))),
        ("route_segments", len(w.segments), len(w.kept)),
        ("routes_clean", len(w.clean), sum(segment.tenths for segment in w.kept)),
        ("routes_simplified", len(w.clean), sum(map(len, w.route_vertices.values()))),
        (
            "road_segments",
            len(w.road_segments),
            sum(len(p.line) for p in w.road_segments),
        ),
        ("roads_stat", len(w.pieces), sum(count for count, _ in w.stats.values())),
        (
            "clusters",
            len(w.hotspots),
            sum(hotspot.trip_count for hotspot in w.hotspots),
        ),
    ]


def parse_csv_record(text):
    """Parse one line of a CSV export and return (status, record)."""
    csv.field_size_limit(2**31 - 1)
    fields = next(csv.reader([text], quoting=csv.QUOTE_NOTNULL), [])
    if text.count('"') % 2 or len(fields) != 4:
        return "bad_fields", None
    if fields[1] is not None and not model.parse_json(fields[1]):
        return "bad_path", None
    raw_times = [field for field in fields[2:] if field is not None]
    if not all(
        re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", t)
        for t in raw_times
    ):
        return "bad_time", None
    try:
        times = [
            field and datetime.datetime.fromisoformat(field) for field in fields[2:]
        ]
    except ValueError:
        return "bad_time", None
    return "loaded", dict(
        zip(("trip_id", "path", "started_at", "finished_at"), fields[:2] + times)
    )


def parse_csv_records(w):
    lines = [line for line in w.table("trip_csv_lines") if line["line_no"] != 1]
    return [
        (line["file_name"], line["line_no"], *parse_csv_record(line["line_text"]))
        for line in lines
    ]


def csv_control_totals(w):
    records = [record for *_, record in parse_csv_records(w) if record]
    ids = {record["trip_id"] for record in records} - {None}
    derived_totals = control_totals(ReferenceDataset(w.folder, routes_raw=records))
    return [("routes_raw", len(records), len(ids)), *derived_totals]


def download_control_totals(w, records, files):
    """Return control totals for (file, line, status, record) tuples and osm_files rows."""
    catalog = [
        city
        for entry in w.table("city_groups")
        for city in entry["cities"] or ()
        if city
    ]
    boxes = [{"city": city["name"]} for city in catalog if city["name"] is not None]
    imported_roads = osm_files_import(
        ReferenceDataset(w.folder, city_boxes=boxes, osm_files=files)
    )
    dataset = ReferenceDataset(
        w.folder, routes_raw=[record for *_, record in records if record]
    )
    dataset.roads = [model.Road(*road[:2], *road[3:]) for road in imported_roads]
    ids = [record["trip_id"] for record in dataset.table("routes_raw")]
    rejected_record_files = [file for file, *_, record in records if not record]
    return [
        ("routes_raw", len(ids), len(set(ids) - {None})),
        (
            "rejected_records",
            len(rejected_record_files),
            len(set(rejected_record_files)),
        ),
        *control_totals(dataset),
    ]


def grid_cell(point, cells_per_degree):
    return math.floor(point[0] * cells_per_degree), math.floor(
        point[1] * cells_per_degree
    )


def median_length_and_duration(w, trips):
    durations = [
        float(s) for trip in trips if (s := model.duration_seconds(trip)) and s > 0
    ]
    length = statistics.median(w.lengths[trip] for trip in trips)
    return length, statistics.median(durations) if durations else None


def is_in_hour_window(trip, slider_hour):
    return None not in (trip[1], slider_hour) and abs(trip[1].hour - slider_hour) <= 2


def filter_by_layers(w, table, *layers):
    return [row for row in w.table(table) if row["layer"] in layers]


def get_probe_locations(w, *layers):
    """Yield (probe, location), where location is None if a coordinate is null or non-finite."""
    for probe in filter_by_layers(w, "map_probes", *layers):
        location = probe["lng"], probe["lat"]
        yield probe, (
            location
            if None not in location and all(map(math.isfinite, location))
            else None
        )


def nulls_first(values):
    return [(value is not None, value) for value in values]


@answer
def full_refresh(w):
    return control_totals(w)


@answer
def incremental_refresh(w):
    paired_totals = zip(control_totals(w), control_totals(w.after_all_changes))
    return [(*old, *new[1:]) for old, new in paired_totals]


@answer
def trips_csv_import(w):
    for *line_metadata, record in parse_csv_records(w):
        if record:
            yield *line_metadata, *trip_of(record), record["path"] and len(
                record["path"]
            )
        else:
            yield *line_metadata, None, None, None, None


@answer
def trips_csv_strict_load(w):
    records = group_by_key(
        parse_csv_records(w), lambda record: record[0], lambda record: record[1:3]
    )
    for name in {line["file_name"] for line in w.table("trip_csv_lines")}:
        file_records = records.get(name, [])
        errors = [record for record in file_records if record[1] != "loaded"]
        yield name, len(file_records), not errors, (
            0 if errors else len(file_records)
        ), *min(errors, default=(None, None))


@answer
def trips_merge_updates(w):
    for row in w.after_deliveries.table("routes_raw"):
        n_chars = None if row["path"] is None else len(row["path"])
        yield *trip_of(row), row["city"], n_chars, row.get("delivered_at")


@answer
def roads_import(w):
    return w.roads


@answer
def roads_merge_changes(w):
    versions = {way["id"]: way.get("way_version") for way in w.edited_ways}
    return [(*road, versions[road.way_id]) for road in w.after_all_changes.roads]


@answer
def osm_files_import(w):
    city_by_file = {f"{box['city']}.json": box["city"] for box in w.table("city_boxes")}
    roads = {}
    for path, body in sorted(tuple(file.values()) for file in w.table("osm_files")):
        if (city := city_by_file.get(path.rpartition("/")[2])) is not None:
            for way in model.get_array_field(body, "elements"):
                is_way = isinstance(way, dict) and way.get("type") == "way"
                if (
                    is_way
                    and isinstance(way.get("id"), int)
                    and model.get_valid_line(way)
                ):
                    roads.setdefault(
                        (city, way["id"]), (path, *model.way_to_road(city, way)[2:])
                    )
    return [(*key, *road) for key, road in roads.items()]


@answer
def city_extracts_write(w):
    for box in w.table("city_boxes"):
        ways = [
            way
            for c, way in w.city_ways
            if c is box and model.classify_way(way) == "rideable"
        ]
        sizes = (sum(len(way[field]) for way in ways) for field in ("geometry", "tags"))
        ids = [way["id"] for way in ways]
        yield box["city"], len(ways), *sizes, min(ids, default=None), max(
            ids, default=None
        )


@answer
def missing_city_extracts(w):
    bodies = {
        file["file_path"].rpartition("/")[::2]: file["body"]
        for file in w.table("osm_files")
    }
    for folder in {folder for folder, _ in bodies}:
        for city in (box["city"] for box in w.table("city_boxes")):
            body = bodies.get((folder, f"{city}.json"))
            if body is None:
                yield folder, city, "missing"
            elif not model.get_array_field(body, "elements"):
                yield folder, city, "empty" if model.parse_json(body) else "unreadable"


@answer
def city_catalog_flatten(w):
    def get_or_none(items, i):
        return items[i] if items and i < len(items) else None

    for row in w.table("city_groups"):
        for position, city in enumerate(row["cities"] or (), 1):
            if city:
                box = (
                    get_or_none(get_or_none(city["bounds"], i), j)
                    for i in (0, 1)
                    for j in (0, 1)
                )
                yield row["name"], position, city["id"], city["name"], *box


@answer
def track_fixes(w):
    return [
        (*trip_of(r), *fix)
        for r in w.table("routes_raw")
        for fix in model.parse_fixes(r["path"])
    ]


@answer
def routes_build(w):
    return [(*trip, len(line), line) for trip, line in w.routes.items()]


@answer
def route_segments_build(w):
    for trip, sid, a, b, length_dm, speed in w.segments:
        yield *trip, sid, *a, *b, length_dm / 10, None if speed is None else speed / 10


@answer
def segments_with_trip_times(w):
    times = group_by_key(
        w.table("routes_raw"), lambda row: row["trip_id"], lambda row: trip_of(row)[1:]
    )
    times[None] = [(None, None)]
    return [
        (s.trip[0], s.sid, s.tenths / 10, *t)
        for s in w.segments
        for t in times[s.trip[0]]
    ]


@answer
def routes_clean_build(w):
    for trip, valid_segments in w.clean.items():
        box = bounds(
            [point for segment in valid_segments for point in (segment.a, segment.b)]
        )
        yield *trip, hour(trip[1]), len(valid_segments), w.lengths[trip], *box


@answer
def route_lines_merge(w):
    for trip, parts in w.parts.items():
        for part_no, (sid, line) in enumerate(parts, 1):
            yield *trip, part_no, sid, len(line), *line[0], *line[-1]


@answer
def routes_simplified_build(w):
    for trip, parts in w.simplified.items():
        for part_no, line in parts.items():
            yield from (
                (*trip, hour(trip[1]), part_no, i, *p) for i, p in enumerate(line, 1)
            )


@answer
def routes_web_mercator(w):
    for *trip, _, part_no, vertex_no, lng, lat in routes_simplified_build(w):
        angles = math.radians(lng), math.asinh(math.tan(math.radians(lat)))
        projected = (
            6378137 * angle if abs(lat) <= 85.0511 else None for angle in angles
        )
        yield *trip, part_no, vertex_no, *projected


@answer
def routes_simplify_by_zoom(w):
    for z in ZOOMS:
        for trip, parts in w.simplify(0.5 / 2**z).items():
            length = math.fsum(
                math.dist(*edge) for p in parts.values() for edge in pairwise(p)
            )
            yield *trip, z, len(parts), sum(map(len, parts.values())), length


@answer
def route_hour_styles(w):
    for trip in w.clean:
        h = hour(trip[1])
        ramp_position = (
            None if h is None else np.interp(h, (0, 6, 12, 18, 23), range(5))
        )
        yield *trip, h, ramp_position, {6: "morning", 12: "day", 18: "evening"}.get(
            h, "night"
        )


@answer
def routes_hour_window(w):
    for slider_hour in range(24):
        lengths = [
            length
            for trip, length in w.lengths.items()
            if is_in_hour_window(trip, slider_hour)
        ]
        yield slider_hour, len(lengths), math.fsum(lengths)


@answer
def trip_quality_report(w):
    n_rows = Counter(row["city"] for row in w.table("routes_raw"))
    for city, rows in group_by_key(
        w.distinct("routes_raw"), lambda row: row["city"]
    ).items():
        statuses = [
            Counter(fix[3] for fix in model.parse_fixes(row["path"])) for row in rows
        ]
        yield (
            *(city, n_rows[city], n_rows[city] - len(rows)),
            sum(row["trip_id"] is None for row in rows),
            sum((model.duration_seconds(trip_of(row)) or 0) <= 0 for row in rows),
            sum(counts["ok"] == 0 for counts in statuses),
            *(
                sum(counts[status] for counts in statuses)
                for status in ("ok", "zero", "unusable")
            ),
        )


@answer
def city_daily_summary(w):
    cities = group_by_key(w.table("routes_raw"), trip_of, lambda row: row["city"])
    daily_trips = group_by_key(
        w.clean, lambda t: (min(set(cities[t]) - {None}, default=None), to_date(t[1]))
    )
    for key, trips in daily_trips.items():
        yield *key, len(trips), math.fsum(
            w.lengths[t] for t in trips
        ), *median_length_and_duration(w, trips)


@answer
def trip_stops(w):
    for trip, segments in group_by_key(
        w.segments, lambda segment: segment.trip
    ).items():
        if (model.duration_seconds(trip) or 0) > 0:
            for is_stopped, (*run,) in groupby(
                segments, lambda s: s.tenths < 300 and s.speed < 20
            ):
                duration = len(run) * model.duration_seconds(trip) / len(segments)
                if is_stopped and duration >= 20:
                    yield *trip, run[0].sid, run[-1].sid, float(duration), *run[0].a


@answer
def gps_jump_cells(w):
    for key, segments in group_by_key(
        w.segments, lambda segment: grid_cell(segment.a, 500)
    ).items():
        if jumps := [segment for segment in segments if segment.tenths >= 300]:
            yield *key, len(segments), len(jumps), len(jumps) / len(
                segments
            ), count_distinct_trips(jumps)


@answer
def off_road_cells(w):
    off_road = set(w.kept).difference(*w.matches.values())
    for key, segments in group_by_key(
        off_road, lambda segment: grid_cell(segment.a, 2000)
    ).items():
        if count_distinct_trips(segments) >= 5:
            yield *key, count_distinct_trips(segments), len(segments), sum(
                s.tenths for s in segments
            ) / 10


@answer
def way_tag_filter(w):
    return [
        (way["id"], model.get_tags(way).get("highway"), model.classify_way(way))
        for way in w.ways
    ]


@answer
def ways_in_cities(w):
    for city, way in w.city_ways:
        line = model.get_valid_line(way)
        yield city["city"], way["id"], len(line), sum(
            intersects_viewport(p * 2, box_of(city)) for p in line
        )


@answer
def road_import_counts(w):
    lengths = group_by_key(
        w.roads, lambda road: road.city, lambda road: geometry.metres(road.line)
    )
    lengths[None] = sum(lengths.values(), [])
    for city in (None, *(box["city"] for box in w.table("city_boxes"))):
        yield city, len(lengths.get(city, ())), math.fsum(lengths.get(city, ()))


@answer
def road_segments_build(w):
    for way_id, piece_no, city, highway, name, line in w.road_segments:
        yield city, way_id, piece_no, highway, name, *line[0], *line[-1], len(line)


@answer
def segment_road_matches(w):
    for piece, segments in w.matches.items():
        for trip, sids in group_by_key(
            segments, lambda s: s.trip, lambda s: s.sid
        ).items():
            yield *piece[:2], *trip, len(sids), min(sids), max(sids)
        if not segments:
            yield *piece[:2], None, None, None, 0, None, None


@answer
def roads_stat_build(w):
    return [(*piece[:3], piece.name, *stats) for piece, stats in w.stats.items()]


@answer
def roads_stat_incremental(w):
    return [
        (*piece[:2], *w.stats[piece], *w.after_deliveries.stats[piece])
        for piece in w.pieces
    ]


@answer
def road_style_scales(w):
    def map_to_scale(value, stops):
        ramp_position = np.interp(value, stops, range(len(stops)))
        return (
            (sum(stop <= value for stop in stops), ramp_position)
            if value
            else (None, None)
        )

    for piece, (count, speed) in w.stats.items():
        yield *piece[:2], *map_to_scale(count, (10, 25, 50, 200)), *map_to_scale(
            speed, (4, 6, 8, 12, 16)
        )


@answer
def road_piece_groups(w):
    return [
        (basis, *piece[:2], value, *group_id)
        for basis, piece, value, group_id in w.piece_groups
    ]


@answer
def road_overviews_build(w):
    groups = group_by_key(
        w.piece_groups, lambda row: (row[0], *row[3], row[2]), lambda row: row[1].line
    )
    for (basis, *key), lines in groups.items():
        chords = [(line[0], line[-1]) for line in lines if line[0] != line[-1]]
        length = round(sum(map(geometry.metres, chords)))
        box = (
            bounds([point for chord in chords for point in chord])
            if chords
            else [None] * 4
        )
        levels = (
            ["detail"] if basis == "count" else ["medium", "low"][: 1 + (length > 100)]
        )
        yield from ((level, *key, len(lines), length, *box) for level in levels)


@answer
def road_stats_by_hour(w):
    for piece, matched in w.matches.items():
        for h, segments in group_by_key(
            matched, lambda segment: hour(segment.trip[1])
        ).items():
            yield *piece[:2], h, *model.trip_count_and_median_speed(segments)


@answer
def road_trips_per_day(w):
    n_days = len({to_date(trip[1]) for trip in w.clean} - {None})
    for piece, matched in w.matches.items():
        by_day = group_by_key(matched, lambda segment: to_date(segment.trip[1]))
        counts = {
            d: n
            for d, segments in by_day.items()
            if d and (n := count_distinct_trips(segments))
        }
        peak_day = min(counts, key=lambda d: (-counts[d], d), default=None)
        yield *piece[:2], len(counts), sum(counts.values()) / (n_days or 1), counts.get(
            peak_day, 0
        ), peak_day


@answer
def road_usage_weekly_change(w):
    ids = defaultdict(set)
    for piece, matched in w.matches.items():
        for trip_id, started_at, _ in {segment.trip for segment in matched}:
            if trip_id is not None and started_at:
                ids[piece.way_id, model.to_week_start(started_at)].add(trip_id)
    start_times = [
        row["started_at"] for row in w.table("routes_raw") if row["started_at"]
    ]
    latest_date = to_date(max(start_times, default=None))
    for way_id, week in {*ids, *((way_id, week + WEEK) for way_id, week in ids)}:
        count = len(ids[way_id, week])
        previous_count = len(ids[way_id, week - WEEK])
        if week <= latest_date:
            yield way_id, week, count, previous_count, count - previous_count


@answer
def top_streets(w):
    for city, city_pieces in group_by_key(
        (p for p in w.pieces if p.name), lambda piece: piece.city
    ).items():
        streets = [
            (
                -count_distinct_trips(s for piece in pieces for s in w.matches[piece]),
                name,
                len(pieces),
            )
            for name, pieces in group_by_key(
                city_pieces, lambda piece: piece.name
            ).items()
        ]
        for rank, (negated_count, name, n_pieces) in enumerate(sorted(streets)[:10], 1):
            if negated_count:
                yield city, rank, name, -negated_count, n_pieces


@answer
def speed_by_highway(w):
    for key, pieces in group_by_key(
        w.pieces, lambda piece: (piece.city, piece.highway)
    ).items():
        if speeds := model.non_null_speeds(
            {s for piece in pieces for s in w.matches[piece]}
        ):
            yield *key, len(speeds), *np.quantile(speeds, (0.15, 0.5, 0.85)) / 10


@answer
def network_coverage(w):
    for city, city_pieces in group_by_key(w.pieces, lambda piece: piece.city).items():
        length_by_piece = {piece: geometry.metres(piece.line) for piece in city_pieces}
        buckets = group_by_key(
            city_pieces,
            lambda piece: model.bucket(w.stats[piece][0]),
            length_by_piece.get,
        )
        total = sum(map(sum, buckets.values()))
        for bucket, lengths in buckets.items():
            yield city, bucket, len(lengths), sum(lengths), (
                sum(lengths) / total if total else None
            )


@answer
def slow_road_stretches(w):
    slow_pieces = sorted(
        (*p[:2], n, kmh) for p, (n, kmh) in w.stats.items() if n >= 5 and 1 <= kmh <= 7
    )
    for run in group_by_key(
        enumerate(slow_pieces), lambda e: (e[1][0], e[1][1] - e[0]), lambda e: e[1]
    ).values():
        way_ids, piece_numbers, counts, speeds = zip(*run)
        yield way_ids[0], min(piece_numbers), max(piece_numbers), min(speeds), max(
            counts
        )


@answer
def segment_nearest_road(w):
    for segment, piece in w.assigned:
        yield *segment.trip, segment.sid, *(
            (*piece[:2], piece.highway) if piece else [None] * 3
        )


@answer
def road_direction_flows(w):
    for piece, segments in group_by_key(
        w.assigned, lambda pair: pair[1], lambda pair: pair[0]
    ).items():
        if piece:
            heading = np.subtract(piece.line[-1], piece.line[0])
            forward = [s for s in segments if np.subtract(s.b, s.a) @ heading > 1e-16]
            backward = [s for s in segments if np.subtract(s.b, s.a) @ heading < -1e-16]
            if forward or backward:
                trip_counts = count_distinct_trips(forward), count_distinct_trips(
                    backward
                )
                yield *piece[:2], *trip_counts, len(forward), len(backward)


@answer
def excluded_way_usage(w):
    for way, classification in zip(w.ways, way_tag_filter(w)):
        way_id, highway, category = classification
        if category not in ("rideable", "no_highway") and (
            line := model.get_valid_line(way)
        ):
            if matched := [
                segment for _, segment in w.near_segments.within(line, 0.00005)
            ]:
                length = sum(segment.tenths for segment in matched) / 10
                yield way_id, category, highway, len(
                    matched
                ), length, count_distinct_trips(matched)


@answer
def road_network_components(w):
    vertex_way_pairs = [
        (vertex, road.way_id) for road in w.roads for vertex in road.line
    ]
    ways_by_vertex = group_by_key(
        vertex_way_pairs, lambda pair: pair[0], lambda pair: pair[1]
    )
    edges = [edge for way_ids in ways_by_vertex.values() for edge in pairwise(way_ids)]
    component_by_way = geometry.components({road.way_id for road in w.roads}, edges)
    sizes = Counter(component_by_way.values())
    return [
        (way_id, component, sizes[component])
        for way_id, component in component_by_way.items()
    ]


@answer
def hotspot_road_reach(w):
    lines = {road.way_id: road.line for road in w.roads}
    adjacency = defaultdict(list)
    for a, b in (edge for line in lines.values() for edge in pairwise(line)):
        adjacency[a].append((b, geometry.vincenty_distance(a, b)))
        adjacency[b].append((a, geometry.vincenty_distance(a, b)))
    node_index = model.BoundingBoxIndex(list(adjacency), lambda node: (node, node))
    centres = [
        hotspot.centre for hotspot in w.hotspots if hotspot.point_type == "start"
    ]
    distances = {
        node: 0.0
        for centre in centres
        for _, node in node_index.within((centre, centre), 0.00025)
    }
    frontier = set(distances)
    while frontier:
        candidates = [
            (neighbour, distances[node] + length)
            for node in frontier
            for neighbour, length in adjacency[node]
        ]
        frontier = set()
        for node, distance in candidates:
            if distance <= 500 and distance < distances.get(node, math.inf):
                distances[node] = distance
                frontier.add(node)
    for way_id, line in lines.items():
        way_distances = [distances[node] for node in set(line) if node in distances]
        yield way_id, len(way_distances), min(way_distances, default=None)


@answer
def trip_endpoints(w):
    return [
        (*endpoint.trip, endpoint.point_type, *endpoint.point)
        for endpoint in w.endpoints
    ]


@answer
def endpoint_clusters(w):
    for endpoint, (role, anchor) in zip(w.endpoints, w.labels):
        yield *endpoint.trip, endpoint.point_type, role, *(anchor or (None, None))


@answer
def hotspots_build(w):
    return [
        (*hotspot.anchor, hotspot.point_type, hotspot.trip_count, *hotspot.centre)
        for hotspot in w.hotspots
    ]


@answer
def hotspot_markers_ranked(w):
    for anchor, point_type, count, _ in w.hotspots:
        rank = 1 + sum(other.trip_count > count for other in w.hotspots)
        yield *anchor, point_type, count, rank, np.interp(count, (5, 100), (4, 30))


@answer
def hotspot_flows(w):
    anchors = {endpoint[:2]: label[1] for endpoint, label in zip(w.endpoints, w.labels)}
    flows = group_by_key(
        w.clean, lambda trip: (anchors[trip, "start"], anchors[trip, "end"])
    )
    for (start, end), trips in flows.items():
        if start and end:
            yield *start, *end, len(trips), *median_length_and_duration(w, trips)


@answer
def hotspot_hourly_balance(w):
    counts = Counter(
        (
            anchor,
            endpoint.point_type,
            hour(endpoint.trip[1 if endpoint.point_type == "start" else 2]),
        )
        for endpoint, (_, anchor) in zip(w.endpoints, w.labels)
    )
    for anchor in {anchor for _, anchor in w.labels} - {None}:
        hourly_counts = [
            (counts[anchor, "start", h], counts[anchor, "end", h]) for h in range(24)
        ]
        net_flows = [ends - starts for starts, ends in hourly_counts]
        yield from (
            (*anchor, h, *hourly_counts[h], net_flows[h], balance)
            for h, balance in enumerate(accumulate(net_flows))
        )


@answer
def hotspots_by_week(w):
    weekly_endpoints = group_by_key(
        (e for e in w.endpoints if e.trip[1]), lambda e: model.to_week_start(e.trip[1])
    )
    weekly_hotspots = {
        week: model.hotspots(
            endpoints, model.dbscan([endpoint.point for endpoint in endpoints])
        )
        for week, endpoints in weekly_endpoints.items()
    }
    for week, hotspots in weekly_hotspots.items():
        for anchor, point_type, count, centre in hotspots:
            previous = [
                h
                for h in weekly_hotspots.get(week - WEEK, ())
                if h.point_type == point_type
            ]
            is_new = all(math.dist(h.centre, centre) > 0.00025 for h in previous)
            yield week, *anchor, point_type, count, *centre, is_new


@answer
def viewport_road_pieces(w):
    features = [(bounds(piece.line), stats) for piece, stats in w.stats.items()]
    for view in filter_by_layers(w, "map_views", "usage", "speed"):
        viewport, stat_index = box_of(view), view["layer"] == "speed"
        values = [
            stats[stat_index]
            for box, stats in features
            if intersects_viewport(box, viewport)
        ]
        n_with_data = sum(value != 0 for value in values)
        yield view["view_id"], view["layer"], len(values), n_with_data, max(
            values, default=None
        )


@answer
def visible_trip_count(w):
    boxes = {trip: bounds(vertices) for trip, vertices in w.route_vertices.items()}
    for view in filter_by_layers(w, "map_views", "routes"):
        candidates = (
            box
            for trip, box in boxes.items()
            if is_in_hour_window(trip, view["slider_hour"])
        )
        yield view["view_id"], sum(
            intersects_viewport(box, box_of(view)) for box in candidates
        )


@answer
def visible_hotspot_total(w):
    for view in filter_by_layers(w, "map_views", "clusters"):
        counts = [
            h.trip_count
            for h in w.hotspots
            if intersects_viewport(h.centre * 2, box_of(view))
        ]
        yield view["view_id"], len(counts), sum(counts)


@answer
def city_layer_totals(w):
    layers = (
        [bounds(vertices) for vertices in w.route_vertices.values()],
        [bounds(piece.line) for piece in w.pieces],
        [hotspot.centre * 2 for hotspot in w.hotspots],
    )
    for _, _, city_id, name, *viewport in city_catalog_flatten(w):
        yield city_id, name, *(
            sum(intersects_viewport(box, viewport) for box in boxes) for boxes in layers
        )


@answer
def probe_roads(w):
    for probe, location in get_probe_locations(w, "usage", "speed"):
        if location and (piece := w.piece_at(location)):
            count, speed = w.stats[piece]
            yield probe["probe_id"], *piece[
                :2
            ], piece.name or None, count, speed or None
        else:
            yield probe["probe_id"], *[None] * 5


@answer
def probe_routes(w):
    lines = [
        (trip, line) for trip, parts in w.simplified.items() for line in parts.values()
    ]
    route_index = model.BoundingBoxIndex(lines, lambda pair: pair[1])
    for probe, location in get_probe_locations(w, "routes"):
        matches = route_index.within((location, location), 0.0002) if location else ()
        candidates = [
            (d, trip)
            for d, (trip, _) in matches
            if is_in_hour_window(trip, probe["slider_hour"])
        ]
        nearest_trip = model.select_nearest(candidates, nulls_first) or [None] * 3
        yield probe["probe_id"], len({trip for _, trip in candidates}), *nearest_trip


@answer
def probe_hotspots(w):
    hotspot_index = model.BoundingBoxIndex(
        w.hotspots, lambda hotspot: (hotspot.centre, hotspot.centre)
    )
    for probe, location in get_probe_locations(w, "clusters"):
        hotspot = location and model.select_nearest(
            hotspot_index.within((location, location), 0.0002), lambda h: h[:2]
        )
        yield probe["probe_id"], *(
            (*hotspot.anchor, *hotspot[1:3]) if hotspot else [None] * 4
        )


@answer
def road_tile_assign(w):
    for piece in w.pieces:
        for z in ZOOMS:
            yield from (
                (z, *tile, *piece[:2])
                for tile in geometry.covering_tiles(piece.line, z)
            )


@answer
def road_tile_clip(w):
    for tile, features in w.road_tiles.items():
        yield from (
            (*tile, *piece[:2], *edge)
            for piece, edges in features.items()
            for edge in edges
        )


@answer
def route_tiles_publish(w):
    for tile, features in w.route_tiles.items():
        hours = {hour(trip[1]) for trip in features} - {None}
        hour_range = min(hours, default=None), max(hours, default=None)
        yield *tile, len(features), sum(features.values()), *hour_range


@answer
def road_tiles_publish(w):
    for tile, features in w.road_tiles.items():
        counts, speeds = zip(*(w.stats[piece] for piece in features))
        n_edges = sum(map(len, features.values()))
        yield *tile, len(features), n_edges, sum(map(bool, counts)), sum(counts), max(
            speeds
        )


@answer
def hotspot_tiles_publish(w):
    for anchor, point_type, count, centre in w.hotspots:
        for z in ZOOMS:
            (x, px), (y, py) = (divmod(c, 1) for c in geometry.tile_position(centre, z))
            if geometry.is_valid_tile(z, x, y):
                pixel = round(px * 4096), round(py * 4096)
                yield z, int(x), int(y), *anchor, point_type, count, *pixel


@answer
def road_tiles_refresh(w):
    updated_stats = w.after_deliveries.stats
    for tile, features in w.road_tiles.items():
        if n_changed := sum(
            updated_stats[piece] != w.stats[piece] for piece in features
        ):
            yield *tile, n_changed, len(features), sum(
                updated_stats[piece][0] for piece in features
            )


@answer
def overview_tiles_serve(w):
    groups = [row for row in road_overviews_build(w) if row[-1] is not None]
    requests = filter_by_layers(w, "tile_requests", "trip_stat")
    request_ids = group_by_key(
        requests, lambda r: (r["z"], r["x"], r["y"]), lambda r: r["request_id"]
    )
    for z, tiles in group_by_key(
        (t for t in request_ids if geometry.is_valid_tile(*t)), lambda tile: tile[0]
    ).items():
        level = "detail" if z >= 12 else "medium" if z >= 9 else "low"
        ranges = [
            (geometry.tile_range([g[6:8], g[8:]], z), g)
            for g in groups
            if g[0] == level
        ]
        for tile in tiles:
            features = [
                g
                for tile_range, g in ranges
                if intersects_viewport(tile_range, tile[1:] * 2)
            ]
            totals = (
                len(features),
                sum(g[4] for g in features),
                max((g[3] for g in features), default=None),
            )
            yield *tile, level, len(set(request_ids[tile])), *totals


@answer
def fix_density_pyramid(w):
    bins = defaultdict(list)
    for trip, line in w.routes.items():
        for z in ZOOMS:
            for point in line:
                position = geometry.tile_position(point, z)
                (x, i), (y, j) = (
                    divmod(math.floor(16 * coord), 16) for coord in position
                )
                if geometry.is_valid_tile(z, x, y):
                    bins[z, x, y, i, j].append(trip[0])
    return [(*key, len(ids), len(set(ids) - {None})) for key, ids in bins.items()]


@answer
def stream_trips_ingest(w):
    records = w.distinct("routes_raw")
    daily_paths = group_by_key(
        records, lambda r: (r["city"], to_date(r["started_at"])), lambda r: r["path"]
    )
    for key, paths in daily_paths.items():
        valid_paths = [
            path or "" for path in paths if path is None or model.parse_json(path)
        ]
        yield *key, len(valid_paths), len(paths) - len(valid_paths), sum(
            map(len, valid_paths)
        )


@answer
def stream_routes_clean(w):
    return [row[:6] for row in routes_clean_build(w)]


@answer
def stream_roads_stat(w):
    return [(*piece[:2], *stats) for piece, stats in w.stats.items()]


@answer
def stream_hourly_trips(w):
    hourly_ids = defaultdict(set)
    window_ids = defaultdict(set)
    for row in w.table("routes_raw"):
        if row["trip_id"] is not None and row["started_at"]:
            start = row["started_at"].replace(minute=0, second=0, microsecond=0)
            hourly_ids[row["city"], start].add(row["trip_id"])
            for offset in range(-2, 3):
                window_ids[row["city"], start + datetime.timedelta(hours=offset)].add(
                    row["trip_id"]
                )
    return [(*key, len(hourly_ids[key]), len(ids)) for key, ids in window_ids.items()]


@answer
def stream_endpoint_cells(w):
    cells = defaultdict(lambda: {"start": set(), "end": set()})
    for row in w.table("routes_raw"):
        for endpoint, time in zip(
            ReferenceDataset(w.folder, routes_raw=[row]).endpoints, trip_of(row)[1:]
        ):
            if row["trip_id"] is not None and time:
                cells[(time.date(), *grid_cell(endpoint.point, 2000))][
                    endpoint.point_type
                ].add(row["trip_id"])
    return [(*key, len(ids["start"]), len(ids["end"])) for key, ids in cells.items()]


@answer
def stream_road_tile_requests(w):
    rows = filter_by_layers(w, "tile_requests", "roads_stat")
    requests = {(row["request_id"], row["z"], row["x"], row["y"]) for row in rows}
    valid_tiles = {
        request[1:] for request in requests if geometry.is_valid_tile(*request[1:])
    }
    counts = Counter()
    for z in {tile[0] for tile in valid_tiles}:
        for piece in w.pieces:
            candidates = valid_tiles.intersection(
                (z, *t) for t in geometry.covering_tiles(piece.line, z)
            )
            counts.update(
                tile for tile in candidates if geometry.visible_edges(piece.line, *tile)
            )
    for request in requests:
        n_pieces = counts[request[1:]]
        if request[1:] in valid_tiles:
            yield *request, "ok" if n_pieces else "empty", n_pieces
        else:
            yield *request, "invalid", None


@answer
def trip_detours(w):
    edges = list({(a, b) for road in w.roads for a, b in pairwise(road.line) if a != b})
    edge_index = model.BoundingBoxIndex(edges, lambda edge: edge)
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append((b, geometry.vincenty_distance(a, b)))
        adjacency[b].append((a, geometry.vincenty_distance(a, b)))

    def snap_to_edges(point):
        matches = edge_index.within((point, point), 0.0002)
        return {
            edge: geometry.nearest_point_on_edge(point, *edge) for _, edge in matches
        }

    def get_node_distances(point, snaps):
        return [
            (geometry.metres([point, snaps[edge], node]), node)
            for edge in snaps
            for node in edge
        ]

    for trip, valid_segments in w.clean.items():
        start, end = valid_segments[0].a, valid_segments[-1].b
        start_snaps, end_snaps = snap_to_edges(start), snap_to_edges(end)
        path_lengths = [
            geometry.metres([start, start_snaps[e], end_snaps[e], end])
            for e in start_snaps.keys() & end_snaps
        ]
        queue, targets, visited = (
            sorted(get_node_distances(start, start_snaps)),
            get_node_distances(end, end_snaps),
            set(),
        )
        while queue and end_snaps and queue[0][0] < min(path_lengths, default=math.inf):
            distance, node = heapq.heappop(queue)
            if node not in visited:
                visited.add(node)
                path_lengths += [
                    distance + remaining
                    for remaining, target in targets
                    if target == node
                ]
                for neighbour, length in adjacency[node]:
                    heapq.heappush(queue, (distance + length, neighbour))
        shortest = min(path_lengths, default=None)
        length = w.lengths[trip]
        status = (
            "ok"
            if path_lengths
            else "unconnected" if start_snaps and end_snaps else "off_road"
        )
        yield *trip, status, length, shortest, (
            shortest / length if path_lengths and length else None
        )
