"""Reference implementations of standard geometry algorithms on (x, y) tuples."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise


def vincenty_distance(p, q):
    """Return the WGS84 distance in metres between two points, using Vincenty's inverse formula."""
    if p == q:
        return 0.0
    a, f = 6378137.0, 1 / 298.257223563
    b = a * (1 - f)
    u1, u2 = (math.atan((1 - f) * math.tan(math.radians(point[1]))) for point in (p, q))
    s1 = math.sin(u1)
    c1 = math.cos(u1)
    s2 = math.sin(u2)
    c2 = math.cos(u2)
    delta_lng = lam = math.radians(q[0] - p[0])
    for _ in range(200):
        sin_s = math.hypot(c2 * math.sin(lam), c1 * s2 - s1 * c2 * math.cos(lam))
        if sin_s == 0:
            return 0.0
        cos_s = s1 * s2 + c1 * c2 * math.cos(lam)
        sigma = math.atan2(sin_s, cos_s)
        sin_a = c1 * c2 * math.sin(lam) / sin_s
        cos2_a = 1 - sin_a**2
        m = cos_s - 2 * s1 * s2 / cos2_a if cos2_a else 0.0
        c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
        prev_lam = lam
        lam = delta_lng + (1 - c) * f * sin_a * (
            sigma + c * sin_s * (m + c * cos_s * (2 * m * m - 1))
        )
        if abs(lam - prev_lam) <= 1e-14 * abs(lam):
            break
    u = cos2_a * (a * a - b * b) / (b * b)
    coef_a = 1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))
    coef_b = u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))
    inner = cos_s * (2 * m * m - 1) - coef_b / 6 * m * (4 * sin_s**2 - 3) * (
        4 * m * m - 3
    )
    return b * coef_a * (sigma - coef_b * sin_s * (m + coef_b / 4 * inner))


def metres(line):
    return sum(vincenty_distance(p, q) for p, q in pairwise(line))


def bounds(points):
    xs, ys = zip(*points)
    return min(xs), min(ys), max(xs), max(ys)


def intersects_viewport(box, viewport):
    if None in viewport or viewport[0] > viewport[2] or viewport[1] > viewport[3]:
        return False
    return (
        box[0] <= viewport[2]
        and box[2] >= viewport[0]
        and box[1] <= viewport[3]
        and box[3] >= viewport[1]
    )


def point_to_edge_distance(p, a, b):
    x = p[0] - a[0]
    y = p[1] - a[1]
    dx = b[0] - a[0]
    dy = b[1] - a[1]
    t = max(0, min(1, (x * dx + y * dy) / (dx * dx + dy * dy))) if a != b else 0
    return math.hypot(x - t * dx, y - t * dy)


def nearest_point_on_edge(p, a, b):
    p, a, b = (complex(*point) for point in (p, a, b))
    projection = a + max(0, min(1, ((p - a) / (b - a)).real)) * (b - a)
    return projection.real, projection.imag


def point_to_line_distance(p, line):
    return min(point_to_edge_distance(p, a, b) for a, b in pairwise(line))


def line_to_line_distance(line_a, line_b):
    def orientation(a, b, p):
        return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])

    for a, b in pairwise(line_a):
        for c, d in pairwise(line_b):
            if (
                orientation(a, b, c) * orientation(a, b, d) < 0
                and orientation(c, d, a) * orientation(c, d, b) < 0
            ):
                return 0.0
    return min(
        *(point_to_line_distance(p, line_b) for p in line_a),
        *(point_to_line_distance(p, line_a) for p in line_b),
    )


def clip(a, b, box):
    """Clip an edge to a bounding box using exact arithmetic. Return None if they are disjoint."""
    if all(intersects_viewport((*point, *point), box) for point in (a, b)):
        return a, b
    if not intersects_viewport(bounds([a, b]), box):
        return None
    a, b = ([Fraction(value) for value in point] for point in (a, b))
    t_min, t_max = Fraction(0), Fraction(1)
    for axis in (0, 1):
        if delta := b[axis] - a[axis]:
            t_bounds = sorted(
                (Fraction(boundary) - a[axis]) / delta for boundary in box[axis::2]
            )
            t_min, t_max = max(t_min, t_bounds[0]), min(t_max, t_bounds[1])
    if t_min > t_max:
        return None
    return tuple(
        tuple(a[i] + (b[i] - a[i]) * t for i in (0, 1)) for t in (t_min, t_max)
    )


def line_substring(line, start, end):
    """Return the part of a line between two fractions of its planar length."""
    offsets = [0.0]
    for a, b in pairwise(line):
        offsets.append(offsets[-1] + math.dist(a, b))

    def interpolate(offset):
        for (a, b), (low, high) in zip(pairwise(line), pairwise(offsets)):
            if low <= offset < high:
                t = (offset - low) / (high - low)
                return a[0] + (b[0] - a[0]) * t, a[1] + (b[1] - a[1]) * t
        return line[-1]

    start, end = start * offsets[-1], end * offsets[-1]
    return (
        interpolate(start),
        *(p for p, d in zip(line, offsets) if start < d < end),
        interpolate(end),
    )


def merge_segments(segments):
    """Merge (sid, start, end) segments into unbranched lines, returned as (min sid, vertices)."""
    remaining = {sid: (a, b) for sid, a, b in segments if a != b}
    sids_by_node = defaultdict(list)
    for sid, endpoints in remaining.items():
        for endpoint in endpoints:
            sids_by_node[endpoint].append(sid)
    parts = []
    for first_sid in sorted(remaining):
        if first_sid in remaining:
            line = list(remaining.pop(first_sid))
            for _ in ("forwards", "backwards"):
                while len(sids_by_node[line[-1]]) == 2 and (
                    next_sids := remaining.keys() & sids_by_node[line[-1]]
                ):
                    a, b = remaining.pop(next_sids.pop())
                    line.append(b if a == line[-1] else a)
                line.reverse()
            parts.append((first_sid, line))
    return parts


def douglas_peucker(line, tolerance):
    distances = [point_to_edge_distance(p, line[0], line[-1]) for p in line[1:-1]]
    if not distances or max(distances) <= tolerance:
        return [line[0], line[-1]]
    i = distances.index(max(distances)) + 1
    return douglas_peucker(line[: i + 1], tolerance)[:-1] + douglas_peucker(
        line[i:], tolerance
    )


def tile_position(point, z):
    mercator_y = math.asinh(math.tan(math.radians(point[1])))
    return (point[0] + 180) / 360 * 2**z, (1 - mercator_y / math.pi) / 2 * 2**z


def is_valid_tile(z, x, y):
    return None not in (z, x, y) and 0 <= z <= 22 and 0 <= x < 2**z and 0 <= y < 2**z


def tile_range(points, z):
    return tuple(map(math.floor, bounds([tile_position(p, z) for p in points])))


def covering_tiles(points, z):
    x0, y0, x1, y1 = tile_range(points, z)
    return [
        (x, y)
        for x in range(x0, x1 + 1)
        for y in range(y0, y1 + 1)
        if is_valid_tile(z, x, y)
    ]


def visible_edges(line, z, x, y):
    """Clip a line to a buffered tile and return (edge_no, px1, py1, px2, py2) for each edge.

    Edges that have zero length after rounding to pixels are dropped.
    """
    pixels = [
        ((X - x) * 4096, (Y - y) * 4096) for X, Y in (tile_position(p, z) for p in line)
    ]
    edges = []
    for edge_no, (a, b) in enumerate(pairwise(pixels), 1):
        if clipped := clip(a, b, (-64, -64, 4160, 4160)):
            a, b = (tuple(map(round, point)) for point in clipped)
            if a != b:
                edges.append((edge_no, *a, *b))
    return edges


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, labels = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels
