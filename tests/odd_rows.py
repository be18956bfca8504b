"""Edge-case rows for every input table. All data, including the malformed text, is synthetic."""

import datetime
import json
import math

from tests.brute_force.geometry import tile_position
from tests.support import (
    BASE_TIMESTAMP,
    offset_point,
    box,
    make_way_edit,
    northward_points,
    to_path_json,
    make_trip_record,
    way,
)

EDGE_CASE_PATHS = [
    None,
    "",
    "null",
    "[1, 2]",
    '{"coordinates": 7}',
    '{"coordinates": {"lat": 55.75, "lng": 37.6}}',
    '{"Coordinates": [{"lat": 55.75, "lng": 37.6}]}',
    '{"coordinates":[{"lat":55.75,"lng":37.6}]} trailing',
    '{"coordinates":[{"lat":55.75,"lng":37.6}]}}',
    '{"coordinates":[{"lat":55.75,"lng":37.6},]}',
    '{"coordinates":[{"lat":NaN,"lng":37.6}]}',
    "{'coordinates':[{'lat':55.75,'lng':37.6}]}",
    '{"coordinates":[{"lat":055.75,"lng":37.6}]}',
    '{"coordinates":[5,"0.0",null,[0.0],true,{},{"LAT":55.75,"lng":37.6},{"lat":true,"lng":[1]}]}',
    '{"coordinates":[{"lat":0.000000,"lng":0.00},{"lat":0.0e0,"lng":1e-4},{"lat":-0.0,"lng":1}]}',
    '{"coordinates":[{"lat":10.0,"lng":0.05},{"lat":"NaN","lng":"1d"},'
    '{"lat":10.0,"lng":"0.0501"}]}',
    '{"v":"0.0","coordinates":[{"lat":55.75,"lng":37.6,"gps":{"hdop":0.0}},'
    '{"lat":55.7501,"lng":37.6,"note":"a},{ 0.0"},{"note":"é0.0","lat":55.7502,"lng":37.6},'
    '{"lat":1,"lat":55.7503,"lng":37.6,"x":"v0.0_"}],"tail":{"coordinates":[]}}',
    '\n{ "coordinates" :\t[ { "lng" : 37.6 , "lat" : 55.75 } , {"lat":5.57501E1,"lng":37.6} ] }\n',
]

_STRAIGHT_PATH = northward_points(0, 1, 2, 3)
_LATER_TIMESTAMP = datetime.datetime(2024, 7, 20)
_CSV_PATH = '"{}"'.format(to_path_json(_STRAIGHT_PATH).replace('"', '""'))
_CSV_TIMES = "2024-06-03 10:00:00,2024-06-03 10:00:09"


def _make_trips():
    return [
        *(
            make_trip_record(f"odd path {i}", path)
            for i, path in enumerate(EDGE_CASE_PATHS)
        ),
        *[make_trip_record("repeated", _STRAIGHT_PATH)] * 3,
        make_trip_record("repeated", _STRAIGHT_PATH, city=None),
        make_trip_record("repeated", _STRAIGHT_PATH, seconds=30),
        make_trip_record("pooled", _STRAIGHT_PATH),
        make_trip_record("pooled", northward_points(0, 1.5, east=-0.5)),
        make_trip_record("", _STRAIGHT_PATH, city=""),
        make_trip_record(None, _STRAIGHT_PATH),
        make_trip_record(None, northward_points(3, 2, 1), started_at=None),
        make_trip_record("no duration", _STRAIGHT_PATH, seconds=0),
        make_trip_record("no end", _STRAIGHT_PATH, seconds=None),
        make_trip_record("backwards in time", northward_points(0, 0, 1, 2), seconds=-9),
        make_trip_record("a microsecond", northward_points(0, 1, 900000), seconds=1e-6),
        make_trip_record(
            "clock change", _STRAIGHT_PATH, 3000, datetime.datetime(2024, 3, 31, 2, 30)
        ),
        make_trip_record("parked", northward_points(2, 2, 2), seconds=20),
        make_trip_record(
            "ring",
            [
                offset_point(0, 0),
                offset_point(2, 0),
                offset_point(2, 2),
                offset_point(0, 2),
                offset_point(0, 0),
            ],
        ),
        make_trip_record(
            "tiny ring",
            [
                offset_point(0, 0),
                offset_point(0.1, 0),
                offset_point(0.1, 0.1),
                offset_point(0, 0),
            ],
        ),
        make_trip_record(
            "sewn across a jump",
            [
                offset_point(0, 2),
                offset_point(0, 4),
                offset_point(0, 90),
                offset_point(0, 0),
                offset_point(0, 2),
            ],
        ),
        make_trip_record(
            "head to head",
            [
                offset_point(0, 0),
                offset_point(0, 2),
                offset_point(0, 90),
                offset_point(0, 4),
                offset_point(0, 2),
            ],
        ),
        make_trip_record(
            "crosses the motorway", [offset_point(19, 5), offset_point(21, 5)]
        ),
        make_trip_record(
            "polar", [(10.0, 89.9999), (10.001, 89.9998), (10.0, 89.9997)]
        ),
        make_trip_record(
            "edge of the map",
            [(179.9998, -85.0510), (179.9999, -85.0512), (180.0, -85.0513)],
        ),
        *(
            make_trip_record(f"origin {i}", [(-0.0001, -0.0001), (0.00005, 1e-5 * i)])
            for i in range(1, 7)
        ),
    ]


def _make_ways():
    return [
        *[way(1, northward_points(0, 4.5), name="Test Lane")] * 2,
        way(2, northward_points(0, 4.5), "cycleway", name="Twin of Test Lane"),
        {**way(1, None), "type": "node"},
        way(3, northward_points(4.5, 5), name=""),
        way(4, northward_points(2, 2, east=1)),
        way(
            5,
            [
                offset_point(1, 0),
                offset_point(1, 0),
                offset_point(1.2, 1),
                offset_point(1.2, 1),
                offset_point(1.3, 0),
                offset_point(1.5, 3),
                offset_point(1.5, 3),
            ],
        ),
        way(
            6,
            [
                offset_point(3, 3),
                offset_point(3.4, 3),
                offset_point(3.4, 3.3),
                offset_point(3, 3.3),
                offset_point(3, 3),
            ],
        ),
        way(
            7,
            [offset_point(-3, 1), offset_point(3, 1.3)],
            name=None,
            level="",
            indoor="Yes",
            layer="-6",
        ),
        way(-10, [offset_point(-60, 45), offset_point(-45, 60)]),
        way(9, [offset_point(-55, 40), offset_point(-40, 55)]),
        way(10, [offset_point(50, 50), offset_point(55, 55)]),
        way(11, [offset_point(20, -40), offset_point(20.1, 40)], "motorway"),
        way(12, northward_points(0, 1), layer="-20"),
        way(13, northward_points(0, 1), None),
        way(14, [offset_point(0, 0), None, offset_point(0, 1)]),
        way(15, [offset_point(0, 0), (37.6, None)]),
        way(16, [offset_point(0, 0), (37.6, 90.5)]),
        way(17, [offset_point(0, 0), (math.nan, 55.75)]),
        way(18, []),
        way(19, [(-0.0002, -0.0000001), (0.0002, 0.0000001)], name="Ägatan \U0001f6f4"),
    ]


def _make_downloads():
    valid_ways = [
        way(1, northward_points(0, 1), name="first"),
        way(1, northward_points(0, 2), name="second"),
    ]
    malformed = [
        {**way(2, None), "geometry": "none"},
        7,
        None,
        way(None, _STRAIGHT_PATH),
    ]
    untagged = way(3, _STRAIGHT_PATH, None)
    bodies = {
        "odd/a/Testville.json": json.dumps(
            {"elements": [*malformed, untagged, *valid_ways]}
        ),
        "odd/b/Testville.json": json.dumps(
            {"elements": [way(1, _STRAIGHT_PATH), way(4, _STRAIGHT_PATH)]}
        ),
        "odd/b/testville.json": json.dumps({"elements": [way(5, _STRAIGHT_PATH)]}),
        "odd/b/007.json": json.dumps({"elements": valid_ways}) + " trailing",
        "odd/b/Origin.json": json.dumps([{"elements": valid_ways}]),
        "odd/c/Origin.json.bak": json.dumps({"elements": valid_ways}),
        "Origin.json": '{"elements": {"type": "way"}}',
    }
    return [{"file_path": path, "body": body} for path, body in bodies.items()]


def _make_csv_lines():
    files = {
        "odd/header only.csv": [],
        "odd/good.csv": [
            f'"a,""b""",{_CSV_PATH},{_CSV_TIMES}',
            ",,,",
            '"",null,"2024-02-29 23:59:59.123456",',
            f' spaced ,"""\U0001f6f4""",{_CSV_TIMES}',
        ],
        "odd/bad.csv": [
            f"fine,{_CSV_PATH},{_CSV_TIMES}",
            f'a,"",{_CSV_TIMES}',
            f"a,{{}} x,{_CSV_TIMES}",
            f"a,{{'a':1}},{_CSV_TIMES}",
            f"a,NaN,{_CSV_TIMES}",
            f'a,"1,2",{_CSV_TIMES}',
            f'a,{{}},{_CSV_TIMES},"',
            f"a,{{}},{_CSV_TIMES},",
            'a,{},"",',
            *(
                f"a,{{}},{time},"
                for time in (
                    "2023-02-29 10:00:00",
                    "2024-06-03T10:00:00",
                    "2024-06-03 10:00:60",
                    "2024-06-03 25:00:00",
                    "2024-6-3 10:00:00",
                    "2024-06-03 10:00:00.1234567",
                    "2024-06-03 10:00:00 ",
                    "0000-01-01 00:00:00",
                )
            ),
        ],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(['a header "that is never read', *lines], 1)
    ]


def _make_views():
    viewports = [
        (offset_point(0, 0), offset_point(0, 0)),
        (offset_point(-9, -9), offset_point(0, 0)),
        (offset_point(0, 3), offset_point(9, 9)),
        (offset_point(9, -9), offset_point(-9, 9)),
        ((None, 55.0), (38.0, 56.0)),
        ((37.0, 55.0), (math.nan, 56.0)),
        ((-math.inf, -1e300), (math.inf, 1e300)),
    ]
    layers = [("routes", h) for h in (10, 12, 13, None, 25, 2**31 - 1)]
    layers += [("usage", None), ("speed", 3), ("clusters", None), ("Routes", 10)]
    views = [
        box(*viewport, layer=layer, slider_hour=hour)
        for viewport in viewports
        for layer, hour in layers
    ]
    return [{**view, "view_id": -n} for n, view in enumerate(views, 1)]


def _make_probes():
    points = [
        offset_point(0, 0),
        offset_point(0, 0),
        offset_point(0, 1.5),
        offset_point(0, 40),
        (0.0, 0.0),
    ]
    points += [(None, 55.75), (math.inf, 1e30)]
    layers = [
        ("routes", 10),
        ("routes", None),
        ("usage", None),
        ("clusters", 0),
        (None, 10),
    ]
    probes = [(*layer, *point) for point in points for layer in layers]
    columns = ("probe_id", "layer", "slider_hour", "lng", "lat")
    return [dict(zip(columns, (-n, *probe))) for n, probe in enumerate(probes, 1)]


def _make_requests():
    tiles = [
        (z, *map(int, tile_position(offset_point(0, 1), z)))
        for z in (0, 8, 9, 12, 19, 22, 23)
    ]
    tiles += [(-1, 0, 0), (40, 0, 0), (5, 32, 0), (5, 0, -1), (None, 1, 1), (5, 0, 0)]
    requests = [
        (layer, *tile) for tile in tiles for layer in ("roads_stat", "trip_stat")
    ]
    columns = ("request_id", "requested_at", "layer", "z", "x", "y")
    return [
        dict(zip(columns, (-n, BASE_TIMESTAMP, *r))) for n, r in enumerate(requests, 1)
    ] * 2


def make_edge_case_rows():
    """Return the edge-case rows, keyed by input table name."""
    base_city = {
        "id": "home",
        "name": "Testville",
        "bounds": [offset_point(-50, -50), offset_point(50, 50)],
    }
    return {
        "routes_raw": _make_trips(),
        "route_updates": [
            make_trip_record(
                "repeated", northward_points(3, 4), delivered_at=_LATER_TIMESTAMP
            ),
            make_trip_record(
                "repeated", northward_points(3, 4), delivered_at=_LATER_TIMESTAMP
            ),
            make_trip_record(
                "repeated", northward_points(3, 4.5), delivered_at=_LATER_TIMESTAMP
            ),
            make_trip_record(
                "repeated", northward_points(9, 8), delivered_at=BASE_TIMESTAMP
            ),
            make_trip_record(
                "parked",
                northward_points(2, 2, 2),
                seconds=20,
                delivered_at=_LATER_TIMESTAMP,
            ),
            make_trip_record("ring", None, delivered_at=_LATER_TIMESTAMP),
            make_trip_record(
                None, _STRAIGHT_PATH, seconds=4, delivered_at=_LATER_TIMESTAMP
            ),
            *(
                make_trip_record(
                    f"origin {i}", _STRAIGHT_PATH, delivered_at=_LATER_TIMESTAMP
                )
                for i in range(1, 7)
            ),
        ],
        "trip_csv_lines": _make_csv_lines(),
        "osm_elements": _make_ways(),
        "osm_changes": [
            *(
                make_way_edit(1, 3),
                make_way_edit(1, 2, _STRAIGHT_PATH),
                make_way_edit(1, 3),
            ),
            *(
                make_way_edit(3, 2),
                make_way_edit(3, 3, northward_points(7, 8), name="back again"),
            ),
            make_way_edit(4, 2, _STRAIGHT_PATH, highway="steps"),
            make_way_edit(5, 2, [offset_point(0, 0)]),
            make_way_edit(7, 2, [(0.0, 0.0), (0.0001, 0.0)]),
            make_way_edit(11, 2, _STRAIGHT_PATH),
            make_way_edit(404, 2),
        ],
        "osm_files": _make_downloads(),
        "city_boxes": [
            box(offset_point(-50, -50), offset_point(50, 50), city="Testville"),
            box(offset_point(0, 4.5), offset_point(0, 4.5), city="007"),
            box(
                offset_point(50, -50),
                offset_point(-50, 50),
                city="Inside/out: 100% [*]",
            ),
            box(offset_point(2, 2), offset_point(4, 4), city=""),
            box((-0.01, -0.01), (0.01, 0.01), city="Origin"),
        ],
        "city_groups": [
            {"name": None, "cities": None},
            {
                "name": "Odd",
                "cities": [
                    base_city,
                    None,
                    base_city,
                    {"id": None, "bounds": [[37.0], None]},
                ],
            },
        ],
        "map_views": _make_views(),
        "map_probes": _make_probes(),
        "tile_requests": _make_requests(),
    }
