"""SQL expressions for the map's value scales and time filter."""

from collections.abc import Sequence
from itertools import pairwise

# Scale breakpoints for trips per road piece, speed in km/h, start hour, and trips per hotspot.
USAGE_STOPS = (10, 25, 50, 200)
SPEED_STOPS = (4, 6, 8, 12, 16)
HOUR_STOPS = (0, 6, 12, 18, 23)
MARKER_STOPS = (5, 100)
# Marker radii in pixels at the two marker stops, and the overflow bucket of the usage scale.
MARKER_RADII = (4, 30)
TOP_USAGE_BUCKET = 250
# Time-of-day labels by exact hour; all other hours are labelled night.
DAY_PARTS = {6: "morning", 12: "day", 18: "evening"}
# The time slider selects this many hours on either side of its position.
SLIDER_RADIUS_HOURS = 2


def band_index(value: str, stops: Sequence[int]) -> str:
    """Count the stops less than or equal to ``value``."""
    return f"({' + '.join(f'CAST({value} >= {stop} AS INT)' for stop in stops)})"


def interpolate_stops(value: str, stops: Sequence[int]) -> str:
    """Linearly interpolate ``value`` to a zero-based stop index, clamped at both ends."""
    position = " + ".join(
        f"least(greatest(({value} - {low}) / {high - low}, 0D), 1D)"
        for low, high in pairwise(stops)
    )
    return f"IF({value} IS NULL, NULL, {position})"


def usage_bucket(trip_count: str) -> str:
    """Bucket a trip count: 0 if unused, else the next higher stop or ``TOP_USAGE_BUCKET``."""
    when_clauses = " ".join(
        f"WHEN {trip_count} < {stop} THEN {stop}" for stop in USAGE_STOPS
    )
    return (
        f"CASE WHEN {trip_count} = 0 THEN 0 {when_clauses} ELSE {TOP_USAGE_BUCKET} END"
    )


def marker_radius(trip_count: str) -> str:
    """Return a hotspot's marker radius in pixels."""
    min_radius, max_radius = MARKER_RADII
    return f"({min_radius} + {max_radius - min_radius} * {interpolate_stops(trip_count, MARKER_STOPS)})"


def day_part(hour: str) -> str:
    """Return the time-of-day label for an exact match in ``DAY_PARTS``, otherwise 'night'."""
    when_clauses = " ".join(
        f"WHEN {start} THEN '{label}'" for start, label in DAY_PARTS.items()
    )
    return f"CASE {hour} {when_clauses} ELSE 'night' END"


def hours_around(hour: str, radius: int = SLIDER_RADIUS_HOURS) -> str:
    """Return an array of the hours within ``radius`` of ``hour``, without wrapping at midnight."""
    hours = f"sequence(greatest({hour} - {radius}, 0), least({hour} + {radius}, 23))"
    return f"IF({hour} BETWEEN {-radius} AND {23 + radius}, {hours}, array())"
