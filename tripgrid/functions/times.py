"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

``timestampdiff`` and ``date_trunc`` convert through the session time zone and give incorrect results
around daylight saving transitions. These expressions avoid that problem.
"""

MICROS_PER_SECOND = 1_000_000

TRIP_DURATION_MICROS = "((finished_at - started_at) div INTERVAL '0.000001' SECOND)"
START_DATE = "CAST(started_at AS DATE)"


def hour_start(timestamp: str) -> str:
    """Truncate ``timestamp`` to the hour."""
    midnight = f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"
    return f"({midnight} + make_dt_interval(0, hour({timestamp})))"


def week_start(timestamp: str) -> str:
    """Return the date of the Monday that starts the week containing ``timestamp``."""
    return f"trunc(CAST({timestamp} AS DATE), 'week')"
