"""Colour scale values for styling the map's road and route layers."""

from pyspark.sql import DataFrame

from tripgrid.functions import scales


def style_roads(road_stats: DataFrame) -> DataFrame:
    """Add colour band and ramp columns for usage and speed. A value of 0 (no data) yields nulls."""
    usage = "nullif(trip_count, 0)"
    speed = "nullif(CAST(med_speed AS BIGINT), 0)"
    return road_stats.selectExpr(
        "*",
        f"{scales.band_index(usage, scales.USAGE_STOPS)} AS usage_band",
        f"{scales.interpolate_stops(usage, scales.USAGE_STOPS)} AS usage_ramp",
        f"{scales.band_index(speed, scales.SPEED_STOPS)} AS speed_band",
        f"{scales.interpolate_stops(speed, scales.SPEED_STOPS)} AS speed_ramp",
    )


def style_routes(routes: DataFrame) -> DataFrame:
    """Add the start hour's position on the time-of-day colour ramp, and its ``day_part``."""
    return routes.selectExpr(
        "*",
        f"{scales.interpolate_stops('hour', scales.HOUR_STOPS)} AS hour_ramp",
        f"{scales.day_part('hour')} AS day_part",
    )
