"""Road network usage reports by time, street, road type and direction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tripgrid.functions.geodesy import length_m
from tripgrid.functions.planar import Box, Edge
from tripgrid.functions.scales import usage_bucket
from tripgrid.functions.sql import double, exprs, sum_of_tenths
from tripgrid.functions.times import START_DATE, week_start
from tripgrid.operators import districts, matching, road_stats, ways
from tripgrid.runtime import checkpoint
from tripgrid.schemas import LINE_TYPE, PIECE_KEY

SPEED_QUANTILES = {"p15_kmh": 0.15, "p50_kmh": 0.5, "p85_kmh": 0.85}
# A trip matches an excluded way if it comes within this planar distance, in degrees.
TOUCH_RADIUS_DEG = 0.00005

# Direction is undefined for dot products below this magnitude, in square degrees.
_DIRECTION_EPSILON = 1e-16
_TRIP_COUNT = "count(DISTINCT trip_id) AS trip_count"


def stats_by_hour(legs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Compute the trip count and median speed per piece and trip start hour."""
    legs_with_hour = legs.selectExpr("*", "hour(started_at) AS hour")
    return road_stats.usage_and_speed(
        road_stats.compute_partial_stats(
            legs_with_hour, pieces, by=["hour"], bundled=True
        )
    )


def speed_quantiles(legs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Compute p15, p50 and p85 speeds per piece from a histogram of bounded size."""
    summary = road_stats.merge_partial_stats(
        road_stats.compute_partial_stats(legs, pieces), SPEED_QUANTILES
    )
    return summary.filter("n_speeds > 0").drop("trip_count")


def daily_passes(legs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Compute ``matching.passes``, treating trips with the same id and start date as one trip."""
    midnight = expr(f"CAST({START_DATE} AS TIMESTAMP_NTZ)")
    valid_legs = legs.filter("started_at IS NOT NULL AND trip_id IS NOT NULL")
    daily_legs = valid_legs.withColumns(
        {"started_at": midnight, "finished_at": midnight}
    )
    return matching.passes(daily_legs, pieces)


def trips_per_day(passes: DataFrame, pieces: DataFrame, legs: DataFrame) -> DataFrame:
    """Compute each piece's peak day and average daily trips over all days with any trip.

    ``passes`` must come from ``daily_passes``, so only partial passes need deduplicating by id.
    """
    trip_count = (
        "count_if(NOT is_partial) + count(DISTINCT IF(is_partial, trip_id, NULL))"
    )
    daily_counts = passes.groupBy(*exprs(*PIECE_KEY, f"{START_DATE} AS day")).agg(
        expr(f"{trip_count} AS trip_count")
    )
    # Order by trip count, breaking ties by earliest date. A timestamp spans fewer than ten million
    # days, so the count always takes precedence.
    peak_sort_key = "trip_count * 10000000 - unix_date(day)"
    piece_stats = daily_counts.groupBy(*PIECE_KEY).agg(
        *exprs(
            "CAST(count(*) AS INT) AS active_days",
            "sum(trip_count) AS trips",
            "max(trip_count) AS peak_trips",
            f"max_by(day, {peak_sort_key}) AS peak_date",
        )
    )
    n_days = legs.selectExpr(f"count(DISTINCT {START_DATE})").scalar()
    return (
        pieces.select(*PIECE_KEY)
        .join(piece_stats, list(PIECE_KEY), "left")
        .withColumn("n_days", n_days)
        .selectExpr(
            *PIECE_KEY,
            "coalesce(active_days, 0) AS active_days",
            "coalesce(try_divide(trips, n_days), 0) AS trips_per_day",
            "coalesce(peak_trips, 0) AS peak_trips",
            "peak_date",
        )
    )


def weekly_change(passes: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the week-over-week change in distinct trips per way, up to the latest week."""
    weekly_counts = (
        passes.filter("started_at IS NOT NULL AND trip_id IS NOT NULL")
        .groupBy(*exprs("way_id", f"{week_start('started_at')} AS monday"))
        .agg(expr(_TRIP_COUNT))
    )
    # Also emit each count for the following week, so that a drop to zero still produces a row.
    stacked_counts = weekly_counts.selectExpr(
        "way_id",
        "stack(2, monday, trip_count, 0L, date_add(monday, 7), 0L, trip_count)"
        " AS (week_start, this_week, last_week)",
    )
    latest_week = records.selectExpr(week_start("max(started_at)")).scalar()
    return (
        stacked_counts.filter(col("week_start") <= latest_week)
        .groupBy("way_id", "week_start")
        .agg(*exprs("sum(this_week) AS trip_count", "sum(last_week) AS previous_count"))
        .selectExpr("*", "trip_count - previous_count AS count_change")
    )


def busiest_streets(legs: DataFrame, pieces: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` named streets in each city, ranked by distinct trip count."""
    street_key = ["city", "name"]
    named_pieces = pieces.filter("name != ''")
    passes = matching.passes(
        legs.filter("trip_id IS NOT NULL"), named_pieces, street_key
    )
    rank_expr = "row_number() OVER (PARTITION BY city ORDER BY trip_count DESC, name) AS street_rank"
    ranked_streets = (
        passes.groupBy(*street_key).agg(expr(_TRIP_COUNT)).selectExpr("*", rank_expr)
    )
    return (
        ranked_streets.filter(f"street_rank <= {top_n}")
        .join(named_pieces.groupBy(*street_key).count(), street_key)
        .selectExpr("city", "street_rank", "name", "trip_count", "count AS n_pieces")
    )


def speeds_by_road_kind(legs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Compute exact speed percentiles per city and highway tag from a speed histogram."""
    group_keys = ["city", "highway"]
    partial_counts = matching.speeds_along(legs, pieces, group_keys)
    histogram = partial_counts.groupBy(*group_keys, "speed_kmh").agg(
        expr("sum(n) AS count")
    )
    quantiles_sql = ", ".join(map(double, SPEED_QUANTILES.values()))
    summary = histogram.groupBy(*group_keys).agg(
        expr("sum(count) AS n_segments"),
        expr(f"percentile(speed_kmh, array({quantiles_sql}), count) AS speeds"),
    )
    quantile_exprs = (
        f"speeds[{i}] AS {name}" for i, name in enumerate(SPEED_QUANTILES)
    )
    return summary.selectExpr(*group_keys, "n_segments", *quantile_exprs)


def coverage(road_stats: DataFrame) -> DataFrame:
    """Compute the share of each city's road length in each usage bucket."""
    buckets = (
        road_stats.withColumn("metres", length_m("geom"))
        .groupBy(*exprs("city", f"{usage_bucket('trip_count')} AS bucket"))
        .agg(*exprs("count(*) AS n_pieces", "sum(metres) AS length_m"))
    )
    share_expr = (
        "try_divide(length_m, sum(length_m) OVER (PARTITION BY city)) AS length_share"
    )
    return buckets.selectExpr("*", share_expr)


def slow_stretches(
    road_stats: DataFrame, min_trips: int = 5, max_kmh: int = 7
) -> DataFrame:
    """Find runs of consecutive busy, slow pieces within each way. A speed of 0 means no data."""
    slow_pieces = road_stats.filter(
        f"trip_count >= {min_trips} AND med_speed BETWEEN 1 AND {max_kmh}"
    )
    run_id_expr = "segment_id - row_number() OVER (PARTITION BY way_id ORDER BY segment_id) AS run"
    agg_exprs = exprs(
        "min(segment_id) AS first_segment_id",
        "max(segment_id) AS last_segment_id",
        "min(med_speed) AS min_speed",
        "max(trip_count) AS max_trip_count",
    )
    return (
        slow_pieces.selectExpr("*", run_id_expr)
        .groupBy("way_id", "run")
        .agg(*agg_exprs)
        .drop("run")
    )


def direction_flows(legs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Count trips and segments travelling forward and backward along their nearest piece."""
    pieces_with_direction = pieces.selectExpr(
        "*",
        "element_at(geom, -1).lng - geom[0].lng AS d_lng",
        "element_at(geom, -1).lat - geom[0].lat AS d_lat",
    )
    matched_segments = matching.nearest_pieces(
        legs, pieces_with_direction, "d_lng", "d_lat"
    )
    dx, dy = Edge().vector
    counts_per_trip = (
        matched_segments.selectExpr("*", f"{dx} * d_lng + {dy} * d_lat AS agreement")
        .filter(f"abs(agreement) > {double(_DIRECTION_EPSILON)}")
        .groupBy(*PIECE_KEY, "trip_id")
        .agg(
            *exprs(
                "count_if(agreement > 0) AS forward",
                "count_if(agreement < 0) AS backward",
            )
        )
    )
    directions = ("forward", "backward")
    return counts_per_trip.groupBy(*PIECE_KEY).agg(
        *exprs(
            *(f"count(trip_id) FILTER (WHERE {d} > 0) AS {d}_trips" for d in directions)
        ),
        *exprs(*(f"sum({d}) AS {d}_segments" for d in directions)),
    )


def excluded_way_contacts(legs: DataFrame, all_ways: DataFrame) -> DataFrame:
    """Report usage of highways that are excluded by the tag filter but still matched by trips."""
    excluded_ways = (
        all_ways.filter(f"{ways.TAG_CLASSIFICATION} NOT IN ('rideable', 'no_highway')")
        .filter(ways.HAS_VALID_LINE)
        .dropDuplicates(["way_id"])
        .selectExpr(
            "way_id",
            f"{ways.TAG_CLASSIFICATION} AS verdict",
            "tags['highway'] AS highway",
            f"CAST(arrays_zip(geometry.lon, geometry.lat) AS {LINE_TYPE}) AS geom",
        )
    )
    # Deduplicate by geometry so that each line is matched once. Lines can be very long, so
    # partition by leg and replicate the lines.
    lines = excluded_ways.groupBy("geom").agg(expr("min(way_id) AS line_id"))
    lines = checkpoint(lines.selectExpr("*", *Box.around("geom").columns()))
    passes = matching.passes(
        legs, lines, ["line_id"], TOUCH_RADIUS_DEG, districts.around_legs
    )
    sum_exprs = (
        "sum(n_segments) AS n_segments",
        f"{sum_of_tenths('length')} AS length_m",
    )
    totals = passes.groupBy("line_id").agg(*exprs(*sum_exprs, _TRIP_COUNT))
    return excluded_ways.join(lines.join(totals, "line_id"), "geom").select(
        "way_id", "verdict", "highway", "n_segments", "length_m", "trip_count"
    )
