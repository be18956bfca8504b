"""Trip reports: data quality, daily volume, stops, GPS jumps and off-road riding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripgrid.functions import scales
from tripgrid.functions.planar import Edge
from tripgrid.functions.sql import exprs, sum_of_tenths, to_tenths
from tripgrid.functions.times import MICROS_PER_SECOND, START_DATE, TRIP_DURATION_MICROS
from tripgrid.operators import tracks
from tripgrid.operators.components import connected_components, label_nodes
from tripgrid.operators.grid import CELL, Grid
from tripgrid.operators.percentiles import medians
from tripgrid.operators.stretches import TRIP_NAME, Stretches
from tripgrid.runtime import checkpoint, with_columns_no_pushdown
from tripgrid.schemas import TRIP_KEY


def quality_by_city(records: DataFrame) -> DataFrame:
    """Count duplicates, and data quality issues among distinct records, for each city's export."""
    statuses = ("ok", "zero", "unusable")
    distinct_records = records.groupBy("city", *TRIP_KEY, "path").count()
    status_counts = distinct_records.withColumn(
        "fixes", tracks.parse_fixes("path")
    ).selectExpr(
        "*",
        *(
            f"size(fixes) - size(array_remove(fixes.status, '{s}')) AS n_{s}"
            for s in statuses
        ),
    )
    return status_counts.groupBy("city").agg(
        *exprs(
            "sum(count) AS n_rows",
            "sum(count - 1) AS n_repeats",
            "count_if(trip_id IS NULL) AS n_no_id",
            "count_if((finished_at > started_at) IS NOT TRUE) AS n_bad_times",
            "count_if(n_ok = 0) AS n_no_track",
            *(f"sum(n_{status}) AS n_{status}_fixes" for status in statuses),
        )
    )


def summarise_rides(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, total length, and median length and duration of clean trips per group."""
    metrics = trips.selectExpr(
        *keys,
        f"""stack(2,
            true, {to_tenths('length_filtered')},
            false, IF(finished_at > started_at, {TRIP_DURATION_MICROS}, NULL)) AS (is_length, amount)""",
    )
    return (
        medians(metrics, [*keys, "is_length"], "amount")
        .groupBy(*keys)
        .agg(
            *exprs(
                "max(n) FILTER (WHERE is_length) AS n_trips",
                "max(total) FILTER (WHERE is_length) / 10 AS length_m",
                "max(median) FILTER (WHERE is_length) / 10 AS median_length_m",
                f"max(median) FILTER (WHERE NOT is_length) / {MICROS_PER_SECOND} median_duration_s",
            )
        )
    )


def daily_summary(clean_routes: DataFrame) -> DataFrame:
    """Compute ``summarise_rides`` per city and start date."""
    routes_with_date = clean_routes.selectExpr("*", f"{START_DATE} AS start_date")
    return summarise_rides(routes_with_date, ("city", "start_date"))


def filter_hour_window(
    routes: DataFrame, hour: int = 12, radius_hours: int = scales.SLIDER_RADIUS_HOURS
) -> DataFrame:
    """Filter routes to the time slider's window around ``hour``, without wrapping at midnight."""
    return routes.filter(
        f"hour BETWEEN {hour - radius_hours} AND {hour + radius_hours}"
    )


def slider_totals(clean_routes: DataFrame) -> DataFrame:
    """Compute the route count and total length at each of the time slider's 24 positions."""
    hourly_totals = clean_routes.groupBy("hour").agg(
        *exprs("count(*) AS n_routes", f"sum({to_tenths('length_filtered')}) AS tenths")
    )
    exploded_totals = hourly_totals.selectExpr(
        f"explode({scales.hours_around('hour')}) AS slider_hour", "n_routes", "tenths"
    )
    zero_totals = clean_routes.sparkSession.range(24, numPartitions=1).selectExpr(
        "INT(id)", "0L", "0L"
    )
    return (
        exploded_totals.union(zero_totals)
        .groupBy("slider_hour")
        .agg(*exprs("sum(n_routes) AS n_routes", "sum(tenths) / 10D AS length_m"))
    )


def find_stops(
    routes: Stretches, below_kmh: float = 2, min_seconds: int = 20
) -> DataFrame:
    """Find runs of consecutive slow segments lasting at least ``min_seconds``, with start points.

    Runs are detected within each stretch without a shuffle, then merged across stretch boundaries.
    """
    runs = _slow_runs(routes.whole, below_kmh).drop("ends_stretch")
    if routes.split is not None:
        runs = runs.union(
            _merge_runs_across_stretches(
                checkpoint(_slow_runs(routes.split, below_kmh))
            )
        )
    weighted_micros = (
        f"CAST(last_sid - first_sid + 1 AS DECIMAL(10)) * {TRIP_DURATION_MICROS}"
    )
    weighted_micros_per_second = f"({MICROS_PER_SECOND}L * (n_points - 1))"
    duration_expr = f"CAST({weighted_micros} AS DOUBLE) / {weighted_micros_per_second} AS duration_s"
    stops = runs.filter(
        f"{weighted_micros} >= {min_seconds} * {weighted_micros_per_second}"
    )
    return stops.selectExpr(
        *TRIP_KEY, "first_sid", "last_sid", duration_expr, "place.*"
    )


def jump_cells(segments: DataFrame, cells_per_degree: int = 500) -> DataFrame:
    """Return grid cells where GPS jumps start, with the jumps' share of each cell's segments."""
    is_jump = f"segment_length >= {tracks.JUMP_M}"
    cells = segments.groupBy(*exprs(*Grid(cells_per_degree).cell_of(Edge().start))).agg(
        *exprs(
            "count(*) AS n_segments",
            f"count_if({is_jump}) AS n_jumps",
            f"count(DISTINCT IF({is_jump}, trip_id, NULL)) AS n_trips",
        )
    )
    return cells.filter("n_jumps > 0").selectExpr(
        *CELL, "n_segments", "n_jumps", "n_jumps / n_segments AS jump_share", "n_trips"
    )


def busy_cells(
    segments: DataFrame, cells_per_degree: int = 2000, min_trips: int = 5
) -> DataFrame:
    """Return grid cells where segments from at least ``min_trips`` distinct trips start."""
    cells = segments.groupBy(*exprs(*Grid(cells_per_degree).cell_of(Edge().start))).agg(
        expr("count(DISTINCT trip_id) AS trip_count"),
        expr("count(*) AS n_segments"),
        expr(f"{sum_of_tenths('segment_length')} AS length_m"),
    )
    return cells.filter(f"trip_count >= {min_trips}")


def _slow_runs(stretches: DataFrame, below_kmh: float) -> DataFrame:
    valid_stretches = stretches.filter("finished_at > started_at").selectExpr(
        *TRIP_KEY, "track.*"
    )
    is_slow = f"zip_with(lengths, speeds, (m, kmh) -> m < {tracks.JUMP_M} AND kmh < {below_kmh})"
    # The indices where ``is_slow`` changes alternate between a run's start and its exclusive end.
    is_boundary = "(get(is_slow, i) IS TRUE) != (get(is_slow, i - 1) IS TRUE)"
    flagged = with_columns_no_pushdown(valid_stretches, is_slow=expr(is_slow))
    boundaries = with_columns_no_pushdown(
        flagged, cuts=expr(f"filter(sequence(0, size(is_slow)), i -> {is_boundary})")
    )
    run_starts = boundaries.selectExpr("*", "posexplode(cuts) AS (cut_no, i)").filter(
        "cut_no % 2 = 0"
    )
    return run_starts.selectExpr(
        *TRIP_KEY,
        "n_points",
        "first_sid + i AS first_sid",
        "first_sid + get(cuts, cut_no + 1) - 1 AS last_sid",
        "geom[i] AS place",
        "get(cuts, cut_no + 1) = size(is_slow) AS ends_stretch",
    )


def _merge_runs_across_stretches(runs: DataFrame) -> DataFrame:
    """Merge each run that ends at a stretch boundary with any run starting at the next sid."""
    run_node, next_node = (
        f"struct({TRIP_NAME} trip, {sid} sid)" for sid in ("first_sid", "last_sid + 1")
    )
    edges = runs.filter("ends_stretch").selectExpr(
        f"{run_node} AS a", f"{next_node} AS b"
    )
    labelled_runs = label_nodes(
        runs.selectExpr("*", f"{run_node} AS node"), connected_components(edges)
    )
    agg_exprs = exprs("max(last_sid)", "min_by(place, first_sid)")
    return labelled_runs.groupBy(*TRIP_KEY, "n_points", "component.sid").agg(*agg_exprs)
