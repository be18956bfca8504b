"""One-week forecast of hourly trip starts for each city.

Most cities have too few trips per hour to estimate their own seasonality. The prior is therefore
the city's recent level times an hourly profile pooled across all cities, with separate weekday and
weekend profiles. Each city's own rates are shrunk towards this prior, as in a gamma-Poisson model.
"""

import datetime

from pyspark.sql import DataFrame

from tripgrid.functions.sql import double, exprs
from tripgrid.runtime import checkpoint

_HOURS_PER_WEEK = 168
# Weight of each week of history relative to the following week.
_WEEKLY_DECAY = 0.85
# At this many expected trips in a slot, a city's counts and the pooled profile have equal weight.
_PRIOR_TRIPS = 50


def forecast_week(
    records: DataFrame, first_day: datetime.date, history_weeks: int
) -> DataFrame:
    """Forecast the 168 hours from ``first_day`` for each city with trips in the preceding weeks.

    The result contains ``predicted_trips``, ``actual_trips`` (not used by the forecast), and two
    baselines: ``last_week_trips`` and ``mean_trips``.
    """
    origin = f"TIMESTAMP_NTZ '{first_day}'"
    hour_offset = (
        f"datediff(DATE(started_at), DATE '{first_day}') * 24 + hour(started_at)"
    )
    demand = (
        records.filter("city IS NOT NULL AND trip_id IS NOT NULL")
        .filter(f"started_at >= {origin} - INTERVAL {7 * history_weeks} DAYS")
        .filter(f"started_at < {origin} + INTERVAL 7 DAYS")
        .groupBy(*exprs("city", f"{hour_offset} AS hour_no"))
        .agg(*exprs("count(DISTINCT trip_id) AS trips"))
    )
    # A city has at most 168 counts per week, so they fit in a single row for gap filling.
    city_hours = (
        demand.groupBy("city")
        .agg(
            *exprs("map_from_entries(collect_list(struct(hour_no, trips))) AS by_hour")
        )
        .filter("array_min(map_keys(by_hour)) < 0")
        .selectExpr("*", f"explode(sequence(0, {_HOURS_PER_WEEK - 1})) AS hour_no")
    )

    actual, *weekly_lags = (
        f"coalesce(by_hour[hour_no - {_HOURS_PER_WEEK * weeks_ago}], 0)"
        for weeks_ago in range(history_weeks + 1)
    )
    weights = [_WEEKLY_DECAY**age for age in range(history_weeks)]
    weighted_mean = " + ".join(
        f"{double(w / sum(weights))} * {lag}" for w, lag in zip(weights, weekly_lags)
    )
    is_weekend = f"(hour_no div 24 + {first_day.weekday()}) % 7 >= 5"
    rates = city_hours.selectExpr(
        "city",
        f"{origin} + make_dt_interval(0, hour_no) AS hour_start",
        f"hour_no % 24 + IF({is_weekend}, 24, 0) AS slot",
        f"{actual} AS actual_trips",
        f"{weekly_lags[0]} AS last_week_trips",
        f"({' + '.join(weekly_lags)}) / {history_weeks} AS usual",
        f"{weighted_mean} AS recent",
    )
    levels = rates.selectExpr(
        "*",
        "avg(usual) OVER (PARTITION BY city) AS mean_trips",
        "avg(recent) OVER (PARTITION BY city) AS level",
        "avg(recent) OVER (PARTITION BY city, slot) AS own_rate",
        f"count(*) OVER (PARTITION BY city, slot) * {history_weeks} AS hours_seen",
    )
    seasonality = (
        "sum(recent) OVER (PARTITION BY slot) / sum(level) OVER (PARTITION BY slot)"
    )
    observed, expected = (
        f"({rate} * hours_seen + {_PRIOR_TRIPS})" for rate in ("own_rate", "expected")
    )
    return checkpoint(
        levels.selectExpr("*", f"level * {seasonality} AS expected").selectExpr(
            "city",
            "hour_start",
            "actual_trips",
            f"expected * {observed} / {expected} AS predicted_trips",
            "last_week_trips",
            "mean_trips",
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors for the forecast and each baseline."""
    errors = (
        f"sum(pow({name}_trips - actual_trips, 2)) AS {name}_sse"
        for name in ("predicted", "last_week", "mean")
    )
    return forecast.selectExpr("sum(actual_trips) AS actual_trips", *errors)
