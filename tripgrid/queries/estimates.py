"""Model training jobs. Each writes a ``<model>_report`` table comparing its error to a baseline."""

import datetime
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripgrid.models import demand, parking, regression
from tripgrid.plans.layers import Layers
from tripgrid.plans.warehouse import Warehouse
from tripgrid.sources.inputs import read_input

_log = logging.getLogger(__name__)


def road_speed_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model on OSM features to impute riding speed for pieces without speed data."""
    layers = Layers(spark, data_dir)
    result = regression.fit_road_speed(layers.road_stats, layers.ways)
    return _save_model(result, "road_speed_model", Warehouse(spark, output))


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: datetime.date = datetime.date(2024, 6, 17),
) -> DataFrame:
    """Train a model on track features to impute duration where timestamps are missing or invalid."""
    result = regression.fit_trip_duration(
        Layers(spark, data_dir).clean_trips, test_from
    )
    return _save_model(result, "trip_duration_model", Warehouse(spark, output))


def city_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: datetime.date = datetime.date(2024, 6, 24),
    history_weeks: int = 7,
) -> DataFrame:
    """Forecast a week of hourly trip starts per city and return predicted and actual counts."""
    records = read_input(spark, data_dir, "routes_raw")
    forecast = demand.forecast_week(records, first_day, history_weeks)
    _report(
        demand.forecast_errors(forecast), "demand_forecast", Warehouse(spark, output)
    )
    return forecast.select("city", "hour_start", "actual_trips", "predicted_trips")


def parking_sites_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit up to 20 parking sites per city, located close to trip endpoints."""
    layers = Layers(spark, data_dir)
    return parking.fit_sites(layers.endpoints, layers.input("city_boxes"))


def _save_model(
    result: regression.FitResult, name: str, warehouse: Warehouse
) -> DataFrame:
    """Save the model to a new directory and record it in the report's ``model_path`` column."""
    path = None
    if result.model:
        path = warehouse.path(f"{name}/{uuid.uuid4().hex}")
        result.model.save(path)
    _report(
        result.report.withColumn("model_path", lit(path).cast("string")),
        name,
        warehouse,
    )
    return result.predictions


def _report(errors: DataFrame, name: str, warehouse: Warehouse) -> None:
    _log.info(
        "%s: %s", name, warehouse.store(f"{name}_report", errors).first().asDict()
    )
