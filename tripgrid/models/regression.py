"""Log-linear models for road speed and trip duration.

Both targets are multiplicative: road type scales the speed, and duration is the number of GPS fixes
times their interval. Ridge regression on the log target captures this, is robust to outliers,
always predicts a positive value, and is fitted in one pass over the data.
"""

import datetime
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import ln

from tripgrid.functions.sql import double
from tripgrid.functions.times import MICROS_PER_SECOND, TRIP_DURATION_MICROS
from tripgrid.operators.percentiles import medians
from tripgrid.runtime import checkpoint
from tripgrid.schemas import PIECE_KEY, TRIP_KEY

SPEED_TAGS = ("highway", "surface", "lit", "maxspeed", "footway")

_HASHED_FEATURES = 512
_RIDGE = 0.002


class FitResult(NamedTuple):
    """A fitted model (None without training rows), its predictions, and one row of test metrics."""

    model: PipelineModel | None
    predictions: DataFrame
    report: DataFrame


def fit_road_speed(
    road_stats: DataFrame, ways: DataFrame, min_trips: int = 5
) -> FitResult:
    """Predict the median speed of every road segment from street map features.

    Only segments with at least ``min_trips`` trips are labelled. Every fifth way is held out
    entirely, since segments of one way are similar enough to leak between train and test sets.
    """
    target_expr = f"IF(med_speed > 0 AND trip_count >= {min_trips}, med_speed, NULL) AS observed_speed"
    tags = ways.selectExpr(
        "way_id", *(f"tags['{tag}'] AS tag_{tag}" for tag in SPEED_TAGS)
    )
    examples = road_stats.selectExpr(*PIECE_KEY, target_expr).join(
        tags.distinct(), "way_id", "left"
    )
    segments_to_end = (
        "least(segment_id, max(segment_id) OVER (PARTITION BY way_id) - segment_id, 3)"
    )
    features = {f"tag_{tag}": f"tag_{tag}" for tag in SPEED_TAGS}
    features["pieces_to_end"] = f"CAST({segments_to_end} AS STRING)"
    return _fit(
        examples,
        PIECE_KEY,
        features,
        "way_id % 5 = 0",
        "observed_speed",
        "predicted_speed",
    )


def fit_trip_duration(
    clean_trips: DataFrame, test_from: datetime.date, max_seconds: int = 3600
) -> FitResult:
    """Train on plausible durations using only track features, and predict every trip's duration.

    Trips that start on or after the date ``test_from`` are held out.
    """
    seconds = f"({TRIP_DURATION_MICROS} / {MICROS_PER_SECOND})"
    target_expr = f"IF({seconds} > 0 AND {seconds} <= {max_seconds}, {seconds}, NULL) AS observed_s"
    features = {
        "log_intervals": "ln(n_points - 1)",
        "log_length": "log1p(length_filtered)",
        "kept_share": "n_segments / (n_points - 1)",
        "mean_step": "length_filtered / n_segments",
    }
    is_test = f"started_at >= TIMESTAMP_NTZ '{test_from}'"
    examples = clean_trips.selectExpr("*", target_expr)
    return _fit(examples, TRIP_KEY, features, is_test, "observed_s", "predicted_s")


def _fit(
    df: DataFrame,
    key_cols: Sequence[str],
    features: Mapping[str, str],
    is_test: str,
    target_col: str,
    prediction_col: str,
) -> FitResult:
    split = f"IF({target_col} IS NULL, 'unlabelled', IF({is_test}, 'test', 'train'))"
    feature_exprs = (f"{expr} AS {name}" for name, expr in features.items())
    examples = checkpoint(
        df.selectExpr(*key_cols, f"{split} AS split", target_col, *feature_exprs)
    )
    train = examples.filter("split = 'train'")
    min_target, max_target = train.selectExpr(
        f"min({target_col})", f"max({target_col})"
    ).first()

    if min_target is None:
        model = None
        scored = examples
        estimate = "DOUBLE(NULL)"
        baseline = "DOUBLE(NULL)"
    else:
        hasher = FeatureHasher(
            numFeatures=_HASHED_FEATURES, inputCols=list(features), outputCol="features"
        )
        pipeline = Pipeline(
            stages=[hasher, LinearRegression(solver="normal", regParam=_RIDGE)]
        )
        model = pipeline.fit(train.withColumn("label", ln(target_col)))
        scaled_median = (
            medians(train, ["split"], f"BIGINT(rint({target_col} * 1e6))")
            .first()
            .median
        )
        scored = model.transform(examples)
        baseline = double(scaled_median / 1e6)
        low = double(min_target / 2)
        high = double(max_target * 100)
        estimate = f"least(greatest(exp(prediction), {low}), {high})"

    predictions = scored.selectExpr(
        *key_cols, "split", target_col, f"{estimate} AS {prediction_col}"
    )
    report = predictions.filter("split = 'test'").selectExpr(
        "count(*) AS n_test",
        f"avg(abs({prediction_col} - {target_col})) AS model_mae",
        f"avg(abs({baseline} - {target_col})) AS median_mae",
    )
    return FitResult(model, predictions, report)
