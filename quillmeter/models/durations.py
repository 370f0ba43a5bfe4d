"""Trip duration prediction from features available at pickup time."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmeter.functions.times import start_of_day_seconds, iso_weekday
from quillmeter.models.linear import apply_saved_model, train_and_save
from quillmeter.operators.trips import pickup_time, filter_plausible_trips

PRIOR_SECONDS_PER_MILE = 300
REG_PARAM = 0.0005


def _feature_columns() -> dict[str, Column]:
    is_weekend = iso_weekday(F.col("pickup_second")) > 5
    return {
        "hour": F.col("pickup_hour"),
        "weekend_hour": F.when(is_weekend, F.col("pickup_hour")),
        "distance_band": F.floor(F.log("trip_distance") * 4),
        "origin": F.col("pulocationid"),
        "destination": F.col("dolocationid"),
    }


def train_duration_model(raw_df: DataFrame, cutoff_date: date, path: str) -> None:
    """Train on plausible trips picked up before `cutoff_date` and save the model to a new `path`.

    The label is log seconds per mile, so the hour, distance, origin and destination each have a
    multiplicative effect on the duration.
    """
    features = _feature_columns()
    log_pace = F.log("duration_seconds") - F.log("trip_distance")
    cells_df = (
        filter_plausible_trips(raw_df)
        .filter(F.col("pickup_second") < start_of_day_seconds(cutoff_date))
        .withColumns(features)
        .groupBy(*features)
        .agg(F.avg(log_pace).alias("label"), F.count("*").alias("weight"))
    )
    estimator = LinearRegression(
        weightCol="weight", regParam=REG_PARAM, standardization=False
    )
    prior_log_pace = math.log(PRIOR_SECONDS_PER_MILE)
    train_and_save(
        cells_df,
        list(features),
        estimator,
        [prior_log_pace - 0.5, prior_log_pace + 0.5],
        path,
    )


def predict_durations(raw_df: DataFrame, start_date: date, path: str) -> DataFrame:
    """Return plausible trips picked up from `start_date` with the model's `predicted_seconds`."""
    trips_df = filter_plausible_trips(raw_df).filter(
        F.col("pickup_second") >= start_of_day_seconds(start_date)
    )
    return apply_saved_model(trips_df, _feature_columns(), path).select(
        pickup_time(),
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "duration_seconds",
        (F.exp("prediction") * F.col("trip_distance")).alias("predicted_seconds"),
    )
