"""Predict whether a customer paying by card will leave a tip."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmeter.functions.amounts import is_positive
from quillmeter.functions.times import start_of_day_seconds
from quillmeter.models.linear import apply_saved_model, train_and_save
from quillmeter.operators.trips import CARD_PAYMENT, pickup_time, filter_valid_trips

REG_PARAM = 0.005


def _feature_columns() -> dict[str, Column]:
    """Return the features, omitting the tip and the total (which includes it) to avoid leakage."""
    pace = (F.col("dropoff_second") - F.col("pickup_second")) / F.col("trip_distance")
    return {
        "area": F.concat_ws("/", "borough", "service_zone"),
        "hour": F.col("pickup_hour"),
        "vendor": F.col("vendorid"),
        "tariff": F.col("ratecodeid"),
        "distance_band": F.floor(F.log("trip_distance")),
        "pace_band": F.floor(F.log(pace) * 3),
    }


def _prepare_card_trips(raw_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    pickup_zones_df = zones_df.select(
        F.col("locationid").alias("pulocationid"), "borough", "service_zone"
    )
    return (
        filter_valid_trips(raw_df)
        .filter(
            (F.col("payment_type") == CARD_PAYMENT) & F.col("tip_amount").isNotNull()
        )
        .join(pickup_zones_df, "pulocationid", "left")
        .withColumn("tipped", is_positive("tip_amount"))
    )


def train_tip_model(
    raw_df: DataFrame, zones_df: DataFrame, cutoff_date: date, path: str
) -> None:
    """Fit a logistic regression on card trips picked up before `cutoff_date`.

    The model is saved to `path`, which must not already exist.
    """
    feature_names = list(_feature_columns())
    cells_df = (
        _prepare_card_trips(raw_df, zones_df)
        .filter(F.col("pickup_second") < start_of_day_seconds(cutoff_date))
        .withColumns(_feature_columns())
        .groupBy(*feature_names, F.col("tipped").cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    estimator = LogisticRegression(weightCol="weight", regParam=REG_PARAM, tol=1e-4)
    train_and_save(cells_df, feature_names, estimator, [0.0, 1.0], path)


def predict_tips(
    raw_df: DataFrame, zones_df: DataFrame, start_date: date, path: str
) -> DataFrame:
    """Return card trips picked up from `start_date` with the saved model's tip `probability`."""
    trips_df = _prepare_card_trips(raw_df, zones_df).filter(
        F.col("pickup_second") >= start_of_day_seconds(start_date)
    )
    return apply_saved_model(trips_df, _feature_columns(), path).select(
        pickup_time(),
        "pulocationid",
        "dolocationid",
        "tipped",
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )
