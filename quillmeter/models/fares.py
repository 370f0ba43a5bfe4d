"""Linear regression estimates of per-mile and per-minute fare rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmeter.functions.times import SECONDS_PER_MINUTE
from quillmeter.operators.trips import filter_plausible_trips

# Relative tolerance below which a difference is considered rounding error and treated as zero.
EPSILON = 1e-12


def fit_fares(raw_df: DataFrame) -> DataFrame:
    """Return one row with the least-squares fit of amount on miles and minutes for plausible trips.

    The coefficients and RMSE are derived from means and covariances in a single scan. All columns
    except `trips` are null if miles and minutes are constant or collinear (no unique solution).
    """
    trips_df = filter_plausible_trips(raw_df).select(
        F.col("trip_distance").alias("miles"),
        (F.col("duration_seconds") / SECONDS_PER_MINUTE).alias("minutes"),
        F.col("total_amount").alias("amount"),
    )
    var_miles, var_minutes, var_amount = map(F.var_pop, trips_df.columns)
    cov_miles_minutes = F.covar_pop("miles", "minutes")
    cov_miles_amount = F.covar_pop("miles", "amount")
    cov_minutes_amount = F.covar_pop("minutes", "amount")

    determinant = var_miles * var_minutes - cov_miles_minutes**2
    has_unique_solution = (
        (F.min("miles") < F.max("miles"))
        & (F.min("minutes") < F.max("minutes"))
        & (determinant > EPSILON * var_miles * var_minutes)
    )
    divisor = F.when(has_unique_solution, determinant)
    per_mile = (
        cov_miles_amount * var_minutes - cov_minutes_amount * cov_miles_minutes
    ) / divisor
    per_minute = (
        cov_minutes_amount * var_miles - cov_miles_amount * cov_miles_minutes
    ) / divisor
    intercept = (
        F.avg("amount") - per_mile * F.avg("miles") - per_minute * F.avg("minutes")
    )
    var_residual = (
        var_amount - per_mile * cov_miles_amount - per_minute * cov_minutes_amount
    )
    rmse = F.when(var_residual <= EPSILON * var_amount, 0.0).otherwise(
        F.sqrt(var_residual)
    )
    return trips_df.agg(
        F.count("*").alias("trips"),
        intercept.alias("base_amount"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        rmse.alias("rmse"),
    )
