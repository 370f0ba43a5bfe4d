"""Data quality checks on raw trips: issues that survive cleaning and their impact on reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

from quillmeter.functions.amounts import to_cents, is_positive, sum_as_double
from quillmeter.functions.times import (
    infer_epoch_unit,
    parse_epoch_prefix,
    parse_epoch_with_unit,
    format_timestamp,
)
from quillmeter.operators.skew import join_group_aggregates
from quillmeter.operators.trips import (
    dropoff_time,
    implausibility_reason,
    is_valid_trip,
    pickup_month,
    pickup_time,
    get_trips_with_duration,
    filter_valid_trips,
    with_seconds,
)
from quillmeter.scratch import materialize
from quillmeter.sources.raw_trips import TRIP_COLUMNS

# The charges that should add up to a trip's total.
FARE_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)

# Keys that match a void to the trip it cancels, together with the absolute amount.
VOID_MATCH_KEYS = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "trip_distance",
)

# The base columns of a curated trip; its hour, year and month are derived from them.
CURATED_VALUE_COLUMNS = (
    "vendorid",
    "pickup_second",
    "dropoff_second",
    "passenger_count",
    "trip_distance",
    "payment_type",
    "total_amount",
)


def _lossless_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "long"
    return "double" if isinstance(data_type, FractionalType) else "string"


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null and exact distinct counts and the numeric range per column, in one scan."""
    dtypes = ("long", "double", "string")

    def to_value_struct(column_no: int, name: str) -> Column:
        target_dtype = _lossless_type(df.schema[name].dataType)
        fields = [
            (df[name] if dtype == target_dtype else F.lit(None)).cast(dtype)
            for dtype in dtypes
        ]
        return F.struct(
            F.lit(column_no).alias("column_no"),
            *[field.alias(dtype) for field, dtype in zip(fields, dtypes)]
        )

    is_null = F.coalesce(
        *[F.when(F.col(dtype).isNotNull(), False) for dtype in dtypes], F.lit(True)
    )
    numeric_value = F.coalesce("double", F.col("long").cast("double"))
    stats = (
        df.select(
            F.inline(
                F.array(*[to_value_struct(*column) for column in enumerate(columns)])
            )
        )
        .groupBy("column_no", *dtypes)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
    # Left join from the column names so an empty table still gets a profile.
    labels = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit([name.lower() for name in columns])).alias(
            "column_no", "column_name"
        )
    )
    return (
        labels.join(stats, "column_no", "left")
        .drop("column_no")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
    )


def compare_timestamp_parsing(raw_trips: DataFrame) -> DataFrame:
    """Parse each distinct raw pickup timestamp in two ways for comparison.

    `unit_time` uses the inferred epoch unit. `cut_time` uses the epoch prefix, as curation does.
    """
    raw_time = F.col("raw_time")
    return (
        raw_trips.groupBy(F.col("tpep_pickup_datetime").alias("raw_time"))
        .agg(F.count("*").alias("row_count"))
        .filter(raw_time.isNotNull())
        .withColumn("epoch_unit", infer_epoch_unit(raw_time))
        .withColumn(
            "unit_time",
            format_timestamp(parse_epoch_with_unit(raw_time, F.col("epoch_unit"))),
        )
        .withColumn("cut_time", format_timestamp(parse_epoch_prefix(raw_time)))
    )


def find_duplicate_trips(raw_trips: DataFrame) -> DataFrame:
    """Find valid trips that were delivered more than once, matching on all declared columns."""
    duplicates = (
        raw_trips.filter(is_valid_trip())
        .groupBy(*TRIP_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
        )
        .filter(F.col("copies") > 1)
    )
    return with_seconds(duplicates).select(
        pickup_time(),
        "pulocationid",
        "total_amount",
        "copies",
        "first_delivery",
        "last_delivery",
    )


def compute_net_revenue(raw_trips: DataFrame) -> DataFrame:
    """Compute monthly revenue before and after voids, each of which cancels one matching trip.

    Trips and voids are counted per match key instead of being joined, so any number of duplicates
    collapses to one row.
    """
    unsigned = raw_trips.withColumn("is_trip", is_positive("total_amount")).withColumn(
        "total_amount", F.abs("total_amount")
    )
    match_counts = (
        unsigned.filter(is_valid_trip())
        .groupBy(*VOID_MATCH_KEYS, "total_amount")
        .agg(
            F.count_if("is_trip").alias("trips"),
            F.count_if(~F.col("is_trip")).alias("voids"),
        )
        .filter(F.col("trips") > 0)
    )
    cancelled = F.least("trips", "voids")
    return (
        with_seconds(match_counts)
        .groupBy(pickup_month())
        .agg(
            F.sum("trips").alias("trips"),
            sum_as_double("total_amount", times=F.col("trips")).alias("gross_revenue"),
            F.sum(cancelled).alias("cancelled_trips"),
            sum_as_double("total_amount", times=F.col("trips") - cancelled).alias(
                "net_revenue"
            ),
        )
    )


def reconcile_fares(raw_trips: DataFrame) -> DataFrame:
    """Count each vendor's valid trips by the difference between the total and its components."""
    component_cents = sum(
        F.coalesce(to_cents(name), F.lit(0)) for name in FARE_COMPONENTS
    )
    gap_cents = to_cents("total_amount") - component_cents
    # Wrap the vendor ID in a struct to make the join key null-safe.
    keys = F.struct("vendorid").alias("vendor"), gap_cents.alias("gap_cents")
    gap_counts = materialize(
        raw_trips.filter(is_valid_trip())
        .groupBy(*keys)
        .agg(F.count("*").alias("trips")),
        "gaps",
    )
    vendor_totals = gap_counts.groupBy("vendor").agg(
        F.sum("trips").alias("vendor_trips")
    )
    return join_group_aggregates(gap_counts, vendor_totals, "vendor").select(
        F.col("vendor.vendorid").alias("vendor_id"),
        "gap_cents",
        "trips",
        (F.col("trips") * 100 / F.col("vendor_trips")).alias("percentage"),
    )


def find_implausible_trips(raw_trips: DataFrame) -> DataFrame:
    """Find valid trips with an impossible duration or speed, each with its `reason`."""
    return (
        get_trips_with_duration(raw_trips)
        .select(
            implausibility_reason().alias("reason"),
            pickup_time(),
            dropoff_time(),
            "duration_seconds",
            "trip_distance",
            "total_amount",
        )
        .filter(F.col("reason").isNotNull())
    )


def compare_deliveries(original: DataFrame, reissue: DataFrame) -> DataFrame:
    """Count the unchanged, removed and added curated trips for each month in a reissued delivery.

    Trips have no ID, so the deliveries are compared as multisets of curated rows.
    """
    month = F.concat_ws("-", *pickup_month()).alias("month_label")
    old_trips, new_trips = (
        filter_valid_trips(raw_trips).select(
            *CURATED_VALUE_COLUMNS, month, F.lit(is_new).alias("is_new")
        )
        for raw_trips, is_new in ((original, False), (reissue, True))
    )
    # There are few distinct months, so broadcast them to filter out the rest before the shuffle.
    affected_months = F.broadcast(new_trips.select("month_label").distinct())
    counts = (
        old_trips.join(affected_months, "month_label", "left_semi")
        .unionByName(new_trips)
        .groupBy(*CURATED_VALUE_COLUMNS)
        .agg(
            F.count_if(~F.col("is_new")).alias("before"),
            F.count_if("is_new").alias("after"),
        )
    )
    before, after = F.col("before"), F.col("after")
    unchanged = F.least(before, after)
    return counts.groupBy(pickup_month()).agg(
        F.sum(unchanged).alias("unchanged"),
        F.sum(before - unchanged).alias("removed"),
        F.sum(after - unchanged).alias("added"),
        sum_as_double("total_amount", times=after - before).alias("revenue_change"),
    )
