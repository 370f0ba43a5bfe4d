"""Convert trip times to epoch seconds and derive calendar fields from them.

Times remain integers until they are formatted, so results do not depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

# Number of fractional-second digits for each epoch unit.
FRACTION_DIGITS = {"s": 0, "ms": 3, "us": 6, "ns": 9}
SECOND_DIGITS = 10

_DIGITS_PATTERN = r"\A[0-9]+\z"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide `value` by `divisor`, rounding toward negative infinity."""
    return F.floor(value / divisor)


def start_of_day_seconds(day: date) -> int:
    """Return the start of `day` in epoch seconds."""
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def parse_epoch_prefix(epoch_str: Column) -> Column:
    """Parse the first ten characters as epoch seconds, or return null if they are not an integer.

    No unit is required, but sub-second epochs before September 2001 are parsed incorrectly.
    """
    prefix = F.substring(epoch_str, 1, SECOND_DIGITS)
    seconds = prefix.try_cast("long")
    # The cast also accepts tabs and control characters. A ten-digit prefix cannot contain those,
    # so the regex is only evaluated for the rare shorter numbers.
    return F.when(
        (seconds >= 10 ** (SECOND_DIGITS - 1)) | prefix.rlike(r"\A *[+-]?[0-9]+ *\z"),
        seconds,
    )


def infer_epoch_unit(epoch_str: Column) -> Column:
    """Infer the unit of an all-digit epoch from its length. Return null for any other string."""
    length_cases = [
        F.when(F.length(epoch_str) <= SECOND_DIGITS + digits, unit)
        for unit, digits in FRACTION_DIGITS.items()
    ]
    return F.when(epoch_str.rlike(_DIGITS_PATTERN), F.coalesce(*length_cases))


def parse_epoch_with_unit(epoch_str: Column, unit: Column) -> Column:
    """Truncate an epoch in `unit` to seconds. Return null for a missing unit or non-digit input."""
    units = F.lit(list(FRACTION_DIGITS))
    digits = F.lit(list(FRACTION_DIGITS.values()))
    fraction_digits = F.try_element_at(F.map_from_arrays(units, digits), unit)
    seconds_str = F.concat(
        F.lit("0"), F.left(epoch_str, F.length(epoch_str) - fraction_digits)
    )
    return F.when(epoch_str.rlike(_DIGITS_PATTERN), seconds_str.try_cast("long"))


def to_epoch_seconds(time: Column, data_type: DataType) -> Column:
    """Convert a column to epoch seconds, parsing non-timestamp types by their leading digits."""
    if isinstance(data_type, TimestampType):
        return F.unix_seconds(time)
    if isinstance(data_type, TimestampNTZType):
        return (
            F.unix_date(time.cast("date")).cast("long") * SECONDS_PER_DAY
            + F.hour(time) * SECONDS_PER_HOUR
            + F.minute(time) * SECONDS_PER_MINUTE
            + F.second(time)
        )
    return parse_epoch_prefix(time.cast("string"))


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).cast("int"))


def hour_of_day(seconds: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.pmod(floor_div(seconds, SECONDS_PER_HOUR), F.lit(HOURS_PER_DAY)).cast(
        "int"
    )


def iso_weekday(seconds: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(epoch_to_date(seconds)) + 1


def year_and_month(seconds: Column) -> list[Column]:
    """Return the partition columns `year` ('2026') and `month` ('01')."""
    day = epoch_to_date(seconds)
    return [
        F.lpad(F.year(day).cast("string"), 4, "0").alias("year"),
        F.lpad(F.month(day).cast("string"), 2, "0").alias("month"),
    ]


def format_timestamp(seconds: Column) -> Column:
    """Format epoch seconds as 'yyyy-MM-dd HH:mm:ss'."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (epoch + seconds.cast("interval second")).cast("string")
