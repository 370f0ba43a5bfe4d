"""Exact arithmetic on monetary amounts and distances stored as doubles.

Floating-point addition is order-dependent, so a report could differ by a cent between runs. These
sums are deterministic regardless of row order or partitioning.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_SCALE = 6
DECIMAL_TYPE = f"decimal(28, {DECIMAL_SCALE})"
DECIMAL_LIMIT = 1e22

_DECIMAL_QUANTUM = Decimal(10) ** -DECIMAL_SCALE
# Dividing a double by a power of two is exact.
_HIGH_UNIT = 1 << 20
# At or above this magnitude, a double lacks the precision for two decimal places.
_LARGE_RATIO = 10**15


def is_positive(col_name: str) -> Column:
    """Check whether a value is positive, excluding NaN, which Spark orders above every number."""
    return (F.col(col_name) > 0) & ~F.isnan(col_name)


def exact_sum(col_name: str, times: Column | None = None) -> Column:
    """Return the decimal sum of values rounded to six places, optionally weighted by `times`.

    The high, low and fractional parts are summed separately as 64-bit integers. This scales to
    trillions of rows and is several times faster than casting every double to a decimal. Raises an
    error, regardless of ANSI mode, if any value is non-finite or the sum of absolute values reaches
    `DECIMAL_LIMIT`.
    """
    high = F.rint(F.col(col_name) / _HIGH_UNIT)
    remainder = F.col(col_name) - high * _HIGH_UNIT
    fraction = F.floor(F.rint((remainder - F.floor(remainder)) * 10**DECIMAL_SCALE))
    abs_sum, high_sum, low_sum, fraction_sum = (
        F.sum(part if times is None else part * times)
        for part in (F.abs(col_name), F.floor(high), F.floor(remainder), fraction)
    )
    total = (
        high_sum * F.lit(Decimal(_HIGH_UNIT))
        + low_sum
        + fraction_sum * F.lit(_DECIMAL_QUANTUM)
    )
    overflow_error = F.raise_error(
        f"the values of {col_name} are too large to be added exactly"
    )
    return F.when(abs_sum >= DECIMAL_LIMIT, overflow_error).otherwise(
        total.cast(DECIMAL_TYPE)
    )


def sum_as_double(col_name: str, times: Column | None = None) -> Column:
    """Return the exact sum of a column, cast to double."""
    return exact_sum(col_name, times).cast("double")


def unrounded_mean(col_name: str) -> Column:
    """Return the unrounded mean of a column, or null if it has no non-null values."""
    return F.try_divide(sum_as_double(col_name), F.count(col_name))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the exact quotient, rounded half up to two places. The denominator must be a count.

    Integer division is used because a decimal quotient would be rounded to its own scale first.
    """
    divisor = F.nullif(denominator * 2, F.lit(0))
    hundredths = F.call_function(
        "div", F.abs(numerator).cast(DECIMAL_TYPE) * 200 + denominator, divisor
    )
    unrounded = F.try_divide(numerator.cast("double"), denominator)
    rounded = F.signum(numerator).cast("long") * hundredths / 100
    return F.when(F.abs(unrounded) >= _LARGE_RATIO, unrounded).otherwise(rounded)


def rounded_mean(col_name: str) -> Column:
    """Return the exact mean of a column, rounded half up to two places."""
    return rounded_ratio(exact_sum(col_name), F.count(col_name))


def to_cents(col_name: str) -> Column:
    """Convert dollars to integer cents, rounding half away from zero."""
    return F.signum(col_name).cast("long") * F.floor(F.abs(col_name) * 100 + 0.5)
