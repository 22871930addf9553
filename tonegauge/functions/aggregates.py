"""Aggregate expressions that stay exact or return null where built-ins lose precision or fail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    count,
    covar_pop,
    nullifzero,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from tonegauge.functions.ratings import clip

# Differences within this tolerance are treated as floating-point error.
FLOAT_TOLERANCE = 1e-12


def exact_ratio(numerator: Column, denominator: Column, places: int = 24) -> Column:
    """Divide integers to ``places`` decimals for comparing fractions; null on division by zero.

    At 24 places, two different fractions with denominators below a trillion always get different
    values. The numerator may be of any size, as long as the quotient has at most ``37 - places``
    digits before the decimal point.
    """
    result_type = f"decimal(37,{places})"
    divisor = nullifzero(denominator).cast("decimal(19,0)")
    integer_part = call_function("div", numerator, divisor)
    fractional_part = (numerator % divisor).cast(f"decimal(38,{places})") / divisor
    return integer_part.cast(result_type) + fractional_part.cast(result_type)


def round_half_even(value: Column, places: int) -> Column:
    """Round a decimal to ``places`` using half-even rounding and cast it to double."""
    return bround(value, places).cast("double")


def to_rounded_decimal(value: Column) -> Column:
    """Cast a double to a decimal with scale 12, so that rounding ties are represented exactly."""
    return value.cast("decimal(38,12)")


def has_multiple_values(value: Column) -> Column:
    """Return whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation: null for one value and exactly 0 for equal values."""
    return when(has_multiple_values(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )


def correlation(left: Column, right: Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant."""
    x = when(right.isNotNull(), left)
    y = when(left.isNotNull(), right)
    corr = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        when(F.abs(corr) <= FLOAT_TOLERANCE, 0.0).otherwise(clip(corr, -1, 1)),
    )
