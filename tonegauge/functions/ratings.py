"""Column expressions for converting scores to the 1-5 rating scale and bucketing for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, rint, when

LOWEST_RATING = 1
HIGHEST_RATING = 5

# Values of (customer rating - predicted rating) that indicate the rating contradicts the text.
LARGE_NEGATIVE_GAPS = (-4, -3)
LARGE_POSITIVE_GAPS = (3, 4)


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and positive or negative infinity with null."""
    number = value.cast("double")
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return when(F.abs(number) < float("inf"), number)


def clip(value: Column, low: int, high: int) -> Column:
    """Clip a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def prediction_to_rating(prediction: Column) -> Column:
    """Clip a prediction to the rating scale and round half to even. Return null if not finite."""
    return rint(clip(finite_or_null(prediction), LOWEST_RATING, HIGHEST_RATING)).cast(
        "int"
    )


def polarity_to_rating(polarity: Column, scale: Column | int = 1) -> Column:
    """Map ``polarity / scale`` in [-1, 1] to a rating in steps of 0.5. Only exactly 1 maps to 5.

    Pass integers for both arguments to avoid floating-point error at the boundaries.
    """
    doubled = polarity * 2
    return (
        when(doubled < -scale, 1)
        .when(doubled < 0, 2)
        .when(doubled < scale, 3)
        .when(polarity < scale, 4)
        .when(polarity.isNotNull(), 5)
    )


def signed_gap(left_col: str, right_col: str) -> Column:
    """Return ``left_col - right_col`` as bigint, so out-of-range 32-bit scores cannot overflow."""
    return col(left_col).cast("bigint") - col(right_col).cast("bigint")


def absolute_gap(left_col: str, right_col: str) -> Column:
    """Return the absolute difference between two score columns."""
    return F.abs(signed_gap(left_col, right_col))


def gap_group(gap: Column) -> Column:
    """Label large gaps as ``rating_harsher`` or ``rating_kinder``. Return null for other gaps."""
    return when(gap.isin(*LARGE_NEGATIVE_GAPS), "rating_harsher").when(
        gap.isin(*LARGE_POSITIVE_GAPS), "rating_kinder"
    )


def sentiment_segment(rating: Column, low: int = 2, high: int = 4) -> Column:
    """Return ``negative`` if ``rating <= low``, ``positive`` if ``rating >= high``, else null."""
    return when(rating <= low, "negative").when(rating >= high, "positive")


def volume_band(count: Column, width: Column | int) -> Column:
    """Return the lower bound of the fixed-width band containing ``count``."""
    return count - count % width


def band_label(band_start: Column, width: Column | int) -> Column:
    """Format a band's inclusive bounds as a label, such as ``5-9``."""
    return concat(
        band_start.cast("string"), lit("-"), (band_start + width - 1).cast("string")
    )
