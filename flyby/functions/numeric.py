"""Column expressions for non-finite values, rounding and percentages."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, log10, rint, try_divide, when


def finite_or_null(value: Column) -> Column:
    """Replace infinities and NaN (which Spark orders above infinity) with null."""
    return when(F.abs(value) < math.inf, value)


def finite_log10(value: Column) -> Column:
    """Return the base-10 logarithm, or null if the result is not finite."""
    return log10(finite_or_null(value))


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of the non-null bounds."""
    return coalesce(low / 2 + high / 2, low, high)


def round_half_away(value: Column, decimals: int = 0) -> Column:
    """Round half away from zero, as SQL engines do."""
    scale = 10.0**decimals
    return F.round(value * scale) / scale


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Round half to even, as NumPy does. Uses only floating-point arithmetic, so the per-row cost is low."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def ratio(
    numerator: Column, denominator: Column, decimals: int | None = None
) -> Column:
    """Divide two columns, returning null on division by zero. Scales before dividing to keep rounding ties exact."""
    if decimals is None:
        return try_divide(numerator, denominator)
    scale = 10.0**decimals
    return F.round(try_divide(numerator * scale, denominator)) / scale


def percent(
    numerator: Column, denominator: Column, decimals: int | None = None
) -> Column:
    """Return :func:`ratio` as a percentage."""
    return ratio(numerator * 100.0, denominator, decimals)
