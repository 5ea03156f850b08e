"""Date arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    expr,
    lit,
    month,
    sequence,
    when,
    year,
)


def date_literal(value: date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports any year, e.g. ``date.min`` for an unbounded start."""
    return expr(f"DATE '{value.isoformat()}'")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def day_offsets(start: Column, end: Column, step: Column) -> Column:
    """Return the array of day offsets 0, step, 2 * step, ... from ``start`` to ``end`` (exclusive).

    Returns null, which explodes to no rows, if the range is empty or reversed or if ``step`` is less than 1.
    """
    num_days = datediff(end, start)
    return when((num_days > 0) & (step > 0), sequence(lit(0), num_days - 1, step))
