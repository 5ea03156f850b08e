"""Parse raw strings into numbers and dates. Malformed input yields null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, when

# Spark's casts do the validation, but on their own would also accept '1d', '0x1p3', 'NaN', '2024-3-1T' and the like.
DECIMAL_CHARS_PATTERN = r"^[-+.0123456789eE ]+\z"
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces. Returns null if invalid."""
    number = when(text.rlike(DECIMAL_CHARS_PATTERN), text).try_cast("double")
    # Exponent overflow produces infinity. Unlike a condition on the number, nullif parses the text only once.
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def parse_iso_date(text: Column) -> Column:
    """Parse a calendar date in strict yyyy-MM-dd format. Returns null if invalid."""
    return when(text.rlike(ISO_DATE_PATTERN), text).try_cast("date")
