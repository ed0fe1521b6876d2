"""Round metrics for display on the dashboard. Ties round away from zero (HALF_UP)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, try_multiply

# A median from fewer salaries than this is flagged as unreliable.
MIN_SAMPLE_SIZE = 10


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage rounded to one decimal, or null if ``denominator`` is 0."""
    # Multiply before dividing so that rounding ties, such as 5 of 16, stay exact.
    return F.round(try_divide(try_multiply(numerator, lit(100.0)), denominator), 1)


def to_whole_euros(column_name: str) -> Column:
    """Round a column to whole euros, preserving its name."""
    return F.round(column_name).alias(column_name)
