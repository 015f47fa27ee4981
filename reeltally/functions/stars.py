"""Rating scale bounds and numeric helpers for ratings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, lit, when

# Inclusive bounds of the rating scale.
MIN_RATING = 0.5
MAX_RATING = 5.0


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return when(F.abs(number) < math.inf, number)


def finite_rating() -> Column:
    """Cast ``rating`` to double for reporting, replacing non-finite values with null."""
    return finite_or_null(col("rating").cast("double"))


def is_rating_in_range(lo: float = MIN_RATING, hi: float = MAX_RATING) -> Column:
    """Check whether ``rating`` is in [`lo`, `hi`], comparing as floats to match its stored type."""
    return (
        col("rating")
        .cast("float")
        .between(lit(lo).cast("float"), lit(hi).cast("float"))
    )


def round_for_display(number: Column, scale: int = 3) -> Column:
    """Round to `scale` decimal places for display, using half-even rounding."""
    return bround(number, scale)
