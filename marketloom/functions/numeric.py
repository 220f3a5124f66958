"""Arithmetic on prices and rates. Null inputs and division by zero return null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketloom.functions import ColumnOrName, as_column
from marketloom.schemas import PERCENT, PRICE

# Absolute tolerance within which two computed doubles are considered equal.
FLOAT_TOLERANCE = 1e-9


def is_finite(value: ColumnOrName) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    """Keep finite, positive values and replace the rest with null. Computing a return requires two such prices."""
    value = as_column(value)
    return F.when((value > 0) & (value < math.inf), value)


def clip_lower(value: ColumnOrName, lower_bound: float) -> Column:
    """Clip the value to a minimum of ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < lower_bound, lower_bound).otherwise(value)


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("tinyint")


def round_to_type(value: ColumnOrName, decimal_type: DecimalType) -> Column:
    """Cast to ``decimal_type``, rounding half away from zero. Return null on overflow."""
    return as_column(value).try_cast(decimal_type.simpleString())


def to_ticks(price: ColumnOrName) -> Column:
    """Convert a stored price to a whole number of ticks (its smallest unit), which a double represents exactly.

    Equal price ratios then produce identical doubles, so a constant return has no floating-point noise.
    """
    return F.rint(as_column(price).cast("double") * 10**PRICE.scale)


def pct_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change from ``previous`` to ``current`` as an unrounded double."""
    return (F.try_divide(as_column(current).cast("double"), previous) - 1) * 100


def exact_pct_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change between two stored prices, rounded to four places using decimal arithmetic."""
    return round_to_type(
        F.try_divide((as_column(current) - as_column(previous)) * 100, previous),
        PERCENT,
    )


def compare_pct_change(
    current: ColumnOrName, previous: ColumnOrName, threshold_pct: int
) -> Column:
    """Return 1, 0 or -1 if the exact percent change between stored prices is above, at or below ``threshold_pct``."""
    current = as_column(current)
    previous = as_column(previous)
    return F.try_divide(
        F.signum(current * 100 - previous * (100 + threshold_pct)), F.signum(previous)
    )
