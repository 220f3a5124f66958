"""Aggregates that preserve precision and return null where Spark's built-ins would raise or return numerical noise."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketloom.functions import ColumnOrName, as_column
from marketloom.functions.numeric import round_to_type

# Any two points are collinear, so a fit needs at least this many pairs to be meaningful.
MIN_PAIRS = 3
# Wide enough for the sum of ten billion maximum-value prices.
SUM_DECIMAL_TYPE = DecimalType(25, 4)


def exact_mean(
    value: ColumnOrName, decimal_type: DecimalType, over: WindowSpec | None = None
) -> Column:
    """Return the mean of decimals, rounded once. ``avg`` rounds to eight places first, risking double rounding."""
    total, count = F.sum(value), F.count(value)
    if over is not None:
        total, count = total.over(over), count.over(over)
    return mean_from_sum(total, count, decimal_type)


def mean_from_sum(
    total: ColumnOrName, count: ColumnOrName, decimal_type: DecimalType
) -> Column:
    """Divide a sum of scale-4 decimals by their count, rounding once.

    The sum is downcast first: a sum of sums has such high precision that Spark would reduce the quotient to scale 7.
    """
    return round_to_type(
        F.try_divide(as_column(total).cast(SUM_DECIMAL_TYPE), count), decimal_type
    )


def varies(value: ColumnOrName, tolerance: float = 0.0) -> Column:
    """Check whether the range of the values exceeds ``tolerance``.

    Variance is unreliable here: merging partial aggregates can leave it slightly off zero for constant values.
    """
    return F.max(value) - F.min(value) > tolerance


def pearson(x: ColumnOrName, y: ColumnOrName, tolerance: float = 0.0) -> Column:
    """Return the Pearson correlation of non-null pairs, or null with fewer than three pairs or a constant input."""
    x = as_column(x).cast("double")
    y = as_column(y).cast("double")
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    is_defined = (F.count(x) >= MIN_PAIRS) & varies(x, tolerance) & varies(y, tolerance)
    return F.when(
        is_defined, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
