"""Window expressions over date-ordered time series. Frames are row-based and end at the current row.

A series has one row per date, so the size of a window partition is bounded by the number of dates, regardless of
table size. Deduplicate redelivered rows first with ``operators.latest``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from marketloom.functions import ColumnOrName, as_column
from marketloom.functions.numeric import FLOAT_TOLERANCE, pct_change, to_indicator


def series_window(keys: Sequence[str], order_by: ColumnOrName) -> WindowSpec:
    """Return an ordered window partitioned by ``keys``. Leave ``keys`` empty only for a table with one row per date."""
    return Window.partitionBy(*keys).orderBy(order_by)


def trailing_window(window: WindowSpec, n_rows: int) -> WindowSpec:
    """Return a frame of the last ``n_rows`` rows, including the current row."""
    return window.rowsBetween(1 - n_rows, Window.currentRow)


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def forward_fill(value: ColumnOrName, window: WindowSpec) -> Column:
    """Fill nulls with the last non-null value, with no lookback limit. Leading nulls stay null."""
    return F.last(value, ignorenulls=True).over(expanding_window(window))


def lagged_pct_change(value: ColumnOrName, n_rows: int, window: WindowSpec) -> Column:
    """Return the percent change from the value ``n_rows`` rows earlier."""
    return pct_change(value, F.lag(value, n_rows).over(window))


def strict_rolling_mean(value: ColumnOrName, n_rows: int, window: WindowSpec) -> Column:
    """Return the mean of the last ``n_rows`` rows, or null unless the frame has ``n_rows`` non-null values."""
    frame = trailing_window(window, n_rows)
    return F.when(F.count(value).over(frame) == n_rows, F.avg(value).over(frame))


def trend_signal(value: ColumnOrName, mean: ColumnOrName) -> Column:
    """Return 1 where the value exceeds its mean, else 0. The tolerance absorbs rounding error in a flat series."""
    return to_indicator(as_column(value) - as_column(mean) > FLOAT_TOLERANCE)


def year_mean(value: ColumnOrName, date_col: ColumnOrName, year: int) -> Column:
    """Aggregate the mean of the values dated in ``year``, as a double."""
    return F.avg(F.when(F.year(date_col) == year, as_column(value).cast("double")))
