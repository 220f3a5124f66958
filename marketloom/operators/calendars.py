"""Calendar tables with one row per date, and operators that align series to them.

A calendar table grows by at most 366 rows a year, regardless of the number of series. It is therefore safe to
sort in a single task and to broadcast without a size check.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.parsing import date_literal
from marketloom.functions.windows import series_window


class DateRange(NamedTuple):
    """An inclusive date range from ``first`` to ``last``. Defaults to all dates."""

    first: date = date(1000, 1, 1)
    last: date = date.max

    def holds(self, date_col: str) -> Column:
        """Return a predicate that tests whether ``date_col`` is within the range."""
        if self == ALL_DAYS:
            return F.lit(True)
        return F.col(date_col).between(
            date_literal(self.first), date_literal(self.last)
        )


ALL_DAYS = DateRange()


def date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return the distinct dates in ``date_col``, each with its 1-based ``position``."""
    return (
        df.select(date_col)
        .distinct()
        .withColumn("position", F.row_number().over(series_window([], date_col)))
    )


def join_by_date(
    df: DataFrame, daily_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join a table with one row per date to ``df``, which avoids shuffling ``df``."""
    return df.join(F.broadcast(daily_df), on, how)


def forward_fill_rows(
    df: DataFrame, keys: Sequence[str], position_col: str, last_position: Column
) -> DataFrame:
    """Repeat each row at every integer position before its series' next row, or through ``last_position``.

    This forward-fills a series by generating only the output rows, with no cross join of series and
    dates. Positions must be unique within a series and no greater than ``last_position``.
    """
    fill_end = F.coalesce(
        F.lead(position_col).over(series_window(keys, position_col)) - 1, last_position
    )
    return (
        df.withColumn("_until", fill_end)
        .withColumn(position_col, F.explode(F.sequence(position_col, "_until")))
        .drop("_until")
    )
