"""Range joins that match dates to the intervals containing them, without comparing every pair.

Spark runs a join on ``BETWEEN`` alone as a nested loop join. Here dates are binned into blocks, each range is
exploded to the blocks it overlaps, and the join becomes an equi-join on the block. Spark broadcasts the ranges
if they are small enough, and shuffles both sides otherwise.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JOIN_BLOCK_DAYS = 16
SUMMARY_BLOCK_DAYS = 32
# Dates before 1950 share one block, as do those after 2100, so that a range ending in 9999 is cheap to explode.
FIRST_DAY = date(1950, 1, 1)
LAST_DAY = date(2100, 1, 1)


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    date_col: str,
    start_col: str,
    end_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each point to every interval with ``start_col <= date_col <= end_col``. Reversed intervals never match."""
    exploded = _explode_to_blocks(intervals, start_col, end_col, JOIN_BLOCK_DAYS)
    same_block = _block_index(date_col, JOIN_BLOCK_DAYS) == F.col("_block")
    return points.join(
        exploded,
        same_block & F.col(date_col).between(F.col(start_col), F.col(end_col)),
        how,
    ).drop("_block")


def summarise_ranges(
    ranges: DataFrame,
    series: DataFrame,
    id_col: str,
    key: str,
    start_col: str,
    end_col: str,
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Compute ``days``, ``total``, ``low``, ``high`` and ``high_day`` for each range that covers a row of its series.

    ``high_day`` is the earliest date with the maximum value. ``series`` must have one row per key and date, and no
    null values. Ranges are split into one segment per block, and each distinct segment is aggregated once, however
    many ranges share it. A block has a bounded number of distinct segments, so a frequently queried series does
    not create a hot key in the join with its rows.
    """
    # Use open bounds so that all ranges spanning a whole block share the same segment.
    segment_start = F.when(
        F.col("_block") == _block_index(start_col, SUMMARY_BLOCK_DAYS), F.col(start_col)
    ).otherwise(FIRST_DAY)
    segment_end = F.when(
        F.col("_block") == _block_index(end_col, SUMMARY_BLOCK_DAYS), F.col(end_col)
    ).otherwise(LAST_DAY)
    segments = _explode_to_blocks(
        ranges, start_col, end_col, SUMMARY_BLOCK_DAYS
    ).withColumns({"_first": segment_start, "_last": segment_end})
    segment_keys = [key, "_block", "_first", "_last"]
    points = series.select(
        F.col(key).alias("_key"),
        F.col(date_col).alias("_day"),
        F.col(value_col).alias("_value"),
    )
    join_condition = (
        (F.col("_key") == F.col(key))
        & (_block_index("_day", SUMMARY_BLOCK_DAYS) == F.col("_block"))
        & F.col("_day").between(F.col("_first"), F.col("_last"))
    )
    matched = segments.select(segment_keys).distinct().join(points, join_condition)
    daily_summaries = matched.selectExpr(
        "*",
        "1L AS days",
        "_value AS total",
        "_value AS low",
        "_value AS high",
        "_day AS high_day",
    )
    return _merge_summaries(
        segments.join(_merge_summaries(daily_summaries, *segment_keys), segment_keys),
        id_col,
    )


def _merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("days").alias("days"),
        F.sum("total").alias("total"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.min(F.struct(-F.col("high"), "high_day"))["high_day"].alias("high_day"),
    )


def _explode_to_blocks(
    intervals: DataFrame, start_col: str, end_col: str, block_days: int
) -> DataFrame:
    blocks = F.sequence(
        _block_index(start_col, block_days), _block_index(end_col, block_days)
    )
    return intervals.filter(F.col(start_col) <= F.col(end_col)).withColumn(
        "_block", F.explode(blocks)
    )


def _block_index(date_col: str, block_days: int) -> Column:
    return F.floor(
        F.unix_date(F.least(F.greatest(date_col, F.lit(FIRST_DAY)), F.lit(LAST_DAY)))
        / block_days
    )
