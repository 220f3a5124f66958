"""Deduplicate records to one row per key.

These operators use aggregates rather than ranking windows: map-side partial aggregation runs before the shuffle,
so even a heavily duplicated key reaches its reducer as one row per task. Aggregating each column separately,
rather than as one struct, lets Spark use hash aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_highest(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Tied rows must be exact duplicates."""
    agg_exprs = [
        F.max_by(name, version_col).alias(name)
        for name in _payload_columns(df, keys, version_col)
    ]
    return df.groupBy(*keys).agg(*agg_exprs, F.max(version_col).alias(version_col))


def keep_lowest(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the lowest ``version_col`` per key. Tied rows must be exact duplicates."""
    agg_exprs = [
        F.min_by(name, version_col).alias(name)
        for name in _payload_columns(df, keys, version_col)
    ]
    return df.groupBy(*keys).agg(*agg_exprs, F.min(version_col).alias(version_col))


def filter_by_keys(
    deduplicated_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Filter the output of ``keep_highest`` or ``keep_lowest`` to rows whose ``key`` occurs in ``keys_df``.

    If ``keys_df`` is small enough to broadcast, Spark pushes this semi join below the aggregate, so the other
    keys are never shuffled. Otherwise the join runs after the aggregate, where hot keys are already deduplicated.
    """
    return deduplicated_df.join(keys_df.select(key), key, "left_semi")


def _payload_columns(df: DataFrame, keys: Sequence[str], version_col: str) -> list[str]:
    return [name for name in df.columns if name != version_col and name not in keys]
