"""Reshape DataFrames between long and wide formats."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_to_wide(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    label_col: str,
    value_col: str,
    version_col: str,
) -> DataFrame:
    """Pivot to one row per key, with a column for each label in ``columns``.

    Each cell takes ``value_col`` from the row with the highest ``version_col``, even if the value is null.
    Deduplicating and pivoting in one aggregate takes one shuffle; a separate ``pivot`` would make it three.
    """
    label = F.col(label_col)
    version = F.col(version_col)
    value = F.col(value_col)
    agg_exprs = [
        F.max_by(value, F.when(label == code, version)).alias(name)
        for code, name in columns.items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def wide_to_long(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str] | Sequence[str],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one row per non-null cell. ``columns`` maps labels to columns; a list uses the names as labels."""
    if isinstance(columns, Mapping):
        unpivot_cols = [F.col(name).alias(code) for code, name in columns.items()]
    else:
        unpivot_cols = list(columns)
    return df.unpivot(list(keys), unpivot_cols, label_col, value_col).filter(
        F.col(value_col).isNotNull()
    )
