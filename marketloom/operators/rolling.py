"""Rolling statistics over large windows: an exact median, and the variances and covariance of two columns.

Spark recomputes a sliding window aggregate for every row, which for these statistics takes ten times as long as the
rest of a query. Here Spark partitions and sorts the series, and each task slides one window over its rows,
buffering at most one Arrow batch plus one window of preceding rows.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.functions.windows import series_window
from marketloom.schemas import DOUBLE, INT, columns

MEDIAN_COLUMNS = columns(rolling_count=INT, rolling_median=DOUBLE)
MOMENT_COLUMNS = columns(x_variance=DOUBLE, y_variance=DOUBLE, covariance=DOUBLE)


def with_rolling_median(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    order_col: str,
    window_size: int,
    min_periods: int,
    by_position: bool = False,
) -> DataFrame:
    """Add the ``rolling_count`` and ``rolling_median`` of the non-null doubles in a trailing window.

    The window is the series' last ``window_size`` rows. With ``by_position``, ``order_col`` is an integer and the
    window spans its last ``window_size`` positions, whether or not the series has a row at each. The median averages
    the middle two values, and is null with fewer than ``min_periods`` values.
    """

    def compute_median(positions: np.ndarray, values: np.ndarray) -> list[pa.Array]:
        # Clamp infinities, which pandas would otherwise treat as missing.
        clamped = np.nan_to_num(values, nan=np.nan)
        windows = pd.Series(clamped, pd.to_timedelta(positions)).rolling(
            pd.Timedelta(window_size), min_periods=0
        )
        counts = windows.count().to_numpy(np.int32)
        return [
            pa.array(counts),
            pa.array(windows.median().to_numpy(), mask=counts < min_periods),
        ]

    previous = F.lag(order_col).over(series_window(keys, order_col))
    stride = (
        F.col(order_col) - previous if by_position else F.when(previous.isNotNull(), 1)
    )
    return _apply_rolling_window(
        df,
        keys,
        order_col,
        stride,
        window_size,
        [value_col],
        compute_median,
        MEDIAN_COLUMNS,
    )


def with_rolling_moments(
    df: DataFrame,
    x_col: str,
    y_col: str,
    keys: Sequence[str],
    order_col: str,
    window_size: int,
) -> DataFrame:
    """Add the population ``x_variance``, ``y_variance`` and ``covariance`` of the series' last ``window_size`` rows.

    They are null unless all those rows have both values. Each window is centred on its latest value, so a constant
    column has a variance of exactly zero and an outlier causes no rounding error in later windows.
    """

    def compute_moments(
        positions: np.ndarray, xs: np.ndarray, ys: np.ndarray
    ) -> list[pa.Array]:
        def to_windows(values: np.ndarray) -> np.ndarray:
            return sliding_window_view(
                np.concatenate([np.full(window_size - 1, np.nan), values]), window_size
            )

        centred = to_windows(xs) - xs[:, None], to_windows(ys) - ys[:, None]
        means = [windows.mean(axis=1) for windows in centred]
        incomplete = (
            positions - to_windows(positions)[:, 0] != window_size - 1
        ) | np.isnan(means[0] + means[1])
        return [
            pa.array(
                np.einsum("ij,ij->i", centred[a], centred[b]) / window_size
                - means[a] * means[b],
                mask=incomplete,
            )
            for a, b in ((0, 0), (1, 1), (0, 1))
        ]

    stride = F.when(
        F.lag(order_col).over(series_window(keys, order_col)).isNotNull(), 1
    )
    return _apply_rolling_window(
        df,
        keys,
        order_col,
        stride,
        window_size,
        [x_col, y_col],
        compute_moments,
        MOMENT_COLUMNS,
    )


def _apply_rolling_window(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    stride: Column,
    window_size: int,
    input_cols: Sequence[str],
    compute_stats: Callable[..., list[pa.Array]],
    stats_schema: StructType,
) -> DataFrame:
    """Append the columns that ``compute_stats`` returns for the row positions and ``input_cols``.

    ``stride`` is a row's distance from the previous row, and null at the start of a series. Nulls are replaced with
    ``window_size``, so all series in a task share one position axis without any window spanning two of them.
    """
    stat_names = stats_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((1 + len(input_cols), 0))
        for batch in batches:
            batch_arrays = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("_stride", *input_cols)
            ]
            buffer = np.concatenate([buffer[:, -window_size:], batch_arrays], axis=1)
            result = batch.drop_columns("_stride")
            for name, column in zip(
                stat_names,
                compute_stats(buffer[0].cumsum().astype(np.int64), *buffer[1:]),
                strict=True,
            ):
                result = result.append_column(
                    name, column[len(column) - batch.num_rows :]
                )
            yield result

    strided_df = df.withColumn("_stride", F.least(stride, F.lit(window_size)))
    sorted_df = (
        strided_df.repartition(*keys) if keys else strided_df.coalesce(1)
    ).sortWithinPartitions(*keys, order_col)
    return sorted_df.mapInArrow(
        process_batches, StructType([*df.schema, *stats_schema])
    )
