"""As-of lookups: find a series' nearest value on or before, and on or after, a date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def asof_lookup(
    probes: DataFrame, series: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Return ``value_before`` and ``value_after`` for each distinct ``key`` and ``date_col`` in ``probes``.

    The values come from the series' nearest rows on or before, and on or after, that date, with no distance
    limit. A row with a null value still counts as the nearest. ``series`` must have one row per key and date.

    Probes are deduplicated before they are unioned and sorted with the series, so even a heavily skewed key
    adds at most one row per date to its window partition. Callers join the result back on key and date,
    an equi-join whose hot keys adaptive query execution can split.
    """
    unique_probes = probes.select(key, date_col).dropna().distinct()
    merged = series.select(
        key, date_col, F.struct(date_col, value_col).alias("_row")
    ).unionByName(unique_probes, allowMissingColumns=True)
    # A probe sorts after the series row with the same date, so one sort serves both lookup directions.
    window_sql = f"PARTITION BY {key} ORDER BY {date_col}, _row IS NULL"
    neighbours = {
        "_before": F.expr(f"lag(_row) IGNORE NULLS OVER ({window_sql})"),
        "_next": F.expr(f"lead(_row) IGNORE NULLS OVER ({window_sql})"),
    }
    before = F.col("_before")
    after = F.when(before[date_col] == F.col(date_col), before).otherwise(
        F.col("_next")
    )
    return (
        merged.withColumns(neighbours)
        .filter("_row IS NULL")
        .select(
            key,
            date_col,
            before[value_col].alias("value_before"),
            after[value_col].alias("value_after"),
        )
    )
