"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str) -> Column:
    """Cast ``column`` to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array under ``combine``, such as a running total.

    The stride doubles on each pass, so n elements take log n passes.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        values,
        lambda v: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(v) + 1))), v, scan_step
        ),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand the fields of ``struct`` into top-level columns, replacing existing columns of the same name."""
    struct_col = unique_column_name(df, "_result")
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {name: F.col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)


def with_lookup_columns(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` where its first column equals ``key``, adding its other columns (null if unmatched)."""
    lookup_key, *value_cols = lookup_df.columns
    key_col = unique_column_name(df, "_key")
    struct_col = unique_column_name(df, "_found")
    lookup_df = lookup_df.select(
        F.col(lookup_key).alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    joined = df.withColumn(key_col, key).join(lookup_df, key_col, "left")
    return with_struct_fields(joined, F.col(struct_col)).drop(key_col, struct_col)
