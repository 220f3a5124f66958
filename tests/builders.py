"""Helpers for building test data and inspecting results."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from io import StringIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

RUN_DATE = date(2024, 12, 31)
CLOSES_SCHEMA = "asset_id bigint, price_date date, close_price decimal(15,4)"

Rows = Iterable[Sequence | Mapping]


def day(number: int) -> date:
    """Return the date for a day of the year in 2024. Day 1 is a Monday."""
    return date(2023, 12, 31) + timedelta(number)


def numbered(rows: Iterable[Sequence]) -> list[tuple]:
    """Prepend a sequential ID, starting at 1, to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def make_quote_row(
    quote_id: int,
    symbol: str | None,
    bar_time: date | str | None,
    close: float | None,
    **overrides
) -> dict:
    """Build one quote feed row."""
    bar_time_str = None if bar_time is None else str(bar_time)
    row = {
        "quote_id": quote_id,
        "symbol": symbol,
        "bar_time": bar_time_str,
        "close_price": close,
    }
    return {**row, "fetched_at": datetime(2024, 1, 1, tzinfo=UTC), **overrides}


def round_doubles(df: DataFrame, scale: int = 6) -> DataFrame:
    """Round all double columns to ``scale`` decimal places."""
    return df.withColumns(
        {name: F.round(name, scale) for name, dtype in df.dtypes if dtype == "double"}
    )


def assert_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the result has exactly the expected rows, in any order. Decimals are compared as floats."""
    actual = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in result.collect()
    ]
    assert Counter(actual) == Counter(map(tuple, expected))


def assert_same_rows(result: DataFrame, expected: DataFrame) -> None:
    """Assert that both DataFrames have the same rows, including duplicates, in any order."""
    assert Counter(result.collect()) == Counter(
        expected.select(result.columns).collect()
    )


def collect_ordered_values(
    result: DataFrame, column: Column | str, *order_by: str
) -> list:
    """Collect the values of a column or expression, sorted by the ``order_by`` columns."""
    return [
        row[-1]
        for row in sorted(
            result.select(*order_by, column).collect(), key=lambda row: row[:-1]
        )
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan with expression IDs removed."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return re.sub(r"#\d+L?", "", output.getvalue())


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the total shuffle records written by a DataFrame that has already been collected."""

    def sum_shuffle_records(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    return sum_shuffle_records(collected_df._jdf.queryExecution().executedPlan())


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor was lost.")

    return df.mapInArrow(yield_then_fail, df.schema)
