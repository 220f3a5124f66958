"""Compare Spark results with reference SQL executed in DuckDB."""

import math
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketloom.session import run_concurrently
from marketloom.sources.folder import INPUT_SCHEMAS


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match, within floating-point tolerance. Return the row count."""
    actual = result.toArrow()
    expected = run_duckdb(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.schema.names:
        if not actual[name].equals(expected[name]):
            value_pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            for index, (actual_value, expected_value) in enumerate(value_pairs):
                assert _values_match(
                    actual_value, expected_value
                ), f"{name} should be {expected_value!r} in {actual.slice(index, 1).to_pylist()[0]}"
    return actual.num_rows


def assert_job_matches_sql(
    spark: SparkSession, job: Callable, sql: str, data_dirs: Sequence[str]
) -> None:
    """Assert that a job matches its SQL on each dataset. Runs concurrently, as small tables leave most cores idle."""

    def check_dataset(data_dir: str) -> int:
        try:
            return assert_matches_sql(job(spark.newSession(), data_dir), sql, data_dir)
        except Exception as error:
            error.add_note(f"The tables were those in {data_dir}.")
            raise

    row_counts = run_concurrently(
        spark, {data_dir: partial(check_dataset, data_dir) for data_dir in data_dirs}
    )
    assert (
        list(row_counts.values()).count(0) <= 1
    ), f"Only the empty tables may give no rows: {row_counts}"


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-8)
    return actual == expected
