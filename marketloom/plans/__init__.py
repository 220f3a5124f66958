"""Predefined jobs over a folder of landed tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs only wire inputs to library functions. Those that write output take an ``out_dir``, which defaults
to a new folder in the cluster's shared storage.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.etl.collect import get_latest_quotes, filter_valid_quotes
from marketloom.session import new_work_folder
from marketloom.sources.folder import read_input
from marketloom.warehouse.tables import WarehouseTables

# Default as-of date: the day on which the input folder is assumed to have landed.
RUN_DATE = date(2024, 12, 31)


def read_warehouse_tables(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> WarehouseTables:
    """Read the input folder as a set of warehouse tables."""
    return WarehouseTables.from_folder(spark, data_dir, as_of)


def read_deliveries(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Read the valid rows of the quote feed."""
    return filter_valid_quotes(read_input(spark, data_dir, "quote_feed"), as_of)


def read_quotes(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Read the latest valid close per symbol and day from the quote feed."""
    return get_latest_quotes(read_input(spark, data_dir, "quote_feed"), as_of)
