"""Read landed input tables, each stored as ``<name>.parquet``, and write Parquet output tables."""

from pyspark.sql import DataFrame, SparkSession

from marketloom import schemas
from marketloom.sources.files import claim_output_path

INPUT_SCHEMAS = {
    "quote_feed": schemas.QUOTE_FEED,
    "macro_feed": schemas.MACRO_FEED,
    "watchlist": schemas.WATCHLIST,
    "desk_panels": schemas.DESK_PANELS,
    "house_panel": schemas.PANEL,
    "staged_prices": schemas.STAGED_PRICES,
    "assets": schemas.ASSETS,
    "daily_prices": schemas.DAILY_PRICES,
    "market_events": schemas.MARKET_EVENTS,
    "period_requests": schemas.PERIOD_REQUESTS,
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_present_columns(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like ``read_input``, but drop declared columns missing from every file instead of reading them as null."""
    stored_columns = spark.read.parquet(
        f"{data_dir}/{table}.parquet", mergeSchema=True
    ).columns
    return read_input(spark, data_dir, table).drop(
        *{*INPUT_SCHEMAS[table].names} - {*map(str.lower, stored_columns)}
    )


def save_table(rows: DataFrame, folder: str, table: str) -> DataFrame:
    """Overwrite the Parquet table ``<folder>/<table>`` with ``rows``, and read it back."""
    path = claim_output_path(rows.sparkSession, f"{folder}/{table}")
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
