"""Compact the price history by removing superseded rows and optimising the layout for reads by date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.latest import keep_highest
from marketloom.schemas import DAILY_PRICES
from marketloom.sources.files import claim_output_path
from marketloom.warehouse.storage import Warehouse, declare_prices_resolved
from marketloom.warehouse.tables import PRICE_KEY


def compact_to_folder(daily_prices: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``<folder>/daily_prices`` with one row per asset and date, partitioned by ``price_year``."""
    spark = daily_prices.sparkSession
    compacted = _compact_prices(daily_prices)
    path = claim_output_path(spark, f"{folder}/daily_prices")
    compacted.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("price_year").parquet(path)
    return spark.read.schema(compacted.schema).parquet(path)


def compact_warehouse(warehouse: Warehouse) -> int:
    """Deduplicate and merge all price loads into one without affecting readers. Return the resulting row count."""
    with warehouse.changing() as draft:
        row_count = draft.replace(
            "daily_prices",
            keep_highest(draft.read("daily_prices"), PRICE_KEY, "price_id"),
        )
        declare_prices_resolved(draft)
    return row_count


def compaction_report(daily_prices: DataFrame, compacted: DataFrame) -> DataFrame:
    """Return row counts per year before and after compaction, with control totals from the compacted table."""
    counts_before = daily_prices.groupBy(F.year("price_date").alias("price_year")).agg(
        F.count("*").alias("rows_before")
    )
    stats_after = compacted.groupBy("price_year").agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("asset_id").alias("asset_count"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.sum("close_price").cast("decimal(30,4)").alias("close_total"),
    )
    return counts_before.join(stats_after, "price_year")


def _compact_prices(daily_prices: DataFrame) -> DataFrame:
    """Deduplicate, rebalance and sort the prices for writing.

    Rebalancing produces one file for a small year and splits a large one; sorting lets readers skip row groups.
    """
    return (
        keep_highest(daily_prices.select(DAILY_PRICES.names), PRICE_KEY, "price_id")
        .select(*DAILY_PRICES.names, F.year("price_date").alias("price_year"))
        .hint("rebalance", "price_year")
        .sortWithinPartitions("price_year", "price_date", "asset_id")
    )
