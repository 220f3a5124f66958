"""Jobs that report on data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.etl.features import DESK_KEYS
from marketloom.plans import (
    RUN_DATE,
    read_deliveries,
    read_quotes,
    read_warehouse_tables,
)
from marketloom.quality import completeness, constraints, feeds
from marketloom.sources.folder import read_input


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate the warehouse's key, not-null, foreign key, length and grain constraints."""
    tables = read_warehouse_tables(spark, data_dir)
    return constraints.audit_constraints(
        tables["watchlist"],
        tables["assets"],
        tables["daily_prices"],
        tables["market_events"],
    )


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each desk's raw panel: row count, date range, and each series' coverage and base-year mean."""
    return completeness.profile_panels(
        read_input(spark, data_dir, "desk_panels"), DESK_KEYS
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each asset's stored price history."""
    return completeness.find_price_gaps(read_input(spark, data_dir, "daily_prices"))


def series_coverage(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Report watchlist symbols that are missing or stale in the feed, and feed symbols not on the watchlist."""
    return feeds.check_symbol_coverage(
        read_deliveries(spark, data_dir, as_of),
        read_input(spark, data_dir, "watchlist"),
    )


def quote_revisions(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Measure the frequency and size of the provider's revisions to closes, per symbol."""
    return feeds.summarise_revisions(read_deliveries(spark, data_dir, as_of))


def quote_spikes(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, factor: float = 10.0
) -> DataFrame:
    """List the closes that are more than ten times, or under a tenth of, their symbol's recent median."""
    return feeds.detect_spikes(read_quotes(spark, data_dir, as_of), factor)


def macro_release_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each macro series' publication lag and revision frequency."""
    return feeds.summarise_release_delays(read_input(spark, data_dir, "macro_feed"))


def reconcile_feed_with_store(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Reconcile the provider's latest closes with the stored history to find missing or stale rows."""
    tables = read_warehouse_tables(spark, data_dir)
    return feeds.reconcile(
        read_quotes(spark, data_dir, as_of), tables["assets"], tables["daily_prices"]
    )


def approx_feed_census(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Profile the quote feed with approximate distinct counts of symbols and symbol-days, per year and overall."""
    return feeds.profile_deliveries(read_deliveries(spark, data_dir, as_of))
