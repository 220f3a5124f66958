"""Jobs that ingest the provider feeds into cleaned, aligned and gap-filled series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.analytics import macro_series
from marketloom.etl import collect, watchlist
from marketloom.plans import RUN_DATE, read_quotes
from marketloom.session import new_work_folder
from marketloom.sources.folder import read_input, save_table


def ingest_quotes(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, out_dir: str = ""
) -> DataFrame:
    """Save the latest valid close per symbol and day."""
    return save_table(
        read_quotes(spark, data_dir, as_of),
        out_dir or new_work_folder(spark, "ingest"),
        "quotes",
    )


def ingest_macro(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the latest observation per macro series and date, and warn about missing core series."""
    feed = read_input(spark, data_dir, "macro_feed")
    collect.report_missing_macro_codes(feed, as_of)
    return collect.get_latest_observations(feed, as_of)


def ingest_full_bars(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, out_dir: str = ""
) -> DataFrame:
    """Save each registered asset's OHLCV bars, flagging invalid ones."""
    bars = collect.get_latest_bars(
        read_input(spark, data_dir, "quote_feed"),
        read_input(spark, data_dir, "assets"),
        as_of,
    )
    return save_table(bars, out_dir or new_work_folder(spark, "ingest"), "bars")


def collect_panel(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, out_dir: str = ""
) -> DataFrame:
    """Align the 22 core series into one wide daily panel, and save it as CSV."""
    quote_feed = read_input(spark, data_dir, "quote_feed")
    macro_feed = read_input(spark, data_dir, "macro_feed")
    return collect.save_raw_panel(
        quote_feed, macro_feed, as_of, out_dir or new_work_folder(spark, "collect")
    )


def resume_collection(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Collect incrementally, resuming from the last stored price date."""
    resume_date = collect.get_resume_date(
        lambda: read_input(spark, data_dir, "daily_prices")
    )
    quote_feed = read_input(spark, data_dir, "quote_feed")
    macro_feed = read_input(spark, data_dir, "macro_feed")
    return collect.collect_since(quote_feed, macro_feed, resume_date, as_of)


def proxy_fill(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Fill each instrument's missing days with its proxy's close."""
    return watchlist.fill_from_proxy(
        read_quotes(spark, data_dir, as_of), read_input(spark, data_dir, "watchlist")
    )


def proxy_chain_fill(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Fill each instrument's missing days by following its proxy chain transitively."""
    return watchlist.fill_from_proxy_chain(
        read_quotes(spark, data_dir, as_of), read_input(spark, data_dir, "watchlist")
    )


def macro_daily_fill(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Forward-fill each macro series on a shared calendar, and compute its 252-row change."""
    return macro_series.forward_fill_daily(
        collect.get_latest_observations(
            read_input(spark, data_dir, "macro_feed"), as_of
        )
    )


def macro_as_known(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return point-in-time values of each macro series at every month end, excluding later revisions."""
    return macro_series.get_month_end_vintages(
        read_input(spark, data_dir, "macro_feed"), as_of
    )
