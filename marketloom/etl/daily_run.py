"""End-to-end daily ETL job: collect from both feeds, transform, and load the warehouse."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.etl.collect import get_latest_quotes, save_raw_panel
from marketloom.etl.load import load_staging_tables
from marketloom.etl.transform import quotes_to_staged_closes, build_panel_fact_tables
from marketloom.etl.watchlist import build_core_watchlist
from marketloom.operators.latest import filter_by_keys
from marketloom.series import HISTORY_START, PRICED_CATEGORIES
from marketloom.session import run_concurrently
from marketloom.sources.folder import read_input
from marketloom.sources.published import Release, publishing
from marketloom.warehouse.storage import FACT_TABLES, Warehouse, table_state

log = logging.getLogger(__name__)


class StepFailedError(RuntimeError):
    """Raised when a step of the daily run fails. Later steps are skipped and the warehouse is unchanged."""


@dataclass(frozen=True)
class Feeds:
    """Input DataFrames for a daily run."""

    quote_feed: DataFrame
    macro_feed: DataFrame
    watchlist: DataFrame

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, core_only: bool = False
    ) -> "Feeds":
        """Read the feeds from ``data_dir``. With ``core_only``, use the 15 core instruments as the watchlist."""
        watchlist = (
            build_core_watchlist(spark)
            if core_only
            else read_input(spark, data_dir, "watchlist")
        )
        return cls(
            read_input(spark, data_dir, "quote_feed"),
            read_input(spark, data_dir, "macro_feed"),
            watchlist,
        )


def run_daily(
    feeds: Feeds,
    warehouse: Warehouse,
    run_date: date,
    resume: bool = False,
    on_written: Callable[[str], None] = lambda table: None,
) -> None:
    """Run collect, transform and load, writing the raw panel and staging tables under ``staging/<run date>``.

    Features are computed from the full history of the core series, but only dates missing from a table are appended.
    Other symbols are read incrementally from the last stored date, so a daily run shuffles only a day's quotes. The
    job is safe to rerun after an interruption at any point. With ``resume``, it skips to the load step if an earlier
    attempt for this date finished staging.
    """
    spark = warehouse.spark
    staging_dir = f"{warehouse.root}/staging/{run_date}"
    staged_release = Release(spark, staging_dir)
    if resume and staged_release.table_names:
        log.info("Resuming from the tables staged in %s", staging_dir)
    else:
        with _run_step("collect"):
            raw_panel = save_raw_panel(
                feeds.quote_feed, feeds.macro_feed, run_date, staging_dir
            )
        with _run_step("transform"):
            staged_release = _publish_staging_tables(
                _get_incremental_quotes(feeds, warehouse.current(), run_date),
                raw_panel,
                staging_dir,
            )

    with _run_step("load"):
        tables = {
            table: staged_release.read(table) for table in (*FACT_TABLES, "house_panel")
        }
        load_staging_tables(
            warehouse, feeds.watchlist, tables, PRICED_CATEGORIES, on_written
        )


def _get_incremental_quotes(
    feeds: Feeds, current_release: Release, run_date: date
) -> DataFrame:
    """Return quotes from the last stored date onward for watchlist or registered symbols in a priced category."""
    symbols_df = feeds.watchlist.select("symbol", "category")
    if "assets" in current_release.table_names:
        symbols_df = symbols_df.union(
            current_release.read("assets").select("symbol", "category")
        )
    quotes = get_latest_quotes(
        feeds.quote_feed,
        run_date,
        table_state(current_release, "daily_prices").last_date or HISTORY_START,
    )
    return filter_by_keys(
        quotes, symbols_df.filter(F.col("category").isin(*PRICED_CATEGORIES)), "symbol"
    )


def _publish_staging_tables(
    quotes: DataFrame, raw_panel: DataFrame, staging_dir: str
) -> Release:
    """Publish the staging tables atomically. Prices cover every priced symbol, not just the ten in the panel."""
    tables = {
        "daily_prices": quotes_to_staged_closes(quotes),
        **build_panel_fact_tables(raw_panel),
        "house_panel": raw_panel,
    }
    with publishing(quotes.sparkSession, staging_dir) as draft:
        row_counts = run_concurrently(
            draft.spark,
            {table: partial(draft.replace, table, tables[table]) for table in tables},
        )
    for table, row_count in row_counts.items():
        log.info("Staged %s: %d rows", table, row_count)
    return draft


@contextmanager
def _run_step(name: str) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        raise StepFailedError(f"The {name} step failed: {error}") from error
    log.info("The %s step ended after %.1f s", name, time.monotonic() - start_time)
