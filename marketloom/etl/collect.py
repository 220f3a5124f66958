"""Collect step: deduplicate raw feed records to one value per series and date, and align the core series."""

import logging
from collections.abc import Callable, Iterable
from datetime import date, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marketloom.functions.numeric import finite_or_null, is_finite, round_to_type
from marketloom.functions.parsing import (
    parse_iso_date,
    with_pushdown_barrier,
    strip_whitespace,
)
from marketloom.operators.latest import keep_highest
from marketloom.operators.reshape import long_to_wide
from marketloom.schemas import PRICE, QUOTES
from marketloom.series import (
    CORE_SERIES,
    HISTORY_START,
    MACRO_LEAD_DAYS,
    MACRO_SERIES,
    QUOTED_SERIES,
)
from marketloom.sources.csv_files import save_csv

log = logging.getLogger(__name__)

QUOTE_KEY = ("symbol", "quote_date")
BAR_PRICES = ("open_price", "high_price", "low_price", "close_price")


def normalize_quote_feed(quote_feed: DataFrame) -> DataFrame:
    """Trim ``symbol`` and add ``quote_date``, the date part of ``bar_time`` with no time zone conversion."""
    key_columns = with_pushdown_barrier(
        symbol=strip_whitespace("symbol"),
        quote_date=parse_iso_date(F.substring("bar_time", 1, 10)),
    )
    return quote_feed.select(F.expr("* EXCEPT (symbol)"), key_columns)


def is_valid_quote(run_date: date, start: date = HISTORY_START) -> Column:
    """Check that a normalized quote has a symbol, a finite close and a date in ``[start, run_date)``.

    The run date is excluded because its bar is not final. ISO dates sort lexicographically, so the range filter
    uses the raw string column, where Parquet predicate pushdown can skip row groups.
    """
    bar_time = F.col("bar_time")
    return (
        (bar_time >= max(start, HISTORY_START).isoformat())
        & (bar_time < run_date.isoformat())
        & is_finite("close_price")
        & (F.col("symbol") != "")
        & F.col("quote_date").isNotNull()
    )


def filter_valid_quotes(
    quote_feed: DataFrame, run_date: date, start: date = HISTORY_START
) -> DataFrame:
    """Return the valid rows of a batch or streaming quote feed, including duplicates and corrections."""
    return normalize_quote_feed(quote_feed).filter(is_valid_quote(run_date, start))


def deduplicate_closes(quotes: DataFrame) -> DataFrame:
    """Keep the close with the highest ``quote_id`` for each symbol and date."""
    return keep_highest(quotes.selectExpr(*QUOTES.names), QUOTE_KEY, "quote_id")


def get_latest_quotes(
    quote_feed: DataFrame, run_date: date, start: date = HISTORY_START
) -> DataFrame:
    """Return the latest valid close per symbol and date. A later invalid record never overwrites a valid close."""
    return deduplicate_closes(filter_valid_quotes(quote_feed, run_date, start))


def get_latest_bars(
    quote_feed: DataFrame, assets: DataFrame, run_date: date
) -> DataFrame:
    """Return the latest OHLCV bar per asset and date, flagged ``suspect`` for inconsistent prices or negative volume."""
    valid_quotes = filter_valid_quotes(quote_feed, run_date).select(
        *QUOTE_KEY, *BAR_PRICES, "volume", "quote_id"
    )
    bars = (
        keep_highest(valid_quotes, QUOTE_KEY, "quote_id")
        .join(assets, "symbol")
        .select(
            "asset_id",
            F.col("quote_date").alias("price_date"),
            *[round_to_type(name, PRICE).alias(name) for name in BAR_PRICES],
            "volume",
        )
    )
    above_high = F.greatest("open_price", "low_price", "close_price") > F.col(
        "high_price"
    )
    below_low = F.least("open_price", "close_price") < F.col("low_price")
    return bars.withColumn(
        "suspect", (above_high | below_low | (F.col("volume") < 0)).eqNullSafe(True)
    )


def filter_macro_feed(
    macro_feed: DataFrame, run_date: date, start: date = HISTORY_START
) -> DataFrame:
    """Return macro rows with a series code, from 40 days before ``start`` through the run date. Null values are kept."""
    start_date = max(start, HISTORY_START) - timedelta(days=MACRO_LEAD_DAYS)
    condition = F.col("series_code").isNotNull() & F.col("obs_date").between(
        start_date, run_date
    )
    return macro_feed.filter(condition).select(
        "series_code",
        "obs_date",
        finite_or_null("obs_value").alias("obs_value"),
        "obs_id",
    )


def get_latest_observations(
    macro_feed: DataFrame, run_date: date, start: date = HISTORY_START
) -> DataFrame:
    """Return the latest observation per series and date, even if it retracts the value with a null."""
    return keep_highest(
        filter_macro_feed(macro_feed, run_date, start),
        ["series_code", "obs_date"],
        "obs_id",
    )


def report_missing_macro_codes(macro_feed: DataFrame, run_date: date) -> list[str]:
    """Log a warning for the core macro codes that have no rows, and return them."""
    core_df = filter_macro_feed(macro_feed, run_date).filter(
        F.col("series_code").isin(*MACRO_SERIES)
    )
    present_codes = core_df.agg(F.collect_set("series_code")).first()[0]
    return _warn_missing_codes(
        code for code in MACRO_SERIES if code not in present_codes
    )


def save_raw_panel(
    quote_feed: DataFrame, macro_feed: DataFrame, run_date: date, output_dir: str
) -> DataFrame:
    """Pivot the core series to one row per date, save the result as ``raw_panel`` and return the saved table.

    The panel includes every date on which any core series has a row. A missing Brent close falls back to the WTI
    close; no other nulls are filled. A series with no data is logged and left null.
    """
    core_feed = quote_feed.filter(strip_whitespace("symbol").isin(*QUOTED_SERIES))
    quotes = filter_valid_quotes(core_feed, run_date).selectExpr(
        "symbol AS series_code",
        "quote_date AS obs_date",
        "close_price AS obs_value",
        "quote_id AS obs_id",
    )
    observations = filter_macro_feed(macro_feed, run_date).filter(
        F.col("series_code").isin(*MACRO_SERIES)
    )
    long_df = quotes.unionByName(observations).withColumnRenamed(
        "obs_date", "panel_date"
    )
    wide_df = long_to_wide(
        long_df, ["panel_date"], CORE_SERIES, "series_code", "obs_value", "obs_id"
    )

    profile = Observation()
    metric_exprs = [
        "count(*) AS rows",
        "string(min(panel_date)) AS first",
        "string(max(panel_date)) AS last",
    ]
    metric_exprs += [f"count({name}) AS {name}" for name in CORE_SERIES.values()]
    sorted_df = wide_df.repartition(1).sortWithinPartitions("panel_date")
    observed_df = sorted_df.observe(profile, *map(F.expr, metric_exprs))
    panel = save_csv(
        observed_df.withColumn("brent_oil", F.coalesce("brent_oil", "wti_oil")),
        output_dir,
        "raw_panel",
    )

    metrics = profile.get
    _warn_missing_codes(code for code, name in CORE_SERIES.items() if not metrics[name])
    log.info(
        "Raw panel: %d rows, %d columns, %s to %s",
        metrics["rows"],
        len(panel.columns),
        metrics["first"],
        metrics["last"],
    )
    return panel


def get_resume_date(read_prices: Callable[[], DataFrame]) -> date:
    """Return the latest stored price date, or ``HISTORY_START`` if the table is empty or cannot be read."""
    try:
        return read_prices().agg(F.max("price_date")).first()[0] or HISTORY_START
    except (PySparkException, Py4JJavaError, LookupError) as error:
        log.warning(
            "Cannot read the stored prices, so collecting from %s: %s",
            HISTORY_START,
            error,
        )
        return HISTORY_START


def collect_since(
    quote_feed: DataFrame, macro_feed: DataFrame, since: date, run_date: date
) -> DataFrame:
    """Return the input for an incremental run: quotes from ``since`` onward, and macro rows with a 40-day lookback."""
    quotes = get_latest_quotes(quote_feed, run_date, since).selectExpr(
        "'quote' AS feed",
        "symbol AS series_name",
        "quote_date AS obs_date",
        "close_price AS obs_value",
    )
    observations = get_latest_observations(macro_feed, run_date, since).selectExpr(
        "'macro' AS feed", "series_code AS series_name", "obs_date", "obs_value"
    )
    return quotes.unionByName(observations).withColumn("resume_date", F.lit(since))


def _warn_missing_codes(codes: Iterable[str]) -> list[str]:
    missing = list(codes)
    if missing:
        log.warning("Core series without data: %s", ", ".join(missing))
    return missing
