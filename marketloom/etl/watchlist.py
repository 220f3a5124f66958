"""The manually maintained watchlist: instruments to register, the symbols that funds track, and proxy mappings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.chains import fill_along_chains
from marketloom.operators.latest import keep_lowest, filter_by_keys
from marketloom.operators.skew import salted_fan_out_join
from marketloom.schemas import ASSET_TEXT_LIMITS, WATCHLIST
from marketloom.series import FUND_CATEGORY
from marketloom.session import checkpoint_to_storage

# The symbol, name and category of each core instrument.
CORE_INSTRUMENTS = (
    ("GC=F", "Gold Futures", "precious_metal"),
    ("SI=F", "Silver Futures", "precious_metal"),
    ("PL=F", "Platinum Futures", "precious_metal"),
    ("PA=F", "Palladium Futures", "precious_metal"),
    ("DX-Y.NYB", "US Dollar Index (DXY)", "currency"),
    ("^GSPC", "S&P 500 Index", "equity_index"),
    ("^VIX", "CBOE Volatility Index", "equity_index"),
    ("EURUSD=X", "EUR/USD Exchange Rate", "currency"),
    ("USDCNY=X", "USD/CNY Exchange Rate", "currency"),
    ("RUB=X", "USD/RUB Exchange Rate", "currency"),
    ("GLD", "SPDR Gold ETF", "etf"),
    ("IAU", "iShares Gold ETF", "etf"),
    ("CL=F", "WTI Crude Oil Futures", "commodity"),
    ("BZ=F", "Brent Crude Oil Futures", "commodity"),
    ("HG=F", "Copper Futures", "commodity"),
)


def build_core_watchlist(
    spark: SparkSession, data_source: str | None = None
) -> DataFrame:
    """Build a default watchlist of the core instruments, for a warehouse without its own."""
    entries = [
        (entry_id, *instrument, data_source, None, None)
        for entry_id, instrument in enumerate(CORE_INSTRUMENTS, start=1)
    ]
    return spark.createDataFrame(entries, WATCHLIST)


def deduplicate_watchlist(watchlist: DataFrame) -> DataFrame:
    """Keep the first entry for each non-null symbol. Later duplicates are ignored."""
    return keep_lowest(watchlist.filter("symbol IS NOT NULL"), ["symbol"], "entry_id")


def get_fund_mappings(watchlist: DataFrame) -> DataFrame:
    """Return each fund's ``symbol`` and ``tracks_symbol``."""
    return (
        deduplicate_watchlist(watchlist)
        .filter(F.col("category") == FUND_CATEGORY)
        .select("symbol", "tracks_symbol")
    )


def get_proxy_mappings(watchlist: DataFrame) -> DataFrame:
    """Return ``symbol`` and ``proxy_symbol`` for each symbol that has a proxy."""
    return deduplicate_watchlist(watchlist).select("symbol", "proxy_symbol").dropna()


def build_new_assets(
    watchlist: DataFrame, assets: DataFrame, last_asset_id: int
) -> DataFrame:
    """Build rows for watchlist symbols missing from ``assets``, truncating text columns to their length limits.

    Each new id is the entry's position in the watchlist, offset by ``last_asset_id``. This leaves gaps in the ids,
    but avoids a global sort and is deterministic across task retries.
    """
    valid_entries = watchlist.filter(
        F.length("symbol").between(1, ASSET_TEXT_LIMITS["symbol"])
    )
    position = F.col("entry_id") - watchlist.agg(F.min("entry_id")).scalar() + 1
    truncated_cols = [
        F.substring(name, 1, limit).alias(name)
        for name, limit in ASSET_TEXT_LIMITS.items()
    ]
    new_entries = deduplicate_watchlist(valid_entries).join(
        assets, "symbol", "left_anti"
    )
    return new_entries.select(
        (position + last_asset_id).alias("asset_id"), *truncated_cols
    )


def fill_from_proxy(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each proxied symbol's daily close, falling back to its direct proxy's close, flagged ``from_proxy``."""
    proxies = checkpoint_to_storage(get_proxy_mappings(watchlist))
    sources = proxies.selectExpr(
        "symbol", "stack(2, symbol, false, proxy_symbol, true) AS (source, from_proxy)"
    )
    joined_df = salted_fan_out_join(
        sources,
        _filter_proxy_related_quotes(quotes, proxies).withColumnRenamed(
            "symbol", "source"
        ),
        "source",
    )
    candidates = joined_df.select("symbol", "quote_date", "close_price", "from_proxy")
    return keep_lowest(candidates, ["symbol", "quote_date"], "from_proxy")


def fill_from_proxy_chain(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each proxied symbol's daily close, taken from the nearest symbol in its proxy chain that has one."""
    proxies = checkpoint_to_storage(get_proxy_mappings(watchlist))
    series = _filter_proxy_related_quotes(quotes, proxies).selectExpr(
        "symbol AS node", "quote_date", "close_price"
    )
    filled_df = fill_along_chains(
        series, proxies.toDF("node", "successor"), "quote_date"
    )
    return filled_df.selectExpr(
        "node AS symbol",
        "quote_date",
        "close_price",
        "source AS source_symbol",
        "int(hops) AS hops",
    )


def _filter_proxy_related_quotes(quotes: DataFrame, proxies: DataFrame) -> DataFrame:
    return filter_by_keys(
        quotes,
        proxies.selectExpr("explode(array(symbol, proxy_symbol)) AS symbol"),
        "symbol",
    )
