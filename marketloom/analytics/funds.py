"""Fund analytics: premiums over the underlying, returns and money flows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.etl.collect import QUOTE_KEY
from marketloom.etl.watchlist import get_fund_mappings
from marketloom.functions.numeric import pct_change, round_to_type
from marketloom.functions.windows import lagged_pct_change, series_window
from marketloom.operators.calendars import date_spine, join_by_date
from marketloom.operators.latest import keep_highest, filter_by_keys
from marketloom.operators.rolling import with_rolling_median
from marketloom.schemas import PERCENT, QUOTES
from marketloom.series import MEDIAN_MIN_VALUES, QUARTER_ROWS, YEAR_ROWS


def filter_fund_and_underlying_quotes(quotes: DataFrame, funds: DataFrame) -> DataFrame:
    """Filter quotes to the funds and their underlying symbols."""
    return filter_by_keys(
        quotes,
        funds.selectExpr("explode(array(symbol, tracks_symbol)) AS symbol"),
        "symbol",
    )


def join_underlying_closes(quotes: DataFrame, funds: DataFrame, how: str) -> DataFrame:
    """Join each fund quote to its underlying's same-day ``tracked_close`` and add the ``ratio`` of the two.

    The join key includes both symbol and date, which avoids skew when many funds track the same symbol.
    """
    underlying_closes = quotes.selectExpr(
        "symbol AS tracks_symbol", "quote_date", "close_price AS tracked_close"
    )
    joined_df = quotes.join(funds, "symbol").join(
        underlying_closes, ["tracks_symbol", "quote_date"], how
    )
    return joined_df.withColumn("ratio", F.try_divide("close_price", "tracked_close"))


def fund_premiums(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute each fund's premium: its price ratio to the underlying, relative to the median over 252 trading dates.

    The premium defaults to 0 when it cannot be computed.
    """
    funds = get_fund_mappings(watchlist)
    ratios = join_underlying_closes(
        filter_fund_and_underlying_quotes(quotes, funds), funds, "left"
    )
    indexed_ratios = join_by_date(
        ratios, date_spine(quotes, "quote_date"), "quote_date"
    )
    ratio_series = indexed_ratios.select(
        "symbol", "quote_date", "close_price", "ratio", "position"
    )
    medians = with_rolling_median(
        ratio_series,
        "ratio",
        ["symbol"],
        "position",
        YEAR_ROWS,
        MEDIAN_MIN_VALUES,
        by_position=True,
    )
    return medians.select(
        "symbol",
        "quote_date",
        "close_price",
        F.col("rolling_count").alias("ratio_count"),
        F.col("rolling_median").alias("median_ratio"),
        round_to_type(
            F.zeroifnull(pct_change("ratio", "rolling_median")), PERCENT
        ).alias("premium"),
    )


def fund_quarter_returns(
    quotes: DataFrame, watchlist: DataFrame, lag_rows: int = QUARTER_ROWS
) -> DataFrame:
    """Compute each fund's trailing quarterly return, where a quarter is ``lag_rows`` of that fund's quotes."""
    symbol_window = series_window(["symbol"], "quote_date")
    return filter_by_keys(quotes, get_fund_mappings(watchlist), "symbol").select(
        "symbol",
        "quote_date",
        "close_price",
        F.lag("quote_date", lag_rows).over(symbol_window).alias("base_date"),
        lagged_pct_change("close_price", lag_rows, symbol_window).alias("return_3m"),
    )


def money_flows(raw_quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Aggregate the value traded in funds per underlying symbol and month, in total and on up and down days.

    The feed has no share issuance data, so value traded on up days is used as a proxy for inflows.
    """
    bars = keep_highest(
        raw_quotes.select(*QUOTES.names, "volume"), QUOTE_KEY, "quote_id"
    )
    price_change = F.col("close_price") - F.lag("close_price").over(
        series_window(["symbol"], "quote_date")
    )
    flow_conditions = {
        "traded_value": "true",
        "inflow": "move > 0",
        "outflow": "move < 0",
    }
    return (
        bars.filter("close_price > 0")
        .join(get_fund_mappings(watchlist).dropna(), "symbol")
        .withColumn("move", price_change)
        .filter("volume >= 0")
        .groupBy("tracks_symbol", F.trunc("quote_date", "month").alias("month_start"))
        .agg(
            F.count_distinct("symbol").alias("fund_count"),
            *[
                F.expr(f"sum(if({condition}, close_price * volume, 0)) AS {name}")
                for name, condition in flow_conditions.items()
            ],
        )
        .withColumn(
            "net_flow_share", F.expr("try_divide(inflow - outflow, traded_value)")
        )
    )
