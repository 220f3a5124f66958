"""The five analytical views, covering all assets or only those selected with ``WarehouseTables.anchored_on``.

Lookup data joined to the prices has one row per date and is broadcast, so those joins do not shuffle the prices.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.analytics.mining import metal_margins
from marketloom.functions.numeric import (
    exact_pct_change,
    compare_pct_change,
    to_indicator,
)
from marketloom.functions.windows import series_window
from marketloom.operators.calendars import join_by_date
from marketloom.series import (
    DOLLAR_INDEX,
    EQUITY_INDEX,
    MACRO_FACTORS,
    MONTH_ROWS,
    PEER_COLUMNS,
    SURGE_PCT,
)
from marketloom.warehouse.tables import WarehouseTables, join_active_events


def prices_with_dollar_and_rates(tables: WarehouseTables) -> DataFrame:
    """Join each price to the same-day dollar index, rates and inflation. Missing values are not forward-filled."""
    rate_columns = [
        "fed_rate",
        "treasury_10y",
        "inflation_yoy",
        "real_rate_calc",
        "yield_curve_10y2y",
    ]
    prices_df = tables.named(tables.prices_beside(DOLLAR_INDEX))
    joined_df = join_by_date(
        prices_df, tables.macro_by_price_date, "price_date", "left"
    )
    return joined_df.select(
        "symbol", "price_date", "close_price", "dxy_index", *rate_columns
    )


def prices_during_events(tables: WarehouseTables) -> DataFrame:
    """Return one row per price and active event, with the same-day equity index."""
    event_columns = [
        "event_name",
        "event_type",
        "region",
        "impact_on_gold",
        "event_start",
        "event_end",
    ]
    joined_df = join_active_events(
        tables.named(tables.prices_beside(EQUITY_INDEX)), tables.events(), "price_date"
    )
    return joined_df.select(
        "event_id", "symbol", "price_date", *event_columns, "close_price", "sp500_price"
    )


def macro_predictors(tables: WarehouseTables) -> DataFrame:
    """Return each price with its same-day macro factors, trailing 21-row return and surge flag.

    The lag counts only dates that have a macro row. The factors are joined after the window function to keep
    them out of its shuffle.
    """
    macro_df = tables.macro_by_price_date.select("price_date", *MACRO_FACTORS)
    lagged_close = F.lag("close_price", MONTH_ROWS).over(
        series_window(["asset_id"], "price_date")
    )
    prices_df = join_by_date(
        tables.prices, macro_df, "price_date", "left_semi"
    ).withColumn("earlier", lagged_close)
    return join_by_date(tables.named(prices_df), macro_df, "price_date").select(
        "symbol",
        F.col("price_date").alias("indicator_date"),
        *MACRO_FACTORS,
        "close_price",
        exact_pct_change("close_price", "earlier").alias("return_1m"),
        to_indicator(compare_pct_change("close_price", "earlier", SURGE_PCT) > 0).alias(
            "up5pct_signal"
        ),
    )


def prices_with_peers(tables: WarehouseTables) -> DataFrame:
    """Join each price to the same-day silver price, dollar index, equity index and volatility index."""
    return tables.named(tables.prices_beside(*PEER_COLUMNS))


def margins_with_events(tables: WarehouseTables) -> DataFrame:
    """Left join each metal's daily mining margin to every event active on that date."""
    margins_df = metal_margins(tables)
    metric_columns = [
        "wti_oil",
        "brent_oil",
        "copper_price",
        "mining_cost_index",
        "mining_margin",
        "mining_bull_signal",
    ]
    return join_active_events(
        margins_df, tables.events(), "record_date", "left"
    ).select(
        "symbol",
        "record_date",
        "event_id",
        *metric_columns,
        "close_price",
        "event_name",
        "event_type",
        "impact_on_gold",
    )


VIEWS: dict[str, Callable[[WarehouseTables], DataFrame]] = {
    "v_gold_dxy_fed": prices_with_dollar_and_rates,
    "v_gold_during_events": prices_during_events,
    "v_macro_predictors": macro_predictors,
    "v_asset_correlation": prices_with_peers,
    "v_energy_mining_crisis": margins_with_events,
}
