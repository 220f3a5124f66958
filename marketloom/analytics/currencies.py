"""Conversion of USD prices to other currencies, using the exchange rates stored in the warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.windows import forward_fill, series_window
from marketloom.operators.calendars import join_by_date
from marketloom.warehouse.tables import PRICE_KEY, WarehouseTables


@dataclass(frozen=True)
class Currency:
    """A currency and the ``symbol`` whose closes provide its exchange rate.

    The rate is in units per USD, or in USD per unit if ``quoted_in_dollars`` is set.
    """

    code: str
    symbol: str
    quoted_in_dollars: bool = False


CURRENCIES = (
    Currency("EUR", "EURUSD=X", quoted_in_dollars=True),
    Currency("CNY", "USDCNY=X"),
    Currency("RUB", "RUB=X"),
)


def get_fx_rates_as_of(
    tables: WarehouseTables, currencies: Sequence[Currency] = CURRENCIES
) -> DataFrame:
    """Return one row per price date, with a struct of ``rate_date`` and ``fx_rate`` for each currency code.

    The rate is the latest positive close on or before the date, with no staleness limit, or null if there is none yet.
    """
    fx_closes = tables.peer_prices(
        {currency.symbol: currency.code for currency in currencies}
    )
    daily_rates = join_by_date(
        tables["daily_prices"].select("price_date").distinct(),
        fx_closes,
        "price_date",
        "left",
    )

    def latest_rate(code: str) -> Column:
        rate = F.struct(
            F.col("price_date").alias("rate_date"), F.col(code).alias("fx_rate")
        )
        return forward_fill(
            F.when(F.col(code) > 0, rate), series_window([], "price_date")
        ).alias(code)

    return daily_rates.select(
        "price_date", *[latest_rate(currency.code) for currency in currencies]
    )


def convert_to_local_prices(
    closes: DataFrame, rates: DataFrame, currencies: Sequence[Currency] = CURRENCIES
) -> DataFrame:
    """Return one row per USD close and currency with the unrounded ``local_price``, which is null if there is no rate.

    ``rates`` is the output of ``get_fx_rates_as_of``. Rates are forward-filled over the calendar rather than per
    asset, so the closes are neither sorted nor shuffled, and no currency becomes a hot key.
    """

    def build_price_struct(currency: Currency) -> Column:
        rate_struct = F.col(currency.code)
        usd_price = F.col("close_price").cast("double")
        rate = rate_struct["fx_rate"].cast("double")
        return F.struct(
            F.lit(currency.code).alias("currency"),
            "close_price",
            rate_struct["rate_date"].alias("rate_date"),
            rate_struct["fx_rate"].alias("fx_rate"),
            (
                usd_price / rate if currency.quoted_in_dollars else usd_price * rate
            ).alias("local_price"),
        )

    closes_with_rates = join_by_date(closes, rates, "price_date", "left")
    return closes_with_rates.select(
        *PRICE_KEY, F.inline(F.array(*map(build_price_struct, currencies)))
    )
