"""Standard analysis jobs, each run over every asset in the input folder."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marketloom.analytics import (
    correlation,
    currencies,
    events,
    funds,
    macro_series,
    mining,
    prices,
    rates,
    signals,
)
from marketloom.etl.collect import get_latest_observations
from marketloom.plans import (
    RUN_DATE,
    read_deliveries,
    read_quotes,
    read_warehouse_tables,
)
from marketloom.series import BASE_YEAR, QUARTER_ROWS, SURGE_PCT, TREND_ROWS
from marketloom.sources.folder import read_input
from marketloom.warehouse import views
from marketloom.warehouse.tables import CRISIS


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 30-row mean, exact 252-row median and 252-row change for each close."""
    return prices.rolling_stats(read_warehouse_tables(spark, data_dir).closes)


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily closes to monthly bars with month-on-month returns."""
    return prices.monthly_bars(read_warehouse_tables(spark, data_dir).closes)


def period_price_stats(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute the day count and the low, high and mean price for each requested period."""
    tables = read_warehouse_tables(spark, data_dir, as_of)
    return prices.period_stats(tables, tables["period_requests"])


def daily_top_movers(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Rank each day's five best and five worst price changes per asset category."""
    tables = read_warehouse_tables(spark, data_dir)
    return prices.top_movers(tables.closes, tables["assets"], places)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of daily returns per asset category and year."""
    tables = read_warehouse_tables(spark, data_dir)
    return prices.return_quantiles(tables.closes, tables["assets"])


def yearly_average_prices(
    spark: SparkSession, data_dir: str, from_year: int = 2010
) -> DataFrame:
    """Average each asset's price by year, along with silver and the equity index over the same days."""
    return prices.yearly_averages(read_warehouse_tables(spark, data_dir), from_year)


def metal_prices_in_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily precious metal prices to euros, yuan and roubles at the as-of exchange rate."""
    tables = read_warehouse_tables(spark, data_dir)
    return currencies.convert_to_local_prices(
        tables.metal_closes, currencies.get_fx_rates_as_of(tables)
    )


def trend_signals(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Flag, for every quoted symbol and day, whether the close is above its strict 20-day moving average."""
    return signals.trend_signals(read_quotes(spark, data_dir, as_of))


def fund_premiums(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute each fund's daily premium to its underlying asset."""
    return funds.fund_premiums(
        read_quotes(spark, data_dir, as_of), read_input(spark, data_dir, "watchlist")
    )


def etf_return_3m(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, rows: int = QUARTER_ROWS
) -> DataFrame:
    """Compute each fund's three-month return over 63 of its own quotes."""
    watchlist = read_input(spark, data_dir, "watchlist")
    return funds.fund_quarter_returns(
        read_quotes(spark, data_dir, as_of), watchlist, rows
    )


def fund_money_flows(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Estimate monthly inflows and outflows for each symbol's funds from traded volumes."""
    return funds.money_flows(
        read_deliveries(spark, data_dir, as_of),
        read_input(spark, data_dir, "watchlist"),
    )


def signal_hit_rate(
    spark: SparkSession,
    data_dir: str,
    surge_pct: int = SURGE_PCT,
    vix_low: float = signals.VIX_LOW,
) -> DataFrame:
    """Measure how often each combination of fund signal and low volatility preceded a gain of 5% or more."""
    tables = read_warehouse_tables(spark, data_dir)
    return signals.signal_hit_rates(
        tables.closes, signals.entry_signals(tables["house_panel"], vix_low), surge_pct
    )


def trend_signal_backtest(
    spark: SparkSession, data_dir: str, rows: int = TREND_ROWS
) -> DataFrame:
    """Backtest each asset's 20-row trend signal against buy-and-hold."""
    return signals.backtest_trend(read_warehouse_tables(spark, data_dir).closes, rows)


def metal_mining_margins(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute each precious metal's mining margin and bull signal."""
    return mining.metal_margins(read_warehouse_tables(spark, data_dir), base_year)


def mining_signal_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each precious metal's history into bull and bear streaks, with the price change over each."""
    return mining.compute_signal_streaks(metal_mining_margins(spark, data_dir))


def margin_bands(
    spark: SparkSession,
    data_dir: str,
    width: Decimal = mining.BAND_WIDTH,
    break_even: Decimal = mining.BREAK_EVEN,
) -> DataFrame:
    """Summarise day count, price and forward return per margin band, to show where mining becomes unprofitable."""
    return mining.margin_bands(metal_mining_margins(spark, data_dir), width, break_even)


def margin_drivers_in_events(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, event_type: str = CRISIS
) -> DataFrame:
    """Compare oil, mining costs, margins and their correlations in crisis and non-crisis periods."""
    return mining.margin_drivers(
        read_warehouse_tables(spark, data_dir, as_of), event_type
    )


def price_at_negative_real_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each asset's price over the days when the real rate was negative."""
    return rates.prices_at_negative_real_rate(read_warehouse_tables(spark, data_dir))


def growth_when_rate_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each asset's monthly return over the months in which the policy rate fell."""
    return rates.growth_in_falling_months(read_warehouse_tables(spark, data_dir))


def returns_by_macro_regime(
    spark: SparkSession,
    data_dir: str,
    fed: float = rates.LOW_FED_RATE,
    real: float = 0.0,
    inflation: float = rates.HIGH_INFLATION,
) -> DataFrame:
    """Rank macro regimes (policy rate, real rate and inflation) by monthly return for each asset."""
    return rates.returns_by_regime(
        views.macro_predictors(read_warehouse_tables(spark, data_dir)),
        fed,
        real,
        inflation,
    )


def macro_factor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank macro factors by the strength of their association with a next-month surge for each asset."""
    return rates.rank_factors(read_warehouse_tables(spark, data_dir))


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of each asset's price level to the dollar index and to the real rate."""
    return rates.price_sensitivity(read_warehouse_tables(spark, data_dir))


def macro_series_screen(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Correlate each macro series' monthly change with gold's next-month return."""
    observations = get_latest_observations(
        read_input(spark, data_dir, "macro_feed"), as_of
    )
    return macro_series.correlate_with_forward_gold_returns(
        observations, read_input(spark, data_dir, "house_panel")
    )


def top_events_by_gain(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    event_type: str = CRISIS,
    places: int = 5,
) -> DataFrame:
    """Find the five crises with the largest price gain for each asset."""
    tables = read_warehouse_tables(spark, data_dir, as_of)
    selected_events = tables.events(event_type)
    return events.top_events(
        tables.closes_during(selected_events), selected_events, places
    )


def event_relative_performance(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, event_type: str = CRISIS
) -> DataFrame:
    """Compare each asset's return in every crisis with those of the equity index and oil."""
    tables = read_warehouse_tables(spark, data_dir, as_of)
    selected_events = tables.events(event_type)
    return events.relative_performance(
        tables.closes_during(selected_events), selected_events, tables["house_panel"]
    )


def event_drawdowns(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute each asset's maximum drawdown during every market event."""
    tables = read_warehouse_tables(spark, data_dir, as_of)
    return events.drawdowns(tables.closes_during(tables.events()), tables.events())


def event_recoveries(
    spark: SparkSession, data_dir: str, event_type: str = CRISIS
) -> DataFrame:
    """Measure the price recovery time of each asset that fell over a crisis."""
    return events.find_price_recoveries(
        read_warehouse_tables(spark, data_dir), event_type
    )


def event_label_agreement(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Validate each event's manually entered impact label against actual precious metal price moves."""
    return events.validate_impact_labels(read_warehouse_tables(spark, data_dir, as_of))


def rolling_gold_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's rolling correlation with gold over the last 63 paired returns."""
    return correlation.rolling_gold_correlation(read_warehouse_tables(spark, data_dir))


def asset_correlation_by_period(
    spark: SparkSession, data_dir: str, period: str = "year"
) -> DataFrame:
    """Correlate each asset's daily returns with gold, silver, oil and the dollar index, by year by default."""
    tables = read_warehouse_tables(spark, data_dir)
    return correlation.benchmark_correlations(
        tables.closes, tables["house_panel"], period
    )


def correlated_asset_pairs(
    spark: SparkSession,
    data_dir: str,
    threshold: float = correlation.CORRELATION_THRESHOLD,
) -> DataFrame:
    """Find asset pairs with highly correlated daily returns over the last 252 trading dates."""
    return correlation.find_correlated_pairs(
        read_input(spark, data_dir, "daily_prices"), threshold
    )


def correlated_asset_groups(
    spark: SparkSession,
    data_dir: str,
    threshold: float = correlation.CORRELATION_THRESHOLD,
) -> DataFrame:
    """Group assets into connected components of highly correlated returns."""
    return correlation.cluster_correlated_assets(
        read_input(spark, data_dir, "daily_prices"), threshold
    )
