"""The transform step: derive a panel's features and split it into the four staging tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketloom.etl.features import (
    FEATURES,
    KeyColumns,
    clean_panel,
    with_all_features,
    with_fund_features,
    with_macro_features,
    with_mining_features,
)
from marketloom.etl.staged import read_staged_lines, staged_closes
from marketloom.operators.reshape import wide_to_long
from marketloom.schemas import (
    ENERGY_MINING,
    MACRO_INDICATORS,
    PANEL,
    STAGED_CLOSES,
    STAGED_FUNDS,
    conform_to_schema,
)
from marketloom.series import (
    BASE_YEAR,
    COMMODITY_SERIES,
    FUND_SERIES,
    GOLD_FUND,
    MACRO_SERIES,
    PRICED_SERIES,
)
from marketloom.session import run_concurrently
from marketloom.sources.csv_files import read_csv, save_csv
from marketloom.sources.folder import save_table

log = logging.getLogger(__name__)


def daily_prices_from(raw_panel: DataFrame, keys: KeyColumns = ()) -> DataFrame:
    """Unpivot a raw panel's ten priced symbols into long-format close prices. Gaps are not filled."""
    return _select_daily_prices(
        clean_panel(raw_panel, keys, [*PRICED_SERIES.values()]), keys
    )


def quotes_to_staged_closes(quotes: DataFrame) -> DataFrame:
    """Conform cleaned quotes for any symbol to the schema of the price staging table."""
    return conform_to_schema(
        quotes.withColumnRenamed("quote_date", "price_date"), STAGED_CLOSES
    )


def macro_indicators_from(raw_panel: DataFrame, keys: KeyColumns = ()) -> DataFrame:
    """Return a raw panel's forward-filled and derived macro values, starting at its first policy rate."""
    return _select_macro_indicators(
        with_macro_features(
            clean_panel(raw_panel, keys, [*MACRO_SERIES.values()]), keys
        ),
        keys,
    )


def etf_flows_from(raw_panel: DataFrame, keys: KeyColumns = ()) -> DataFrame:
    """Return a raw panel's fund prices. Only the main gold fund has a premium and a signal; 0 also means unknown."""
    panel = clean_panel(raw_panel, keys, ["gold_price", *FUND_SERIES.values()])
    return _select_etf_flows(with_fund_features(panel, keys), keys)


def energy_mining_from(
    raw_panel: DataFrame, keys: KeyColumns = (), base_year: int = BASE_YEAR
) -> DataFrame:
    """Return a raw panel's mining costs and gold margin. A panel without base-year prices produces no rows."""
    panel = clean_panel(raw_panel, keys, ["gold_price", *COMMODITY_SERIES.values()])
    return _select_energy_mining(with_mining_features(panel, keys, base_year), keys)


def build_panel_fact_tables(raw_panel: DataFrame) -> dict[str, DataFrame]:
    """Build the three staging tables that are derived from the warehouse's own raw panel."""
    return {
        "macro_indicators": macro_indicators_from(raw_panel),
        "etf_flows": etf_flows_from(raw_panel),
        "energy_mining": energy_mining_from(raw_panel),
    }


def transform_to_csv(
    raw_panel: DataFrame, folder: str, keys: KeyColumns = ()
) -> DataFrame:
    """Write the four staging tables for raw panels as CSV with headers, and return each panel row's features.

    The features are computed once and materialized in an intermediate table that all four writes reuse.
    """
    featured = save_table(
        with_all_features(clean_panel(raw_panel, keys), keys), folder, "featured_panel"
    )
    selectors = {
        "daily_prices": _select_daily_prices,
        "macro_indicators": _select_macro_indicators,
        "etf_flows": _select_etf_flows,
        "energy_mining": _select_energy_mining,
    }

    def write_staging_table(table: str) -> None:
        observation = Observation()
        save_csv(
            selectors[table](featured, keys).observe(
                observation, F.count("*").alias("rows")
            ),
            folder,
            table,
        )
        log.info("Staged %s: %d rows", table, observation.get["rows"])

    run_concurrently(
        raw_panel.sparkSession,
        {table: partial(write_staging_table, table) for table in selectors},
    )
    return conform_to_schema(featured, FEATURES, keys)


def read_staging_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the tables that ``transform_to_csv`` wrote for a single panel, ready for the load step."""
    schemas = {
        "macro_indicators": MACRO_INDICATORS,
        "etf_flows": STAGED_FUNDS,
        "energy_mining": ENERGY_MINING,
    }
    return {
        "daily_prices": staged_closes(
            read_staged_lines(spark, f"{folder}/daily_prices")
        ),
        **{
            table: read_csv(spark, f"{folder}/{table}", schema)
            for table, schema in schemas.items()
        },
        "house_panel": spark.read.schema(PANEL).parquet(f"{folder}/featured_panel"),
    }


def _select_daily_prices(panel: DataFrame, keys: KeyColumns) -> DataFrame:
    closes = wide_to_long(
        panel, [*keys, "panel_date"], PRICED_SERIES, "symbol", "close_price"
    )
    return conform_to_schema(
        closes.withColumnRenamed("panel_date", "price_date"), STAGED_CLOSES, keys
    )


def _select_macro_indicators(featured: DataFrame, keys: KeyColumns) -> DataFrame:
    df = featured.dropna(subset="fed_rate").withColumnRenamed(
        "panel_date", "indicator_date"
    )
    return conform_to_schema(df, MACRO_INDICATORS, keys)


def _select_etf_flows(featured: DataFrame, keys: KeyColumns) -> DataFrame:
    feature_cols = ["gld_gold_premium", "etf_signal"]
    funds = wide_to_long(
        featured,
        [*keys, "panel_date", *feature_cols],
        FUND_SERIES,
        "symbol",
        "etf_price",
    )
    is_main_fund = F.col("symbol") == GOLD_FUND
    df = funds.withColumns(
        {name: F.zeroifnull(F.when(is_main_fund, F.col(name))) for name in feature_cols}
    )
    return conform_to_schema(
        df.withColumnRenamed("panel_date", "flow_date"), STAGED_FUNDS, keys
    )


def _select_energy_mining(featured: DataFrame, keys: KeyColumns) -> DataFrame:
    # A non-null margin implies a non-null cost index and oil price, so one null check is enough.
    df = featured.dropna(subset="gold_mining_margin").withColumnRenamed(
        "panel_date", "record_date"
    )
    return conform_to_schema(df, ENERGY_MINING, keys)
