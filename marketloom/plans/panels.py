"""Jobs over the raw panels submitted by desks. Each desk's panel is processed independently."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.analytics import signals
from marketloom.etl import transform
from marketloom.etl.features import DESK_KEYS
from marketloom.series import BASE_YEAR
from marketloom.session import new_work_folder
from marketloom.sources.folder import read_input, read_present_columns, save_table


def build_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each desk's panel into long-format closes for the ten priced symbols."""
    return transform.daily_prices_from(
        read_input(spark, data_dir, "desk_panels"), DESK_KEYS
    )


def build_macro_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each desk's daily macro table, with inflation, the real rate and the yield curve."""
    return transform.macro_indicators_from(
        read_input(spark, data_dir, "desk_panels"), DESK_KEYS
    )


def build_etf_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each desk's gold ETF table, with the premium to gold and the trend signal."""
    return transform.etf_flows_from(
        read_input(spark, data_dir, "desk_panels"), DESK_KEYS
    )


def build_energy_mining(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Build each desk's mining table, with the cost index, gold's margin and the bull signal."""
    return transform.energy_mining_from(
        read_input(spark, data_dir, "desk_panels"), DESK_KEYS, base_year
    )


def transform_panels(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Derive each desk's eight features, and save the four staging tables as CSV."""
    staging_dir = out_dir or new_work_folder(spark, "transform")
    return transform.transform_to_csv(
        read_present_columns(spark, data_dir, "desk_panels"), staging_dir, DESK_KEYS
    )


def market_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str = "",
    vix_low: float = signals.VIX_LOW,
    vix_high: float = signals.VIX_HIGH,
) -> DataFrame:
    """Save each desk's daily fund signal, gold-to-silver ratio and volatility regime."""
    signals_df = signals.panel_signals(
        read_input(spark, data_dir, "desk_panels"), DESK_KEYS, vix_low, vix_high
    )
    return save_table(
        signals_df, out_dir or new_work_folder(spark, "signals"), "market_signals"
    )
