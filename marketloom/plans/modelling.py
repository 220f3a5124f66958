"""Jobs that fit models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.etl.features import DESK_KEYS
from marketloom.models import factors, portfolios, regimes, surge
from marketloom.plans import read_warehouse_tables
from marketloom.plans.panels import build_macro_indicators
from marketloom.session import new_work_folder


def factor_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each asset's daily returns jointly on gold, dollar, equity and oil returns."""
    tables = read_warehouse_tables(spark, data_dir)
    return factors.fit_factor_model(tables.closes, tables["house_panel"])


def gold_hedge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's minimum-variance gold hedge weight, under negative and other real rates."""
    return portfolios.gold_hedges(read_warehouse_tables(spark, data_dir))


def regime_portfolio_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-only minimum-variance portfolio over all assets for each macro regime."""
    return portfolios.regime_portfolios(read_warehouse_tables(spark, data_dir))


def macro_regime_clusters(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Cluster all desks' daily rates and inflation into four macro regimes, and save the model."""
    model_dir = out_dir or new_work_folder(spark, "regimes")
    return regimes.learn_regimes(
        build_macro_indicators(spark, data_dir), DESK_KEYS, model_dir
    )


def surge_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2021, 1, 1),
    out_dir: str = "",
) -> DataFrame:
    """Train a classifier for next-month gains above 5% on data before the cutoff, and score the later data."""
    return surge.backtest(
        read_warehouse_tables(spark, data_dir),
        cutoff,
        out_dir or new_work_folder(spark, "surge"),
    )
