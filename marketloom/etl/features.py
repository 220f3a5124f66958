"""The eight features derived from a raw panel.

Each function takes the partition ``keys`` that identify independent panels, such as ``("desk_id",)``, or none for
a single panel. All windows share those keys, so any combination of features costs one shuffle and one sort. Features
are unrounded doubles and depend on every row of the panel, so they must be computed before any rows are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.numeric import clip_lower, pct_change, to_indicator
from marketloom.functions.windows import (
    lagged_pct_change,
    forward_fill,
    series_window,
    strict_rolling_mean,
    trend_signal,
    year_mean,
)
from marketloom.operators.rolling import with_rolling_median
from marketloom.schemas import DATE, LEVEL, SIGNAL, SPREAD, columns
from marketloom.series import (
    BASE_YEAR,
    MACRO_SERIES,
    MEDIAN_MIN_VALUES,
    PANEL_COLUMNS,
    TREND_ROWS,
    YEAR_ROWS,
)

KeyColumns = tuple[str, ...]
DESK_KEYS: KeyColumns = ("desk_id",)

# Required to build the macro and mining tables; all other columns are optional.
REQUIRED_COLUMNS = ("fed_rate", "wti_oil", "copper_price", "gold_price")

# Cost index weights, the oil price floor used in the index, and the margin threshold for the bull signal.
OIL_WEIGHT = 0.6
COPPER_WEIGHT = 0.4
OIL_FLOOR = 1.0
BULL_MARGIN_THRESHOLD = 2.0

FEATURES = columns(
    panel_date=DATE,
    inflation_yoy=SPREAD,
    real_rate_calc=SPREAD,
    yield_curve_10y2y=SPREAD,
    gld_gold_premium=SPREAD,
    etf_signal=SIGNAL,
    mining_cost_index=LEVEL,
    gold_mining_margin=LEVEL,
    mining_bull_signal=SIGNAL,
)


def clean_panel(
    raw_panel: DataFrame, keys: KeyColumns = (), wanted: Sequence[str] = PANEL_COLUMNS
) -> DataFrame:
    """Select the ``wanted`` core columns case-insensitively, using null for absent columns and non-finite values."""
    columns_by_lower_name = {name.lower(): name for name in raw_panel.columns}
    missing = [
        name
        for name in wanted
        if name in REQUIRED_COLUMNS and name not in columns_by_lower_name
    ]
    if missing:
        raise ValueError(f"The panel lacks required columns: {', '.join(missing)}.")

    def build_column_expr(name: str) -> str:
        cast_expr = f"double({columns_by_lower_name.get(name, 'NULL')})"
        return f"if(abs({cast_expr}) < double('inf'), {cast_expr}, NULL) AS {name}"

    panel = raw_panel.selectExpr(*keys, "panel_date", *map(build_column_expr, wanted))
    # A single panel has only one row per date, so evaluating its windows in one partition is cheaper than a shuffle.
    return panel if keys else panel.coalesce(1)


def with_macro_features(panel: DataFrame, keys: KeyColumns = ()) -> DataFrame:
    """Forward-fill the macro columns, then add inflation, the real rate and the yield curve."""
    window = series_window(keys, "panel_date")
    long_yield = F.col("treasury_10y")
    return (
        panel.withColumns(
            {name: forward_fill(name, window) for name in MACRO_SERIES.values()}
        )
        .withColumn("inflation_yoy", lagged_pct_change("cpi_index", YEAR_ROWS, window))
        .withColumns(
            {
                "real_rate_calc": long_yield - F.col("inflation_yoy"),
                "yield_curve_10y2y": long_yield - F.col("treasury_2y"),
            }
        )
    )


def with_cost_index(
    panel: DataFrame, keys: KeyColumns = (), base_year: int = BASE_YEAR
) -> DataFrame:
    """Add the mining cost index: a weighted sum of oil and copper, each normalized by its base-year mean.

    Oil has traded below zero, so its price is floored in the index, but not in the base-year mean.
    """
    oil_index = F.try_divide(
        clip_lower("wti_oil", OIL_FLOOR), _base_year_mean("wti_oil", keys, base_year)
    )
    copper_index = F.try_divide(
        "copper_price", _base_year_mean("copper_price", keys, base_year)
    )
    return panel.withColumn(
        "mining_cost_index", OIL_WEIGHT * oil_index + COPPER_WEIGHT * copper_index
    )


def mining_margin(price: Column, base_price: Column) -> Column:
    """Return a metal's price relative to its base-year price, divided by ``mining_cost_index``."""
    return F.try_divide(F.try_divide(price, base_price), "mining_cost_index")


def bull_signal(margin_col: str) -> Column:
    """Return 1 where the unrounded margin is above 2."""
    return to_indicator(F.col(margin_col) > BULL_MARGIN_THRESHOLD)


def with_mining_features(
    panel: DataFrame, keys: KeyColumns = (), base_year: int = BASE_YEAR
) -> DataFrame:
    """Add the cost index, the gold mining margin and the bull signal."""
    margin = mining_margin(
        F.col("gold_price"), _base_year_mean("gold_price", keys, base_year)
    )
    return (
        with_cost_index(panel, keys, base_year)
        .withColumn("gold_mining_margin", margin)
        .withColumn("mining_bull_signal", bull_signal("gold_mining_margin"))
    )


def with_fund_signal(panel: DataFrame, keys: KeyColumns = ()) -> DataFrame:
    """Add the gold ETF's trend signal. A single missing price disables the signal for 20 rows."""
    rolling_mean = strict_rolling_mean(
        "gld_price", TREND_ROWS, series_window(keys, "panel_date")
    )
    return panel.withColumn("etf_signal", trend_signal("gld_price", rolling_mean))


def with_fund_features(panel: DataFrame, keys: KeyColumns = ()) -> DataFrame:
    """Add the gold ETF's signal and premium, the percent deviation of the ETF/gold ratio from its one-year rolling median."""
    ratios_df = with_fund_signal(panel, keys).withColumn(
        "ratio", F.try_divide("gld_price", "gold_price")
    )
    return (
        with_rolling_median(
            ratios_df, "ratio", keys, "panel_date", YEAR_ROWS, MEDIAN_MIN_VALUES
        )
        .withColumn("gld_gold_premium", pct_change("ratio", "rolling_median"))
        .drop("ratio", "rolling_count", "rolling_median")
    )


def with_all_features(
    panel: DataFrame, keys: KeyColumns = (), base_year: int = BASE_YEAR
) -> DataFrame:
    """Forward-fill the macro columns of a cleaned panel and add all eight features."""
    return with_fund_features(
        with_mining_features(with_macro_features(panel, keys), keys, base_year), keys
    )


def _base_year_mean(column: str, keys: KeyColumns, base_year: int) -> Column:
    return year_mean(column, "panel_date", base_year).over(Window.partitionBy(*keys))
