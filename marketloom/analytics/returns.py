"""Return calculations shared by the analytics modules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketloom.functions.numeric import (
    compare_pct_change,
    pct_change,
    positive_or_null,
    to_ticks,
)
from marketloom.functions.windows import lagged_pct_change, series_window
from marketloom.operators.calendars import join_by_date
from marketloom.series import GOLD, MONTH_ROWS, SURGE_PCT
from marketloom.warehouse.tables import WarehouseTables


def asset_history_window() -> WindowSpec:
    """Return a window partitioned by asset and ordered by price date."""
    return series_window(["asset_id"], "price_date")


def category_label() -> Column:
    """Return the asset's category, defaulting to ``unknown`` when null."""
    return F.coalesce("category", F.lit("unknown")).alias("category")


def select_panel_levels(panel: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select panel columns keyed by ``price_date``, nulling non-positive values, which cannot yield a return."""
    return panel.select(
        F.col("panel_date").alias("price_date"),
        *[positive_or_null(name).alias(name) for name in column_names]
    )


def with_forward_return(
    closes: DataFrame, window: WindowSpec, surge_pct: int = SURGE_PCT
) -> DataFrame:
    """Add the 21-row ``forward_return`` in percent, dropping rows that have no close 21 rows ahead.

    ``versus_surge`` is 1, 0 or -1 when the return is above, equal to or below ``surge_pct``, compared exactly.
    """
    return (
        closes.withColumn("later_close", F.lead("close_price", MONTH_ROWS).over(window))
        .dropna(subset="later_close")
        .withColumns(
            {
                "forward_return": pct_change("later_close", "close_price"),
                "versus_surge": compare_pct_change(
                    "later_close", "close_price", surge_pct
                ),
            }
        )
    )


def compute_aligned_returns(
    closes: DataFrame, peers: DataFrame, return_names: Mapping[str, str]
) -> DataFrame:
    """Compute percent returns over the dates an asset shares with ``peers``, so all returns cover the same periods.

    ``peers`` has one row per date. The result has ``asset_return`` and one return column for each entry in
    ``return_names``, which maps peer level columns to output column names.
    """
    window = asset_history_window()
    peer_returns = {
        return_col: lagged_pct_change(level_col, 1, window)
        for level_col, return_col in return_names.items()
    }
    # Repartition before the join to keep the peer columns out of the shuffle.
    aligned_df = join_by_date(
        closes.repartition("asset_id"), peers.dropna(), "price_date"
    )
    return (
        aligned_df.withColumn("close_ticks", to_ticks("close_price"))
        .withColumns(
            {
                "asset_return": lagged_pct_change("close_ticks", 1, window),
                **peer_returns,
            }
        )
        .dropna(subset="asset_return")
    )


def compute_gold_aligned_returns(tables: WarehouseTables) -> DataFrame:
    """Compute ``asset_return`` and ``gold_return`` over the dates on which both the asset and gold have a close."""
    gold_df = (
        tables.peer_prices({GOLD: "gold"})
        .filter("gold > 0")
        .withColumn("gold", to_ticks("gold"))
    )
    return compute_aligned_returns(tables.closes, gold_df, {"gold": "gold_return"})
