"""Per-asset factor exposures to gold, the US dollar, equities and oil."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.analytics.returns import compute_aligned_returns, select_panel_levels
from marketloom.operators.least_squares import fit_least_squares

# Maps each factor's panel column to its name in the output.
FACTORS = {"gold_price": "gold", "dxy_index": "dxy", "sp500": "sp500", "wti_oil": "oil"}


def fit_factor_model(
    closes: DataFrame, raw_panel: DataFrame, min_observations: int = 60
) -> DataFrame:
    """Regress each asset's daily returns jointly on the four factor returns, using dates common to all five series."""
    levels = select_panel_levels(raw_panel, [*FACTORS])
    returns = compute_aligned_returns(
        closes, levels, {column: f"{name}_return" for column, name in FACTORS.items()}
    )
    beta_cols = {f"{name}_return": f"beta_{name}" for name in FACTORS.values()}
    fits = fit_least_squares(returns, ["asset_id"], "asset_return", beta_cols)
    estimate_cols = ["intercept", *beta_cols.values(), "r_squared"]
    return fits.filter(F.col("obs_count") >= min_observations).withColumns(
        {c: F.round(c, 8) for c in estimate_cols}
    )
