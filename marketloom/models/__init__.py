"""Models fitted on Spark: factor exposures, portfolios, macro regimes and surge probability."""
