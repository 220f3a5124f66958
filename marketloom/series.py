"""Constants for the core panel series, their history start dates and their window sizes."""

from datetime import date

# Map the provider symbol or code of each core series to its panel column.
PRICED_SERIES = {
    "GC=F": "gold_price",
    "SI=F": "silver_price",
    "PL=F": "platinum_price",
    "PA=F": "palladium_price",
    "DX-Y.NYB": "dxy_index",
    "^GSPC": "sp500",
    "^VIX": "vix_index",
    "EURUSD=X": "usd_eur",
    "USDCNY=X": "usd_cny",
    "RUB=X": "usd_rub",
}
FUND_SERIES = {
    "GLD": "gld_price",
    "IAU": "iau_price",
}
COMMODITY_SERIES = {
    "CL=F": "wti_oil",
    "BZ=F": "brent_oil",
    "HG=F": "copper_price",
}
MACRO_SERIES = {
    "FEDFUNDS": "fed_rate",
    "DGS10": "treasury_10y",
    "DGS2": "treasury_2y",
    "CPIAUCSL": "cpi_index",
    "UNRATE": "unemployment",
    "M2SL": "m2_supply",
    "PPIACO": "ppi",
}

QUOTED_SERIES = PRICED_SERIES | FUND_SERIES | COMMODITY_SERIES
CORE_SERIES = QUOTED_SERIES | MACRO_SERIES
PANEL_COLUMNS = tuple(CORE_SERIES.values())

GOLD = "GC=F"
SILVER = "SI=F"
DOLLAR_INDEX = "DX-Y.NYB"
EQUITY_INDEX = "^GSPC"
VOLATILITY_INDEX = "^VIX"
OIL = "CL=F"
GOLD_FUND = "GLD"
# Peer symbols whose prices are joined to each asset in the views, mapped to their view columns.
PEER_COLUMNS = {
    SILVER: "silver_price",
    DOLLAR_INDEX: "dxy_index",
    EQUITY_INDEX: "sp500_price",
    VOLATILITY_INDEX: "vix_index",
}

METAL_CATEGORY = "precious_metal"
FUND_CATEGORY = "etf"
# Funds and commodities have their own tables; only these categories are stored in daily_prices.
PRICED_CATEGORIES = (METAL_CATEGORY, "equity_index", "currency")

MACRO_FACTORS = (
    "fed_rate",
    "treasury_10y",
    "treasury_2y",
    "real_rate_calc",
    "yield_curve_10y2y",
    "inflation_yoy",
    "unemployment",
    "m2_supply",
)

HISTORY_START = date(2000, 1, 1)
BASE_YEAR = 2000
# Macro series start this many days earlier, so there is a monthly value to forward-fill into the first day.
MACRO_LEAD_DAYS = 40

# Window sizes are in rows, not calendar days.
MONTH_ROWS = 21
QUARTER_ROWS = 63
YEAR_ROWS = 252
TREND_ROWS = 20
MEDIAN_MIN_VALUES = 20

# A monthly gain above this percentage counts as a surge.
SURGE_PCT = 5
