"""Schemas for the feeds, staging tables and warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marketloom.series import PANEL_COLUMNS

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
SIGNAL = ByteType()

PRICE = DecimalType(15, 4)
RATE = DecimalType(6, 4)
SPREAD = DecimalType(8, 4)
LEVEL = DecimalType(10, 4)
AMOUNT = DecimalType(20, 4)
PERCENT = DecimalType(24, 4)
MONEY = DecimalType(15, 2)


def columns(**types: DataType) -> StructType:
    """Build a flat schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


QUOTE_FEED = columns(
    quote_id=BIGINT,
    symbol=TEXT,
    bar_time=TEXT,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    volume=BIGINT,
    fetched_at=TimestampType(),
    provider_note=TEXT,
)
MACRO_FEED = columns(
    obs_id=BIGINT, series_code=TEXT, obs_date=DATE, obs_value=DOUBLE, released_on=DATE
)
WATCHLIST = columns(
    entry_id=BIGINT,
    symbol=TEXT,
    name=TEXT,
    category=TEXT,
    data_source=TEXT,
    tracks_symbol=TEXT,
    proxy_symbol=TEXT,
)
PANEL = columns(panel_date=DATE, **dict.fromkeys(PANEL_COLUMNS, DOUBLE))
DESK_PANELS = columns(
    desk_id=BIGINT, panel_date=DATE, **dict.fromkeys(PANEL_COLUMNS, DOUBLE)
)
STAGED_PRICES = columns(
    line_id=BIGINT, batch_no=INT, price_date=TEXT, symbol=TEXT, close_price=TEXT
)
PERIOD_REQUESTS = columns(
    request_id=BIGINT, symbol=TEXT, period_start=DATE, period_end=DATE
)
QUOTES = columns(symbol=TEXT, quote_date=DATE, close_price=DOUBLE, quote_id=BIGINT)

# Staging tables identify instruments by symbol; the load step resolves it to an asset ID.
STAGED_CLOSES = columns(price_date=DATE, symbol=TEXT, close_price=PRICE)
STAGED_FUNDS = columns(
    flow_date=DATE,
    symbol=TEXT,
    etf_price=PRICE,
    gld_gold_premium=SPREAD,
    etf_signal=SIGNAL,
)

ASSETS = columns(
    asset_id=BIGINT, symbol=TEXT, name=TEXT, category=TEXT, data_source=TEXT
)
DAILY_PRICES = columns(
    price_id=BIGINT,
    asset_id=BIGINT,
    price_date=DATE,
    close_price=PRICE,
    open_price=PRICE,
    high_price=PRICE,
    low_price=PRICE,
    volume=BIGINT,
)
MACRO_INDICATORS = columns(
    indicator_date=DATE,
    fed_rate=RATE,
    treasury_10y=RATE,
    treasury_2y=RATE,
    cpi_index=LEVEL,
    unemployment=RATE,
    m2_supply=AMOUNT,
    inflation_yoy=SPREAD,
    real_rate_calc=SPREAD,
    yield_curve_10y2y=SPREAD,
)
MARKET_EVENTS = columns(
    event_id=BIGINT,
    event_start=DATE,
    event_end=DATE,
    event_type=TEXT,
    event_name=TEXT,
    region=TEXT,
    impact_on_gold=TEXT,
)
ETF_FLOWS = columns(
    asset_id=BIGINT,
    flow_date=DATE,
    etf_price=PRICE,
    etf_volume=BIGINT,
    gld_gold_premium=SPREAD,
    etf_signal=SIGNAL,
)
ENERGY_MINING = columns(
    record_date=DATE,
    wti_oil=LEVEL,
    brent_oil=LEVEL,
    copper_price=LEVEL,
    mining_cost_index=LEVEL,
    gold_mining_margin=LEVEL,
    mining_bull_signal=SIGNAL,
)

# Maximum length, in characters, of each warehouse text column.
ASSET_TEXT_LIMITS = {"symbol": 20, "name": 100, "category": 50, "data_source": 50}
EVENT_TEXT_LIMITS = {
    "event_type": 50,
    "event_name": 200,
    "region": 100,
    "impact_on_gold": 20,
}


def conform_to_schema(
    df: DataFrame, schema: StructType, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Select ``keys`` unchanged, followed by the columns of ``schema`` cast to their declared types.

    Column names are matched case-insensitively, and missing columns are filled with null. Numbers are rounded
    half away from zero; a value that is not finite or does not fit its type becomes null.
    """
    source_columns = {name.lower(): f"`{name}`" for name in df.columns}

    def build_cast_expr(field: StructField) -> str:
        source = source_columns.get(field.name.lower(), "NULL")
        return (
            f"try_cast({source} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )

    return df.selectExpr(*keys, *map(build_cast_expr, schema))
