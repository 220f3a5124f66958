"""Mining margins for each precious metal, relative to a shared oil and copper cost index."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.analytics.returns import with_forward_return
from marketloom.etl.features import (
    bull_signal,
    clean_panel,
    mining_margin,
    with_cost_index,
)
from marketloom.functions.numeric import exact_pct_change
from marketloom.functions.statistics import exact_mean, pearson
from marketloom.functions.windows import series_window, expanding_window, year_mean
from marketloom.operators.calendars import ALL_DAYS, DateRange, join_by_date
from marketloom.schemas import (
    DATE,
    LEVEL,
    MONEY,
    PRICE,
    SIGNAL,
    TEXT,
    columns,
    conform_to_schema,
)
from marketloom.series import BASE_YEAR, COMMODITY_SERIES, GOLD
from marketloom.warehouse.tables import CRISIS, WarehouseTables, join_active_events

BAND_WIDTH = Decimal("0.25")
BREAK_EVEN = Decimal(1)
METAL_MARGINS = columns(
    symbol=TEXT,
    record_date=DATE,
    close_price=PRICE,
    wti_oil=LEVEL,
    brent_oil=LEVEL,
    copper_price=LEVEL,
    mining_cost_index=LEVEL,
    mining_margin=LEVEL,
    mining_bull_signal=SIGNAL,
)


def metal_margins(tables: WarehouseTables, base_year: int = BASE_YEAR) -> DataFrame:
    """Compute each metal's margin and bull signal on dates with a cost index, skipping metals with no base-year closes.

    The output is partitioned by symbol, so per-metal analyses need no further shuffle.
    """
    if tables.stored_margins:
        return read_gold_margins(tables)
    closes = tables.named(tables.metal_closes)
    base_price = year_mean("close_price", "price_date", base_year).over(
        Window.partitionBy("symbol")
    )
    closes_with_base = closes.select(
        "symbol",
        F.col("price_date").alias("record_date"),
        "close_price",
        base_price.alias("base"),
    )

    commodities = clean_panel(
        tables["house_panel"], wanted=[*COMMODITY_SERIES.values()]
    )
    costs = with_cost_index(commodities, base_year=base_year).filter(
        "mining_cost_index != 0"
    )
    margins = (
        join_by_date(
            closes_with_base.dropna(subset="base"),
            costs.withColumnRenamed("panel_date", "record_date"),
            "record_date",
        )
        .withColumn("mining_margin", mining_margin(F.col("close_price"), F.col("base")))
        .withColumn("mining_bull_signal", bull_signal("mining_margin"))
    )
    return conform_to_schema(margins, METAL_MARGINS)


def read_gold_margins(tables: WarehouseTables) -> DataFrame:
    """Read the ``energy_mining`` rows for dates that have a gold price, if gold is among the selected assets."""
    gold_prices = tables.named(tables.anchored_on(GOLD).prices).withColumnRenamed(
        "price_date", "record_date"
    )
    stored_margins = tables["energy_mining"].withColumnRenamed(
        "gold_mining_margin", "mining_margin"
    )
    return conform_to_schema(
        join_by_date(gold_prices, stored_margins, "record_date"), METAL_MARGINS
    )


def compute_signal_streaks(margins: DataFrame) -> DataFrame:
    """Split each metal's history into streaks of the same bull signal value and compute each streak's return."""
    symbol_window = series_window(["symbol"], "record_date")
    signal_changed = F.col("mining_bull_signal") != F.lag("mining_bull_signal").over(
        symbol_window
    )
    first_close = F.min_by("close_price", "record_date")
    last_close = F.max_by("close_price", "record_date")
    streaks = (
        margins.withColumn("turned", signal_changed)
        .withColumn("spell", F.count_if("turned").over(expanding_window(symbol_window)))
        .groupBy("symbol", "spell")
        .agg(
            F.min("record_date").alias("spell_start"),
            F.max("record_date").alias("spell_end"),
            F.count("*").alias("spell_rows"),
            F.when(F.max("mining_bull_signal") == 1, "BULL")
            .otherwise("BEAR")
            .alias("mining_signal"),
            F.max("mining_margin").alias("peak_margin"),
            exact_pct_change(last_close, first_close).alias("return_pct"),
        )
    )
    is_latest_streak = F.col("spell") == F.max("spell").over(
        Window.partitionBy("symbol")
    )
    return streaks.withColumn("ongoing", is_latest_streak).drop("spell")


def margin_bands(
    margins: DataFrame,
    band_width: Decimal = BAND_WIDTH,
    break_even: Decimal = BREAK_EVEN,
    days: DateRange = ALL_DAYS,
) -> DataFrame:
    """Compute the trading days, mean price and mean forward return per metal and margin band."""
    band_start = (
        F.floor(F.col("mining_margin") / F.lit(band_width)) * F.lit(band_width)
    ).cast("decimal(10,2)")
    return (
        with_forward_return(margins, series_window(["symbol"], "record_date"))
        .dropna(subset="mining_margin")
        .filter(days.holds("record_date"))
        .withColumn("band_start", band_start)
        .groupBy(
            "symbol",
            "band_start",
            (F.col("band_start") < break_even).alias("below_break_even"),
        )
        .agg(
            F.count("*").alias("trading_days"),
            exact_mean("close_price", MONEY).alias("avg_price"),
            F.avg("forward_return").alias("avg_forward_return"),
        )
    )


def margin_drivers(
    tables: WarehouseTables, event_type: str | None = CRISIS, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Summarize oil prices, costs and each metal's margin during and outside crises.

    A date covered by overlapping crises is counted once.
    """
    table_name, date_col = (
        ("energy_mining", "record_date")
        if tables.stored_margins
        else ("house_panel", "panel_date")
    )
    dates = tables[table_name].selectExpr(
        f"{date_col} AS record_date", "true AS in_crisis"
    )
    crisis_dates = join_active_events(
        dates, tables.events(event_type), "record_date", "left_semi"
    )
    return (
        join_by_date(
            metal_margins(tables).filter(days.holds("record_date")),
            crisis_dates,
            "record_date",
            "left",
        )
        .groupBy("symbol", F.isnotnull("in_crisis").alias("in_crisis"))
        .agg(
            F.count("*").alias("trading_days"),
            exact_mean("wti_oil", MONEY).alias("avg_oil"),
            exact_mean("mining_cost_index", LEVEL).alias("avg_cost_index"),
            exact_mean("mining_margin", LEVEL).alias("avg_margin"),
            pearson("wti_oil", "mining_margin").alias("oil_margin_corr"),
            pearson("mining_cost_index", "mining_margin").alias("cost_margin_corr"),
        )
    )
