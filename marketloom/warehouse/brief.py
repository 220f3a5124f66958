"""Compute each asset's latest metrics and render them as the morning brief. Messages are not sent from here."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.text import (
    escape_html,
    format_money,
    or_not_available,
    format_percent,
)
from marketloom.functions.windows import series_window
from marketloom.operators.latest import keep_highest
from marketloom.sources.folder import save_table
from marketloom.warehouse.tables import PRICE_KEY, WarehouseTables

DATE_FORMAT = "EEE, MMM dd yyyy"
MESSAGE_TEMPLATE = """<b>Morning brief: %s</b> %s

<b>Price</b>
%s %s

<b>Macro</b>
Fed rate: %s
Real rate: %s
Inflation: %s

<b>Mining</b>
Margin: %s
Signal: %s"""
EVENTS_HEADING = "\n\n<b>Active events</b>\n"


def compute_brief_metrics(tables: WarehouseTables) -> DataFrame:
    """Return one row per asset with its latest close and change, plus the market indicators common to all assets.

    Each section uses the latest row of its own source table, so sections may come from different dates.
    """
    macro = _latest_values(
        tables["macro_indicators"],
        "indicator_date",
        "fed_rate",
        "real_rate_calc",
        "inflation_yoy",
    )
    signal = (
        F.when(F.col("mining_bull_signal") == 1, "BULL")
        .otherwise("BEAR")
        .alias("mining_signal")
    )
    mining = _latest_values(
        tables["energy_mining"], "record_date", "gold_mining_margin", signal
    )
    return (
        tables.symbols.join(get_latest_prices(tables), "asset_id", "left")
        .withColumns(
            {
                "macro": macro,
                "mining": mining,
                "active_events": _active_event_names(tables),
            }
        )
        .select(
            "symbol",
            "price_date",
            "close_price",
            "change_pct",
            "macro.*",
            "mining.*",
            "active_events",
        )
    )


def render_messages(metrics: DataFrame, as_of: date) -> DataFrame:
    """Format each asset's metrics as text columns and combine them into an HTML ``message``."""
    event_lines = F.transform(
        "active_events",
        lambda name: F.concat(
            F.lit("• "), escape_html(F.coalesce(name, F.lit("None")))
        ),
    )
    text_columns = {
        "date_text": F.date_format(F.lit(as_of), DATE_FORMAT),
        "price_text": format_money(
            F.when(F.isnotnull("change_pct"), F.col("close_price"))
        ),
        "change_text": format_percent("change_pct", plus="+"),
        "fed_text": format_percent("fed_rate"),
        "real_text": format_percent("real_rate_calc"),
        "inflation_text": format_percent("inflation_yoy"),
        "margin_text": format_money("gold_mining_margin"),
        "signal_text": or_not_available("mining_signal"),
    }
    events_text = F.col("events_text")
    message = F.concat(
        F.format_string(MESSAGE_TEMPLATE, escape_html("symbol"), *text_columns),
        F.when(events_text == "", "").otherwise(
            F.concat(F.lit(EVENTS_HEADING), events_text)
        ),
    )
    rendered = metrics.withColumns(
        {**text_columns, "events_text": F.array_join(event_lines, "\n")}
    )
    return rendered.select(
        "symbol", *text_columns, events_text, message.alias("message")
    )


def save_brief(tables: WarehouseTables, folder: str) -> DataFrame:
    """Write the metrics to the ``as_of`` partition of ``brief``. A rerun overwrites only that partition."""
    return save_table(
        compute_brief_metrics(tables), folder, f"brief/as_of={tables.as_of}"
    )


def save_messages(metrics: DataFrame, as_of: date, folder: str) -> DataFrame:
    """Write the messages to ``outbox`` for a downstream sender. A rerun overwrites only the ``as_of`` partition."""
    return save_table(render_messages(metrics, as_of), folder, f"outbox/as_of={as_of}")


def get_latest_prices(tables: WarehouseTables) -> DataFrame:
    """Return each asset's latest close and its percentage change from the previous close.

    The rank filter is applied directly to the stored rows so that Spark also evaluates it before the shuffle. Each
    task then shuffles only two dates per asset, and only those rows need to be deduplicated.
    """
    recency_rank = F.dense_rank().over(
        series_window(["asset_id"], F.desc("price_date"))
    )
    recent_prices = tables.price_rows.select(
        *PRICE_KEY, "close_price", "price_id", recency_rank.alias("age")
    ).filter("age <= 2")
    latest_prices = (
        keep_highest(recent_prices, PRICE_KEY, "price_id")
        .groupBy("asset_id")
        .agg(
            F.max("price_date").alias("price_date"),
            F.max_by("close_price", "price_date").alias("close_price"),
            F.expr("max(if(age = 2, close_price, NULL)) AS previous"),
        )
    )
    change = (F.col("close_price") - F.col("previous")).cast("double")
    return latest_prices.withColumn(
        "change_pct", F.try_divide(change, "previous") * 100
    ).drop("previous")


def _latest_values(df: DataFrame, date_col: str, *value_cols: Column | str) -> Column:
    return df.agg(F.max_by(F.struct(*value_cols), date_col)).scalar()


def _active_event_names(tables: WarehouseTables) -> Column:
    """Return the names of ongoing and future events, ordered by start date descending."""
    active_events = tables.events().filter(F.col("covered_until") >= tables.as_of)
    sorted_events = F.sort_array(
        F.collect_list(F.struct(-F.unix_date("event_start"), "event_id", "event_name"))
    )
    return active_events.agg(sorted_events["event_name"]).scalar()
