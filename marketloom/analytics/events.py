"""Price performance during market events.

``events`` must include each event's date coverage, as returned by ``WarehouseTables.events``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.analytics.returns import asset_history_window, select_panel_levels
from marketloom.functions.numeric import exact_pct_change, pct_change, round_to_type
from marketloom.functions.parsing import normalize_label
from marketloom.functions.windows import series_window, expanding_window
from marketloom.schemas import PERCENT, SPREAD
from marketloom.warehouse.tables import WarehouseTables, join_active_events

BENCHMARKS = {"sp500": "sp500", "oil": "wti_oil"}


def compute_event_returns(closes: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the trading days, first and last close, and ``gain_pct`` per event and asset that has a close in it."""
    event_stats = (
        _join_closes_to_events(closes, events)
        .groupBy("event_id", "asset_id")
        .agg(
            F.count("*").alias("trading_days"),
            F.min_by("close_price", "price_date").alias("first_close"),
            F.max_by("close_price", "price_date").alias("last_close"),
        )
    )
    return event_stats.withColumn(
        "gain_pct", exact_pct_change("last_close", "first_close")
    )


def top_events(closes: DataFrame, events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each asset's ``top_n`` events by return, even if negative. Ties are broken by the lower event ID."""
    rank_window = Window.partitionBy("asset_id").orderBy(F.desc("gain_pct"), "event_id")
    return (
        compute_event_returns(closes, events)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(events.select("event_id", "event_name"), "event_id")
        .select(
            "asset_id",
            "place",
            "event_id",
            "event_name",
            "first_close",
            "last_close",
            "gain_pct",
        )
    )


def relative_performance(
    closes: DataFrame, events: DataFrame, raw_panel: DataFrame
) -> DataFrame:
    """Compare each asset's return in each event with the equity index and oil returns over the whole event."""
    benchmark_levels = join_active_events(
        select_panel_levels(raw_panel, [*BENCHMARKS.values()]), events, "price_date"
    )
    return_cols, excess_return_cols = [], []
    for label, col_name in BENCHMARKS.items():
        valid_date = F.when(F.isnotnull(col_name), F.col("price_date"))
        return_cols.append(
            round_to_type(
                pct_change(
                    F.max_by(col_name, valid_date), F.min_by(col_name, valid_date)
                ),
                PERCENT,
            ).alias(f"{label}_return")
        )
        excess_return_cols.append(
            round_to_type(F.expr(f"asset_return - {label}_return"), PERCENT).alias(
                f"excess_over_{label}"
            )
        )
    return (
        compute_event_returns(closes, events)
        .selectExpr("event_id", "asset_id", "gain_pct AS asset_return")
        .join(
            benchmark_levels.groupBy("event_id").agg(*return_cols), "event_id", "left"
        )
        .select("*", *excess_return_cols)
    )


def drawdowns(closes: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown within each event, ignoring prices before the event."""
    running_peak = F.max("close_price").over(
        expanding_window(series_window(["event_id", "asset_id"], "price_date"))
    )
    # The minimum change from the peak is the maximum drawdown; ties are broken by the earliest date.
    trough = F.min(
        F.struct(
            exact_pct_change("close_price", "peak").alias("change"),
            "price_date",
            "peak",
        )
    )
    return (
        _join_closes_to_events(closes, events)
        .withColumn("peak", running_peak)
        .groupBy("event_id", "asset_id")
        .agg(
            F.count("*").alias("trading_days"),
            round_to_type(-trough["change"], SPREAD).alias("max_drawdown_pct"),
            trough["price_date"].alias("trough_date"),
            trough["peak"].alias("peak_close"),
        )
    )


def find_price_recoveries(tables: WarehouseTables, event_type: str) -> DataFrame:
    """For each ended event and asset that declined over it, find the first later date the price regained its baseline.

    The baseline is the last close before the event, however old. All later history is searched, so a null
    ``recovered_on`` means that the asset has not recovered yet.
    """
    closes = tables.closes.repartition("asset_id")
    ended_events = tables.events(event_type).filter("event_end IS NOT NULL")
    previous_close = F.lag(F.struct("price_date", "close_price")).over(
        asset_history_window()
    )
    declines = (
        join_active_events(
            closes.withColumn("previous", previous_close), ended_events, "price_date"
        )
        .groupBy("event_id", "asset_id", "event_end")
        .agg(
            F.min_by("previous.price_date", "price_date").alias("date_before"),
            F.min_by("previous.close_price", "price_date").alias("close_before"),
            F.max_by("close_price", "price_date").alias("close_at_end"),
        )
        .filter("close_at_end < close_before")
    )
    candidate_closes = closes.selectExpr(
        "asset_id AS later_asset", "price_date", "close_price"
    )
    recovery_condition = F.expr(
        "later_asset = asset_id AND price_date > event_end AND close_price >= close_before"
    )
    return (
        declines.join(candidate_closes, recovery_condition, "left")
        .groupBy(declines.columns)
        .agg(F.min("price_date").alias("recovered_on"))
        .withColumn("recovery_days", F.datediff("recovered_on", "event_end"))
        .drop("event_end")
    )


def validate_impact_labels(tables: WarehouseTables) -> DataFrame:
    """Check each event's manually entered impact label against whether more precious metals rose or fell during it."""
    direction_counts = (
        compute_event_returns(tables.metal_closes, tables.events())
        .filter("trading_days >= 2")
        .groupBy("event_id")
        .agg(
            F.count("*").alias("metal_count"),
            F.count_if(F.col("last_close") > F.col("first_close")).alias("rose_count"),
            F.count_if(F.col("last_close") < F.col("first_close")).alias("fell_count"),
        )
    )
    net_advances = F.col("rose_count") - F.col("fell_count")
    observed_impact = (
        F.when(net_advances > 0, "positive")
        .when(net_advances < 0, "negative")
        .when(net_advances == 0, "neutral")
    )
    stated_impact = normalize_label("impact_on_gold")
    return (
        tables["market_events"]
        .join(direction_counts, "event_id", "left")
        .select(
            "event_id",
            *[
                F.zeroifnull(name).alias(name)
                for name in ("metal_count", "rose_count", "fell_count")
            ],
            observed_impact.alias("observed"),
            stated_impact.alias("stated"),
            (observed_impact == stated_impact).alias("agrees"),
        )
    )


def _join_closes_to_events(closes: DataFrame, events: DataFrame) -> DataFrame:
    """Join each close to every event active on its date.

    The closes are repartitioned before the join, so overlapping events do not increase the shuffle size.
    """
    return join_active_events(closes.repartition("asset_id"), events, "price_date")
