"""Trend and volatility signals, with hit rates and a backtest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.analytics.returns import asset_history_window, with_forward_return
from marketloom.etl.features import KeyColumns, clean_panel, with_fund_signal
from marketloom.functions.windows import (
    series_window,
    strict_rolling_mean,
    trailing_window,
    trend_signal,
)
from marketloom.operators.calendars import date_spine, join_by_date
from marketloom.series import SURGE_PCT, TREND_ROWS, YEAR_ROWS

# VIX regime thresholds: low below VIX_LOW, high at or above VIX_HIGH.
VIX_LOW = 20.0
VIX_HIGH = 30.0


def trend_signals(quotes: DataFrame) -> DataFrame:
    """Return each quote with its 20-day moving average and a signal for whether the close is above it.

    The window covers the last 20 dates on which any symbol traded and requires a quote on all of them. To avoid
    gap-filling every symbol, this checks that the quote 19 rows back is also 19 dates back.
    """
    window = series_window(["symbol"], "position")
    is_contiguous = (
        F.col("position") - F.lag("position", TREND_ROWS - 1).over(window)
        == TREND_ROWS - 1
    )
    return (
        join_by_date(quotes, date_spine(quotes, "quote_date"), "quote_date")
        .withColumn(
            "mean_20",
            F.when(
                is_contiguous,
                F.avg("close_price").over(trailing_window(window, TREND_ROWS)),
            ),
        )
        .withColumn("trend_signal", trend_signal("close_price", "mean_20"))
        .select("symbol", "quote_date", "close_price", "mean_20", "trend_signal")
    )


def panel_signals(
    raw_panel: DataFrame,
    keys: KeyColumns = (),
    vix_low: float = VIX_LOW,
    vix_high: float = VIX_HIGH,
) -> DataFrame:
    """Return the ETF trend signal, gold/silver ratio and VIX regime for each date with a gold price."""
    panel = clean_panel(
        raw_panel, keys, ["gold_price", "silver_price", "gld_price", "vix_index"]
    )
    vix = F.col("vix_index")
    regime = (
        F.when(vix < vix_low, "low")
        .when(vix < vix_high, "normal")
        .when(vix >= vix_high, "high")
    )
    return (
        with_fund_signal(panel, keys)
        .dropna(subset="gold_price")
        .select(
            *keys,
            F.col("panel_date").alias("signal_date"),
            "etf_signal",
            F.try_divide("gold_price", "silver_price").alias("gold_silver_ratio"),
            regime.alias("vix_regime"),
        )
    )


def entry_signals(raw_panel: DataFrame, vix_low: float = VIX_LOW) -> DataFrame:
    """Return the gold ETF's ``etf_signal`` and a ``low_vix`` flag for each ``price_date`` with a VIX value."""
    return (
        with_fund_signal(clean_panel(raw_panel, wanted=["gld_price", "vix_index"]))
        .dropna(subset="vix_index")
        .select(
            F.col("panel_date").alias("price_date"),
            "etf_signal",
            (F.col("vix_index") < vix_low).alias("low_vix"),
        )
    )


def signal_hit_rates(
    closes: DataFrame, signals: DataFrame, surge_pct: int = SURGE_PCT
) -> DataFrame:
    """Compute how often the one-month forward return is at least ``surge_pct`` percent, per asset and signal combination.

    ``signals`` has one row per ``price_date``. Every other column is treated as a signal.
    """
    day_count = F.count("*")
    surge_count = F.count_if(F.col("versus_surge") >= 0)
    return (
        join_by_date(
            with_forward_return(closes, asset_history_window(), surge_pct),
            signals,
            "price_date",
        )
        .groupBy("asset_id", *signals.drop("price_date").columns)
        .agg(
            day_count.alias("signal_days"),
            surge_count.alias("surge_days"),
            (surge_count / day_count).alias("hit_rate"),
            F.avg("forward_return").alias("avg_forward_return"),
        )
    )


def backtest_trend(closes: DataFrame, window_size: int = TREND_ROWS) -> DataFrame:
    """Compare buy-and-hold with holding each asset only after a close above its ``window_size``-row moving average.

    Growth is the annualized log return in percent and volatility is its annualized standard deviation, both over
    the days on which the moving average was available. Transaction costs are ignored; ``switches`` counts position
    changes, indicating how much this overstates performance.
    """
    window = asset_history_window()
    log_close = F.log("close_price")
    signal = F.when(F.isnotnull("mean"), trend_signal("close_price", "mean"))
    daily_returns = (
        closes.withColumn(
            "mean",
            strict_rolling_mean(
                F.col("close_price").cast("double"), window_size, window
            ),
        )
        .select(
            "asset_id",
            F.lag(signal).over(window).alias("invested"),
            F.lag(signal, 2).over(window).alias("invested_before"),
            ((log_close - F.lag(log_close).over(window)) * 100).alias("hold"),
        )
        .dropna(subset="invested")
        .withColumn("trend", F.col("hold") * F.col("invested"))
    )
    strategies = ("hold", "trend")
    return daily_returns.groupBy("asset_id").agg(
        F.count("*").alias("trading_days"),
        F.sum("invested").alias("invested_days"),
        F.count_if(F.col("invested") != F.col("invested_before")).alias("switches"),
        *[(F.avg(name) * YEAR_ROWS).alias(f"{name}_growth") for name in strategies],
        *[
            (F.stddev_samp(name) * YEAR_ROWS**0.5).alias(f"{name}_volatility")
            for name in strategies
        ],
    )
