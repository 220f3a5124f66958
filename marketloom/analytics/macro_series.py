"""Analyses that apply to every series in the macro feed, regardless of frequency."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.analytics.returns import select_panel_levels
from marketloom.functions.numeric import FLOAT_TOLERANCE, is_finite, pct_change
from marketloom.functions.statistics import pearson
from marketloom.functions.windows import (
    lagged_pct_change,
    series_window,
    expanding_window,
)
from marketloom.operators.calendars import date_spine, join_by_date, forward_fill_rows
from marketloom.operators.latest import keep_highest
from marketloom.series import HISTORY_START, YEAR_ROWS


def forward_fill_daily(observations: DataFrame) -> DataFrame:
    """Forward-fill each series over every date on which any series has a row, and add its 252-row percent change."""
    spine = date_spine(observations, "obs_date").withColumn(
        "spine_end", F.expr("max(position) OVER ()")
    )
    indexed_df = join_by_date(
        observations.dropna(subset="obs_value"), spine, "obs_date"
    )
    filled_df = forward_fill_rows(
        indexed_df, ["series_code"], "position", F.col("spine_end")
    )
    daily_df = join_by_date(
        filled_df, spine.selectExpr("position", "obs_date AS spine_date"), "position"
    )
    return daily_df.select(
        "series_code",
        "spine_date",
        F.col("obs_value").alias("filled_value"),
        F.col("obs_date").alias("value_date"),
        lagged_pct_change(
            "obs_value", YEAR_ROWS, series_window(["series_code"], "position")
        ).alias("change_252"),
    )


def get_month_end_vintages(macro_feed: DataFrame, as_of: date) -> DataFrame:
    """Return each series' latest observation as known at each month end, along with its final revised value.

    A revision to an earlier date never replaces a more recent observation.
    """
    # Months are indexed from HISTORY_START. A row is available from the later of its observation and release months.
    last_month = _month_index(F.date_add(F.lit(as_of), 1)) - 1
    available_month = _month_index(
        F.greatest("obs_date", "released_on", F.lit(HISTORY_START))
    )
    releases = (
        macro_feed.dropna(subset=["series_code", "obs_date", "released_on"])
        .filter(is_finite("obs_value"))
        .select(
            "series_code",
            "obs_date",
            "obs_value",
            "obs_id",
            available_month.alias("month"),
        )
    )
    monthly_releases = keep_highest(
        releases, ["series_code", "obs_date", "month"], "obs_id"
    ).repartition("series_code")
    final_value = F.max_by("obs_value", "obs_id").over(
        Window.partitionBy("series_code", "obs_date")
    )
    vintages = (
        monthly_releases.withColumn("final_value", final_value)
        .filter(F.col("month") <= last_month)
        .groupBy("series_code", "month")
        .agg(
            F.max(F.struct("obs_date", "obs_id", "obs_value", "final_value")).alias(
                "known"
            )
        )
        .withColumn(
            "known",
            F.max("known").over(
                expanding_window(series_window(["series_code"], "month"))
            ),
        )
    )
    return forward_fill_rows(vintages, ["series_code"], "month", last_month).select(
        "series_code",
        F.last_day(F.add_months(F.lit(HISTORY_START), "month")).alias("month_end"),
        "known.obs_date",
        F.col("known.obs_value").alias("known_value"),
        "known.final_value",
    )


def correlate_with_forward_gold_returns(
    observations: DataFrame, raw_panel: DataFrame, min_pairs: int = 12
) -> DataFrame:
    """Correlate each series' monthly change with gold's return in the following month.

    Release dates are ignored, so the result has look-ahead bias and is not a forecast.
    """
    month_window = series_window([], "month")
    has_next_month = F.lead("month").over(month_window) == F.add_months("month", 1)
    gold_returns = (
        _monthly_levels(
            select_panel_levels(raw_panel, ["gold_price"]), "price_date", "gold_price"
        )
        .withColumn(
            "gold_return",
            F.when(
                has_next_month, pct_change(F.lead("level").over(month_window), "level")
            ),
        )
        .select("month", "gold_return")
    )
    levels = _monthly_levels(observations, "obs_date", "obs_value", "series_code")
    change = F.col("level") - F.lag("level").over(
        series_window(["series_code"], "month")
    )
    return (
        join_by_date(levels.withColumn("change", change), gold_returns, "month")
        .dropna(subset=["change", "gold_return"])
        .groupBy("series_code")
        .agg(
            F.count("*").alias("pair_count"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            pearson("change", "gold_return", FLOAT_TOLERANCE).alias("correlation"),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )


def _monthly_levels(
    df: DataFrame, date_col: str, value_col: str, *keys: str
) -> DataFrame:
    by_month = df.dropna(subset=value_col).groupBy(
        *keys, F.trunc(date_col, "month").alias("month")
    )
    return by_month.agg(F.max_by(value_col, date_col).alias("level"))


def _month_index(date_col: Column) -> Column:
    return (
        (F.year(date_col) - HISTORY_START.year) * 12
        + F.month(date_col)
        - HISTORY_START.month
    )
