"""Completeness checks for panels and stored histories. Windows are row-based, so a gap shifts every later window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.etl.features import KeyColumns, clean_panel
from marketloom.functions.windows import series_window, year_mean
from marketloom.operators.calendars import date_spine, join_by_date
from marketloom.series import BASE_YEAR, PANEL_COLUMNS
from marketloom.warehouse.tables import get_positive_closes


def profile_panels(
    raw_panels: DataFrame, keys: KeyColumns = (), base_year: int = BASE_YEAR
) -> DataFrame:
    """Return each panel's row count and date range, with each core column's coverage, range and base-year mean."""
    unpivoted = clean_panel(raw_panels, keys).unpivot(
        [*keys, "panel_date"], list(PANEL_COLUMNS), "column_name", "value"
    )
    date_with_value = F.when(F.isnotnull("value"), F.col("panel_date"))
    return unpivoted.groupBy(*keys, "column_name").agg(
        F.count("*").alias("panel_rows"),
        F.min("panel_date").alias("panel_start"),
        F.max("panel_date").alias("panel_end"),
        F.count("value").alias("present_rows"),
        F.min(date_with_value).alias("first_date"),
        F.max(date_with_value).alias("last_date"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        year_mean("value", "panel_date", base_year).alias("base_mean"),
    )


def find_price_gaps(daily_prices: DataFrame) -> DataFrame:
    """Return one row per run of missing trading dates between two consecutive closes of an asset.

    A trading date is one on which any asset has a row. Gaps are derived by comparing consecutive closes, so the
    missing rows are never materialised.
    """
    date_window = series_window([], "price_date")
    asset_window = series_window(["asset_id"], "price_date")
    calendar = date_spine(daily_prices, "price_date").withColumns(
        {
            "date_before": F.lag("price_date").over(date_window),
            "date_after": F.lead("price_date").over(date_window),
        }
    )
    return (
        join_by_date(
            get_positive_closes(daily_prices).repartition("asset_id"),
            calendar,
            "price_date",
        )
        .select(
            "asset_id",
            F.lag("date_after").over(asset_window).alias("gap_start"),
            F.col("date_before").alias("gap_end"),
            (F.col("position") - F.lag("position").over(asset_window) - 1).alias(
                "missing_dates"
            ),
            F.lag("close_price").over(asset_window).alias("close_before"),
            F.col("close_price").alias("close_after"),
        )
        .filter("missing_dates > 0")
    )
