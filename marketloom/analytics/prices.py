"""Statistics over each asset's price history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.analytics.returns import asset_history_window, category_label
from marketloom.functions.numeric import exact_pct_change
from marketloom.functions.statistics import exact_mean, mean_from_sum
from marketloom.functions.windows import (
    lagged_pct_change,
    series_window,
    trailing_window,
)
from marketloom.operators.intervals import summarise_ranges
from marketloom.operators.rolling import with_rolling_median
from marketloom.schemas import MONEY
from marketloom.series import EQUITY_INDEX, MEDIAN_MIN_VALUES, SILVER, YEAR_ROWS
from marketloom.warehouse.tables import WarehouseTables

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def rolling_stats(closes: DataFrame) -> DataFrame:
    """Compute the trailing 30-row mean, exact 252-row median and 252-row percent change for each close."""
    asset_window = asset_history_window()
    stats_df = closes.withColumn(
        "level", F.col("close_price").cast("double")
    ).withColumns(
        {
            "mean_30": F.avg("level").over(trailing_window(asset_window, 30)),
            "change_252": lagged_pct_change("level", YEAR_ROWS, asset_window),
        }
    )
    return with_rolling_median(
        stats_df, "level", ["asset_id"], "price_date", YEAR_ROWS, MEDIAN_MIN_VALUES
    ).selectExpr(
        "asset_id",
        "price_date",
        "close_price",
        "mean_30",
        "rolling_median AS median_252",
        "change_252",
    )


def monthly_closes(closes: DataFrame) -> DataFrame:
    """Aggregate closes to one bar per asset and month, with the previous calendar month's ``prior_close``, if any."""
    # Repartition by asset so the aggregation, the window and any downstream per-asset aggregation share one shuffle.
    bars = (
        closes.repartition("asset_id")
        .groupBy("asset_id", F.trunc("price_date", "month").alias("month_start"))
        .agg(
            F.count("*").cast("int").alias("trading_days"),
            F.min_by("close_price", "price_date").alias("first_close"),
            F.max("close_price").alias("high_close"),
            F.min("close_price").alias("low_close"),
            F.max_by("close_price", "price_date").alias("last_close"),
        )
    )
    month_window = series_window(["asset_id"], "month_start")
    has_previous_month = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    return bars.withColumn(
        "prior_close",
        F.when(has_previous_month, F.lag("last_close").over(month_window)),
    )


def monthly_bars(closes: DataFrame) -> DataFrame:
    """Resample daily closes to monthly bars, with the return since the previous calendar month's close."""
    bars = monthly_closes(closes)
    return bars.withColumn(
        "return_pct", exact_pct_change("last_close", "prior_close")
    ).drop("prior_close")


def period_stats(tables: WarehouseTables, requests: DataFrame) -> DataFrame:
    """Compute the count, min, max and mean of the closes in each requested period.

    Open-ended periods end on ``tables.as_of``.
    """
    distinct_requests = requests.distinct()
    # A period may be far longer than the asset's history. Clip it first so the cost scales with the data.
    date_bounds = (
        tables["daily_prices"]
        .groupBy("asset_id")
        .agg(F.min("price_date"), F.max("price_date"))
    )
    date_bounds = date_bounds.toDF("asset_id", "first_date", "last_date").join(
        tables.symbols, "asset_id"
    )
    ranges = (
        distinct_requests.dropna(subset="period_start")
        .join(date_bounds, "symbol")
        .select(
            "request_id",
            "asset_id",
            F.greatest("period_start", "first_date").alias("start"),
            F.least(F.coalesce("period_end", F.lit(tables.as_of)), "last_date").alias(
                "end"
            ),
        )
    )
    range_stats = summarise_ranges(
        ranges,
        tables.closes,
        "request_id",
        "asset_id",
        "start",
        "end",
        "price_date",
        "close_price",
    )
    return distinct_requests.join(range_stats, "request_id", "left").select(
        "request_id",
        F.zeroifnull("days").alias("trading_days"),
        F.col("low").alias("min_close"),
        F.col("high").alias("max_close"),
        F.col("high_day").alias("max_date"),
        mean_from_sum("total", "days", MONEY).alias("avg_close"),
    )


def top_movers(closes: DataFrame, assets: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` best and worst performers per day and category. Ties are broken by the lower asset ID.

    Spark applies the rank limit in each task before the shuffle, so even a skewed category with a third of all
    assets sends only a few rows per day to its reducer.
    """
    changes = (
        closes.withColumn("previous", F.lag("close_price").over(asset_history_window()))
        .dropna(subset="previous")
        .join(assets.select("asset_id", "symbol", category_label()), "asset_id")
        .withColumn("change_pct", exact_pct_change("close_price", "previous"))
        .selectExpr(
            "*",
            "stack(2, 'best', -change_pct, 'worst', change_pct) AS (side, standing)",
        )
    )
    # Doubles compare much faster than high-precision decimals, so sort by the double and use the decimal to break ties.
    sort_keys = [F.col("standing").cast("double"), "standing", "asset_id"]
    rank_window = Window.partitionBy("price_date", "category", "side").orderBy(
        *sort_keys
    )
    return (
        changes.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "price_date",
            "category",
            "side",
            "place",
            "symbol",
            "close_price",
            "change_pct",
        )
    )


def return_quantiles(
    closes: DataFrame, assets: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate quantiles of daily returns per category and year, with relative rank error 1/``accuracy``."""
    returns = closes.withColumn(
        "daily_return", lagged_pct_change("close_price", 1, asset_history_window())
    )
    quantiles_df = (
        returns.dropna(subset="daily_return")
        .join(assets, "asset_id")
        .groupBy(category_label(), F.year("price_date").alias("price_year"))
        .agg(
            F.count("*").alias("return_count"),
            F.percentile_approx(
                "daily_return", list(QUANTILES.values()), accuracy
            ).alias("quantiles"),
        )
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return quantiles_df.selectExpr(
        "category", "price_year", "return_count", *quantile_exprs
    )


def yearly_averages(tables: WarehouseTables, from_year: int) -> DataFrame:
    """Compute each symbol's mean price per year, along with the silver and equity index means over the same dates."""
    return tables.named(
        tables.prices_beside(SILVER, EQUITY_INDEX)
        .filter(F.col("price_date") >= date(from_year, 1, 1))
        .groupBy("asset_id", F.year("price_date").alias("price_year"))
        .agg(
            F.count("*").alias("trading_days"),
            exact_mean("close_price", MONEY).alias("avg_price"),
            exact_mean("silver_price", MONEY).alias("avg_silver_price"),
            exact_mean("sp500_price", MONEY).alias("avg_sp500_price"),
        )
    )
