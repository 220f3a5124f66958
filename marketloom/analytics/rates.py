"""Asset performance under different interest rate and inflation regimes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.analytics.prices import monthly_closes
from marketloom.analytics.returns import asset_history_window, with_forward_return
from marketloom.functions.numeric import pct_change, to_indicator
from marketloom.functions.statistics import MIN_PAIRS, exact_mean, pearson, varies
from marketloom.functions.windows import series_window
from marketloom.operators.calendars import ALL_DAYS, DateRange, join_by_date
from marketloom.operators.reshape import wide_to_long
from marketloom.schemas import MONEY, PERCENT, SPREAD
from marketloom.series import DOLLAR_INDEX, MACRO_FACTORS
from marketloom.warehouse.tables import WarehouseTables

# Thresholds in percent: the policy rate is low below LOW_FED_RATE, and inflation is high at or above HIGH_INFLATION.
LOW_FED_RATE = 2.0
HIGH_INFLATION = 3.0


def prices_at_negative_real_rate(tables: WarehouseTables) -> DataFrame:
    """Compute each asset's mean price over the dates with a negative real rate."""
    negative_rate_dates = tables.macro_by_price_date.filter("real_rate_calc < 0")
    prices = tables.on_dates(
        lambda df: join_by_date(df, negative_rate_dates, "price_date", "left_semi")
    ).prices
    return tables.named(
        join_by_date(prices, negative_rate_dates, "price_date")
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("trading_days"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            exact_mean("close_price", MONEY).alias("avg_price"),
            exact_mean("real_rate_calc", SPREAD).alias("avg_real_rate"),
        )
    )


def growth_in_falling_months(
    tables: WarehouseTables, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Compute each asset's mean monthly return over months that ended with a lower policy rate than the previous month.

    Only months that start within ``days`` are included, but the previous month may fall outside that range.
    """
    month_window = series_window([], "month_start")
    has_previous_month = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    rate_cut_months = (
        tables.macro_by_price_date.groupBy(
            F.trunc("price_date", "month").alias("month_start")
        )
        .agg(F.max_by("fed_rate", "price_date").alias("rate"))
        .withColumn(
            "falling",
            has_previous_month & (F.col("rate") < F.lag("rate").over(month_window)),
        )
        .filter(F.col("falling") & days.holds("month_start"))
    )
    return (
        join_by_date(
            monthly_closes(tables.closes).dropna(subset="prior_close"),
            rate_cut_months,
            "month_start",
        )
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("falling_months"),
            F.count_if(F.col("last_close") > F.col("prior_close")).alias("up_months"),
            F.avg(pct_change("last_close", "prior_close")).alias("avg_return_pct"),
        )
    )


def returns_by_regime(
    predictors: DataFrame,
    fed_rate_threshold: float = LOW_FED_RATE,
    real_rate_threshold: float = 0.0,
    inflation_threshold: float = HIGH_INFLATION,
) -> DataFrame:
    """Rank the policy rate, real rate and inflation regimes for each symbol by mean monthly return."""
    regimes = (
        predictors.dropna(
            subset=["return_1m", "fed_rate", "real_rate_calc", "inflation_yoy"]
        )
        .groupBy(
            "symbol",
            (F.col("fed_rate") < fed_rate_threshold).alias("low_fed"),
            (F.col("real_rate_calc") < real_rate_threshold).alias("negative_real"),
            (F.col("inflation_yoy") >= inflation_threshold).alias("high_inflation"),
        )
        .agg(
            F.count("*").alias("trading_days"),
            exact_mean("return_1m", PERCENT).alias("avg_return_1m"),
        )
    )
    rank_window = Window.partitionBy("symbol").orderBy(F.desc("avg_return_1m"))
    return regimes.withColumn("regime_rank", F.rank().over(rank_window))


def rank_factors(tables: WarehouseTables, days: DateRange = ALL_DAYS) -> DataFrame:
    """Rank the macro factors for each asset by absolute correlation with a price surge over the following month."""
    surge_flags = with_forward_return(tables.closes, asset_history_window()).withColumn(
        "surged", to_indicator(F.col("versus_surge") > 0)
    )
    macro = tables.macro_by_price_date.withColumns(
        {name: F.col(name).cast("double") for name in MACRO_FACTORS}
    )
    factors = wide_to_long(
        macro.filter(days.holds("price_date")),
        ["price_date"],
        MACRO_FACTORS,
        "factor",
        "level",
    )
    correlations = (
        join_by_date(surge_flags, factors, "price_date")
        .groupBy("asset_id", "factor")
        .agg(
            F.count("*").alias("pair_count"),
            F.round(pearson("level", "surged"), 6).alias("correlation"),
        )
    )
    rank_window = Window.partitionBy("asset_id").orderBy(
        F.abs("correlation").desc_nulls_last()
    )
    return correlations.withColumn(
        "factor_rank", F.when(F.isnotnull("correlation"), F.rank().over(rank_window))
    )


def price_sensitivity(tables: WarehouseTables) -> DataFrame:
    """Fit separate least-squares regressions of each symbol's price on the dollar index and on the real rate."""
    factors = ["dxy_index", "real_rate_calc"]
    joined_df = join_by_date(
        tables.prices_beside(DOLLAR_INDEX),
        tables.macro_by_price_date,
        "price_date",
        "left",
    )
    regression_inputs = joined_df.dropna(subset="close_price").selectExpr(
        "asset_id",
        "double(close_price) AS price",
        *[f"double({name}) AS {name}" for name in factors],
    )
    can_fit = (F.count("*") >= MIN_PAIRS) & varies("level")
    price_varies = varies("price")
    slope = F.when(price_varies, F.regr_slope("price", "level")).otherwise(0.0)
    regression_stats = {
        "slope": slope,
        "intercept": F.avg("price") - slope * F.avg("level"),
        "r_squared": F.when(price_varies, F.regr_r2("price", "level")),
    }
    return tables.named(
        wide_to_long(
            regression_inputs, ["asset_id", "price"], factors, "factor", "level"
        )
        .groupBy("asset_id", "factor")
        .agg(
            F.count("*").alias("pair_count"),
            *[
                F.when(can_fit, F.round(value, 8)).alias(name)
                for name, value in regression_stats.items()
            ],
        )
    )
