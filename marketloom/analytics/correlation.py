"""Correlations of asset returns with gold, other benchmarks and other assets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.analytics.returns import (
    asset_history_window,
    select_panel_levels,
    compute_gold_aligned_returns,
)
from marketloom.functions.numeric import pct_change, to_ticks
from marketloom.functions.statistics import pearson
from marketloom.functions.windows import lagged_pct_change, series_window
from marketloom.operators.calendars import ALL_DAYS, DateRange, join_by_date
from marketloom.operators.rolling import with_rolling_moments
from marketloom.operators.similarity import correlated_groups, correlated_pairs
from marketloom.operators.skew import aggregate_for_skew_join
from marketloom.series import QUARTER_ROWS, YEAR_ROWS
from marketloom.session import checkpoint_to_storage
from marketloom.warehouse.tables import WarehouseTables, get_positive_closes

BENCHMARK_COLUMNS = ("gold_price", "silver_price", "wti_oil", "dxy_index")
MIN_PROFILE_RETURNS = 60
CORRELATION_THRESHOLD = 0.9


def rolling_gold_correlation(
    tables: WarehouseTables, window_size: int = QUARTER_ROWS
) -> DataFrame:
    """Compute each asset's rolling correlation and beta to gold over the last ``window_size`` aligned returns."""
    returns = compute_gold_aligned_returns(tables).select(
        "asset_id", "price_date", "gold_return", "asset_return"
    )
    moments = with_rolling_moments(
        returns, "gold_return", "asset_return", ["asset_id"], "price_date", window_size
    )
    return moments.dropna(subset="covariance").selectExpr(
        "asset_id",
        "price_date",
        "try_divide(covariance, sqrt(x_variance * y_variance)) AS correlation",
        "try_divide(covariance, x_variance) AS beta",
    )


def benchmark_correlations(
    closes: DataFrame,
    raw_panel: DataFrame,
    period: str = "year",
    days: DateRange = ALL_DAYS,
) -> DataFrame:
    """Correlate each asset's daily returns with those of gold, silver, oil and the dollar index, per period.

    ``period`` is ``year``, ``quarter`` or ``month``. Quarters and months are numbered within their ``price_year``.

    Both returns in a pair are measured from the previous date on which the asset and that peer both had a value.
    All peers are looked up over the same window, so the closes are sorted once instead of once per peer.
    """
    preceding_window = asset_history_window().rowsBetween(Window.unboundedPreceding, -1)

    def aligned_return(value_col: str, peer: str) -> Column:
        return pct_change(
            value_col,
            F.last(F.when(F.isnotnull(peer), F.col(value_col)), ignorenulls=True).over(
                preceding_window
            ),
        )

    return_cols = {
        f"asset_with_{peer}": aligned_return("ticks", peer)
        for peer in BENCHMARK_COLUMNS
    }
    return_cols |= {
        f"{peer}_return": aligned_return(peer, peer) for peer in BENCHMARK_COLUMNS
    }
    stack_args = ", ".join(
        f"'{peer}', asset_with_{peer}, {peer}_return" for peer in BENCHMARK_COLUMNS
    )
    date_units = dict.fromkeys(["year", period])
    period_cols = [
        F.date_part(F.lit(unit), "price_date").alias(f"price_{unit}")
        for unit in date_units
    ]
    return (
        join_by_date(
            closes.repartition("asset_id"),
            select_panel_levels(raw_panel, BENCHMARK_COLUMNS),
            "price_date",
        )
        .withColumn("ticks", to_ticks("close_price"))
        .withColumns(return_cols)
        .selectExpr(
            "*",
            f"stack({len(BENCHMARK_COLUMNS)}, {stack_args}) AS (peer, asset_return, peer_return)",
        )
        .dropna(subset="peer_return")
        .filter(days.holds("price_date"))
        .groupBy("asset_id", "peer", *period_cols)
        .agg(
            F.count("*").alias("pair_count"),
            pearson("asset_return", "peer_return").alias("correlation"),
        )
    )


def find_correlated_pairs(
    daily_prices: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Find asset pairs whose return correlation over the last 252 trading dates is at least ``threshold``."""
    pairs = correlated_pairs(build_return_vectors(daily_prices), threshold, miss_rate)
    return pairs.toDF("asset_a", "asset_b", "correlation")


def cluster_correlated_assets(
    daily_prices: DataFrame, threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Cluster assets into connected components of correlated pairs, to identify holdings with the same exposure.

    The pair search is exact, because a single missed pair could split a cluster.
    """
    members = checkpoint_to_storage(
        correlated_groups(build_return_vectors(daily_prices), threshold)
    )
    group_sizes = aggregate_for_skew_join(
        members, "group_id", F.count("*").alias("group_size")
    )
    return members.join(group_sizes, "group_id").selectExpr(
        "id AS asset_id", "group_id", "group_size", "link_count"
    )


def build_return_vectors(
    daily_prices: DataFrame, num_dates: int = YEAR_ROWS
) -> DataFrame:
    """Build a ``vector`` of returns per asset ``id`` over the latest ``num_dates`` dates, filling gaps with 0.

    Assets with fewer than 60 returns in that period, or with a constant vector, are excluded.
    """
    date_slots = (
        daily_prices.select("price_date")
        .distinct()
        .orderBy(F.desc("price_date"))
        .limit(num_dates)
        .selectExpr(
            "price_date",
            "row_number() OVER (ORDER BY price_date) AS slot",
            "int(count(*) OVER ()) AS slots",
        )
    )
    # Collapse all earlier history into slot 0, keeping only its last close as the base for the first return.
    closes_by_slot = (
        join_by_date(
            get_positive_closes(daily_prices), date_slots, "price_date", "left"
        )
        .groupBy("asset_id", F.zeroifnull("slot").alias("slot"), "slots")
        .agg(to_ticks(F.max_by("close_price", "price_date")).alias("level"))
    )
    asset_window = series_window(["asset_id"], "slot")
    returns = closes_by_slot.withColumns(
        {
            "change": lagged_pct_change("level", 1, asset_window),
            "skipped": F.col("slot") - F.lag("slot", default=0).over(asset_window) - 1,
        }
    ).filter("slot > 0")
    padded_segment = F.expr(
        "array_append(array_repeat(0D, skipped), zeroifnull(change)) AS stretch"
    )
    vectors = returns.groupBy(F.col("asset_id").alias("id")).agg(
        F.count("change").alias("return_count"),
        F.concat(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("slot", padded_segment)))[
                    "stretch"
                ]
            ),
            F.expr("array_repeat(0D, min(slots - slot))"),
        ).alias("vector"),
    )
    is_eligible = (F.col("return_count") >= MIN_PROFILE_RETURNS) & (
        F.array_min("vector") < F.array_max("vector")
    )
    return vectors.filter(is_eligible).select("id", "vector")
