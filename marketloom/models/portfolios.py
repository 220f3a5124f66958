"""Minimum-variance portfolios by macro regime. Returns are daily and in percent."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.analytics.rates import LOW_FED_RATE
from marketloom.analytics.returns import (
    asset_history_window,
    compute_gold_aligned_returns,
)
from marketloom.functions.numeric import FLOAT_TOLERANCE
from marketloom.functions.statistics import varies
from marketloom.functions.windows import lagged_pct_change
from marketloom.operators.calendars import join_by_date
from marketloom.series import GOLD
from marketloom.session import checkpoint_to_storage
from marketloom.warehouse.tables import WarehouseTables

# Floor on the idiosyncratic share of an asset's variance, so that no asset appears risk-free.
MIN_IDIOSYNCRATIC_VARIANCE_SHARE = 0.01


def gold_hedges(tables: WarehouseTables, min_pairs: int = 20) -> DataFrame:
    """Compute the gold weight of the minimum-variance asset/gold portfolio, per asset and sign of the real rate."""
    regimes = tables.macro_by_price_date.selectExpr(
        "price_date", "real_rate_calc < 0 AS negative_real"
    ).dropna()
    spread = F.col("gold_return") - F.col("asset_return")
    optimal_weight = F.try_divide(
        -F.covar_samp("asset_return", spread), F.var_samp(spread)
    )
    moments = (
        join_by_date(compute_gold_aligned_returns(tables), regimes, "price_date")
        .groupBy("asset_id", "negative_real")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(varies(spread), optimal_weight).alias("unbounded_weight"),
            F.avg("asset_return").alias("asset_mean"),
            F.avg("gold_return").alias("gold_mean"),
            F.var_samp("asset_return").alias("asset_var"),
            F.var_samp("gold_return").alias("gold_var"),
            F.covar_samp("asset_return", "gold_return").alias("covariance"),
        )
        .filter(F.col("pair_count") >= min_pairs)
        .join(tables.symbols.filter(F.col("symbol") == GOLD), "asset_id", "left_anti")
        .withColumn(
            "w", F.expr("if(unbounded_weight > 0, least(unbounded_weight, 1), 0)")
        )
    )
    portfolio_variance = "w * w * gold_var + (1 - w) * (1 - w) * asset_var + 2 * w * (1 - w) * covariance"
    return moments.selectExpr(
        "asset_id",
        "negative_real",
        "pair_count",
        "w AS gold_weight",
        "w * gold_mean + (1 - w) * asset_mean AS mix_mean",
        f"sqrt(greatest({portfolio_variance}, 0)) AS mix_stddev",
        "sqrt(asset_var) AS asset_stddev",
    )


def regime_portfolios(tables: WarehouseTables, prior_count: int = 60) -> DataFrame:
    """Build the long-only, fully invested minimum-variance portfolio over all assets for each macro regime.

    A regime combines a low or high policy rate with a negative or non-negative real rate. Risk follows a
    single-index model: an asset's return is its beta times the equal-weighted market return, plus idiosyncratic
    noise. Every asset with a return is included. Its beta and idiosyncratic variance are shrunk towards the regime
    means, weighted as ``prior_count`` observations, so that a short history is not mistaken for low risk. An asset
    with a constant price carries no information about risk and is assigned the regime means.
    """
    rates = tables.macro_by_price_date.dropna(subset=["fed_rate", "real_rate_calc"])
    policy_sql = f"if(fed_rate < {LOW_FED_RATE}, 'low_fed', 'high_fed')"
    regimes = rates.selectExpr(
        "price_date",
        f"{policy_sql} || if(real_rate_calc < 0, '_negative_real', '') AS regime",
    )
    returns = tables.closes.withColumn(
        "change", lagged_pct_change("close_price", 1, asset_history_window())
    ).dropna(subset="change")

    market = join_by_date(
        returns.groupBy("price_date").agg(F.avg("change").alias("market")),
        regimes,
        "price_date",
    ).withColumn(
        "market_variance", F.expr("var_pop(market) OVER (PARTITION BY regime)")
    )
    idiosyncratic_share = F.greatest(
        1 - F.regr_r2("change", "market"), F.lit(MIN_IDIOSYNCRATIC_VARIANCE_SHARE)
    )
    exposures = (
        join_by_date(returns, market, "price_date")
        .groupBy("regime", "asset_id")
        .agg(
            F.count("*").alias("return_count"),
            F.avg("change").alias("mean_return"),
            F.stddev_pop("change").alias("volatility"),
            F.zeroifnull(F.regr_slope("change", "market")).alias("beta"),
            (F.var_pop("change") * idiosyncratic_share).alias("own_variance"),
            F.when(varies("change", FLOAT_TOLERANCE), F.count("*"))
            .otherwise(0)
            .alias("evidence"),
            F.max("market_variance").alias("market_variance"),
        )
    )
    # Join the symbols after the checkpoint, so that both reads of the returns reuse one shuffle.
    weights = min_variance_weights(
        _shrink_estimates(checkpoint_to_storage(exposures), prior_count).join(
            tables.symbols, "asset_id"
        )
    )
    return weights.select(
        "regime",
        "asset_id",
        "symbol",
        "return_count",
        "mean_return",
        "volatility",
        "beta",
        "weight",
    )


def min_variance_weights(exposures: DataFrame) -> DataFrame:
    """Add each asset's ``weight``, given its ``regime``, ``beta``, ``own_variance`` and ``market_variance``.

    Under a single-index model the optimal weight is proportional to ``max(0, 1 - beta * c) / own_variance``
    for one scalar ``c`` per regime (Clarke, de Silva and Thorley, "Minimum-Variance Portfolio Composition",
    2011), so no covariance matrix is needed. Each iteration solves for ``c`` over the active assets and drops
    those whose beta is then too high. The active set only shrinks, and converges within a few iterations.
    """
    exposures = checkpoint_to_storage(exposures)
    cutoffs, previous_count = {}, None
    while True:
        sums = (
            exposures.filter(_unnormalized_weight(cutoffs) > 0)
            .groupBy("regime")
            .agg(
                F.count("*").alias("assets"),
                F.sum(_unnormalized_weight(cutoffs)).alias("total"),
                F.expr("sum(market_variance * beta / own_variance) AS pull"),
                F.expr(
                    "sum(market_variance * beta * beta / own_variance) AS stiffness"
                ),
            )
        )
        regime_sums = sums.collect()
        active_count = sum(row.assets for row in regime_sums)
        if previous_count is not None and active_count >= previous_count:
            totals = {row.regime: row.total for row in regime_sums}
            return exposures.withColumn(
                "weight",
                F.zeroifnull(
                    F.try_divide(
                        _unnormalized_weight(cutoffs), _lookup_by_regime(totals)
                    )
                ),
            )
        cutoffs = {row.regime: row.pull / (1 + row.stiffness) for row in regime_sums}
        previous_count = active_count


def _shrink_estimates(exposures: DataFrame, prior_count: int) -> DataFrame:
    """Shrink each estimate towards its regime mean, weighted by ``evidence``. The means are 1 if no price changed."""
    estimate_cols = ("beta", "own_variance")
    obs_count = F.col("evidence")
    means = [
        F.expr(f"nvl(try_divide(sum(evidence * {name}), sum(evidence)), 1) AS {name}")
        for name in estimate_cols
    ]
    regime_means = exposures.groupBy("regime").agg(*means).collect()

    def shrink(name: str) -> Column:
        prior = _lookup_by_regime({row.regime: row[name] for row in regime_means})
        return prior + (F.col(name) - prior) * F.zeroifnull(
            F.try_divide(obs_count, obs_count + prior_count)
        )

    return exposures.withColumns({name: shrink(name) for name in estimate_cols})


def _unnormalized_weight(cutoffs: Mapping[str, float]) -> Column:
    return F.greatest(
        1 - F.col("beta") * _lookup_by_regime(cutoffs), F.lit(0.0)
    ) / F.col("own_variance")


def _lookup_by_regime(values: Mapping[str, float]) -> Column:
    return F.coalesce(
        *[F.when(F.col("regime") == regime, value) for regime, value in values.items()],
        F.lit(0.0),
    )
