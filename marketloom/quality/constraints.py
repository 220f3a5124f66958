"""Count violations of relational constraints on tables that cannot enforce them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.bitsets import count_distinct_in_word, word_index
from marketloom.schemas import ASSET_TEXT_LIMITS, EVENT_TEXT_LIMITS


def audit_constraints(
    watchlist: DataFrame,
    assets: DataFrame,
    daily_prices: DataFrame,
    market_events: DataFrame,
) -> DataFrame:
    """Return the violation count for each table and rule. One input row may violate several rules."""
    reports = [
        _check_symbol_rules("watchlist", watchlist),
        _check_symbol_rules("assets", assets),
        _check_price_id_rule(daily_prices),
        _check_price_key_rules(daily_prices, assets),
        _check_event_rules(market_events),
    ]
    return reduce(DataFrame.unionByName, reports)


def _check_symbol_rules(table: str, df: DataFrame) -> DataFrame:
    symbol_counts = df.groupBy("symbol").agg(
        _row_count(), _count_too_long(ASSET_TEXT_LIMITS)
    )
    return _summarise_violations(
        table,
        symbol_counts,
        symbol_null="if(symbol IS NULL, rows, 0)",
        symbol_repeat=_duplicate_count_sql("symbol"),
        too_long="long",
    )


def _check_price_id_rule(daily_prices: DataFrame) -> DataFrame:
    bucket_counts = daily_prices.groupBy(word_index("price_id")).agg(
        _count_bitmap_duplicates(F.col("price_id"))
    )
    return _summarise_violations("daily_prices", bucket_counts, id_repeat="repeats")


def _check_price_key_rules(daily_prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Count null, unknown and duplicate keys, pre-aggregating by asset and date bucket to avoid join skew."""
    epoch_day = F.unix_date("price_date")
    bucket_counts = daily_prices.groupBy("asset_id", word_index(epoch_day)).agg(
        _row_count(),
        F.count("price_date").alias("dated"),
        _count_bitmap_duplicates(epoch_day),
    )
    known_assets = assets.select("asset_id", F.lit(True).alias("registered")).distinct()
    return _summarise_violations(
        "daily_prices",
        bucket_counts.join(known_assets, "asset_id", "left"),
        key_null="if(asset_id IS NULL, rows, rows - dated)",
        asset_unknown="if(asset_id IS NOT NULL AND registered IS NULL, rows, 0)",
        grain_repeat="if(asset_id IS NULL, 0, repeats)",
    )


def _check_event_rules(market_events: DataFrame) -> DataFrame:
    event_counts = market_events.groupBy("event_id").agg(
        _row_count(),
        F.count_if(F.isnull("event_start")).alias("unstarted"),
        F.count_if(F.col("event_end") < F.col("event_start")).alias("reversed"),
        _count_too_long(EVENT_TEXT_LIMITS),
    )
    return _summarise_violations(
        "market_events",
        event_counts,
        id_repeat=_duplicate_count_sql("event_id"),
        start_null="unstarted",
        end_before_start="reversed",
        too_long="long",
    )


def _row_count() -> Column:
    return F.count("*").alias("rows")


def _duplicate_count_sql(key: str) -> str:
    return f"if({key} IS NULL, 0, rows - 1)"


def _count_bitmap_duplicates(column: Column) -> Column:
    return (F.count(column) - count_distinct_in_word(column)).alias("repeats")


def _count_too_long(limits: Mapping[str, int]) -> Column:
    return F.count_if(
        F.greatest(*[F.length(name) > limit for name, limit in limits.items()])
    ).alias("long")


def _summarise_violations(
    table: str, counts: DataFrame, **violation_exprs: str
) -> DataFrame:
    totals = counts.selectExpr(
        f"'{table}' AS table_name",
        *[
            f"zeroifnull(sum({expr})) AS {rule}"
            for rule, expr in violation_exprs.items()
        ],
    )
    return totals.unpivot(
        "table_name", list(violation_exprs), "rule_name", "violations"
    )
