"""Streaming queries that incrementally maintain tables from the quote feed.

Corrections can arrive arbitrarily late and must still be applied, so a watermark cannot be used to evict state.
State that grows with each day of history is therefore kept in keyed, published tables instead of the state store.
A micro-batch appends one row per changed key and reads only the stored rows that those keys depend on.
The highest ``quote_id`` always wins, so results are independent of arrival order, batching and redelivery.
The watchlist and events are assumed to be static; after editing them, replay the feed into a new folder.

A live stream also ingests today's incomplete bars, since the final bars will replace them. To reproduce a batch
run, pass that run's date as ``until``: bars on or after that date are ignored, and open events end on it.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketloom.analytics.funds import (
    join_underlying_closes,
    filter_fund_and_underlying_quotes,
)
from marketloom.etl.collect import QUOTE_KEY, deduplicate_closes, filter_valid_quotes
from marketloom.etl.increments import RowKey, latest_rows
from marketloom.etl.watchlist import get_fund_mappings
from marketloom.functions.numeric import pct_change
from marketloom.functions.windows import series_window, trend_signal
from marketloom.schemas import QUOTES
from marketloom.series import TREND_ROWS
from marketloom.session import checkpoint_to_storage
from marketloom.sources.published import STORED_YEAR, Draft, Layout, Release
from marketloom.streaming.runner import Sink, state_partitions
from marketloom.streaming.state import upsert_rows, lookup_stored_rows
from marketloom.warehouse.tables import join_active_events, add_effective_end_date

DAILY_LAYOUT = Layout(by_year="quote_date", sorted_by=QUOTE_KEY)
SYMBOL_LAYOUT = Layout(sorted_by=("symbol",))
TABLE_KEYS = {
    "closes": RowKey(QUOTE_KEY, "quote_id"),
    "fund_legs": RowKey(QUOTE_KEY, "quote_id"),
    "fund_ratios": RowKey(QUOTE_KEY),
    "recent_closes": RowKey(("symbol",)),
    "latest_figures": RowKey(("symbol",)),
    "event_returns": RowKey(("event_id", "symbol")),
}


def read_live_table(release: Release, table: str) -> DataFrame:
    """Read the current state of a streaming table, excluding superseded rows."""
    return (
        latest_rows(release, table, TABLE_KEYS[table]).drop(STORED_YEAR)
        if table in TABLE_KEYS
        else release.read(table)
    )


def upsert_closes(
    feed: DataFrame, sink: Sink, until: date = date.max
) -> StreamingQuery:
    """Upsert the latest close per symbol and date into ``closes``, without looking up stored rows."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.create("closes", QUOTES, layout=DAILY_LAYOUT)
        _upsert(draft, "closes", deduplicate_closes(batch_df))

    return sink.start("closes", _usable_closes(feed, until), apply_batch)


def track_fund_ratios(
    feed: DataFrame, watchlist: DataFrame, sink: Sink, until: date = date.max
) -> StreamingQuery:
    """Maintain the ``fund_ratios`` table: each fund's close divided by its underlying's close on the same date.

    Both sides of the join are stored in ``fund_legs``. A ratio is recomputed whenever a micro-batch contains either
    side, so they can arrive in any order, and a corrected close propagates to every fund that tracks it.
    """
    fund_mappings = checkpoint_to_storage(get_fund_mappings(watchlist).dropna())
    leg_mappings = fund_mappings.selectExpr(
        "explode(array(symbol, tracks_symbol)) AS symbol",
        "symbol AS fund",
        "tracks_symbol",
    )

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.create("fund_legs", QUOTES, layout=DAILY_LAYOUT)
        new_legs = checkpoint_to_storage(
            filter_fund_and_underlying_quotes(
                deduplicate_closes(batch_df), fund_mappings
            )
        )
        _upsert(draft, "fund_legs", new_legs)
        changed_keys = checkpoint_to_storage(
            new_legs.join(leg_mappings, "symbol").select(
                "fund", "tracks_symbol", "quote_date"
            )
        )
        lookup_keys = changed_keys.selectExpr(
            "explode(array(fund, tracks_symbol)) AS symbol", "quote_date"
        )
        stored_legs = lookup_stored_rows(
            draft, "fund_legs", TABLE_KEYS["fund_legs"], lookup_keys
        )
        ratios = join_underlying_closes(stored_legs, fund_mappings, "inner").selectExpr(
            "symbol",
            "quote_date",
            "tracks_symbol",
            "close_price AS fund_close",
            "tracked_close",
            "ratio",
        )
        draft.create("fund_ratios", ratios.schema, layout=DAILY_LAYOUT)
        changed_ratios = ratios.join(
            changed_keys.withColumnRenamed("fund", "symbol"),
            list(QUOTE_KEY),
            "left_semi",
        )
        _upsert(draft, "fund_ratios", changed_ratios)

    return sink.start("fund_ratios", _usable_closes(feed, until), apply_batch)


def track_latest_figures(
    feed: DataFrame, sink: Sink, until: date = date.max
) -> StreamingQuery:
    """Maintain the ``latest_figures`` table: each symbol's latest close, daily change and trend signal.

    Dates are never deleted, so a date that drops out of a symbol's latest 20 cannot re-enter. Those 20 closes,
    stored as one row in ``recent_closes``, are the only state needed per symbol.
    """
    recency_rank = F.row_number().over(series_window(["symbol"], F.desc("quote_date")))
    closes_array = F.collect_list(
        F.struct("age", "quote_date", "close_price", "quote_id")
    ).alias("closes")

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        def aggregate_recent_closes(closes: DataFrame) -> DataFrame:
            ranked = (
                deduplicate_closes(closes)
                .withColumn("age", recency_rank)
                .filter(F.col("age") <= TREND_ROWS)
            )
            return checkpoint_to_storage(ranked.groupBy("symbol").agg(closes_array))

        incoming = aggregate_recent_closes(batch_df)
        draft.create("recent_closes", incoming.schema, layout=SYMBOL_LAYOUT)
        stored = lookup_stored_rows(
            draft,
            "recent_closes",
            TABLE_KEYS["recent_closes"],
            incoming.select("symbol"),
        )
        combined = incoming.unionByName(stored)
        recent_closes = aggregate_recent_closes(
            combined.select("symbol", F.inline("closes"))
        )
        indicators = _compute_indicators(
            recent_closes.select("symbol", F.inline("closes"))
        )
        draft.create("latest_figures", indicators.schema, layout=SYMBOL_LAYOUT)
        _upsert(draft, "recent_closes", recent_closes)
        _upsert(draft, "latest_figures", indicators)

    return sink.start("latest_figures", _usable_closes(feed, until), apply_batch)


def track_event_returns(
    feed: DataFrame,
    events: DataFrame,
    sink: Sink,
    until: date = date.max,
    stores: int | None = None,
) -> StreamingQuery:
    """Maintain the ``event_returns`` table: each symbol's running return during each market event.

    Only the first and last close of an event are needed, so this is a streaming aggregation with one state row per
    event and symbol. Each micro-batch upserts the rows that it updates. ``stores`` is the number of state store
    partitions, which is fixed when the query first starts.
    """
    first_quote = F.min(F.struct("quote_date", -F.col("quote_id"), "close_price"))
    last_quote = F.max(F.struct("quote_date", "quote_id", "close_price"))
    returns = (
        join_active_events(
            _usable_closes(feed, until),
            add_effective_end_date(events, until),
            "quote_date",
        )
        .groupBy("event_id", "symbol")
        .agg(
            first_quote["quote_date"].alias("first_date"),
            last_quote["quote_date"].alias("last_date"),
            first_quote["close_price"].alias("first_close"),
            last_quote["close_price"].alias("last_close"),
        )
        .withColumn("return_pct", pct_change("last_close", "first_close"))
    )

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.create("event_returns", batch_df.schema)
        _upsert(draft, "event_returns", batch_df)

    with state_partitions(feed.sparkSession, stores):
        return sink.start("event_returns", returns, apply_batch, mode="update")


def _upsert(draft: Draft, table: str, df: DataFrame) -> None:
    upsert_rows(draft, table, df, TABLE_KEYS[table])


def _usable_closes(feed: DataFrame, until: date) -> DataFrame:
    return filter_valid_quotes(feed, until).select(QUOTES.names)


def _compute_indicators(recent_closes: DataFrame) -> DataFrame:
    latest_close = F.max_by("close_price", "quote_date")
    previous_close = F.expr("max(if(age = 2, close_price, NULL))")
    indicators = recent_closes.groupBy("symbol").agg(
        F.max("quote_date").alias("quote_date"),
        latest_close.alias("close_price"),
        previous_close.alias("previous_close"),
        (F.try_divide(latest_close - previous_close, previous_close) * 100).alias(
            "change_pct"
        ),
        F.when(F.count("*") == TREND_ROWS, F.avg("close_price")).alias("mean_20"),
    )
    return indicators.withColumn("trend_signal", trend_signal("close_price", "mean_20"))
