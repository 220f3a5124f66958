"""DataFrame access to the warehouse tables and the base datasets shared by all queries."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.etl.transform import (
    energy_mining_from,
    etf_flows_from,
    macro_indicators_from,
)
from marketloom.functions.parsing import normalize_label
from marketloom.operators.calendars import DateRange, join_by_date
from marketloom.operators.intervals import interval_join
from marketloom.operators.latest import keep_highest
from marketloom.operators.reshape import long_to_wide
from marketloom.series import METAL_CATEGORY, PEER_COLUMNS
from marketloom.sources.folder import read_input
from marketloom.sources.published import STORED_YEAR

PRICE_KEY = ("asset_id", "price_date")
CRISIS = "crisis"
POSITIVE_CLOSE_FILTER = "close_price > 0"


def deduplicate_prices(daily_prices: DataFrame) -> DataFrame:
    """Keep the ``close_price`` with the highest ``price_id`` per asset and date, even if that price is null."""
    prices_df = daily_prices.selectExpr(*PRICE_KEY, "close_price", "price_id")
    return keep_highest(prices_df, PRICE_KEY, "price_id").drop("price_id")


def get_positive_closes(daily_prices: DataFrame) -> DataFrame:
    """Return the positive closes used to compute returns. Deduplicates first, so superseded closes are never used."""
    return deduplicate_prices(daily_prices).filter(POSITIVE_CLOSE_FILTER)


def resolve_asset_ids(
    df: DataFrame, assets: DataFrame, how: str = "inner"
) -> DataFrame:
    """Replace ``symbol`` with ``asset_id``. An inner join drops symbols missing from ``assets``."""
    return df.join(assets.select("symbol", "asset_id"), "symbol", how).drop("symbol")


def join_active_events(
    df: DataFrame, events: DataFrame, date_col: str, how: str = "inner"
) -> DataFrame:
    """Join each row to every event active on its date. ``events`` must come from ``add_effective_end_date``."""
    return interval_join(df, events, date_col, "event_start", "covered_until", how)


def add_effective_end_date(market_events: DataFrame, as_of: date) -> DataFrame:
    """Add ``covered_until``: the event's end date, or ``as_of`` for an ongoing event with no end date."""
    return market_events.withColumn(
        "covered_until", F.coalesce("event_end", F.lit(as_of))
    )


@dataclass(frozen=True, eq=False)
class WarehouseTables:
    """Access tables by name, e.g. ``tables["assets"]``, from a stored warehouse or directly from landed files.

    Queries report on all assets unless ``anchored`` restricts them to a few symbols. With ``prices_resolved``,
    ``daily_prices`` is assumed to be unique per asset and date. With ``stored_margins``, mining margins are read
    from ``energy_mining``, which covers only gold, and the raw panel is not required.
    """

    read: Callable[[str], DataFrame]
    as_of: date
    anchored: tuple[str, ...] = ()
    prices_resolved: bool = False
    stored_margins: bool = False

    @classmethod
    def from_inputs(
        cls, read: Callable[[str], DataFrame], as_of: date
    ) -> "WarehouseTables":
        """Create an instance that lazily derives the three panel-based fact tables from ``house_panel``."""
        derived_tables = {
            "macro_indicators": lambda: macro_indicators_from(read("house_panel")),
            "etf_flows": lambda: resolve_asset_ids(
                etf_flows_from(read("house_panel")), read("assets")
            ),
            "energy_mining": lambda: energy_mining_from(read("house_panel")),
        }
        return cls(
            lambda table: (
                derived_tables[table]() if table in derived_tables else read(table)
            ),
            as_of,
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, as_of: date
    ) -> "WarehouseTables":
        """Query a directory of landed tables directly, without loading it into the warehouse first."""
        return cls.from_inputs(
            cache(lambda table: read_input(spark, data_dir, table)), as_of
        )

    def anchored_on(self, *symbols: str) -> "WarehouseTables":
        """Return a copy that reports only on ``symbols``. Peer and benchmark lookups still use all assets."""
        return replace(self, read=self._cached_read, anchored=symbols)

    def on_dates(
        self, date_filter: Callable[[DataFrame], DataFrame]
    ) -> "WarehouseTables":
        """Return a copy whose prices are filtered on ``price_date`` by ``date_filter`` before any shuffle."""
        return replace(
            self,
            read=lambda table: (
                date_filter(self[table]) if table == "daily_prices" else self[table]
            ),
        )

    def within(self, *date_ranges: DateRange) -> "WarehouseTables":
        """Return a copy with only the prices in any of the date ranges. Stored prices are partition-pruned by year."""

        def filter_prices(prices_df: DataFrame) -> DataFrame:
            if STORED_YEAR in prices_df.columns:
                year_filters = (
                    F.col(STORED_YEAR).between(period.first.year, period.last.year)
                    for period in date_ranges
                )
                prices_df = prices_df.filter(reduce(or_, year_filters))
            return prices_df.filter(
                reduce(or_, (period.holds("price_date") for period in date_ranges))
            )

        return self.on_dates(filter_prices)

    def __getitem__(self, table: str) -> DataFrame:
        return self._cached_read(table)

    @cached_property
    def _cached_read(self) -> Callable[[str], DataFrame]:
        return cache(self.read)

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the tables."""
        return self["assets"].sparkSession

    @cached_property
    def anchors(self) -> DataFrame:
        """The assets selected for reporting. This grows with the data, so Spark decides whether to broadcast it."""
        return (
            self["assets"].filter(F.col("symbol").isin(*self.anchored))
            if self.anchored
            else self["assets"]
        )

    @cached_property
    def symbols(self) -> DataFrame:
        """The ID and symbol of each selected asset."""
        return self.anchors.select("asset_id", "symbol")

    @cached_property
    def price_rows(self) -> DataFrame:
        """The ``daily_prices`` rows for the selected assets, including superseded rows."""
        return self._rows_of(self.anchored) if self.anchored else self["daily_prices"]

    @cached_property
    def prices(self) -> DataFrame:
        """The deduplicated prices, one row per selected asset and date."""
        prices_df = self.price_rows
        return (
            prices_df.select(*PRICE_KEY, "close_price")
            if self.prices_resolved
            else deduplicate_prices(prices_df)
        )

    @cached_property
    def closes(self) -> DataFrame:
        """The deduplicated prices, filtered to positive closes."""
        return self.prices.filter(POSITIVE_CLOSE_FILTER)

    @cached_property
    def metal_closes(self) -> DataFrame:
        """The positive closes of the selected precious metals."""
        metals_df = self.anchors.filter(F.col("category") == METAL_CATEGORY)
        return self.closes.join(metals_df, "asset_id", "left_semi")

    @cached_property
    def macro_by_price_date(self) -> DataFrame:
        """The macro indicators, one row per date, with ``price_date`` as the join key."""
        return self["macro_indicators"].withColumnRenamed(
            "indicator_date", "price_date"
        )

    def events(self, event_type: str | None = None) -> DataFrame:
        """Return events with their effective end dates, optionally filtered by type (case-insensitive)."""
        events_df = add_effective_end_date(self["market_events"], self.as_of)
        return (
            events_df
            if event_type is None
            else events_df.filter(normalize_label("event_type") == event_type.lower())
        )

    def closes_during(self, events: DataFrame) -> DataFrame:
        """Return the closes on dates when at least one of the events is active."""
        return self.on_dates(
            lambda prices_df: join_active_events(
                prices_df, events, "price_date", "left_semi"
            )
        ).closes

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``asset_id`` with ``symbol``, dropping unknown assets. Aggregate before this join where possible."""
        return self.symbols.join(df, "asset_id").drop("asset_id")

    def peer_prices(self, peers: Mapping[str, str]) -> DataFrame:
        """Pivot deduplicated peer prices to one row per date. ``peers`` maps each symbol to its output column."""
        return long_to_wide(
            self._rows_of(peers),
            ["price_date"],
            peers,
            "symbol",
            "close_price",
            "price_id",
        )

    def prices_beside(self, *peers: str) -> DataFrame:
        """Left join the deduplicated prices to the same-day prices of the given ``PEER_COLUMNS`` symbols."""
        peer_prices_df = self.peer_prices(
            {symbol: PEER_COLUMNS[symbol] for symbol in peers}
        )
        return join_by_date(self.prices, peer_prices_df, "price_date", "left")

    def _rows_of(self, symbols: Collection[str]) -> DataFrame:
        # Symbols are unique, so this broadcasts at most one row per symbol.
        assets_df = (
            self["assets"]
            .filter(F.col("symbol").isin(*symbols))
            .select("asset_id", "symbol")
        )
        return self["daily_prices"].join(F.broadcast(assets_df), "asset_id")
