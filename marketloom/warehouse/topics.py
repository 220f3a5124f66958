"""Question topics that map to standard analyses and can be answered without a language model."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.analytics import correlation, events, mining, prices, rates, signals
from marketloom.operators.calendars import DateRange
from marketloom.series import (
    DOLLAR_INDEX,
    EQUITY_INDEX,
    GOLD,
    OIL,
    SILVER,
    VOLATILITY_INDEX,
)
from marketloom.warehouse import brief, routines, views
from marketloom.warehouse.tables import WarehouseTables

EVENTS_PATTERN = r"\b(cris[ie]s|(market.?)?events?(`? of type)?)\b"
MEAN_PATTERN = r"\b(average|mean)\b"
MINING_PATTERN = r"\b(margins?|mining|extraction)\b"
REAL_RATE_PATTERN = "real (fed |interest )?rates?"
RISE_PATTERN = r"\b(rise|rose|gain|gained|increase|increased)\b"
# Surge analyses use a fixed 5% threshold. Any other number is left unmatched, so the question is rejected.
SURGE_PATTERN = r"((>|over|above|more than) ?)?\b5 ?%\+?( (per|in a) month)?"


@dataclass(frozen=True)
class QuestionParams:
    """Parameters parsed from a question, other than its topic and assets. ``event_type=None`` matches all types."""

    days: DateRange
    places: int
    event_type: str | None


@dataclass(frozen=True)
class Topic:
    """A question type, with the regex ``cues`` that must all match and the ``analysis`` that answers it.

    ``wording`` matches optional phrases that do not change the question's meaning. ``peers`` are instruments always
    included in the answer; with ``peers_as_subject`` they become the selected assets if no other asset is named.
    """

    name: str
    example: str
    cues: tuple[str, ...]
    wording: str
    analysis: Callable[[WarehouseTables, QuestionParams], DataFrame]
    order: str = "symbol"
    peers: tuple[str, ...] = ()
    peers_as_subject: bool = False
    is_ranked: bool = False
    needs_panel: bool = False


def _filter_events(tables: WarehouseTables, asked: QuestionParams) -> DataFrame:
    """Return events of the requested type that start in the date range, without truncating them to that range."""
    return tables.events(asked.event_type).filter(asked.days.holds("event_start"))


def _get_top_events(tables: WarehouseTables, asked: QuestionParams) -> DataFrame:
    events_df = _filter_events(tables, asked)
    return tables.named(
        events.top_events(tables.closes_during(events_df), events_df, asked.places)
    )


def _compare_to_benchmarks(tables: WarehouseTables, asked: QuestionParams) -> DataFrame:
    events_df = _filter_events(tables, asked)
    performance_df = events.relative_performance(
        tables.closes_during(events_df), events_df, tables["house_panel"]
    )
    return tables.named(
        events_df.select("event_id", "event_name").join(performance_df, "event_id")
    )


def _compute_signal_hit_rates(
    tables: WarehouseTables, asked: QuestionParams
) -> DataFrame:
    signals_df = signals.entry_signals(tables["house_panel"]).filter(
        asked.days.holds("price_date")
    )
    return tables.named(signals.signal_hit_rates(tables.closes, signals_df))


def _compute_correlations(tables: WarehouseTables, asked: QuestionParams) -> DataFrame:
    return tables.named(
        correlation.benchmark_correlations(
            tables.closes, tables["house_panel"], days=asked.days
        )
    )


def _compute_returns_by_regime(
    tables: WarehouseTables, asked: QuestionParams
) -> DataFrame:
    return rates.returns_by_regime(
        views.macro_predictors(tables).filter(asked.days.holds("indicator_date"))
    )


def _compute_period_return(tables: WarehouseTables, asked: QuestionParams) -> DataFrame:
    returns_df = routines.period_returns(tables.within(asked.days), [asked.days])
    return returns_df.dropna(how="all", subset=["price_start", "price_end"]).drop(
        "period_start", "period_end"
    )


def _get_latest_price(tables: WarehouseTables, asked: QuestionParams) -> DataFrame:
    latest_df = brief.get_latest_prices(tables.within(DateRange(last=asked.days.last)))
    joined_df = tables.symbols.join(latest_df, "asset_id", "left").drop("asset_id")
    return joined_df.filter(asked.days.holds("price_date")).withColumn(
        "change_pct", F.round("change_pct", 4)
    )


TOPICS = (
    Topic(
        "best_events",
        "In which 5 crises did gold rise the most?",
        (EVENTS_PATTERN, RISE_PATTERN, r"\b(most|top|best|highest|largest)\b"),
        wording="by",
        analysis=_get_top_events,
        order="symbol, place",
        is_ranked=True,
    ),
    Topic(
        "margins_in_events",
        "How did oil and mining costs bear on gold's margin in crises?",
        (EVENTS_PATTERN, MINING_PATTERN),
        wording="costs?|producers?|jointly|affect|bear on|drive|fare",
        analysis=lambda tables, asked: mining.margin_drivers(
            tables, asked.event_type, asked.days
        ),
        order="symbol, in_crisis",
        peers=(OIL,),
    ),
    Topic(
        "returns_against_benchmarks",
        "How did gold do relative to equities and oil in crises?",
        (EVENTS_PATTERN, r"\b(relative to|compared? (to|with)|versus|vs|against)\b"),
        wording="behave|perform|fare|returns?|each",
        analysis=_compare_to_benchmarks,
        order="symbol, event_id",
        peers=(EQUITY_INDEX, OIL),
        peers_as_subject=True,
        needs_panel=True,
    ),
    Topic(
        "margin_bands",
        "At which margin does gold mining stop being profitable?",
        (MINING_PATTERN, r"\b(unprofitable|(stops? being )?profitable|break.even)\b"),
        wording="becomes?|cost index|ratio|affect|/",
        analysis=lambda tables, asked: mining.margin_bands(
            mining.metal_margins(tables), days=asked.days
        ),
        order="symbol, band_start",
    ),
    Topic(
        "signals_before_surges",
        "Which signals came before a surge in gold?",
        (r"\bsignals?\b", r"\b(c[ao]me before|preceded?)\b(?=.*surge)", r"\bsurges?\b"),
        wording=f"{SURGE_PATTERN}|combinations?|etf( inflow)?|low",
        analysis=_compute_signal_hit_rates,
        order="symbol, hit_rate DESC, etf_signal, low_vix",
        peers=(VOLATILITY_INDEX,),
        needs_panel=True,
    ),
    Topic(
        "factors_before_surges",
        "Which macro factors predict a surge in gold?",
        (r"\bfactors?\b", r"\bpredicts?\b", r"\b(surges?|growth|gains?)\b"),
        wording=f"{SURGE_PATTERN}|macro|best",
        analysis=lambda tables, asked: tables.named(
            rates.rank_factors(tables, asked.days)
        ),
        order="symbol, factor_rank NULLS LAST, factor",
    ),
    Topic(
        "price_sensitivity",
        "How strongly do the dollar and the real rate move the price of gold?",
        (
            r"\b(dollar|dxy|real)\b(?=.*(affect|move|drive))",
            r"\b(affect|move|drive)s?\b(?!.*(dollar|dxy|real))",
        ),
        wording=f"{REAL_RATE_PATTERN}|strongly",
        analysis=lambda tables, asked: rates.price_sensitivity(
            tables.within(asked.days)
        ),
        order="symbol, factor",
        peers=(DOLLAR_INDEX,),
    ),
    Topic(
        "yearly_correlations",
        "How does gold correlate with its peers by year?",
        (r"\bcorrelat(es?|ed|ions?)\b",),
        wording="with|between|peers|across periods|(by|per|each) year|yearly|returns",
        analysis=_compute_correlations,
        order="symbol, peer, price_year",
        peers=(GOLD, SILVER, OIL, DOLLAR_INDEX),
        peers_as_subject=True,
        needs_panel=True,
    ),
    Topic(
        "prices_at_negative_real_rate",
        "What did gold cost on average while the real rate was negative?",
        (
            MEAN_PATTERN,
            rf"\b({REAL_RATE_PATTERN} (is|was|are|were) (negative|below zero)|negative {REAL_RATE_PATTERN})\b",
        ),
        wording="real_rate_calc < 0|cost|when|while",
        analysis=lambda tables, asked: rates.prices_at_negative_real_rate(
            tables.within(asked.days)
        ),
    ),
    Topic(
        "yearly_averages",
        "Give the yearly average price of gold beside silver and equities since 2010.",
        (MEAN_PATTERN, r"\b((by|per|each) year|yearly|annual)\b"),
        wording="beside|cost",
        analysis=lambda tables, asked: prices.yearly_averages(
            tables.within(asked.days), asked.days.first.year
        ),
        order="symbol, price_year",
        peers=(SILVER, EQUITY_INDEX),
        peers_as_subject=True,
    ),
    Topic(
        "growth_in_falling_months",
        "How much did gold grow in months when the Fed rate was falling?",
        (
            r"\b(grow|growth|returns?|gains?)\b",
            r"\b(fed|policy) rate (is |was )?(declin(ing|ed)|falling|fell|cut)\b",
        ),
        wording="average|mean|months|monthly|when|while",
        analysis=lambda tables, asked: tables.named(
            rates.growth_in_falling_months(tables, asked.days)
        ),
    ),
    Topic(
        "returns_by_regime",
        "Under which macro conditions were gold's returns highest?",
        (r"\b(conditions|regimes?)\b", r"\breturns?\b"),
        wording="under|by|macro|(fed|real) rate|cpi|inflation|produce|highest|best",
        analysis=_compute_returns_by_regime,
        order="symbol, regime_rank, low_fed, negative_real, high_inflation",
    ),
    Topic(
        "latest_price",
        "What is the latest price of gold?",
        (r"\b(latest|newest|current|last)\b", r"\b(prices?|closes?)\b"),
        wording="change",
        analysis=_get_latest_price,
    ),
    Topic(
        "period_return",
        "What did gold return from 2020-01-01 to 2020-12-31?",
        (r"\b(returns?|change)\b", r"(?=\b(19|20)\d\d\b)"),
        wording="total",
        analysis=_compute_period_return,
    ),
)
