"""Parse a question's topic, assets, date range and result limit by keyword, rejecting any unrecognised words.

An ignored word could be a negation, another subject or a condition, in which case the wrong question would be
answered. Every word must therefore match the topic, a parameter or a stop word.
"""

import calendar
import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import functions as F

from marketloom.operators.calendars import DateRange
from marketloom.series import (
    DOLLAR_INDEX,
    EQUITY_INDEX,
    OIL,
    PRICED_SERIES,
    VOLATILITY_INDEX,
)
from marketloom.warehouse.tables import CRISIS, WarehouseTables
from marketloom.warehouse.topics import EVENTS_PATTERN, TOPICS, QuestionParams, Topic

DEFAULT_TOP_N = 5
# Patterns for the common names of the core instruments. Any other asset must be referred to by its symbol.
SYMBOL_ALIASES = {
    **{
        symbol: name.removesuffix("_price")
        for symbol, name in PRICED_SERIES.items()
        if name.endswith("_price")
    },
    DOLLAR_INDEX: "dollar( index)?|dxy",
    EQUITY_INDEX: "s&p( 500)?|equities",
    VOLATILITY_INDEX: "vix",
    OIL: "oil",
}
STOP_WORDS = frozenset(
    "a an and are at did do does during for give has have historically how in is its list me much of on please price "
    "prices s show tell that the too was were what which".split()
)
# Matches two words written without a space, as in "GoldPrice/CostIndex".
COMPOUND_WORD_PATTERN = r"\b(gold|silver|platinum|palladium|oil|dollar|cost|fed|real)(prices?|index|rates?)\b"
DATE_PATTERN = r"((?:19|20)\d\d(?:-\d\d){0,2})(?![\w-])"


class UnanswerableQuestionError(ValueError):
    """Raised when no valid query can be generated for a question."""


@dataclass(frozen=True)
class ParsedQuestion:
    """A question's topic, symbols and parameters. Empty ``symbols`` means all assets."""

    topic: Topic
    symbols: tuple[str, ...]
    details: QuestionParams


def parse_question(
    question: str, tables: WarehouseTables, needs_data: bool = True
) -> ParsedQuestion:
    """Match the question to the first topic whose cue patterns all occur in it, and extract its symbols and parameters.

    Matching ignores case and extra whitespace. With ``needs_data``, a question is also rejected if the warehouse
    lacks the raw panel or the prices required to answer it.
    """
    scanner = _QuestionScanner(question)
    topic = next(
        (
            topic
            for topic in TOPICS
            if all(re.search(pattern, scanner.text) for pattern in topic.cues)
        ),
        None,
    )
    if topic is None:
        raise UnanswerableQuestionError(
            "The question matches no known analysis. Try: "
            + " ".join(t.example for t in TOPICS)
        )
    if needs_data and topic.needs_panel and tables["house_panel"].isEmpty():
        raise UnanswerableQuestionError(
            "This analysis needs the raw panel, which the next daily run will store."
        )
    for pattern in (*topic.cues, rf"(?<!\w)({topic.wording})(?!\w)"):
        scanner.take(pattern)
    params = QuestionParams(
        _extract_date_range(scanner),
        _extract_top_n(scanner) if topic.is_ranked else DEFAULT_TOP_N,
        _extract_event_type(scanner) if EVENTS_PATTERN in topic.cues else None,
    )
    return ParsedQuestion(topic, _symbols(scanner, topic, tables, needs_data), params)


class _QuestionScanner:
    """Holds a normalised, lowercase question and tracks which characters have been consumed."""

    def __init__(self, question: str):
        normalised = re.sub(COMPOUND_WORD_PATTERN, r"\1 \2", question.lower()).replace(
            "/", " / "
        )
        self.text = " ".join(normalised.split())
        self._unused = list(self.text)

    def take(self, pattern: str, max_matches: int | None = None) -> list[re.Match]:
        """Consume and return the matches of ``pattern``, up to ``max_matches`` if given."""
        matches = list(re.finditer(pattern, self.text))[:max_matches]
        for match in matches:
            self._unused[match.start() : match.end()] = " " * len(match[0])
        return matches

    def left_over(self) -> list[str]:
        """Return the unconsumed tokens, excluding stop words."""
        tokens = (
            token.strip(".")
            for token in re.split(r"""[\s,;:?!()+"`'’]+""", "".join(self._unused))
        )
        return [token for token in tokens if token and token not in STOP_WORDS]


def _extract_date_range(scanner: _QuestionScanner) -> DateRange:
    for pattern in (
        rf"\bfrom {DATE_PATTERN} (?:to|until|through) {DATE_PATTERN}",
        rf"\bbetween {DATE_PATTERN} and {DATE_PATTERN}",
    ):
        for match in scanner.take(pattern, 1):
            bounds = [
                bound
                for date_text in match.groups()
                for bound in _parse_period(date_text)
            ]
            return DateRange(min(bounds), max(bounds))
    range_builders = {
        "since|from|starting( in| from)?": lambda period: DateRange(first=period.first),
        "after": lambda period: DateRange(first=period.last + timedelta(days=1)),
        "until|through|up to": lambda period: DateRange(last=period.last),
        "before": lambda period: DateRange(last=period.first - timedelta(days=1)),
        "in|during|for|of": lambda period: period,
    }
    for prefix_pattern, build_range in range_builders.items():
        for match in scanner.take(rf"\b(?:{prefix_pattern}) {DATE_PATTERN}", 1):
            return build_range(_parse_period(match.groups()[-1]))
    return DateRange()


def _parse_period(date_text: str) -> DateRange:
    """Parse ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD`` into the date range that it covers."""
    year, *month_and_day = map(int, date_text.split("-"))
    try:
        first_month, last_month = month_and_day[:1] * 2 or (1, 12)
        first_day, last_day = month_and_day[1:] * 2 or (
            1,
            calendar.monthrange(year, last_month)[1],
        )
        return DateRange(
            date(year, first_month, first_day), date(year, last_month, last_day)
        )
    except ValueError:
        raise UnanswerableQuestionError(
            f"The question names an impossible date: {date_text}."
        ) from None


def _extract_top_n(scanner: _QuestionScanner) -> int:
    matches = scanner.take(
        r"(?<=\btop )\d{1,3}\b|(?<![\w.-])\d{1,3}(?= (\w+ )?(crises|events))", 1
    )
    return int(matches[0][0]) if matches else DEFAULT_TOP_N


def _extract_event_type(scanner: _QuestionScanner) -> str | None:
    event_types = [
        match[0] for match in scanner.take(r"\b(geopolitical|policy)(?= events?\b)", 1)
    ]
    event_types += [CRISIS] * bool(re.search(r"\bcris[ie]s\b", scanner.text))
    if len(event_types) > 1:
        raise UnanswerableQuestionError(
            "Ask about one type of event, or about events of all types."
        )
    return event_types[0] if event_types else None


def _symbols(
    scanner: _QuestionScanner, topic: Topic, tables: WarehouseTables, needs_data: bool
) -> tuple[str, ...]:
    """Extract the requested symbols. Call this last, since every remaining token must be a symbol."""
    all_assets_matches = scanner.take(r"\b(each|every|all) assets?\b")
    mentioned_symbols = [
        symbol
        for symbol, alias in SYMBOL_ALIASES.items()
        if scanner.take(rf"\b({alias})\b")
    ]
    remaining_tokens = scanner.left_over()
    priced_symbols = _resolve_priced_symbols(
        tables, [*map(str.lower, mentioned_symbols), *remaining_tokens]
    )
    if unknown_tokens := [
        token for token in remaining_tokens if token not in priced_symbols
    ]:
        raise UnanswerableQuestionError(
            f'No analysis or priced asset fits: {", ".join(unknown_tokens)}. Try: "{topic.example}"'
        )

    mentioned_symbols += [priced_symbols[token] for token in remaining_tokens]
    target_symbols = [
        symbol for symbol in mentioned_symbols if symbol not in topic.peers
    ]
    if not target_symbols and topic.peers_as_subject and not all_assets_matches:
        target_symbols = [
            symbol for symbol in mentioned_symbols if symbol.lower() in priced_symbols
        ] or mentioned_symbols
    if needs_data and (
        unpriced_symbols := [
            symbol for symbol in target_symbols if symbol.lower() not in priced_symbols
        ]
    ):
        raise UnanswerableQuestionError(
            f"The warehouse has no daily prices of {', '.join(unpriced_symbols)}."
        )
    return () if all_assets_matches else tuple(target_symbols)


def _resolve_priced_symbols(
    tables: WarehouseTables, lowercase_symbols: list[str]
) -> dict[str, str]:
    """Map each lowercase symbol to its canonical form, omitting symbols that have no stored prices."""
    if not lowercase_symbols:
        return {}
    symbols_by_id = dict(
        tables.symbols.filter(F.lower("symbol").isin(lowercase_symbols)).collect()
    )
    priced_ids = (
        tables["daily_prices"]
        .filter(F.col("asset_id").isin(list(symbols_by_id)))
        .select("asset_id")
        .distinct()
    )
    return {
        symbols_by_id[asset_id].lower(): symbols_by_id[asset_id]
        for (asset_id,) in sorted(priced_ids.collect(), reverse=True)
    }
