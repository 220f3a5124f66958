"""Spark expressions that detect personal identifiers (PII) by their format alone."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.llm import spans
from marketloom.llm.expressions import let

OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class IdentifierFormat:
    """An identifier type, defined by a Java regex, a cheap prefilter on the text and a validator for matches.

    If ``pattern`` can also consume adjacent numbers, ``part`` matches a single identifier within such a match.
    """

    kind: str
    pattern: str
    may_occur: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]
    part: str | None = None

    def spans_in(self, text: Column) -> Column:
        """Return the valid spans among the leftmost non-overlapping matches. Invalid matches still consume text."""
        return F.when(
            self.may_occur(text), self._valid_spans(text, self.pattern, F.lit(0))
        ).otherwise(F.array())

    def run_on_spans_in(self, text: Column) -> Column:
        """Return the spans of valid identifiers embedded in matches that fail validation as a whole."""
        invalid_matches = F.filter(
            spans.find_matches(text, self.pattern),
            lambda match: ~self.is_valid(match["value"]),
        )
        embedded_spans = F.transform(
            invalid_matches,
            lambda match: self._valid_spans(match["value"], self.part, match["start"]),
        )
        return F.when(self.may_occur(text), F.flatten(embedded_spans)).otherwise(
            F.array()
        )

    def describes(self, value: Column) -> Column:
        """Check whether the entire ``value`` is a valid identifier of this format."""
        return F.when(
            value.rlike(rf"^{self.pattern}\z"), self.is_valid(value)
        ).otherwise(False)

    def _valid_spans(self, text: Column, pattern: str, offset: Column) -> Column:
        valid_matches = F.filter(
            spans.find_matches(text, pattern),
            lambda match: self.is_valid(match["value"]),
        )
        return F.transform(
            valid_matches,
            lambda match: spans.span(
                F.lit(self.kind), offset + match["start"], offset + match["end"]
            ),
        )


def has_digit(text: Column) -> Column:
    """Check whether ``text`` contains an ASCII digit."""
    return text.rlike("[0-9]")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check whether ``value`` has 12 to 19 digits and passes the Luhn check."""

    def validate_digits(digits: Column) -> Column:
        reversed_digits = F.reverse(F.regexp_extract_all(digits, F.lit("."), 0)).cast(
            "array<int>"
        )
        terms = F.transform(
            reversed_digits,
            lambda d, i: F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
        )
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), validate_digits)


# The possessive quantifiers and leading lookbehinds do not change what matches. They keep matching linear and prevent
# stack overflows on very long runs of letters or digits.
IDENTIFIER_FORMATS = (
    IdentifierFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        may_occur=lambda text: text.contains("@"),
        is_valid=lambda _: F.lit(True),
    ),
    IdentifierFormat(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        may_occur=has_digit,
        is_valid=lambda value: value.rlike(
            rf"^{OCTET_PATTERN}(\.{OCTET_PATTERN}){{3}}$"
        ),
    ),
    IdentifierFormat(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        may_occur=has_digit,
        is_valid=_is_card_number,
        # Require a payment network prefix. Otherwise one in ten sequences of years would pass as a card number.
        part=r"(?<![0-9])(?=[3-6]|2[2-7])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])",
    ),
    IdentifierFormat(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        may_occur=lambda text: text.contains("+"),
        is_valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
        part=r"\+[0-9](?:[\x20().-]*+[0-9]){8,14}(?=[().-]*+\x20)",
    ),
)
IDENTIFIER_KINDS = tuple(fmt.kind for fmt in IDENTIFIER_FORMATS)


def find_spans_by_format(text: Column) -> Column:
    """Return the identifier spans in ``text``, sorted by start position and then by ``IDENTIFIER_FORMATS`` order."""
    return spans.sort_distinct_spans(
        F.concat(*(fmt.spans_in(text) for fmt in IDENTIFIER_FORMATS)), IDENTIFIER_KINDS
    )


def find_embedded_spans(text: Column) -> Column:
    """Return the spans of identifiers missed because of an adjacent number, such as a card before its expiry date."""
    return F.concat(
        *(fmt.run_on_spans_in(text) for fmt in IDENTIFIER_FORMATS if fmt.part)
    )


def classify_by_format(value: Column) -> Column:
    """Return the ``kind`` of the first format that matches the entire ``value``, or null if none does."""
    return F.coalesce(
        *(F.when(fmt.describes(value), fmt.kind) for fmt in IDENTIFIER_FORMATS)
    )
