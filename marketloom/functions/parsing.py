"""Strict parsers for text from providers and staging files. Malformed input returns null."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketloom.functions import ColumnOrName, as_column
from marketloom.functions.numeric import round_to_type

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
WHITESPACE = " \t\r\n"
SECONDS_PER_DAY = 86_400


def with_pushdown_barrier(**fields: Column) -> Column:
    """Project ``fields`` as columns through a generator, so downstream filters do not re-evaluate them.

    Predicate pushdown copies projected expressions into the filter, which makes every parser run twice. Spark does
    not push a filter on generated columns below the generator.
    """
    return F.inline(
        F.array(F.struct(*[value.alias(name) for name, value in fields.items()]))
    )


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_label(text: ColumnOrName) -> Column:
    """Trim and lowercase a manually entered label."""
    return F.lower(F.trim(text))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict YYYY-MM-DD format. A plain cast would also accept values such as ``2024-7``."""
    text = as_column(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_decimal(text: ColumnOrName, decimal_type: DecimalType) -> Column:
    """Parse a number in plain or scientific notation, rounding its exact value half away from zero.

    The magnitude is checked as a double first, so an extreme exponent is never expanded into digits.
    """
    text = as_column(text)
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = F.when(magnitude < 10.0 ** -(decimal_type.scale + 1), "0").when(
        magnitude <= 10.0 ** (decimal_type.precision - decimal_type.scale), text
    )
    return F.when(text.rlike(NUMBER_PATTERN), round_to_type(bounded_text, decimal_type))


def date_literal(value: date) -> Column:
    """Create a date literal. ``lit`` fails on years before 1000, which callers use to mean "no lower bound"."""
    return F.lit(value.isoformat()).cast("date")


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
